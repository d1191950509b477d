"""Per-station Poisson regression of daily detection counts on temperature."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from songpost.models import poisson
from songpost.operators.environment import MIN_TREND_DAYS

# In degrees Fahrenheit. Detections in a narrower range cannot identify a slope, and its estimate may not be finite.
MIN_DETECTION_TEMP_SPAN = 1.0


def fit_count_trends(days: DataFrame) -> DataFrame:
    """Fit `detection_count` = exp(`intercept` + `slope` * `avg_temp_f`) to each station's sensor days.

    A task receives one row per station and day, regardless of the number of underlying readings and detections.
    """
    station_window = Window.partitionBy("station_id")
    detection_temp = when(col("detection_count") > 0, col("avg_temp_f"))
    is_eligible = (count("*").over(station_window) >= MIN_TREND_DAYS) & (
        F.max(detection_temp).over(station_window)
        - F.min(detection_temp).over(station_window)
        > MIN_DETECTION_TEMP_SPAN
    )
    eligible_days = days.select(
        "station_id", "avg_temp_f", "detection_count", is_eligible.alias("fits")
    ).filter("fits")

    def fit_station(key: tuple, rows: pa.Table) -> pa.Table:
        counts = rows["detection_count"].to_numpy()
        intercept, slope = poisson.fit(rows["avg_temp_f"].to_numpy(), counts)
        result = {
            "day_count": len(counts),
            "detection_count": counts.sum(),
            "intercept": intercept,
            "slope": slope,
        }
        return pa.Table.from_pylist([{"station_id": key[0].as_py(), **result}])

    # Pickle the module by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(poisson)
    schema = "station_id long, day_count long, detection_count long, intercept double, slope double"
    return eligible_days.groupBy("station_id").applyInArrow(fit_station, schema)
