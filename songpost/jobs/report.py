"""Build the dashboard's nineteen report tables for every station and refresh them daily."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from songpost.defaults import AS_OF, MONTH_DAYS, WEEK_DAYS, YEAR_DAYS
from songpost.functions.times import in_utc
from songpost.jobs import summaries, sync
from songpost.operators import activity, environment, seasons, species, stations, trends
from songpost.operators.relational import (
    filter_trailing_window,
    union_by_name,
    window_start,
)
from songpost.operators.summaries import cut_at_windows, hour_tallies
from songpost.session import computed, resolve_output_folder, run_concurrently
from songpost.sources.current import CurrentRows
from songpost.sources.inputs import InputTables
from songpost.sources.stored import day_part
from songpost.sources.versions import publish

log = logging.getLogger(__name__)

Result = TypeVar("Result")

WINDOWS = (WEEK_DAYS, MONTH_DAYS, YEAR_DAYS)


@dataclass(frozen=True)
class StationData:
    """Input DataFrames for a report.

    `days` is a `species.roll_up` by station and day, split at the start of each of the `WINDOWS`. `hours` holds counts
    by hour of day. `readings` may be aggregated by hour. `detections` is required only if `days` has no `first_id`.
    Days before all windows may be aggregated under a null date, provided `earlier_richness` has their species counts.
    """

    overviews: DataFrame
    days: DataFrame
    hours: DataFrame
    earlier_richness: DataFrame | None
    readings: DataFrame
    species_meta: DataFrame
    probabilities: DataFrame
    detections: DataFrame | None = None

    def stored_state(
        self, as_of: datetime, without_overview: bool = False
    ) -> DataFrame:
        tables = (
            self.overviews,
            self.days,
            self.readings,
            self.species_meta,
            self.probabilities,
        )
        return stations.stored_state(*tables, as_of, without_overview)


def refresh_report_aggregates(
    detections: CurrentRows, output_dir: str, as_of: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a report's `days`, `hours` and `earlier_richness` from the persisted detection summaries."""
    summary = summaries.SpeciesSummary(detections, output_dir)
    days, months, richness = summary.split_at(window_start(as_of, max(WINDOWS)).date())
    split_days = cut_at_windows(
        days,
        as_of,
        WINDOWS,
        lambda dates: detections.read_parts(set(map(day_part, dates))),
    )
    return (
        split_days.unionByName(months.select(split_days.columns)),
        hour_tallies(days).union(hour_tallies(months)),
        richness,
    )


def publish_report(
    data: StationData, path: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Write all report tables, publish them atomically, and return them as read back from storage.

    Every table is per station, so the daily rollup is repartitioned by station once and the tables derived from it need
    no further shuffle. The rollup's row count per station is bounded by the number of days and species.
    """
    spark = data.days.sparkSession
    by_station = data.days.repartition("station_id")
    with publish(spark, path, as_of=as_of.isoformat()) as release, computed(
        by_station
    ) as days:

        def write_all_time_tables() -> dict[str, DataFrame]:
            with computed(
                species.summarise_species(data.detections, rollup=days)
            ) as summary:
                return release.write_all(
                    top_species=lambda: species.top_species(summary, data.species_meta),
                    station_totals=lambda: stations.station_totals(
                        data.overviews, summary
                    ),
                    certainty_stack=lambda: species.certainty_stack(summary),
                    rare_species=lambda: species.rare_species(
                        summary, data.species_meta
                    ),
                    species_gallery=lambda: species.build_gallery(
                        summary, data.species_meta
                    ),
                )

        def write_recent_tables() -> dict[str, DataFrame]:
            with computed(
                species.summarise_recent(data.detections, as_of, rollup=days)
            ) as recent:
                month_summary = recent.filter(col("period_days") == MONTH_DAYS)
                return release.write_all(
                    top_species_recent=lambda: species.rank_recent_top_species(
                        recent, data.species_meta
                    ),
                    arrival_digest=lambda: species.arrival_digest(month_summary, as_of),
                )

        def write_hourly_tables() -> dict[str, DataFrame]:
            hourly_counts = activity.sum_tallies(
                data.hours, "station_id", "species_id", "common_name", "hour_of_day"
            )
            with computed(
                activity.time_of_day_counts(hourly_counts.repartition("station_id"))
            ) as counts:
                return release.write_all(
                    time_of_day_counts=lambda: counts,
                    hourly_activity=lambda: activity.hourly_activity(counts),
                    top_species_by_hour=lambda: activity.top_species_by_hour(counts),
                )

        def write_other_tables() -> dict[str, DataFrame]:
            base_tables = release.write_all(
                environment_activity=lambda: environment.join_daily_conditions_and_activity(
                    data.readings, days, as_of, earlier_richness=data.earlier_richness
                ),
                environment_hourly=lambda: environment.compute_hourly_means(
                    data.readings
                ),
                seasonal_top_species=lambda: seasons.seasonal_top_species(
                    data.probabilities
                ),
                current_conditions=lambda: stations.current_conditions(data.overviews),
            )
            return base_tables | release.write_all(
                daily_detection_counts=lambda: activity.daily_counts(
                    filter_trailing_window(days, as_of, YEAR_DAYS)
                ),
                monthly_volume=lambda: activity.monthly_volume(
                    filter_trailing_window(days, as_of, YEAR_DAYS)
                ),
                daily_activity=lambda: activity.daily_activity(
                    filter_trailing_window(days, as_of, MONTH_DAYS)
                ),
                environment_trends=lambda: trends.weather_trends(
                    base_tables["environment_activity"]
                ),
                coverage_summary=lambda: environment.summarise_coverage(
                    base_tables["environment_activity"]
                ),
            )

        all_time, recent, hourly, others = run_concurrently(
            spark,
            write_all_time_tables,
            write_recent_tables,
            write_hourly_tables,
            write_other_tables,
        )
    return all_time | recent | hourly | others


def build_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """Return row counts by table and station."""
    labelled_dfs = (
        table.select(lit(name).alias("table_name"), "station_id")
        for name, table in tables.items()
    )
    combined_df = union_by_name(*labelled_dfs)
    return combined_df.groupBy("table_name", "station_id").agg(
        count("*").alias("row_count")
    )


def station_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish every station's report from the input tables without syncing, and return its manifest."""
    inputs = InputTables(spark, input_dir)
    detection_counts = activity.to_tallies(inputs["detections"])
    data = StationData(
        overviews=inputs["station_overviews"],
        days=species.roll_up(
            detection_counts,
            "station_id",
            "activity_date",
            *species.window_flags(as_of, WINDOWS),
        ),
        hours=detection_counts,
        earlier_richness=None,
        detections=detection_counts,
        readings=inputs["sensor_readings"],
        species_meta=inputs["species_meta"],
        probabilities=inputs["species_probabilities"],
    )
    return build_manifest(
        publish_report(
            data, f"{resolve_output_folder(spark, output_dir)}/report", as_of
        )
    )


def sync_all(inputs: InputTables, output_dir: str, as_of: datetime) -> StationData:
    """Sync the four tables and refresh the detection and sensor summaries for the days that changed.

    The species sync depends on the synced detections. Readings and probabilities depend on neither.
    """

    def sync_detections_and_species() -> tuple[tuple[DataFrame, ...], DataFrame]:
        detections = CurrentRows(sync.merge_detections(inputs, output_dir).table)
        return refresh_report_aggregates(
            detections, output_dir, as_of
        ), sync.merge_species(inputs, output_dir)

    (detection_aggregates, species_meta), readings, probabilities, _ = run_concurrently(
        inputs.spark,
        sync_detections_and_species,
        lambda: summaries.sensor_hours(
            CurrentRows(sync.merge_readings(inputs, output_dir, as_of).table),
            output_dir,
        ),
        lambda: sync.merge_probabilities(inputs, output_dir, as_of),
        lambda: sync.quarantine_species_pages(inputs, output_dir),
    )
    return StationData(
        sync.current_overviews(inputs, output_dir),
        *detection_aggregates,
        readings,
        species_meta,
        probabilities,
    )


def daily_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    attempts: int = 3,
    retry_seconds: float = 30,
    refresh_overviews: bool = False,
) -> DataFrame:
    """Sync the four stored tables, publish the report, and return a summary of each station's stored data.

    With `refresh_overviews`, station records and weather are first updated from the landed pages.
    A failed attempt leaves the previous report in place, and the retry skips completed merges.
    The report is built from summaries, so later runs read only the daily partitions affected by their syncs,
    plus those containing a window start if `as_of` is not on the hour.
    """
    output_dir = resolve_output_folder(spark, output_dir)

    def refresh() -> StationData:
        inputs = InputTables(spark, input_dir)
        if refresh_overviews:
            sync.merge_overviews(inputs, output_dir)
        data = sync_all(inputs, output_dir, as_of)
        publish_report(data, f"{output_dir}/report", as_of)
        return data

    return run_with_retries(refresh, attempts, retry_seconds).stored_state(as_of)


def normalize_run_times(as_of_times: Sequence[datetime]) -> list[datetime]:
    """Convert run times to UTC and sort them, rejecting empty input and duplicate dates."""
    times = sorted(map(in_utc, as_of_times))
    if not times or len({as_of.date() for as_of in times}) < len(times):
        raise ValueError("as_of_times must name at least one day, and none twice")
    return times


def run_with_retries(
    run: Callable[[], Result], attempts: int, retry_seconds: float
) -> Result:
    """Call `run` until it succeeds, up to `attempts` times. Log every failure and re-raise on the final attempt."""
    for attempt in range(1, attempts + 1):
        try:
            return run()
        except Exception:
            log.exception("daily refresh failed on attempt %d of %d", attempt, attempts)
            if attempt == attempts:
                raise
            time.sleep(retry_seconds)
    raise ValueError("attempts must be at least 1")
