"""Estimate the probability that a station detects a species in each week of the year from network-wide data.

    probability = soft_clip(level(station, species) * season(species, week))

The *season* factor is the species' detection rate at active stations in that week, relative to its average.
The *level* is the station's baseline rate, adjusted for the seasons in which it was active and shrunk towards
the rate of an equally sensitive station in its region. A station with no detections gets the regional level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    nvl2,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    year,
    zeroifnull,
    zip_with,
)

from songpost.defaults import PER_STATION
from songpost.functions.times import WEEKS_PER_YEAR, utc_date, week_of_year
from songpost.operators.relational import join_lookup, deduplicate_latest, spread

# Grid cell size in degrees. This gives fewer than a hundred regions worldwide.
REGION_DEGREES = 30

# Fallback region covering all stations, used when a station's region is unknown or has no detections.
NETWORK = "network"

# Radius of the triangular smoothing kernel, in weeks.
SMOOTHING_WEEKS = 4

# Prior weights that shrink seasonal factors towards 1 and station levels towards the regional level.
PRIOR_SIGHTINGS = 2.0
PRIOR_WEEKS = 4.0

_STATION_SPECIES_KEY = ("station_id", "species_id")


def sightings(detections: DataFrame) -> DataFrame:
    """Deduplicate detections to one row per station, species and calendar week."""
    date = utc_date("detected_at")
    week_cols = (year(date).alias("year"), week_of_year(date).alias("week_no"))
    return (
        detections.filter("species_id IS NOT NULL")
        .select("station_id", "species_id", *week_cols)
        .distinct()
    )


def names(detections: DataFrame) -> DataFrame:
    """Return the most frequent common name for each species."""
    name_counts = (
        detections.dropna(subset=["species_id", "common_name"])
        .groupBy("species_id", "common_name")
        .count()
    )
    return deduplicate_latest(
        name_counts, ["species_id"], ["count", "common_name"]
    ).drop("count")


def _collect_weekly_map(value_col: str) -> Column:
    """Aggregate one row per week of the year into a map."""
    return map_from_entries(collect_list(struct("week_no", value_col)))


def _weekly_map_to_array(map_col: str) -> Column:
    weeks = sequence(lit(0), lit(WEEKS_PER_YEAR - 1))
    return transform(
        weeks, lambda week: coalesce(try_element_at(map_col, week), lit(0))
    )


def stations(overviews: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return every known station with its region, hemisphere, active weeks and sighting count."""
    station_stats = (
        sightings.groupBy("station_id", "week_no")
        .agg(count_distinct("year").alias("years"), count("*").alias("sightings"))
        .groupBy("station_id")
        .agg(
            _collect_weekly_map("years").alias("years"),
            F.sum("years").alias("weeks"),
            F.sum("sightings").alias("sightings"),
        )
    )
    lat = col("coords.lat")
    lon = col("coords.lon")
    grid_cell = concat_ws(":", floor(lat / REGION_DEGREES), floor(lon / REGION_DEGREES))
    return overviews.join(station_stats, "station_id", "full").select(
        "station_id",
        when(lat.between(-90, 90) & lon.between(-180, 180), grid_cell)
        .otherwise(NETWORK)
        .alias("region"),
        coalesce(lat < 0, lit(False)).alias("south"),
        _weekly_map_to_array("years").alias("listening"),
        zeroifnull("weeks").alias("weeks"),
        zeroifnull("sightings").alias("sightings"),
    )


def _smooth_weekly_values(
    weekly: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Smooth weekly values with a triangular kernel that wraps around the year boundary."""
    shift = col("shift")
    shifted = weekly.withColumn(
        "shift", explode(sequence(lit(-SMOOTHING_WEEKS), lit(SMOOTHING_WEEKS)))
    )
    smoothed = shifted.groupBy(
        *keys, pmod(col("week_no") + shift, WEEKS_PER_YEAR).alias("week_no")
    ).agg(
        F.sum(col(value_col) * (1 - F.abs(shift) / (SMOOTHING_WEEKS + 1))).alias(
            value_col
        )
    )
    yearly = smoothed.groupBy(*keys).agg(
        _collect_weekly_map(value_col).alias(value_col),
        F.sum(value_col).alias(f"total_{value_col}"),
    )
    return yearly.withColumn(value_col, _weekly_map_to_array(value_col))


def seasons(stations: DataFrame, sightings: DataFrame) -> DataFrame:
    """Compute weekly ratios of observed sightings to those expected from sampling effort, per hemisphere and species."""
    station_weeks = stations.filter("weeks > 0").select(
        "*", posexplode("listening").alias("week_no", "years")
    )
    effort = station_weeks.groupBy("south", "week_no").agg(
        expr("sum(years * sightings / weeks) AS effort")
    )
    with_hemisphere = join_lookup(
        sightings, stations.select("station_id", "south"), PER_STATION
    )
    counts = with_hemisphere.groupBy("south", "species_id", "week_no").agg(
        count("*").alias("seen")
    )

    def compute_seasonal_factor(observed: Column, effort: Column) -> Column:
        return (observed + PRIOR_SIGHTINGS) / (
            effort * expr("total_seen / total_effort") + PRIOR_SIGHTINGS
        )

    # Safe to broadcast: one row per hemisphere.
    yearly_effort = broadcast(_smooth_weekly_values(effort, ["south"], "effort"))
    joined = _smooth_weekly_values(counts, ["south", "species_id"], "seen").join(
        yearly_effort, "south"
    )
    return joined.select(
        "south",
        "species_id",
        zip_with("seen", "effort", compute_seasonal_factor).alias("season"),
    )


def regional_levels(stations: DataFrame, sightings: DataFrame) -> DataFrame:
    """Compute the share of active station-weeks with a sighting per region and species, and the mean weekly richness."""

    def add_network_region(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "region", explode(array_distinct(array("region", lit(NETWORK))))
        )

    by_region = add_network_region(stations.filter("weeks > 0")).groupBy("region")
    effort = by_region.agg(
        F.sum("weeks").alias("weeks"),
        expr("sum(sightings) / sum(weeks) AS regional_richness"),
    )
    with_region = join_lookup(
        sightings, stations.select("station_id", "region"), PER_STATION
    )
    # Safe to broadcast: one row per region.
    counts = (
        add_network_region(with_region)
        .groupBy("region", "species_id")
        .count()
        .join(broadcast(effort), "region")
    )
    return counts.selectExpr(
        "region", "species_id", "count / weeks AS regional_level", "regional_richness"
    )


def records(sightings: DataFrame) -> DataFrame:
    """Count the weeks with a sighting for each station and species."""
    return sightings.groupBy(*_STATION_SPECIES_KEY).agg(count("*").alias("weeks_heard"))


def build_candidate_pairs(
    stations: DataFrame,
    records: DataFrame,
    regional_levels: DataFrame,
    min_level: float,
) -> DataFrame:
    """Pair each given station with the species that it has detected or that reach `min_level` in its region."""
    common_species = regional_levels.filter(col("regional_level") >= min_level)
    species_by_region = common_species.groupBy("region").agg(
        collect_list("species_id").alias("common")
    )
    regional_candidates = join_lookup(
        _resolve_regions(stations, regional_levels), species_by_region, ["region"]
    )
    observed_pairs = records.join(stations, "station_id", "left_semi").select(
        *_STATION_SPECIES_KEY
    )
    return observed_pairs.union(
        regional_candidates.select("station_id", explode("common"))
    ).distinct()


def predict(
    pairs: DataFrame,
    stations: DataFrame,
    records: DataFrame,
    seasons: DataFrame,
    regional_levels: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Predict weekly detection probabilities for the given station-species `pairs`.

    Unknown stations fall back to network-wide probabilities. A species never detected in a region gets 0 there.
    """
    pairs = pairs.select(*_STATION_SPECIES_KEY).join(
        _resolve_regions(stations, regional_levels), "station_id", "left"
    )
    pairs = pairs.fillna(
        {"region": NETWORK, "south": False, "weeks": 0, "sightings": 0}
    )
    pairs = join_lookup(pairs, records, _STATION_SPECIES_KEY)
    pairs = join_lookup(
        join_lookup(pairs, regional_levels, ["region", "species_id"]),
        seasons,
        ["south", "species_id"],
    )
    pairs = spread(pairs.join(names, "species_id", "left"), PER_STATION)

    seasonal_factors = coalesce("season", array_repeat(lit(1.0), WEEKS_PER_YEAR))
    weekly_exposure = zip_with(
        "listening", seasonal_factors, lambda years, factor: years * factor
    )
    exposure = zeroifnull(aggregate(weekly_exposure, lit(0.0), lambda acc, x: acc + x))
    sensitivity = expr("(sightings / regional_richness + 1) / (weeks + 1)")
    prior = zeroifnull(1 - F.pow(1 - col("regional_level"), sensitivity))
    level = (zeroifnull("weeks_heard") + PRIOR_WEEKS * prior) / (exposure + PRIOR_WEEKS)
    weekly = pairs.withColumn("level", level).select(
        "*", posexplode(seasonal_factors).alias("week_no", "factor")
    )
    probability = _soft_clip_rate(col("level") * col("factor"))
    return weekly.select(
        *_STATION_SPECIES_KEY,
        "common_name",
        col("week_no").cast("long"),
        probability.alias("probability"),
    )


def _soft_clip_rate(rate: Column) -> Column:
    """Soft-clip a rate: nearly unchanged up to about 0.7, then approaching 1 asymptotically."""
    return rate / (1 + rate**6) ** (1 / 6)


def _resolve_regions(stations: DataFrame, regional_levels: DataFrame) -> DataFrame:
    known_regions = regional_levels.select(
        "region", lit(True).alias("known")
    ).distinct()
    region = nvl2("known", "region", lit(NETWORK))
    return (
        join_lookup(stations, known_regions, ["region"])
        .withColumn("region", region)
        .drop("known")
    )
