"""Per-station species summaries: rankings, rare species, new arrivals and gallery cards.

`roll_up` performs the only full scan of the detections. Steps after `summarise_species` process one row per
station and species, so high-volume stations do not cause skew.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    format_number,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from songpost.defaults import MONTH_DAYS, PER_STATION, WEEK_DAYS
from songpost.functions.labels import format_arrival_line, certainty_label
from songpost.functions.text import (
    contains_term,
    null_if_empty,
    coalesce_text,
    truncate_text,
)
from songpost.operators.ranking import descending_order, paginate, rank_within_groups
from songpost.operators.relational import (
    join_lookup,
    filter_trailing_window,
    with_group_total,
    semi_join,
    within_days,
)
from songpost.schemas import (
    CERTAINTY_GRADES,
    SPECIES_DETAIL_COLUMNS,
    SPECIES_NAME_COLUMNS,
)
from songpost.session import checkpoint

CARD_SUMMARY_LENGTH = 150

# Maximum number of timestamps in a pushed-down IN filter. Larger sets use a semi join.
MAX_FILTER_VALUES = 5_000

_SPECIES = ("species_id", *SPECIES_NAME_COLUMNS)
_RANKING = (
    "rank_no",
    *_SPECIES,
    *SPECIES_DETAIL_COLUMNS,
    "detection_count",
    *CERTAINTY_GRADES,
    "average_probability",
)


def earliest_detection(*columns: str) -> Column:
    """Aggregate to a struct with the timestamps, id and `columns` of the group's earliest detection."""
    return F.min(struct("detected_at", "detection_id", "ingested_at", *columns))


def certainty_breakdown() -> list[Column]:
    """Return one count aggregate per certainty grade. Unknown values and nulls are not counted."""
    return [
        count_if(col("certainty") == grade).alias(grade) for grade in CERTAINTY_GRADES
    ]


def roll_up(
    detections: DataFrame, *key: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate by `key`, species id and names to totals, `first_detected_at` and the latest `detected_at`.

    All aggregates other than `extra_aggs` are fixed-width, so Spark can use hash aggregation instead of sorting.
    """
    return detections.groupBy(*key, *_SPECIES).agg(
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("detected_at"),
        count("*").alias("detection_count"),
        *certainty_breakdown(),
        F.sum("probability").alias("probability_sum"),
        count("probability").alias("probability_count"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def window_flags(as_of: datetime, periods: Sequence[int]) -> list[Column]:
    """Return grouping keys that split a rollup at each trailing window's start, so that window totals stay exact."""
    return [
        within_days("detected_at", as_of, days).alias(f"within_{days}_days")
        for days in periods
    ]


def summarise_species(
    detections: DataFrame | None,
    by: Sequence[str] = PER_STATION,
    rollup: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each species' detection count, certainty counts, mean probability and earliest recorded names.

    These and `extra_aggs` are computed from `rollup`, a `roll_up` of the detections at the grain of `by` or finer.
    `detections` may be `None` if `rollup` includes a `first_id` for each row.
    """
    names = struct(*SPECIES_NAME_COLUMNS).alias("names")
    first_micros = unix_micros("first_detected_at")
    tie_breakers = ["first_id"] if detections is None else []
    summary = (
        (roll_up(detections, *by) if rollup is None else rollup)
        .groupBy(*by, "species_id")
        .agg(
            F.min("first_detected_at").alias("detected_at"),
            F.min(struct(first_micros, *tie_breakers, names))["names"].alias("names"),
            F.max(struct(-first_micros, names))["names"].alias("rival"),
            *(
                F.sum(name).alias(name)
                for name in ("detection_count", *CERTAINTY_GRADES)
            ),
            try_divide(F.sum("probability_sum"), F.sum("probability_count")).alias(
                "average_probability"
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    if detections is not None:
        key = [
            name
            for name in (*by, "species_id", "detected_at")
            if name in detections.columns
        ]
        summary = _break_name_ties(checkpoint(summary), detections, key)
    return summary.selectExpr(
        "* EXCEPT (names, rival, detected_at)",
        "names.*",
        "detected_at AS first_detected_at",
    )


def _break_name_ties(
    summary: DataFrame, detections: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Break ties by detection id when a species has conflicting names at its earliest timestamp."""
    tied = summary.filter("names != rival")
    tied_timestamps = (
        tied.select(unix_micros("detected_at")).limit(MAX_FILTER_VALUES + 1).collect()
    )
    if not tied_timestamps:
        return summary
    if len(tied_timestamps) <= MAX_FILTER_VALUES:
        candidates = detections.filter(
            f"detected_at IN ({', '.join(f'timestamp_micros({micros})' for (micros,) in tied_timestamps)})"
        )
    else:
        candidates = semi_join(detections, tied, key)
    earliest = (
        candidates.withColumn("names", struct(*SPECIES_NAME_COLUMNS))
        .groupBy(*key)
        .agg(earliest_detection("names").alias("first"))
    )
    return (
        join_lookup(summary, earliest, key)
        .withColumn("names", coalesce("first.names", "names"))
        .drop("first")
    )


def summarise_recent(
    detections: DataFrame | None,
    as_of: datetime,
    periods: Sequence[int] = (WEEK_DAYS, MONTH_DAYS),
    by: Sequence[str] = PER_STATION,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Summarise species per trailing window, keyed by `period_days`. A `rollup` must be grouped by `window_flags`."""
    if rollup is None:
        rollup = roll_up(
            filter_trailing_window(detections, as_of, max(periods)),
            *by,
            *window_flags(as_of, periods),
        )
    matching_periods = array(
        *(when(within_days("detected_at", as_of, days), days) for days in periods)
    )
    recent = filter_trailing_window(rollup, as_of, max(periods)).withColumn(
        "period_days", explode(matching_periods)
    )
    return summarise_species(
        detections, (*by, "period_days"), recent.filter("period_days IS NOT NULL")
    )


def rank_by_detection_count(
    counts: DataFrame, limit: int | None, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Rank species by descending `detection_count`, breaking ties by id, and keep the top `limit`."""
    return rank_within_groups(
        counts, by, descending_order("detection_count", "species_id"), limit
    )


def with_details(rows: DataFrame, species_meta: DataFrame) -> DataFrame:
    """Join species links, images, colour and summary. Names are kept from `rows` because they are more current."""
    return rows.join(
        species_meta.select("species_id", *SPECIES_DETAIL_COLUMNS), "species_id", "left"
    )


def top_species(
    summary: DataFrame,
    species_meta: DataFrame,
    limit: int | None = 100,
    by: Sequence[str] = PER_STATION,
) -> DataFrame:
    """Return the most detected species with their details, which are joined only after applying `limit`."""
    return with_details(
        rank_by_detection_count(summary, limit, by), species_meta
    ).select(*by, *_RANKING)


def rank_recent_top_species(
    summaries: DataFrame,
    species_meta: DataFrame,
    limit: int | None = 50,
    by: Sequence[str] = PER_STATION,
) -> DataFrame:
    """Return the `top_species` for each trailing window from `summarise_recent`."""
    return top_species(summaries, species_meta, limit, (*by, "period_days"))


def rank_network_species(detections: DataFrame, species_meta: DataFrame) -> DataFrame:
    """Rank all species network-wide, with the number of `stations` that detected each."""
    summary = summarise_species(
        detections,
        (),
        roll_up(detections, "station_id"),
        stations=count_distinct("station_id"),
    )
    return with_details(
        rank_by_detection_count(summary, limit=None, by=()), species_meta
    ).select(*_RANKING, "stations")


def unpivot_certainty(summary: DataFrame) -> DataFrame:
    """Unpivot to one row per species and grade, including zero counts. The species total becomes `total_count`."""
    segments = (
        struct(
            lit(segment_no).alias("segment_no"),
            lit(grade).alias("grade"),
            col(grade).alias("detection_count"),
        )
        for segment_no, grade in enumerate(CERTAINTY_GRADES, start=1)
    )
    totals = summary.withColumnRenamed("detection_count", "total_count")
    return totals.select("*", inline(array(*segments))).drop(*CERTAINTY_GRADES)


def certainty_stack(
    summary: DataFrame, limit: int = 15, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return stacked bar chart segments for each top species, starting at zero with the highest certainty grade."""
    segments = unpivot_certainty(rank_by_detection_count(summary, limit, by))
    segment_end = F.sum("detection_count").over(
        Window.partitionBy(*by, "rank_no").orderBy("segment_no")
    )
    return segments.select(
        *by,
        "rank_no",
        "segment_no",
        "species_id",
        "common_name",
        certainty_label(col("grade")).alias("certainty_label"),
        "detection_count",
        "total_count",
        (segment_end - col("detection_count")).alias("segment_start"),
        segment_end.alias("segment_end"),
    )


def rare_species(
    summary: DataFrame,
    species_meta: DataFrame,
    among_top: int | None = None,
    by: Sequence[str] = PER_STATION,
) -> DataFrame:
    """Return species detected exactly once, ranked by name. `among_top` limits candidates to the top N species."""
    candidates = (
        summary
        if among_top is None
        else rank_by_detection_count(summary, among_top, by).drop("rank_no")
    )
    rare = with_details(_rank_single_detection_species(candidates, by), species_meta)
    return rare.select(
        *by, "rank_no", *_SPECIES, "thumbnail_url", "ebird_url", *CERTAINTY_GRADES
    )


def search_rare_species(
    summary: DataFrame, term: str, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return paginated rare species with `term` in either name, along with the total number of `hits`."""
    matches = paginate(
        _rank_single_detection_species(
            summary.filter(contains_term(SPECIES_NAME_COLUMNS, term)), by
        )
    )
    return with_group_total(matches, by, "detection_count", "hits").select(
        *by, "rank_no", "page_no", *_SPECIES, "hits"
    )


def _rank_single_detection_species(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    name_order = [asc_nulls_last("common_name"), asc_nulls_last("species_id")]
    return rank_within_groups(summary.filter("detection_count = 1"), by, name_order)


def find_new_arrivals(
    month_summary: DataFrame,
    as_of: datetime,
    among_top: int | None = None,
    by: Sequence[str] = PER_STATION,
) -> DataFrame:
    """Return the species in the trailing month's summary whose detections all fall in the last week.

    With `among_top`, a species must also rank in the top N for both the week and the month.
    """
    if among_top is not None:
        # The monthly limit is sufficient: in the weekly window an arrival's count is the same and no other count rises.
        month_summary = rank_by_detection_count(month_summary, among_top, by).drop(
            "rank_no"
        )
    arrivals = rank_by_detection_count(
        filter_trailing_window(month_summary, as_of, WEEK_DAYS, "first_detected_at"),
        among_top,
        by,
    )
    return arrivals.select(
        *by, "rank_no", *_SPECIES, col("detection_count").alias("week_count")
    )


def arrival_digest(
    month_summary: DataFrame,
    as_of: datetime,
    among_top: int = 50,
    by: Sequence[str] = PER_STATION,
) -> DataFrame:
    """Format the week's new arrivals as a Markdown list of at most `among_top` lines."""
    line = struct(
        "rank_no",
        format_arrival_line(*SPECIES_NAME_COLUMNS, col("week_count")).alias("text"),
    )
    digest = array_join(sort_array(collect_list(line))["text"], "\n")
    arrivals = find_new_arrivals(month_summary, as_of, among_top, by)
    return arrivals.groupBy(*by).agg(
        count("*").alias("arrivals"), digest.alias("digest")
    )


def build_gallery(
    summary: DataFrame,
    species_meta: DataFrame,
    limit: int = 20,
    by: Sequence[str] = PER_STATION,
) -> DataFrame:
    """Build the gallery card fields for each top species."""
    return with_details(
        rank_by_detection_count(summary, limit, by), species_meta
    ).select(
        *by,
        "rank_no",
        *_SPECIES,
        concat(format_number("detection_count", 0), lit(" detections")).alias(
            "count_text"
        ),
        coalesce(null_if_empty("image_url"), coalesce_text("thumbnail_url")).alias(
            "card_image"
        ),
        truncate_text(coalesce_text("wikipedia_summary"), CARD_SUMMARY_LENGTH).alias(
            "card_summary"
        ),
        null_if_empty("ebird_url").alias("card_link"),
    )
