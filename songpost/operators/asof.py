"""As-of join that matches each event to the state in effect at its event time."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    last,
    struct,
    unix_micros,
    when,
)

from songpost.functions.times import time_bucket
from songpost.operators.relational import (
    join_lookup,
    is_skewed,
    deduplicate_latest,
    union_by_name,
)


def asof_join(
    events: DataFrame,
    states: DataFrame,
    *,
    by: Sequence[str],
    event_time: str,
    state_time: str,
    state_version: str,
    max_age: timedelta,
) -> DataFrame:
    """Join each event to the latest state with the same key in `[event_time - max_age, event_time]`.

    Timestamp ties are broken by the highest `state_version`. Unmatched events get null state columns.

    Time is split into buckets of `max_age`, and each state is assigned to its own bucket and the next. States
    and events are unioned and sorted within each bucket, and the latest state is forward-filled. This avoids
    a range join and splits hot keys across buckets. Duplicate rows still share a bucket, so if they cause
    skew, matching runs on distinct timestamps and the result is joined back to the events.
    """
    bucket_seconds = max(1, math.ceil(max_age.total_seconds()))
    state_cols = [name for name in states.columns if name not in (*by, state_version)]
    partition_keys = ("_slot", *by)

    def build_timeline(events: DataFrame, states: DataFrame) -> DataFrame:
        state_bucket = time_bucket(state_time, bucket_seconds)
        replicated_states = states.select(
            *by,
            explode(array(state_bucket, state_bucket + 1)).alias("_slot"),
            col(state_time).alias(event_time),
            col(state_version).alias("_version"),
            struct(*state_cols).alias("_state"),
        )
        return union_by_name(
            events.withColumn("_slot", time_bucket(event_time, bucket_seconds)),
            replicated_states,
        )

    def match_latest_state(timeline: DataFrame, *event_cols: str) -> DataFrame:
        is_event = isnull("_state")
        window_spec = Window.partitionBy(*partition_keys).orderBy(
            event_time, is_event, "_version"
        )
        latest_state = last("_state", ignorenulls=True).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        age_micros = unix_micros(event_time) - unix_micros(f"_latest.{state_time}")
        return (
            timeline.withColumn("_latest", latest_state)
            .filter(is_event)
            .withColumn(
                "_match",
                when(
                    age_micros <= max_age // timedelta(microseconds=1), col("_latest")
                ),
            )
            .select(*event_cols, "_match.*")
        )

    timeline = build_timeline(events, states)
    if not is_skewed(timeline, partition_keys):
        return match_latest_state(timeline, *events.columns)
    join_keys = (*by, event_time)
    deduplicated = build_timeline(
        events.select(*join_keys).distinct(),
        deduplicate_latest(states, (*by, state_time), [state_version]),
    )
    return join_lookup(
        events,
        match_latest_state(deduplicated, *join_keys).dropna(subset=state_time),
        join_keys,
    )
