"""Dictionary-encode repeated strings to reduce shuffle and sort size.

Each detection repeats its species' names, URLs and summary, which account for most of the row size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    get,
    isnull,
    octet_length,
    posexplode,
    struct,
    when,
)

from songpost.operators.relational import join_lookup
from songpost.session import checkpoint

CODE_COLUMN = "_text_code"

# Every task holds the codebook in memory, so cap it at a few tens of megabytes.
MAX_ENTRIES = 10_000
MAX_ENTRY_BYTES = 4_096


class Codebook:
    """Dictionary encoder for the most frequent value combinations in string `columns`. Other rows stay unencoded."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._columns = columns
        within_size_limit = octet_length(concat_ws("", *columns)) <= MAX_ENTRY_BYTES
        candidates_df = (
            rows.groupBy(*columns)
            .count()
            .filter(within_size_limit & (col("count") > 1))
        )
        entries_df = candidates_df.orderBy(desc("count")).limit(MAX_ENTRIES)
        self._entries = checkpoint(
            entries_df.agg(collect_list(struct(*columns)).alias("entries"))
        )

    def pack(self, rows: DataFrame) -> DataFrame:
        """Encode rows that match a codebook entry by setting `CODE_COLUMN` and nulling the string columns."""
        lookup_df = self._entries.select(
            posexplode("entries").alias(CODE_COLUMN, "entry")
        ).select(CODE_COLUMN, "entry.*")
        joined_df = join_lookup(rows, broadcast(lookup_df), self._columns)
        return joined_df.withColumns(
            {name: when(isnull(CODE_COLUMN), col(name)) for name in self._columns}
        )

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Decode rows encoded by `pack`. Uses a scalar subquery because Spark would eliminate a sort before a join."""
        with_entry_df = rows.withColumn(
            "_entry", get(self._entries.scalar(), col(CODE_COLUMN))
        )
        decoded_columns = {
            name: coalesce(name, col("_entry")[name]) for name in self._columns
        }
        return with_entry_df.withColumns(decoded_columns).drop(CODE_COLUMN, "_entry")
