"""Group near-duplicate documents with an exact Hamming distance search over their SimHash fingerprints.

Text is read once and never shuffled, and fingerprints are deduplicated before the search. Each distinct fingerprint
is indexed by its key in every bit partition, and probes the keys within the thresholds allocated by `pigeonhole`.
A subset of each key's bits, the routing bits, determines its shard. A query is therefore sent only to shards within
its threshold, where tasks enumerate flips of the remaining bits. Hot shards are split across multiple tasks, and each
task emits only enough edges to preserve the connectivity of its matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from songpost.llm import pigeonhole
from songpost.llm.arrays import slice_by_cost, concat_ranges
from songpost.llm.batches import make_text_udf
from songpost.llm.components import connected_components
from songpost.llm.ordering import long_array
from songpost.llm.pigeonhole import FINGERPRINT_BITS, CostModel
from songpost.llm.tables import Store, configure_session, scratch_tables
from songpost.operators.relational import join_lookup, spread
from songpost.session import checkpoint

MAX_DISTANCE = 16

# Per-task limits on indexed and query fingerprints. An average shard uses half of a task's capacity.
INDEXED_PER_TASK = 2**16
QUERIES_PER_TASK = 2**18

_LINK_SCHEMA = "one long, other long"
_TASK_KEY = ("part", "shard", "block", "lane")
_MIN_ROUTE_BITS = 8
_FINGERPRINTS_PER_ROW = 2**10
_SHINGLES_PER_BATCH = 2**15
_COMPARISONS_PER_BATCH = 2**19
_LINKS_PER_BATCH = 2**19


def simhash(text: Column | str, shingle_words: int = 5, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Text is split
    on ASCII whitespace, only A-Z is lowercased, and the words of a shingle are joined with spaces. Text with fewer
    than `shingle_words` words forms a single shingle, and null or blank text returns 0. Text is never truncated.
    """
    return make_text_udf(
        lambda texts: [_fingerprint(value, shingle_words, seed) for value in texts],
        "long",
    )(text)


def simhash_groups(
    docs: DataFrame, *, shingle_words: int = 5, max_distance: int = 3, seed: int = 42
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum ID in its connected component.

    Rows are connected if their fingerprints differ in at most `max_distance` bits. Null and blank texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved, and sharing an ID does not connect rows.
    Rows with a null ID still contribute edges, and a component with only null IDs has a null `component_id`. Other
    columns are ignored.
    """
    with scratch_tables(configure_session(docs)) as store:
        hashed_df = store(
            docs.select(
                "doc_id", simhash("text", shingle_words, seed).alias("fingerprint")
            )
        )
        distinct_df = store(
            hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        roots = connected_components(
            find_spanning_links(distinct_df, max_distance, store), store
        ).toDF("fingerprint", "root")

        def add_root(df: DataFrame) -> DataFrame:
            return join_lookup(df, roots, ["fingerprint"]).withColumn(
                "root", coalesce("root", "fingerprint")
            )

        min_ids = (
            add_root(distinct_df)
            .groupBy("root")
            .agg(F.min("doc_id").alias("component_id"))
        )
        return checkpoint(
            join_lookup(add_root(hashed_df), min_ids, ["root"]).select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, store: Store
) -> DataFrame:
    """Return edges that produce the same connected components as all pairs within `max_distance`.

    The input must be a materialized table of distinct `fingerprint` values.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, max_distance)
    query_side, index_side = _assign_to_tasks(
        store(allocate_thresholds(fingerprints, plan.costs)), plan.routes, store
    )
    masks = [mask ^ route for mask, route in zip(plan.costs.masks, plan.routes)]
    flip_cache = {}

    def search_shard(
        task_key: tuple[pa.Scalar, ...], query_table: pa.Table, index_table: pa.Table
    ) -> pa.Table:
        mask = masks[task_key[0].as_py()]
        thresholds = (
            query_table["left"].unique().to_pylist() if len(index_table) else []
        )
        shard = _ShardIndex(
            pc.list_flatten(index_table["fingerprints"]).to_numpy(), mask
        )

        def find_edges(threshold: int) -> Iterator[np.ndarray]:
            if (mask, threshold) not in flip_cache:
                flip_cache[mask, threshold] = pigeonhole.flips(mask, threshold)
            queries = pc.list_flatten(
                query_table["fingerprints"].filter(
                    pc.equal(query_table["left"], threshold)
                )
            ).to_numpy()
            return shard.close_pairs(queries, flip_cache[mask, threshold], max_distance)

        edge_batches = _compact_link_batches(
            chain.from_iterable(map(find_edges, thresholds))
        )
        return pa.table(
            list(np.hstack([np.zeros((2, 0), np.int64), *edge_batches])),
            ["one", "other"],
        )

    def compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return (
            pa.record_batch(list(edges), ["one", "other"])
            for edges in _compact_link_batches(edge_batches)
        )

    query_side, index_side = (
        spread(side, _TASK_KEY).groupBy(*_TASK_KEY) for side in (query_side, index_side)
    )
    return (
        query_side.cogroup(index_side)
        .applyInArrow(search_shard, _LINK_SCHEMA)
        .mapInArrow(compact_edges, _LINK_SCHEMA)
    )


@dataclass(frozen=True)
class SearchPlan:
    """The cost model for the bit partitions and the routing bitmask of each partition."""

    costs: CostModel
    routes: list[int]


def plan_search(fingerprints: DataFrame, max_distance: int) -> SearchPlan:
    """Partition the bits and build key histograms over all fingerprints, collecting only fixed-size aggregates."""

    def sum_bit_agreement(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            pigeonhole.bit_agreement(batch["fingerprint"].to_numpy())
            for batch in batches
        )
        total = sum(
            partial_sums, np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS), np.int64)
        )
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    agreement = _sum_to_array(
        fingerprints.mapInArrow(sum_bit_agreement, "place long, value long"),
        FINGERPRINT_BITS,
        FINGERPRINT_BITS,
    )
    masks = pigeonhole.partition_bits(
        agreement, pigeonhole.partition_count(max_distance)
    )
    parities = (
        f"(bit_count(key & {bits}L) & 1) * {2**position}"
        for position, bits in enumerate(pigeonhole.PARITY_SETS)
    )
    cell_index_sql = f"part * {pigeonhole.NUM_CELLS} + {' + '.join(parities)} AS place"
    cells = _explode_partition_keys(fingerprints, masks).selectExpr(
        cell_index_sql, "1 AS value"
    )
    cost_model = CostModel(
        masks, _sum_to_array(cells, len(masks), pigeonhole.NUM_CELLS), max_distance
    )
    route_bits = max(
        int(2 * agreement[0, 0] // INDEXED_PER_TASK).bit_length(), _MIN_ROUTE_BITS
    )
    return SearchPlan(
        cost_model,
        [
            pigeonhole.select_least_correlated_bits(agreement, mask, route_bits)
            for mask in masks
        ],
    )


def allocate_thresholds(fingerprints: DataFrame, model: CostModel) -> DataFrame:
    """Return one row per `fingerprint` and bit partition (`part`), with its `key` and probe `threshold`."""
    broadcast_model = fingerprints.sparkSession.sparkContext.broadcast(model)

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            thresholds = broadcast_model.value.thresholds(
                batch["fingerprint"].to_numpy()
            )
            threshold_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(thresholds), thresholds.T.ravel()
            )
            yield batch.append_column("thresholds", threshold_lists)

    allocated = _explode_partition_keys(
        fingerprints.mapInArrow(
            add_thresholds, "fingerprint long, thresholds array<long>"
        ),
        model.masks,
    )
    return allocated.selectExpr(
        "fingerprint", "part", "key", "thresholds[part] AS threshold"
    )


def _explode_partition_keys(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    keys = array(*(col("fingerprint").bitwiseAND(lit(mask)) for mask in masks))
    return fingerprints.select("*", posexplode(keys).alias("part", "key"))


def _sum_to_array(df: DataFrame, *shape: int) -> np.ndarray:
    sums = df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape, np.int64)
    result.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result


def _assign_to_tasks(
    entries: DataFrame, routes: list[int], store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the query and index batches of `fingerprints` for each task.

    Query batches carry their remaining threshold in `left`. Each shard's index is split into blocks and its queries
    are salted into lanes, with one task per (`block`, `lane`) pair.
    """
    shard_key = ["part", "shard"]
    group_key = ["part", "shard", "threshold"]
    entries = entries.withColumn(
        "shard", col("key").bitwiseAND(long_array(routes)[col("part")])
    )
    batch_counts = entries.groupBy(*group_key).agg(
        ceil(count("*") / _FINGERPRINTS_PER_ROW).alias("rows")
    )
    batches = join_lookup(entries, batch_counts, group_key).groupBy(
        *group_key, pmod(xxhash64("fingerprint"), "rows").alias("row_no")
    )
    batches = store(
        batches.agg(
            collect_list("fingerprint").alias("fingerprints"), count("*").alias("count")
        )
    )

    routed_df = batches.join(
        _build_route_probes(batches, routes), ["part", "threshold"]
    ).withColumns(
        {"shard": expr("shard ^ flip"), "left": expr("threshold - bit_count(flip)")}
    )
    block_counts = batches.groupBy(*shard_key).agg(
        least(ceil(F.sum("count") / INDEXED_PER_TASK), F.max("row_no") + 1)
    )
    lane_counts = routed_df.groupBy(*shard_key).agg(
        ceil(F.sum("count") / QUERIES_PER_TASK)
    )
    layout = store(
        block_counts.join(lane_counts, shard_key).toDF(*shard_key, "blocks", "lanes")
    )
    query_df = join_lookup(routed_df, layout, shard_key, "inner").withColumn(
        "lane", pmod(xxhash64("flip", "row_no"), "lanes")
    )
    query_df = query_df.selectExpr(
        *shard_key,
        "explode(sequence(0, blocks - 1)) AS block",
        "lane",
        "left",
        "fingerprints",
    )
    index_df = join_lookup(batches, layout, shard_key, "inner").selectExpr(
        *shard_key,
        "row_no % blocks AS block",
        "explode(sequence(0, lanes - 1)) AS lane",
        "fingerprints",
    )
    return query_df, index_df.toDF(*index_df.columns)


def _build_route_probes(batches: DataFrame, routes: list[int]) -> DataFrame:
    """Build the routing `flip` masks for each `part` and `threshold` in use, at most `pigeonhole.MAX_PROBES` each."""
    part_thresholds = batches.select("part", "threshold").distinct().collect()
    rows = [
        (part, threshold, pigeonhole.flips(routes[part], threshold).tolist())
        for part, threshold in part_thresholds
    ]
    schema = pa.schema(
        {"part": pa.int32(), "threshold": pa.int64(), "flips": pa.list_(pa.int64())}
    )
    flips = batches.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)) or [[], [], []], schema=schema)
    )
    return broadcast(flips.select("part", "threshold", explode("flips").alias("flip")))


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


class _ShardIndex:
    """In-memory index of a task's fingerprints, sorted by the non-routing bits of their keys."""

    def __init__(self, fingerprints: np.ndarray, mask: int):
        self._mask = mask
        self._held = fingerprints[np.argsort(fingerprints & mask)]
        self._keys, self._starts, self._counts = np.unique(
            self._held & mask, return_index=True, return_counts=True
        )

    def close_pairs(
        self, queries: np.ndarray, flips: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Probe each query's key with every flip mask and yield the candidate pairs within `max_distance`.

        A pair is emitted only when the query is the smaller fingerprint.
        """
        for query_slice in slice_by_cost(
            np.full(len(queries), len(flips)), _COMPARISONS_PER_BATCH
        ):
            probes = (queries[query_slice, None] & self._mask ^ flips).ravel()
            positions = self._keys[:-1].searchsorted(probes)
            hits = np.flatnonzero(self._keys[positions] == probes)
            matched_queries = queries[query_slice][hits // len(flips)]
            positions = positions[hits]
            starts = self._starts[positions]
            counts = self._counts[positions]
            for chunk in slice_by_cost(counts, _COMPARISONS_PER_BATCH):
                left = np.repeat(matched_queries[chunk], counts[chunk])
                right = self._held[concat_ranges(starts[chunk], counts[chunk])]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                ) & (left < right)
                yield np.array([left[is_match], right[is_match]])


def _compact_link_batches(edge_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Compact edges in bounded batches into star graphs with the same connected components."""
    buffer, num_edges = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        num_edges += batch.shape[1]
        if num_edges >= _LINKS_PER_BATCH:
            yield _links_to_stars(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _links_to_stars(np.hstack(buffer))


def _links_to_stars(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]
