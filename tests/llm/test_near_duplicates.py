import random
from collections import Counter
from itertools import chain, combinations

import numpy as np

from songpost.llm import near_duplicates, near_misses, queries, queries_sql
from songpost.llm.components import connected_components
from songpost.llm.tables import scratch_tables
from songpost.session import get_shared_folder
from songpost.sources.files import Location
from tests.builders import values
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    replace_words,
    documents_from_texts,
    edge_case_documents,
    prose,
    run_sql,
    table,
    with_conflicting_columns,
    word_shingles,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows: list[dict]) -> list[tuple]:
    doc_shingles = [(row["doc_id"], word_shingles(row["text"], 5)) for row in rows]
    with_ids = [
        (doc_id, shingles) for doc_id, shingles in doc_shingles if doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(with_ids, 2)
        if a and 10 * len(a & b) >= 8 * len(a | b)
    ]
    component_ids = reference_connected_components(dict(with_ids), edges)
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]


def template_copies(count: int, edit_counts: range, seed: object = 0) -> list[str]:
    """Return copies of a 200-word template, each with unique replacement words at random positions."""
    rng = random.Random(repr(seed))
    base = prose(("template", seed), 200)
    return [
        replace_words(
            base, rng.sample(range(200), rng.choice(edit_counts)), f"{seed}n{n}"
        )
        for n in range(count)
    ]


def brute_force_components(texts: list[str]) -> list[tuple]:
    """Find components by brute force, counting shared shingles with a matrix product to handle thousands of texts."""
    shingle_sets = [word_shingles(text, 5) for text in texts]
    shared = [
        shingle
        for shingle, count in Counter(chain.from_iterable(shingle_sets)).items()
        if count > 1
    ]
    incidence = np.array(
        [[shingle in shingles for shingle in shared] for shingles in shingle_sets],
        np.float32,
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.float32)
    adjacency = 18 * (incidence @ incidence.T) >= 8 * (sizes[:, None] + sizes)
    component_ids = np.full(len(texts), -1)
    for start in range(len(texts)):
        frontier = [start] if component_ids[start] < 0 else []
        while len(frontier):
            component_ids[frontier] = start
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_ids < 0)
            )
    return list(enumerate(component_ids.tolist()))


def test_sample_groups_match_all_pairs_sql(spark, sample_tables):
    groups = queries.near_duplicate_groups(spark, sample_tables)
    assert_tables_equal(
        groups, run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_tables)
    )
    assert not all(values(groups, "kept"))


def test_groups_match_brute_force_for_near_misses_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(near_misses, "BLOCK_MEMBERS", 4)
    rng, base = random.Random(0), prose("cloud", 200)
    # The first text is the centre of most buckets but is not a near-duplicate of any other text.
    texts = [replace_words(base, range(10, 200, 30))]
    texts += [
        replace_words(base, rng.sample(range(200), rng.randint(1, 6)), i)
        for i in range(80)
    ]
    texts += [replace_words(base, rng.sample(range(0, 200, 20), 5)) for _ in range(40)]
    # Sharing 80 of 100 shingles meets the Jaccard threshold exactly; 79 falls below it.
    texts += [
        prose("at", 104),
        prose("at", 84),
        prose("under", 104),
        prose("under", 83),
    ]
    texts += [f"{prose('template', 70)} {prose(i, 15)}" for i in range(30)]
    texts += ["Two  WORDS", "two words\n", "", None, prose("second of an id", 109)]
    rows = documents_from_texts(texts) + edge_case_documents()

    groups = near_duplicates.near_duplicate_groups(
        with_conflicting_columns(table(spark, rows))
    )
    assert sorted(values(groups, *groups.columns), key=repr) == sorted(
        brute_force_near_duplicates(rows), key=repr
    )


def test_links_bucket_members_when_their_only_centre_is_dissimilar(spark, monkeypatch):
    class SingleBucketMinHash(near_duplicates.BandedMinHash):
        def buckets(self, shingles):
            return shingles[:1] * 0

    monkeypatch.setattr(near_duplicates, "BandedMinHash", SingleBucketMinHash)
    monkeypatch.setattr(near_misses, "BLOCK_MEMBERS", 3)
    edit_chain = [
        replace_words(prose("chain"), range(5, 5 + 10 * num_edits, 10))
        for num_edits in range(9)
    ]
    rows = documents_from_texts(
        [
            edit_chain[0],
            *(replace_words(prose(n % 5), [50], n) for n in range(15)),
            *reversed(edit_chain[1:]),
        ]
    )
    groups = near_duplicates.near_duplicate_groups(table(spark, rows))
    assert values(groups, *groups.columns) == brute_force_near_duplicates(rows)
    assert set(values(groups, "component_id")) == set(range(6))


def test_intermediate_row_count_scales_linearly_with_template_copies(
    spark, monkeypatch
):
    row_counts = []

    def track_row_count(func):
        def wrapper(*args):
            df = func(*args)
            row_counts[-1] += df.count()
            return df

        return wrapper

    for name in ("_deviation_stars", "_tiles"):
        monkeypatch.setattr(
            near_misses, name, track_row_count(getattr(near_misses, name))
        )
    for count in (1000, 4000):
        row_counts.append(0)
        texts = template_copies(count, range(1, 7))
        groups = near_duplicates.near_duplicate_groups(
            table(spark, documents_from_texts(texts))
        )
        assert values(groups, "doc_id", "component_id") == brute_force_components(texts)
    assert 0 < row_counts[1] <= 4.5 * row_counts[0]


def test_links_copies_that_match_only_when_edit_positions_overlap(spark, monkeypatch):
    monkeypatch.setattr(near_misses, "BLOCK_MEMBERS", 16)
    rng = random.Random(0)
    words = prose("excerpts", 400).split()
    texts = template_copies(300, range(3, 4), "three") + template_copies(
        500, range(4, 5), "four"
    )
    # Excerpts of varying length form a cluster of similar texts with no common template.
    texts += [
        " ".join(words[start : start + rng.randint(40, 90)])
        for start in rng.sample(range(310), 150)
    ]
    groups = near_duplicates.near_duplicate_groups(
        table(spark, documents_from_texts(texts))
    )
    assert values(groups, "doc_id", "component_id") == brute_force_components(texts)


def test_keeps_one_row_per_group_and_preserves_columns_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("songpost.llm.tables.MAX_BROADCAST_BYTES", -1)
    rows = (
        documents_from_texts(
            [
                prose(0),
                prose(1),
                prose(0).upper(),
                replace_words(prose(1), [7]),
                prose("no id"),
            ]
        )
        + edge_case_documents()
    )
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [
        -(2**63),
        0,
        1,
        4,
        *range(901, 910),
        2**63 - 1,
        None,
    ]
    assert values(deduplicated_df.filter("doc_id = 909"), "text", "row") == [
        (prose("second of an id", 110), "mine")
    ]


def test_bucket_has_one_edge_per_member(spark):
    sketches = spark.range(1000).selectExpr(
        "id AS doc_id", "array(-1L, id DIV 500, 10 + id) AS buckets"
    )
    edges = values(near_duplicates.star_edges(sketches), "centre", "doc_id")
    assert edges == [
        (centre, member) for centre in (0, 500) for member in range(centre + 1, 1000)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 500)),
        (600, 600),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(110)]
    expected = [
        entry
        for entry in reference_connected_components(range(900), edges).items()
        if entry[0] != entry[1]
    ]

    listing_before = Location(spark, get_shared_folder(spark)).names()
    with scratch_tables(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        )
        assert values(components_df, "doc_id", "component_id") == expected
    assert Location(spark, get_shared_folder(spark)).names() == listing_before
