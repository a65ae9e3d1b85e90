import itertools
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from fleetgauge.llm import queries, queries_sql
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.shingles import shingle_sets
from fleetgauge.llm.size_aware import Tile
from fleetgauge.plans import lookups
from fleetgauge.plans.staging import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import run_duckdb_sql

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    }


def brute_force_similar_pairs(
    sets: list[set], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def connected_component_labels(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_tile(
    sets: list[set],
    n_indexed: int,
    threshold_pct: int,
    size_boundary: int | None = None,
) -> Tile:
    shingles = np.concatenate([sorted(shingle_set) for shingle_set in sets])
    return Tile(
        shingles,
        np.array(list(map(len, sets))),
        n_indexed,
        0,
        threshold_pct,
        size_boundary,
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), n_edits), random_words(rng, n_edits)
    ):
        words[position] = word
    return words


def make_near_duplicate_corpus() -> list[str]:
    """Generate an edit chain, a dense cluster, exact duplicates, short texts, and texts with a shared prefix."""
    rng = random.Random(1)
    edit_chain = itertools.accumulate(
        range(70),
        lambda words, _: apply_random_edits(rng, words, 1),
        initial=random_words(rng, 60),
    )
    base_words = random_words(rng, 100)
    shared_prefix = random_words(rng, 60)
    cluster_docs = [
        apply_random_edits(rng, base_words, rng.randint(0, 3)) for _ in range(150)
    ]
    prefixed_docs = [
        shared_prefix + random_words(rng, rng.randint(1, 30)) for _ in range(60)
    ]
    short_docs = [rng.choices(["a", "B"], k=rng.randint(1, 12)) for _ in range(80)]
    texts = [
        rng.choice(" \n").join(words)
        for words in (*edit_chain, *cluster_docs, *prefixed_docs, *short_docs)
    ]
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(
    strategies.lists(
        edge_case_text_strategy | strategies.text("aAb \x0b", max_size=20),
        min_size=2,
        max_size=4,
    )
)
def test_hashed_shingle_overlap_matches_reference(texts):
    set_pairs = zip(
        shingle_sets(pa.array(texts), 3),
        (reference_shingles(text, 3) for text in texts),
    )
    for (hashed, raw), (
        other_hashed,
        other_raw,
    ) in itertools.combinations_with_replacement(set_pairs, 2):
        assert (len(hashed), len(set(hashed) & set(other_hashed))) == (
            len(raw),
            len(raw & other_raw),
        )


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.sets(strategies.integers(0, 11), min_size=1), min_size=2, max_size=25
    ),
    strategies.sampled_from([30, 50, 80, 100]),
    strategies.sampled_from([None, 0, 5, 99]),
    strategies.integers(1, 25),
)
def test_tile_finds_all_similar_pairs_for_any_size_boundary(
    sets, threshold_pct, size_boundary, n_indexed
):
    tile = make_tile(sets, min(n_indexed, len(sets)), threshold_pct, size_boundary)
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, threshold_pct)
        if pair[0] < n_indexed
    ]
    assert (
        sorted(
            (match, probe) for probe in tile.probes for match in tile.partners(probe)
        )
        == expected
    )
    edges = tile.spanning_links(range(len(sets)))
    components = connected_component_labels(len(sets), expected)
    assert connected_component_labels(len(sets), edges) == components and len(
        edges
    ) == len(sets) - len(set(components))


def test_size_boundary_separates_small_overlapping_sets_from_large_sets():
    rng = random.Random(0)
    small_sets = [set(rng.sample(range(40), 6)) for _ in range(500)]
    large_sets = [set(range(start, start + 2000)) for start in (100, 101, 102)]
    assert 6 < make_tile(small_sets + large_sets, 503, 80).boundary <= 2000


def test_connected_components_match_reference_after_multiple_contractions(spark):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((70, leaf) for leaf in range(50, 70)),
        (80, 81),
        (81, 80),
        (90, 90),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), links_per_task=15
        ).collect()
    )
    labels = connected_component_labels(91, edges)
    assert actual == {
        node: labels[node] for node in (*range(40), *range(50, 71), 80, 81)
    }


def test_query_matches_reference_sql(spark, small_dir):
    columns, rows = run_duckdb_sql(small_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    groups_df = queries.group_near_copies(spark, small_dir)
    assert groups_df.columns == columns and sorted(groups_df.collect()) == sorted(rows)


def test_groups_and_edge_counts_match_brute_force_across_small_blocks(
    spark, many_partitions
):
    texts = make_near_duplicate_corpus()
    sets = [reference_shingles(text) for text in texts]
    pairs = brute_force_similar_pairs(sets, 80)
    degrees = np.bincount(np.ravel(pairs), minlength=len(texts))
    expected = zip(
        itertools.count(),
        map(len, sets),
        connected_component_labels(len(texts), pairs),
        degrees,
    )
    groups_df = JaccardJoin(block_shingles=2000).groups(
        documents(spark, texts), count_links=True
    )
    assert sorted(groups_df.collect()) == list(expected)


def test_custom_parameters_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    texts = make_near_duplicate_corpus()
    expected = connected_component_labels(
        len(texts),
        brute_force_similar_pairs([reference_shingles(text, 3) for text in texts], 90),
    )
    groups_df = JaccardJoin(width=3, percent=90, block_shingles=1000).groups(
        documents(spark, texts)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    threshold_rows = [
        (20, "a b c d e f g h"),
        (21, "A b c d e f g h i"),
        (22, "a b c d e f g"),
    ]
    extra_rows = [
        (30, "É"),
        (31, "é"),
        (40, "twice"),
        (40, "twice"),
        (41, "twice "),
        (None, "twice"),
        *[(50, None)] * 2,
    ]
    ids, texts = zip(*enumerate(EDGE_CASE_TEXTS), *threshold_rows, *extra_rows)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    canonical_by_id = {21: 20, 41: 40}

    expected = [
        (doc_id, len(reference_shingles(text)), canonical_by_id.get(doc_id, doc_id))
        for doc_id, text in zip(ids, texts)
    ]
    assert Counter(JaccardJoin().groups(docs_df).collect()) == Counter(expected)
    deduplicated_df = JaccardJoin().keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter({*ids} - {*canonical_by_id})


def test_empty_input_produces_no_groups(spark):
    assert JaccardJoin().groups(documents(spark, []), count_links=True).collect() == []
