"""Tests that the prefix-tree Jaccard join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.batches import lengths_to_offsets
from logweir.llm.components import connected_components
from logweir.llm.jaccard_join import drop_near_duplicates, near_duplicates
from logweir.llm.prefix_tree import PrefixTree, WeightedSets
from tests.helpers import frame, collect_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, words


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_jaccard_join(texts, threshold=Fraction(4, 5), shingle_size=5):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    start_ranges = [
        range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        for tokens in tokenized
    ]
    shingle_sets = [
        {tuple(tokens[i : i + shingle_size]) for i in starts}
        for tokens, starts in zip(tokenized, start_ranges)
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(x), component_ids[i], sum(i in edge for edge in edges))
        for i, x in enumerate(shingle_sets)
    ]


def generate_variants(original, count, most_edits, seed):
    rng = random.Random(seed)
    for _ in range(count):
        variant = list(original)
        for _ in range(rng.randint(0, most_edits)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                "xyz", k=rng.randint(0, 1)
            )
        yield " ".join(variant)


weighted_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    weighted_sets,
    weighted_sets,
    st.sampled_from(["1/3", "1/2", "4/5", "1"]).map(Fraction),
)
def test_prefix_tree_pruning_preserves_all_similar_pairs(
    indexed_sets, probe_sets, threshold
):
    weights = np.array([1, 1, 3, 1, 2, 1, 9, 1])

    def pack_sets(sets):
        sizes = [
            weights[list(elements)].sum() + unique_weight
            for elements, unique_weight in sets
        ]
        flat_elements = np.concatenate([sorted(elements) for elements, _ in sets])
        return WeightedSets(
            flat_elements,
            lengths_to_offsets([len(elements) for elements, _ in sets]),
            np.array(sizes),
        )

    matches = PrefixTree(pack_sets(indexed_sets), weights).similar(
        pack_sets(probe_sets), threshold
    )
    assert {(a, b) for a, probe_ids in matches for b in probe_ids} == {
        (a, b)
        for a, (x, unique_weight_x) in enumerate(indexed_sets)
        for b, (y, unique_weight_y) in enumerate(probe_sets)
        if weights[list(x & y)].sum()
        >= threshold
        * int(weights[list(x | y)].sum() + unique_weight_x + unique_weight_y)
    }


def test_groups_and_link_counts_match_brute_force(spark, both_plans):
    chain_words = words(260, seed=1)
    boilerplate = prose(40, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["One two", "one\tTWO ", "one two three", "a b c d e", "a b c d e a b c d e"],
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)),
        *generate_variants(words(70, seed=3), 90, most_edits=3, seed=4),
        *generate_variants(words(20_000, seed=5), 3, most_edits=600, seed=6),
        *(f"{boilerplate} {prose(seed % 12, seed)}" for seed in range(10, 50)),
    ]
    random.Random(0).shuffle(texts)
    assert collect_rows(
        near_duplicates(documents(spark, texts), block_size=6_000)
    ) == brute_force_jaccard_join(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c", "a b d", "a b e f", "a g", "a b c d e f"]
    actual = collect_rows(
        near_duplicates(documents(spark, texts), threshold=0.5, width=1)
    )
    assert actual == [
        (0, 3, 0, 2),
        (1, 3, 0, 2),
        (2, 4, 0, 1),
        (3, 2, 3, 0),
        (4, 6, 0, 3),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    schema = f"{DOCUMENT_SCHEMA}, component_id string, row int"
    rows = [
        (5, "a b", "x", 1),
        (3, "A B", "y", 2),
        (3, "A B", "y", 2),
        (4, "c", None, None),
    ]
    rows += [
        (4, "d", "z", 3),
        (None, "a b", "n", 4),
        (6, None, "e", 5),
        (7, "", "f", 6),
    ]
    assert collect_rows(drop_near_duplicates(frame(spark, schema, rows))) == [
        rows[i] for i in (5, 1, 4, 6, 7)
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicates(documents(spark, []))) == []


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
        (900, 900),
    ]
    component_ids = reference_connected_components(sum(edges, ()), edges)
    components_df = connected_components(frame(spark, "a bigint, b bigint", edges))
    assert collect_rows(components_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
