from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm.components import EDGE_SCHEMA, connected_components
from reelwright.llm.near_duplicates import (
    Matching,
    drop_near_duplicates,
    mark_near_duplicates,
)
from reelwright.llm.superminhash import compute_minhash_signatures
from reelwright.storage import ScratchDir
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
    words,
)


def apply_random_edits(original, seed, n_edits):
    rng, edited = Random(seed), list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"typo{rng.random()}"
    return edited


def make_near_duplicate_corpus():
    """Build variants around the similarity threshold, a long transitive chain, and unrelated texts sharing a passage."""
    base_words = words("base", 120)
    chain_words = words("chain", 400)
    passage = words("passage", 60)
    texts = [apply_random_edits(base_words, seed, 1 + seed % 5) for seed in range(90)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    texts += [passage + words(seed, 25) for seed in range(40)]
    Random(0).shuffle(texts)
    boundary_docs = [
        (-4, "a b c d e f g h"),
        (-3, "A b c d e f g"),
        (-2, "a b c d e f"),
        (-1, "b\ta"),
        (0, "B  A"),
    ]
    return [
        *boundary_docs,
        *enumerate(map(" ".join, texts), 1),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    "matching",
    [Matching(), Matching(block_documents=6)],
    ids=["large blocks", "small blocks"],
)
def test_duplicate_groups_match_brute_force(spark, matching):
    docs = make_near_duplicate_corpus()
    marked_df = mark_near_duplicates(
        make_documents_df(spark, docs).withColumn("kept", F.lit("old")), matching
    )
    results = collect_in_input_order(marked_df, "n_shingles", "component_id", "kept")
    assert [result[:2] for result in results] == brute_force.near_duplicates(docs)
    assert results[:5] == [
        (4, -4, True),
        (3, -4, False),
        (2, -2, True),
        (1, -1, True),
        (1, -1, False),
    ]
    assert all(
        is_kept == (doc_id == component_id)
        for (doc_id, _), (_, component_id, is_kept) in zip(docs, results)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 50)
    docs_df = make_documents_df(
        spark,
        [
            (2, text),
            (1, text + " more"),
            (1, text + " more"),
            (None, text),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_in_input_order(deduplicated_df, "doc_id") == [(1,), (3,), (4,)]


def test_handles_empty_input(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark):
    nodes = Random(0).sample(range(1000), 60)
    edges = [*zip(nodes[:40], nodes[1:40]), *((nodes[40], leaf) for leaf in nodes[40:])]
    with ScratchDir(spark) as scratch:
        roots = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), scratch, links_per_task=25
        ).collect()
    groups = nodes[:40], nodes[40:]
    assert sorted(roots) == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    elements = np.random.default_rng(0).integers(2**63, size=(600, 40), dtype=np.uint64)
    estimates = (
        compute_minhash_signatures(list(elements[:, :35]), 128)
        == compute_minhash_signatures(list(elements[:, 5:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 128


def test_early_termination_does_not_change_signatures():
    hashes = np.random.default_rng(1).integers(2**63, size=200_000, dtype=np.uint64)
    hash_sets = [hashes[:3], hashes, hashes[:0], hashes[:300]]
    unbatched_signatures = [
        compute_minhash_signatures([hash_set[::-1]], 64)[0] for hash_set in hash_sets
    ]
    assert np.array_equal(
        compute_minhash_signatures(hash_sets, 64), unbatched_signatures
    )
