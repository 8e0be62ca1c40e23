"""Test SimHash grouping, the Gray-order index and connected components against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from staylift import frames
from staylift.frames import checkpointed, create_small_df
from staylift.llm import components
from staylift.llm.gray_index import GrayIndex
from staylift.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    find_component_min_ids,
)
from tests.support import assert_rows_equal, configured, get_physical_plan


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for _ in range(12):
        words = make_random_text(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "Edited"
            rows.append((rng.randrange(10**9), " ".join(words)))
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    group_ids = find_component_min_ids(
        [doc_id for doc_id, _ in rows],
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    assert len(set(group_ids)) + 20 < len(set(fingerprints))
    return rows, fingerprints, group_ids


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    expected = [
        (row[0], f"{fingerprint:016x}", group_id)
        for row, fingerprint, group_id in zip(*corpus)
    ]
    assert_rows_equal(find_near_duplicate_groups(documents(spark, corpus[0])), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, _, group_ids = corpus
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    # Two unrelated texts share the id -5.
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(group_id,) for group_id in [*set(group_ids), -5]],
    )


def test_texts_are_not_shuffled_when_there_are_few_duplicates(spark):
    docs_df = spark.range(0, 40, 1, 4).selectExpr(
        "id AS doc_id", "string(id % 30) AS text"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert_rows_equal(deduplicated_df, [(n, str(n)) for n in range(30)])
        assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_deduplication_keeps_same_rows_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    expected = [(1, "a b"), (2, "c"), (2, "d"), (3, None), (None, "e"), (None, "f")]
    duplicates = [
        (1, "a b"),
        (4, "A  b"),
        (4, "A  b"),
        (None, "c"),
        (None, None),
        (5, ""),
        (None, "e"),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            documents(spark, duplicates + expected)
        ).select("doc_id", "text")
        assert_rows_equal(deduplicated_df, expected)
        assert "Broadcast" not in get_physical_plan(deduplicated_df)


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "index", [GrayIndex(2, 16, 6), GrayIndex(4, 100), GrayIndex(0)]
)
def test_index_components_match_brute_force_on_clustered_fingerprints(spark, index):
    rng = random.Random(index.max_distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    while len(fingerprints) < 500:
        base = (
            rng.choice(sorted(fingerprints))
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
        fingerprints.add(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    unsigned = sorted(fingerprints)
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    roots = find_component_min_ids(
        signed,
        lambda a, b: (unsigned[a] ^ unsigned[b]).bit_count() <= index.max_distance,
    )
    edges_df = index.links(create_small_df(spark, zip(signed), "fingerprint long"))
    expected = [pair for pair in zip(signed, roots) if pair[0] != pair[1]]
    assert_rows_equal(components.find_component_roots(edges_df), expected)


def test_path_graph_across_partitions_resolves_to_single_root(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots_df = components.find_component_roots(
            create_small_df(spark, edges, components.EDGE_SCHEMA)
        )
    assert_rows_equal(roots_df, [(node, 0) for node in range(1, 60)])


def test_edges_of_same_node_are_contracted_across_batches(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 1)
    batches = [pa.record_batch({"node": [9], "root": [root]}) for root in (3, 2, 1)]
    contracted = pa.Table.from_batches(components._contract_edges(iter(batches)))
    assert_rows_equal(contracted, [(3, 2), (2, 1), (9, 1)])


def test_large_component_triggers_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    skewed_df = checkpointed(
        spark.range(0, 60_000, 1, 8).selectExpr("id", "id * (id % 3) AS node")
    )
    with configured(spark, skew_join_conf):
        components_df = components.with_components(
            skewed_df, create_small_df(spark, [], components.EDGE_SCHEMA), "id"
        )
        assert (components_df.toArrow()["component_id"].to_numpy() == 0).sum() == 20_000
        assert "skew=true" in get_physical_plan(components_df)
