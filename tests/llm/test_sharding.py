"""Test that shards are balanced, contain each row exactly once and are shuffled reproducibly."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from staylift.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan, rows

ROWS = make_edge_case_rows() + [
    (n, "a copy" if n % 3 == 0 else f"text {n}") for n in range(1001)
]


def test_shard_files_contain_all_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, ROWS).selectExpr("*", "'old' AS shard")
    sharded_df = shuffle_into_shards(docs_df, 4, bucket_bytes=80_000)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("doc_id", "text"), ROWS)
    assert set(written_df.columns) == {*docs_df.columns, "slot"}
    for shard_id in range(4):
        files = sorted(tmp_path.glob(f"shards/shard={shard_id}/*.parquet"))
        shard = pq.read_table(files, columns=["doc_id", "text", "slot"]).to_pandas()
        assert list(shard.slot) == list(range(len(shard))) and len(shard) in (253, 254)
        assert 60 < (shard.text == "a copy").sum() < 110
        assert abs(shard.doc_id.rank().corr(shard.slot)) < 0.2


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, ROWS[12:]).select("doc_id", "text")
    baseline = rows(shuffle_into_shards(docs_df, 3))
    assert baseline == rows(shuffle_into_shards(docs_df.repartition(7), 3))
    assert baseline != rows(shuffle_into_shards(docs_df, 3, seed=-1))


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    skewed_rows = [
        (None, None) if n % 3 == 0 else (n, f"text {n}") for n in range(3000)
    ]
    docs_df = documents(spark, skewed_rows)
    sharded_df = shuffle_into_shards(docs_df, 8).select(
        "doc_id", "text", "shard", "slot"
    )
    assignments = sharded_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert max(Counter(assignments["task"].to_pylist()).values()) < 450
    assert_rows_equal(assignments.select(["doc_id", "text"]), skewed_rows)
    assert_rows_equal(
        assignments.select(["shard", "slot"]), [divmod(n, 375) for n in range(3000)]
    )
    resharded_df = shuffle_into_shards(
        docs_df.select("doc_id", "text").repartition(5), 8
    )
    assert rows(resharded_df) == rows(assignments.drop_columns("task"))


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assignments = rows(
        shuffle_into_shards(documents(spark, ROWS[:3]), 5).select("shard", "slot")
    )
    assert len(set(assignments)) == 3 and {slot for _, slot in assignments} == {0}
    assert write_shards(
        shuffle_into_shards(documents(spark, []), 2), str(tmp_path / "s")
    ).isEmpty()


def test_fisher_yates_permutations_are_uniformly_distributed():
    permutation_counts = Counter(tuple(fisher_yates(4, [seed])) for seed in range(6000))
    assert (
        len(permutation_counts) == 24 and np.ptp(list(permutation_counts.values())) < 90
    )
