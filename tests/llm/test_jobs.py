"""Test the corpus jobs against their reference SQL, and the pipeline end to end.

All insults and personal data are synthetic.
"""

import random
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from staylift.errors import InputError
from staylift.frames import create_small_df
from staylift.llm import queries, queries_sql
from tests.llm.corpora import documents, make_edge_case_rows, make_random_text
from tests.llm.test_toxicity import INSULTS, LABELS_SCHEMA, make_text_with_insults
from tests.support import assert_rows_equal, configured, compute_pairwise_auc, rows


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (queries.nearest_vectors, "embeddings", queries_sql.NEAREST_VECTORS),
        (queries.embedding_groups, "embeddings", queries_sql.EMBEDDING_GROUPS),
        (queries.warc_round_trip, "pages", queries_sql.WARC_ROUND_TRIP),
    ],
    ids=["nearest_vectors", "embedding_groups", "warc_round_trip"],
)
def test_job_matches_reference_sql(spark, larger_dir, job, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(larger_dir, f"{table}.parquet"))).create_view(
            table
        )
        expected = connection.sql(sql).to_arrow_table()
    actual_df = job(spark, larger_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, rows(expected))


def test_toxicity_model_generalises_without_label_leakage(spark, larger_dir, tmp_path):
    labels_df = queries.read_table(spark, larger_dir, "labels")
    scores_df = queries.toxicity_scores(spark, larger_dir)
    held_out = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert compute_pairwise_auc(held_out.score, held_out.toxic) > 0.9

    (tmp_path / "documents.parquet").symlink_to(Path(larger_dir, "documents.parquet"))
    flipped_label_sql = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flipped_label_sql).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), rows(scores_df))


def run_pipeline(
    spark, data_dir: Path, doc_rows: list[tuple], label_rows: list[tuple]
) -> dict:
    docs_df = documents(spark, doc_rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, label_rows, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = {
        name: spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(df.dtypes == docs_df.dtypes for df in list(stage_dfs.values())[:-1])
    return stage_dfs


def test_each_stage_consumes_previous_stage_output(spark, tokenizer, tmp_path):
    rng = random.Random(0)
    doc_rows = [
        (n, make_text_with_insults(rng, *rng.choices(INSULTS, k=2 * (n % 3 == 0))))
        for n in range(300)
    ]
    original = make_random_text(rng, 3000) + " call +1 (202) 555-0143"
    doc_rows += [
        (501, original),
        (502, original),
        (503, f"{original} today"),
        *make_edge_case_rows(),
    ]
    stage_dfs = run_pipeline(
        spark, tmp_path, doc_rows, [(n, int(n % 3 == 0)) for n in range(200)]
    )

    non_toxic = [row for row in doc_rows if row[0] not in range(0, 300, 3)]
    assert_rows_equal(stage_dfs["toxicity"].select("doc_id", "text"), non_toxic)
    deduplicated = {row for row in non_toxic if row[0] not in (502, 503) and row[1]}
    assert_rows_equal(
        stage_dfs["simhash_near_dedup"].select("doc_id", "text"), deduplicated
    )
    pseudonymised = set(
        rows(stage_dfs["pii"].where("n_chars = length(text)").select("doc_id", "text"))
    )
    ((doc_id, text),) = pseudonymised - deduplicated
    assert (
        len(pseudonymised) == len(deduplicated)
        and doc_id == 501
        and text[:-14] == original[:-14]
    )
    token_count = sum(len(tokenizer.encode(text).ids) + 1 for _, text in pseudonymised)
    totals_df = stage_dfs["best_fit_packing"].selectExpr(
        "sum(length)", "count_if(piece = 0)"
    )
    assert totals_df.first() == (token_count, len(pseudonymised))


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert all(df.isEmpty() for df in run_pipeline(spark, tmp_path, [], []).values())


def test_failed_run_resumes_unless_input_or_key_changed(spark, tmp_path, monkeypatch):
    stage_inputs = []

    def drop_first_char(spark, docs_df, data_dir):
        stage_inputs.append(docs_df.first().text)
        if len(stage_inputs) == 2:
            raise OSError("made-up outage")
        return docs_df.selectExpr("doc_id", "substr(text, 2) AS text")

    def run():
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_first_char), ("second", drop_first_char)],
    )
    input_df = create_small_df(spark, [(1, "abc")], "doc_id long, text string")
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(spark, [], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.raises(OSError, match="made-up outage"):
        run()
    assert run().collect() == [(1, "c")] and stage_inputs == ["abc", "bc", "bc"]

    with configured(spark, {queries.KEY_SETTING: "made-up key"}), pytest.raises(
        InputError
    ):
        run()
    input_df.write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(InputError):
        run()
    input_df.write.parquet(str(tmp_path / "foreign" / "first"))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "foreign"))
