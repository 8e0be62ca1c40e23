"""Corpus preprocessing pipeline: filter, deduplicate, pseudonymise and pack training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from staylift.filesystem import exists, join, write_atomically, fingerprint_path
from staylift.llm import queries
from staylift.llm.simhash import drop_near_duplicates
from staylift.llm.toxicity import drop_toxic
from staylift.sources.run_folder import RunFolder

_INPUT_TABLES = ("documents", "labels")

_log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Null and empty texts are scored like any other, and duplicate rows get the same prediction.
    """
    training_tables = (
        queries.read_table(spark, sf_dir, name) for name in _INPUT_TABLES
    )
    return drop_toxic(docs, queries.train_toxicity_with_holdout(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each SimHash group.

    Null and blank texts form one group, as does each set of duplicate rows.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return queries.with_pseudonyms(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into training sequences. Null text is treated as empty."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequence layout.

    Each stage's output is written as Parquet under its name in `out_dir` (by default a new
    subdirectory of the shared directory) and read back for the next stage. Rerunning with the same
    `out_dir` resumes after the last completed stage. Resuming fails if an input file or the
    pseudonymisation key has changed.
    """
    run_folder = RunFolder(spark, out_dir, "corpus")
    stage_paths = [run_folder.path(name) for name, _ in STAGES]
    if not exists(spark, run_folder.path("run.json")) and any(
        exists(spark, path) for path in stage_paths
    ):
        raise FileExistsError(
            f"{run_folder.root} holds stages of an unknown run; choose a new folder."
        )
    run_folder.resume(_build_run_fingerprint(spark, sf_dir))
    docs = queries.read_table(spark, sf_dir, "documents")
    for path, (name, stage) in zip(stage_paths, STAGES):
        if not exists(spark, path):
            write_atomically(spark, path, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(path)
        _log.info("%s: %d rows", name, docs.count())
    return docs


def _build_run_fingerprint(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Fingerprint the input files and pseudonymisation key. The key is only stored as a slow hash."""
    fingerprints = {
        name: fingerprint_path(spark, join(sf_dir, f"{name}.parquet"))
        for name in _INPUT_TABLES
    }
    key = spark.conf.get(queries.KEY_SETTING, "").encode()
    key_hash = hashlib.pbkdf2_hmac(
        "sha256", key, fingerprints["documents"].encode(), 600_000
    )
    return fingerprints | {"key_hash": key_hash.hex()}
