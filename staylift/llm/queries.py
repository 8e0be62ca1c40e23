"""Jobs that run each corpus operator with production parameters on tables in a data directory.

The jobs report digests and positions rather than the full text, so that a run over an entire
corpus can be verified or compared with another run.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from itertools import groupby, islice, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from staylift.errors import InputError
from staylift.filesystem import new_temp_path, join
from staylift.frames import checkpointed
from staylift.llm import bpe
from staylift.llm.block_search import quantise, top_k_search
from staylift.llm.chat_layouts import normalise_chat_records
from staylift.llm.chat_template import format_chats, parse_formatted_chat
from staylift.llm.components import join_checkpointed
from staylift.llm.embedding_dedup import find_near_duplicate_vectors
from staylift.llm.packing import tokenize_and_chunk, pack_chunks
from staylift.llm.pseudonyms import pseudonymise
from staylift.llm.sharding import shuffle_into_shards, write_shards
from staylift.llm.simhash import find_near_duplicate_groups
from staylift.llm.toxicity import ToxicityModel, score_documents, train_toxicity
from staylift.llm.vocabulary import Vocabulary
from staylift.llm.warc import read_archives, write_archives

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 16

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_HOLDOUT_CONDITION = "(crc32(string(doc_id)) % 5 <=> 0)"

# Spark config entry that holds the pseudonymisation key.
KEY_SETTING = "spark.staylift.pseudonyms.secret"
_TRIAL_KEY = "public key for trial runs"

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

_log = logging.getLogger(__name__)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Spark's default 64 MB batches and their token IDs are held off-heap in several copies.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "8000000")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session's Arrow batch size and read the named Parquet table from `data_dir`."""
    use_small_batches(spark)
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word-trigram SimHash and group those within Hamming distance 2."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token training sequences."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"), tokenizer)


def build_sequence_layout(
    documents: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents, replacing each chunk's token IDs with their `ids_crc32` checksum."""
    use_small_batches(documents.sparkSession)
    chunks = tokenize_and_chunk(
        documents, Vocabulary.load(tokenizer), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(checksummed, SEQUENCE_TOKENS)


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format JSON chat records, parse the result back, and hash the turns and loss text.

    Takes rows of `conv_id`, `part` and `record`, and returns one row per conversation. A
    conversation's parts must be contiguous and ordered, or flagged as `spread`, as in the output
    of `group_turns_into_messages`. SHA-256 is sequential, so `spread` parts are shuffled to a
    single task after formatting and parsing. If any part has an unsupported layout, the
    conversation's counts and digests are null.
    """
    spread_expr = "spread" if ("spread", "boolean") in records.dtypes else "false"
    records = records.selectExpr(
        "conv_id", "part", "record", f"{spread_expr} IS TRUE AS spread"
    )
    formatted = format_chats(normalise_chat_records(records))
    lines_expr = (
        "transform(back.turns, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    )
    parts = formatted.withColumn(
        "back", parse_formatted_chat(col("formatted"), col("loss_spans"))
    ).selectExpr(
        "conv_id",
        "part",
        "spread",
        "array_size(back.turns) AS n_turns",
        f"binary(array_join({lines_expr}, '')) AS turns",
        "length(back.loss_text) AS loss_chars",
        "binary(back.loss_text) AS loss",
        "length(formatted) AS formatted_chars",
    )
    repartitioned = (
        parts.where("spread")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_parts = parts.where("NOT spread").union(repartitioned)
    return ordered_parts.mapInArrow(
        _digest_parts, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally compute each conversation's counts and two digests from its ordered parts."""

    def summarise_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        digests = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for index, part in enumerate(parts):
            if part["part"] != index:
                raise InputError(
                    f"The parts of conversation {conv_id} are out of order."
                )
            if part["turns"] is None:
                return {"conv_id": conv_id}
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(part[name])
        hex_digests = {
            f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
        }
        return {"conv_id": conv_id, **counts, **hex_digests}

    parts = (part for batch in batches for part in batch.to_pylist())
    summaries = starmap(
        summarise_conversation, groupby(parts, lambda part: part["conv_id"])
    )
    while batch_rows := list(islice(summaries, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows, _CHAT_DIGEST_SCHEMA)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_with_holdout(
        documents, read_table(spark, data_dir, "labels")
    )
    return score_documents(documents.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def train_toxicity_with_holdout(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train on the labels of 80% of document IDs, holding out the rest for evaluation."""
    return train_toxicity(documents, labels.where(f"NOT {_HOLDOUT_CONDITION}"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = Vocabulary.load(tokenizer)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode(col("text"), vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        expr(f"octet_length(ids) DIV {bpe.TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th ID, with vectors quantised to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding"), 64).alias("weights")
    )
    return top_k_search(vectors, col("vec_id") % 20 == 0, k=20)


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to 16 shuffled shards of equal row counts and return a manifest.

    A document's `size` is its byte length plus one for a separator. Null text counts as 0 bytes.
    """
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return write_shards(sharded, out_dir or new_temp_path(spark, "shards")).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII pseudonymised and the replaced kinds in `pii_kinds`."""
    return with_pseudonyms(
        read_table(spark, data_dir, "documents"), found_as="pii_kinds"
    )


def with_pseudonyms(documents: DataFrame, found_as: str | None = None) -> DataFrame:
    """Pseudonymise with the key in the session's `KEY_SETTING`, updating `n_chars` if present."""
    key = documents.sparkSession.conf.get(KEY_SETTING, None)
    if not key:
        _log.warning("%s is not set, so anyone can undo these pseudonyms.", KEY_SETTING)
    pseudonymised = pseudonymise(documents, key or _TRIAL_KEY, found_as=found_as)
    if (dtype := dict(documents.dtypes).get("n_chars")) not in ("int", "bigint"):
        return pseudonymised
    return pseudonymised.withColumn(
        "n_chars", expr(f"coalesce({dtype}(length(text)), n_chars)")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and report each record's type, payload size and digest.

    Revisit records are resolved to the payload and `page_id` of the response they reference. Bytes
    corrupted between write and read appear as a row whose `record_type` is `quarantined`.
    """
    archive_dir = out_dir or new_temp_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = checkpointed(
        read_archives(spark, archive_dir).selectExpr(
            "bigint(fields['warc-page-id']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "coalesce(record_type, 'quarantined') AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response",
        )
    )
    responses = records.where("record_type != 'revisit'")
    revisits = join_checkpointed(
        records.where("record_type = 'revisit'").drop(
            "payload_bytes", "payload_digest"
        ),
        responses.withColumnRenamed("page_id", "refers_to").drop("record_type"),
        "response",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group, linking same-label pairs at cosine >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
