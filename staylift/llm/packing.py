"""Best-fit packing of documents into training sequences, splitting only oversized documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
)

from staylift.errors import InputError
from staylift.frames import broadcast_if_small, checkpointed, create_small_df
from staylift.llm.bpe import TOKEN_ID_DTYPE, encode
from staylift.llm.genetic_packing import EvolutionSettings, Plan, evolve_plan
from staylift.llm.vocabulary import Vocabulary

# Salting for ranking chunks of equal length. The bucket count is a lower bound: more buckets are
# used if needed to keep each one at roughly the target size or below.
_MAX_SALT_BUCKETS = 128
_PIECES_PER_SALT_BUCKET = 1_000_000

_PLACEMENT_SCHEMA = (
    "length long, first long, stop long, per_sequence long, sequence long, offset long"
)


def tokenize_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split into chunks of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length` and `ids`. Only a
    document's first chunk can be partial. Null or empty text yields just the EOS token. Duplicate
    rows are chunked independently, document IDs may be null, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    eos = lit(eos_token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    width = TOKEN_ID_DTYPE.itemsize
    encoded = documents.select("doc_id", encode(col("text"), vocabulary).alias("ids"))
    return (
        encoded.selectExpr("*", f"octet_length(ids) DIV {width} AS last")
        .withColumns(
            {"ids": concat("ids", eos), "head": expr(f"last % {capacity} + 1")}
        )
        .selectExpr("*", f"explode(sequence(0, int(last DIV {capacity}))) AS piece")
        .selectExpr(
            "doc_id",
            "piece",
            f"if(piece = 0, 0L, head + (piece - 1L) * {capacity}) AS start",
            f"if(piece = 0, head, {capacity}L) AS length",
            "ids",
        )
        .withColumn(
            "ids", expr(f"substr(ids, int(start) * {width} + 1, int(length) * {width})")
        )
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, settings: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Assign each chunk a `sequence_id` (contiguous from 0) and an `offset` in that sequence.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    `InputError`. Input columns are preserved, except that `sequence_id` and `offset` are
    overwritten. A genetic algorithm builds the packing plan from the length histogram. Chunks of
    each length then fill its slots in seeded hash order, so duplicate rows and ties each get a
    distinct slot. Empty input returns an empty result.
    """
    spark = chunks.sparkSession
    hashed_chunks = checkpointed(
        chunks.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            f"if(length BETWEEN 1 AND {capacity}, bigint(length), NULL) AS length",
            f"xxhash64({settings.seed}, doc_id, piece) AS draw",
        )
    )
    # Safe to collect: there are at most `capacity` + 1 groups.
    length_counts = dict(hashed_chunks.groupBy("length").count().collect())
    if None in length_counts:
        raise InputError(
            f"{length_counts[None]:,} pieces have no length of 1 to {capacity}."
        )
    placements = list(
        _iter_placements(evolve_plan(spark, length_counts, capacity, settings))
    )
    return (
        _rank_within_length(hashed_chunks, length_counts)
        .join(
            broadcast_if_small(
                create_small_df(spark, placements, _PLACEMENT_SCHEMA), len(placements)
            ),
            "length",
        )
        .filter("rank >= first AND rank < stop")
        .selectExpr(
            "row.*",
            "sequence + (rank - first) DIV per_sequence AS sequence_id",
            "offset + (rank - first) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's `ids`, with chunk `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_length(chunks: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Rank chunks from 0 within each length, salting because lengths can be heavily skewed."""
    num_buckets = max(
        _MAX_SALT_BUCKETS,
        math.ceil(max(length_counts.values(), default=0) / _PIECES_PER_SALT_BUCKET),
    )
    salted = chunks.withColumn("lane", expr(f"pmod(draw, {num_buckets})"))
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before"
    )
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .selectExpr("length", "lane", offset_expr)
    )
    rank_in_bucket = "row_number() OVER (PARTITION BY length, lane ORDER BY draw) - 1"
    return salted.join(bucket_offsets, ["length", "lane"]).selectExpr(
        "row", "length", f"before + {rank_in_bucket} AS rank"
    )


def _iter_placements(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and start position for each chunk length in each distinct bin."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for lengths, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * num_sequences
            yield length, first_rank, assigned_counts[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += num_sequences
