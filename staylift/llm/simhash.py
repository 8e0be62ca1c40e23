"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, isnull, struct, xxhash64

from staylift.frames import broadcast_if_small, checkpointed, prepare_lookup_table
from staylift.functions.sql import exprs
from staylift.llm.components import with_components, with_roots
from staylift.llm.gray_index import GrayIndex

_SEED = 42
_WHITESPACE = re.compile(rb"[ \t-\r]")

# Long texts are tokenized in chunks of about this many bytes.
_CHUNK_BYTES = 1 << 19


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a signed long.

    The text is split on ASCII whitespace and ASCII letters are lowercased. Each shingle of
    `shingle_words` words, including duplicates, is joined with spaces and hashed with XXH64. A bit
    is set if it is set in more than half of the hashes, so ties give 0. A shorter text is treated
    as a single shingle, and null or blank texts get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(values, pa.int64())

    return fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Reads only `doc_id` and `text`. Returns one row per input row, including duplicates, with
    `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest id in the group. Null
    ids are ignored, so `component_id` is null only if every id in the group is null. Null and blank
    texts share fingerprint 0 and are linked as usual. Empty input gives an empty result.
    """
    return with_components(
        *_build_similarity_graph(documents, shingle_words, max_distance), "doc_id"
    ).selectExpr(
        "doc_id", "lower(lpad(hex(node), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by text
    hash, and an arbitrary row is kept among those with the same id and text.

    The similarity search uses only fingerprints. Texts are not shuffled if the keys to remove are
    small enough to broadcast, and are shuffled once otherwise. The input is scanned twice, or three
    times if a retained row has exact duplicates, and must not change between scans.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("identity")
    roots_df = with_roots(
        *_build_similarity_graph(documents, shingle_words, max_distance, row_key)
    )
    groups_df = checkpointed(
        roots_df.groupBy("root", "identity")
        .agg(count("*").alias("repeats"))
        .groupBy("root")
        .agg(
            *exprs("min(struct(identity, repeats)) AS kept", "sum(repeats) AS members")
        )
        .filter("members > 1")
    )
    drop_keys_df = prepare_lookup_table(
        roots_df.join(groups_df, "root")
        .filter("identity != kept.identity OR kept.repeats > 1")
        .selectExpr("identity", "true AS surplus")
        .distinct()
    )
    keyed_df = documents.select(row_key, struct("*").alias("document"))
    # Avoid an anti join: Spark would push it below the hash and rehash on every sort comparison.
    deduplicated_df = (
        keyed_df.join(drop_keys_df, "identity", "left")
        .filter("surplus IS NULL")
        .drop("surplus")
    )
    duplicate_keys_df = groups_df.filter("kept.repeats > 1").select("kept.identity")
    if key_count := duplicate_keys_df.count():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df, key_count), "identity"
        )
        deduplicated_df = deduplicated_df.union(
            duplicates_df.dropDuplicates(["identity"])
        )
    return deduplicated_df.select("document.*")


def _build_similarity_graph(
    documents: DataFrame, shingle_words: int, max_distance: int, *extra_columns: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint as `node`, and the edges between distinct fingerprints."""
    index = GrayIndex(max_distance)
    fingerprint = simhash(col("text"), shingle_words).alias("node")
    nodes_df = checkpointed(documents.select("doc_id", fingerprint, *extra_columns))
    fingerprints_df = checkpointed(
        nodes_df.selectExpr("node AS fingerprint").distinct()
    )
    return nodes_df, index.links(fingerprints_df)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text, one chunk at a time."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITESPACE.search(text, start + _CHUNK_BYTES)
        stop = separator.end() if separator else len(text)
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:stop].lower().split()
        )
        start = stop
        has_full_shingle = has_full_shingle or len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield [b" ".join(words)]
