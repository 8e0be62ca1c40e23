"""Streaming byte-level BPE encoding and decoding.

The encoder and decoder accept arbitrary chunk boundaries, emit output once it can no longer change,
and keep bounded state. Token ids are stored in a binary column as little-endian uint32 values, the
format that training code memory-maps.
"""

from __future__ import annotations

import codecs
from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from staylift.llm.arrays import to_byte_buffer, sizes_to_offsets, from_byte_buffer
from staylift.llm.vocabulary import Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")

# Encoder and decoder chunk sizes. Duplicate words within a chunk are encoded only once.
_CHUNK_BYTES = 1 << 23
_CHUNK_IDS = 1 << 18

# Words up to this size are merged in a vectorised batch; longer ones use a sliding window.
_SHORT_WORD_BYTES = 48


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode each text in full as token ids, matching the output of the `tokenizers` library.

    No special tokens are added, but any that appear in the text map to their own ids. Null or empty
    text produces no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently.
    """

    @arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        encoder = StreamEncoder(vocabulary)
        ends = offsets[1:]
        ids, id_offsets = bytearray(), [[0]]
        for start in range(0, len(data) + 1, _CHUNK_BYTES):
            ends_in_chunk = (
                ends[(ends >= start) & (ends < start + _CHUNK_BYTES)] - start
            )
            emitted, id_ends = encoder.feed(
                data[start : start + _CHUNK_BYTES], ends_in_chunk
            )
            id_offsets.append(len(ids) + TOKEN_ID_DTYPE.itemsize * id_ends)
            ids += emitted.data
        return from_byte_buffer(ids, np.concatenate(id_offsets)).cast(pa.binary())

    # Mark the UDF nondeterministic, or Spark would rerun it for each expression that uses the ids.
    return token_ids.asNondeterministic()(make_valid_utf8(text))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode each row's token ids to text, including special tokens.

    Null or empty input produces an empty string. Unknown ids and a truncated final id are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decoded_text(rows: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(rows)
        decoder = StreamDecoder(vocabulary)
        texts = bytearray()
        ends = [0]
        for start, num_ids in zip(offsets, np.diff(offsets) // TOKEN_ID_DTYPE.itemsize):
            row = np.frombuffer(data, TOKEN_ID_DTYPE, num_ids, start)
            for chunk_start in range(0, num_ids, _CHUNK_IDS):
                texts += decoder.feed(
                    row[chunk_start : chunk_start + _CHUNK_IDS]
                ).encode()
            texts += decoder.finish().encode()
            ends.append(len(texts))
        return from_byte_buffer(texts, ends).cast(pa.binary()).view(pa.string())

    return decoded_text(ids)


class StreamEncoder:
    """Incremental encoder for UTF-8 texts that buffers bytes whose tokens may still change.

    A token is stable once its word has ended or the vocabulary's lookahead has been consumed. Even
    for an unbounded word, `held` contains at most the lookahead, one token and two word contexts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._lookahead = max(vocabulary.lookahead, vocabulary.word_context)
        max_token_bytes = pc.max(pc.binary_length(vocabulary.spellings)).as_py()
        self._window = 8 * (self._lookahead + max_token_bytes)
        self.held = b""
        # Length of the already emitted prefix of `held`, retained only to detect word boundaries.
        self._emitted = 0

    def feed(
        self, chunk: bytes, ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the next chunk, where `ends` gives the ascending offsets at which texts end.

        Returns the newly stable token ids and the end offset of each of those texts within them.
        """
        data = self.held + chunk
        context_size = self._vocabulary.word_context
        ends = np.asarray(ends, np.int64) + len(self.held)
        last_end = ends.max(initial=0)
        stable_end = max(last_end, len(data) - context_size)
        starts = self._vocabulary.word_starts(data, ends)
        first, last = np.searchsorted(starts, [self._emitted, stable_end], "right")
        bounds = np.concatenate([[self._emitted], starts[first:last]])
        word_tokens = self._encode_words(from_byte_buffer(data, bounds))
        tail_ids, consumed = self._slide(
            data[bounds[-1] : stable_end], word_ended=False
        )

        emitted = bounds[-1] + consumed
        retain_from = max(last_end, emitted - context_size)
        self.held, self._emitted = data[retain_from:], emitted - retain_from
        ids = np.concatenate(
            [word_tokens.values.to_numpy(), np.array(tail_ids, TOKEN_ID_DTYPE)],
            dtype=TOKEN_ID_DTYPE,
        )
        return ids, word_tokens.offsets.to_numpy()[np.searchsorted(bounds, ends)]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each complete word."""
        dict_array = words.dictionary_encode()
        special = self._vocabulary.special
        data, offsets = to_byte_buffer(dict_array.dictionary)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_special = pc.is_in(
            dict_array.dictionary, pa.array(list(special), pa.large_binary())
        )
        is_unbatched = (sizes > _SHORT_WORD_BYTES) | is_special.to_numpy(
            zero_copy_only=False
        )
        ids, counts = self._vocabulary.merge_many(
            data, starts, np.where(is_unbatched, 0, sizes)
        )
        for idx in np.flatnonzero(is_unbatched):
            word = dict_array.dictionary[idx].as_py()
            tokens = (
                [special[word]]
                if word in special
                else self._slide(word, word_ended=True)[0]
            )
            ids[starts[idx] : starts[idx] + len(tokens)], counts[idx] = tokens, len(
                tokens
            )
        id_offsets = sizes_to_offsets(counts)
        valid_idx = np.arange(id_offsets[-1]) + np.repeat(
            starts - id_offsets[:-1], counts
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids[valid_idx]).take(
            dict_array.indices
        )

    def _slide(self, word: bytes, word_ended: bool) -> tuple[list[int], int]:
        """Encode a word with a sliding window; return the stable ids and consumed byte count."""
        ids, consumed = [], 0
        while len(word) - consumed > (0 if word_ended else self._lookahead):
            window = word[consumed : consumed + self._window]
            tokens, ends = self._vocabulary.merge_one(window)
            is_final = word_ended and consumed + len(window) == len(word)
            num_stable = bisect_right(
                ends, len(window) - (0 if is_final else self._lookahead)
            )
            if not num_stable:
                break
            ids += tokens[:num_stable]
            consumed += ends[num_stable - 1]
        return ids, consumed


class StreamDecoder:
    """Incremental token id decoder that buffers up to three bytes of an incomplete character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = vocabulary.spellings
        self.held = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of token ids and return the characters that are now complete."""
        token_bytes, _ = to_byte_buffer(
            self._spellings.take(ids[ids < len(self._spellings)])
        )
        data = self.held + token_bytes
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.held = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer at the end of a text, replacing an incomplete character with U+FFFD."""
        remainder, self.held = self.held, b""
        return remainder.decode(errors="replace")
