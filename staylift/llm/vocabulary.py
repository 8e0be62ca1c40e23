"""Lookup tables for a byte-level BPE tokenizer, and the two steps that use them: pre-tokenization
into words, and merging each word's bytes into tokens."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from staylift.errors import InputError

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Unicode has no letters, numbers or spaces beyond its first four planes.
_LAST_SCRIPT_PLANE_END = 0x40000

_NO_MERGE = np.uint32(2**32 - 1)


class Vocabulary:
    """A byte-level BPE tokenizer built from a parsed `tokenizers` JSON config.

    `spellings` maps token ids to bytes, and `special` maps special tokens (never split) to ids.
    A token is final once `lookahead` bytes follow it, and `word_context` bytes on each side of a
    position determine whether it is a word boundary.
    """

    def __init__(self, description: dict) -> None:
        _validate_tokenizer_config(description)
        model = description["model"]
        byte_decoder = _build_byte_decoder()
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.special = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }
        self.lookahead = compute_lookahead_bytes(merges)
        self.word_context = max(map(len, self.special), default=0) + 16

        id_to_bytes = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self.special.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)], "u4"
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], "u4"
        )
        self._pairs = pd.Index(
            np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        )
        self._rank_of: dict[int, int] = {}
        self._class_starts, self._classes = _build_character_classes()

    @classmethod
    def load(cls, path: str | os.PathLike[str] | None = None) -> Vocabulary:
        """Read a tokenizer file, by default `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError("Name a tokenizer file, or set TOKENIZER_DIR.")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        return cls(json.loads(file.read_bytes()))

    def word_starts(self, content: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word starts and text ends in concatenated UTF-8 texts.

        A word is a special token, a contraction, a run of whitespace, or a run of letters, of
        digits or of other characters with at most one leading space.
        """
        padded = np.frombuffer(content + bytes(4), np.uint8)
        special_spans = self._find_specials(content, text_ends)
        is_hard_boundary = np.zeros(len(padded), bool)
        is_hard_boundary[0] = is_hard_boundary[text_ends] = is_hard_boundary[
            special_spans.ravel()
        ] = True
        classes = self._byte_classes(padded)
        is_start = is_hard_boundary.copy()
        is_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; a space attaches to that word.
        is_last_whitespace = (
            (classes[:-1] == _SPACE) & is_start[1:] & ~is_hard_boundary[1:]
        )
        is_leading_space = is_last_whitespace & (padded[:-1] == ord(" "))
        is_start[:-1] |= is_leading_space
        is_start[1:] &= ~is_leading_space
        whitespace_offsets = np.flatnonzero(is_last_whitespace & ~is_leading_space)
        for _ in range(2):
            whitespace_offsets -= padded[whitespace_offsets] >> 6 == 2
        is_start[whitespace_offsets] = True

        apostrophes = np.flatnonzero(is_start & (padded == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + offset] == byte)
                    & ~is_hard_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        return np.flatnonzero(is_start[: len(content) + 1])

    def merge_many(
        self, content: memoryview, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        """Encode short words, returning token ids (stored at each word's offset) and token counts.

        Words with the same token count are stacked into a matrix. Each word's lowest-rank merge is
        applied in one vectorized step, which moves it to the next narrower matrix.
        """
        token_ids = self._byte_ids[np.frombuffer(content, np.uint8)]
        token_counts = lengths.copy()
        max_width = lengths.max(initial=0)
        active_words = np.empty(0, np.int64)
        tokens, ranks = np.empty((2, 0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = token_ids[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            active_words = np.concatenate([active_words, new_words])
            tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1) + width * np.arange(len(active_words))
            min_ranks = ranks.ravel()[merge_pos]
            done = min_ranks == _NO_MERGE
            token_ids[starts[active_words[done], None] + np.arange(width)] = tokens[
                done
            ]
            token_counts[active_words[done]] = width

            active_words, merge_pos, tokens, ranks = (
                active_words[~done],
                merge_pos[~done],
                tokens.ravel(),
                ranks.ravel(),
            )
            tokens[merge_pos], ranks[merge_pos] = (
                self._merged_ids[min_ranks[~done]],
                _NO_MERGE,
            )
            inner_pos = merge_pos[merge_pos % width > 0]
            ranks[inner_pos - 1] = self._ranks(tokens[inner_pos - 1], tokens[inner_pos])
            inner_pos = merge_pos[merge_pos % width < width - 2]
            ranks[inner_pos] = self._ranks(tokens[inner_pos], tokens[inner_pos + 2])
            keep_mask = np.repeat(~done, width)
            keep_mask[merge_pos + 1] = False
            tokens, ranks = (
                flat[keep_mask].reshape(len(active_words), width - 1)
                for flat in (tokens, ranks)
            )
        return token_ids, token_counts

    def merge_one(self, word: bytes) -> tuple[list[int], list[int]]:
        """Encode a single long word, returning its token ids and each token's end offset."""
        if not self._rank_of:
            self._rank_of = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
        length = len(word)
        tokens = dict(enumerate(self._byte_ids[np.frombuffer(word, np.uint8)].tolist()))
        next_pos = list(range(1, length + 1))
        prev_pos = list(range(-1, length))

        def get_merge_rank(pos: int) -> int | None:
            if pos in tokens and next_pos[pos] < length:
                return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            return None

        heap = sorted(
            (rank, pos) for pos in tokens if (rank := get_merge_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) == rank:
                del tokens[next_pos[pos]]
                tokens[pos], next_pos[pos] = (
                    int(self._merged_ids[rank]),
                    next_pos[next_pos[pos]],
                )
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_merge_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return list(tokens.values()), [next_pos[pos] for pos in tokens]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _byte_classes(self, padded: np.ndarray) -> np.ndarray:
        """Return the class of the UTF-8 character that each byte belongs to."""

        def classify(code_points: np.ndarray) -> np.ndarray:
            return self._classes[
                np.searchsorted(self._class_starts, code_points, "right") - 1
            ]

        class_table = classify(np.arange(256)).tobytes()
        classes = np.frombuffer(bytearray(padded).translate(class_table), np.uint8)
        lead_offsets = np.flatnonzero(padded >= 0xC0)
        widths = 2 + (padded[lead_offsets] >= 0xE0) + (padded[lead_offsets] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = padded[starts].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | padded[starts + offset] & 0x3F
            classes[starts[:, None] + np.arange(width)] = classify(code_points)[:, None]
        return classes

    def _find_specials(self, content: bytes, text_ends: np.ndarray) -> np.ndarray:
        spans = []
        if any(token in content for token in self.special):
            longest_first = sorted(self.special, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, stop in pairwise([0, *text_ends, len(content)]):
                spans += [
                    match.span() for match in pattern.finditer(content, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


def compute_lookahead_bytes(merges: Sequence[Sequence[str]]) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Changes propagate left from the end of the input read so far. A token is unstable only if it
    can merge with an unstable token to its right, and since merges apply in rank order, each
    further step needs a later merge. `lookahead[token]` is the farthest from the end that an
    unstable token can start after the merges so far; the maximum bounds every merge chain.
    """
    lookahead: dict[str, int] = defaultdict(int)
    merged_tokens: set[str] = set()
    for left, right in merges:
        parts_exist = all(
            len(part) == 1 or part in merged_tokens for part in (left, right)
        )
        if left + right in merged_tokens or not parts_exist:
            raise InputError(
                "Each merge must make a new token out of tokens that exist before it."
            )
        merged_tokens.add(left + right)
        lookahead[left] = max(lookahead[left], lookahead[right] + len(left))
        lookahead[left + right] = lookahead[left]
    return max(lookahead.values(), default=0)


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise InputError("Only plain byte-level BPE tokenizers are supported.")


def _build_byte_decoder() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Non-printable bytes use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _build_character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return the first code point and the class of each range of same-class characters.

    Unicode versions vary between libraries, so the classes are derived from `tokenizers` itself.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, _LAST_SCRIPT_PLANE_END)]))
    chunks = (chars[start : start + 4096] for start in range(0, len(chars), 4096))
    # A space attaches to the following range, so add that range's start ("!") explicitly.
    range_starts = sorted(
        {chunk[start] for chunk in chunks for _, (start, _) in pre_tokenize(chunk)}
        | {"!"}
    )
    probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    classes = [
        next(
            (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + char)) == 1
            ),
            _SPACE,
        )
        for char in range_starts
    ]
    return np.array(list(map(ord, range_starts))), np.array(classes, np.uint8)
