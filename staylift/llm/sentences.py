"""Split texts into sentences of normalised words, reversing common word obfuscations."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_ALPHANUMERIC = r"[^\pL\pN\pM]+"

# Combining diacritical marks, and circled, fullwidth and mathematical letters.
_COMBINING_MARKS = r"\x{0300}-\x{036F}"
_COMPATIBILITY_CHARS = r"\x{24B6}-\x{24E9}\x{FF01}-\x{FF5E}\x{1D400}-\x{1D7FF}"


class Sentences:
    """Dictionary-encoded sentences for a batch of texts, with `words` as indices into `forms`.

    A sentence ends at a line break, at `.`, `!` or `?`, or after `max_words` words. Words are
    deduplicated per sentence, so repeating a harmless word cannot inflate the toxicity score. Every
    text has at least one sentence, which may be empty. `starts` holds each sentence's offset in
    `words`, and `firsts` holds the index of each text's first sentence.
    """

    def __init__(self, texts: pa.Array, max_words: int) -> None:
        terminated_texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), "\n", ".\n"
        )
        token_lists = pc.utf8_split_whitespace(terminated_texts)
        tokens = token_lists.flatten().dictionary_encode()
        text_offsets = token_lists.offsets.to_numpy()
        forms = _normalise_tokens(tokens.dictionary).dictionary_encode()
        token_ids = tokens.indices.to_numpy()
        self.forms = forms.dictionary
        self.words = forms.indices.to_numpy()[token_ids]

        last_chars = pc.utf8_slice_codeunits(tokens.dictionary, -1)
        is_sentence_end = pc.is_in(last_chars, pa.array(list(".!?"))).to_numpy(
            zero_copy_only=False
        )
        is_sentence_start = np.concatenate([[True], is_sentence_end[token_ids]])
        is_sentence_start[text_offsets] = True
        self._join_spaced_letters(is_sentence_start)
        positions = np.arange(len(is_sentence_start))
        is_sentence_start |= (
            positions - np.maximum.accumulate(positions * is_sentence_start)
        ) % max_words == 0
        sentence_ids = np.cumsum(is_sentence_start) - 1
        self.firsts = sentence_ids[text_offsets]
        is_first_occurrence = _first_occurrence_indices(
            sentence_ids[:-1] * len(self.forms) + self.words
        )
        self.words = self.words[is_first_occurrence]
        self.starts = np.flatnonzero(
            np.append(is_sentence_start[:-1][is_first_occurrence], True)
        )

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the sentences at `indices` as space-separated strings."""
        selected = pa.ListArray.from_arrays(self.starts, self.words).take(indices)
        words = pa.ListArray.from_arrays(
            selected.offsets, self.forms.take(selected.flatten())
        )
        return pc.binary_join(words, " ")

    def distinct_words(self) -> pa.ListArray:
        """Return the distinct normalised words in each text."""
        text_ids = np.arange(len(self.firsts))
        word_text_ids = np.repeat(text_ids[:-1], np.diff(self.starts[self.firsts]))
        is_first_occurrence = _first_occurrence_indices(
            word_text_ids * len(self.forms) + self.words
        )
        offsets = np.searchsorted(word_text_ids[is_first_occurrence], text_ids)
        return pa.ListArray.from_arrays(
            offsets, self.forms.take(self.words[is_first_occurrence])
        )

    def _join_spaced_letters(self, is_sentence_start: np.ndarray) -> None:
        """Join each run of four or more single letters into a word that replaces the first one."""
        is_single_char = (pc.utf8_length(self.forms).to_numpy() == 1)[self.words]
        continues_run = np.concatenate(
            [
                [False],
                is_single_char[1:] & is_single_char[:-1] & ~is_sentence_start[1:-1],
                [False],
            ]
        )
        runs = np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= 3]
        joined = [
            "".join(self.forms.take(self.words[start : end + 1]).to_pylist())
            for start, end in runs
        ]
        self.words[runs[:, 0]] = len(self.forms) + np.arange(len(runs))
        self.forms = pa.concat_arrays([self.forms, pa.array(joined, pa.string())])


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(keys), bool)
    mask[np.unique(keys, return_index=True)[1]] = True
    return mask


def _normalise_tokens(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens and strip non-alphanumeric characters.

    Internal punctuation may obfuscate one word or separate two, so a token with at least three
    letters on each side of it yields both the joined and the split form.
    """
    trimmed = pc.utf8_trim(
        pc.utf8_lower(_normalise_unicode(tokens)), string.punctuation
    )
    is_non_alnum = pc.invert(pc.utf8_is_alnum(trimmed))
    non_alnum_tokens = trimmed.filter(is_non_alnum)
    joined, split = (
        pc.replace_substring_regex(non_alnum_tokens, _NON_ALPHANUMERIC, sep)
        for sep in ("", " ")
    )
    is_splittable = pc.match_substring_regex(
        non_alnum_tokens, rf"\pL{{3}}{_NON_ALPHANUMERIC}\pL{{3}}"
    )
    replacements = pc.if_else(
        is_splittable, pc.binary_join_element_wise(joined, split, " "), joined
    )
    return pc.replace_with_mask(trimmed, is_non_alnum, replacements)


def _normalise_unicode(tokens: pa.Array) -> pa.Array:
    """Apply NFKD and strip accents, only in tokens with combining or compatibility characters."""
    needs_normalising = pc.match_substring_regex(
        tokens, f"[{_COMBINING_MARKS}{_COMPATIBILITY_CHARS}]"
    )
    decomposed = pc.utf8_normalize(tokens.filter(needs_normalising), "NFKD")
    stripped = pc.replace_substring_regex(decomposed, f"[ {_COMBINING_MARKS}]+", "")
    return pc.replace_with_mask(tokens, needs_normalising, stripped)
