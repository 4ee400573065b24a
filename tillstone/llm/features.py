"""Hash character n-grams and words into NumPy arrays. Long texts are processed in chunks."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

STRETCH_CHARS = 2**17

_SPACE = ord(" ")
_WHITE_SPACE = re.compile(r"[ \t-\r]")
# Fibonacci hashing multiplier (2**64 divided by the golden ratio). It is odd and mixes its input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(text: str | None) -> Iterator[str]:
    """Yield chunks of about ``STRETCH_CHARS`` characters, split at ASCII whitespace. Null is treated as empty."""
    start = 0
    while start < len(text or ""):
        boundary = _WHITE_SPACE.search(text, start + STRETCH_CHARS)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


@cache
def _get_case_fold_table() -> np.ndarray:
    """Return the code point lookup table: lowercase for letters, marks and numbers, otherwise a space.

    The table is populated lazily; 0 marks an entry that has not been computed yet.
    """
    return np.zeros(sys.maxunicode + 1, "<u4")


def _fold_code_points(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = _get_case_fold_table()
    folded = table.take(code_points)
    if folded.all():
        return folded
    for character in map(chr, np.unique(code_points[folded == 0])):
        is_word_char = unicodedata.category(character)[0] in "LMN"
        table[ord(character)] = ord(character.lower()[0]) if is_word_char else _SPACE
    return table.take(code_points)


def rolling_hashes(values: np.ndarray, lengths: Sequence[int]) -> list[np.ndarray]:
    """Return one array of 64-bit rolling hashes per window length. ``lengths`` must be in ascending order."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.zeros(len(values) + 1, np.uint64)
    results = []
    for length in range(1, lengths[-1] + 1):
        hashes = hashes[:-1] + values[length - 1 :]
        hashes *= _HASH_MULTIPLIER
        if length in lengths:
            results.append(hashes)
    return results


def hash_character_ngrams(
    text: str | None, lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield batches of character n-gram hashes, including duplicates. ``lengths`` must be in ascending order.

    The text is lowercased and padded with spaces, and each run of non-word characters is collapsed to one space.
    """
    padded = f" {text or ''} "
    overlap = np.zeros(0, "<u4")
    for start in range(0, len(padded), STRETCH_CHARS):
        code_points = np.concatenate(
            [overlap, _fold_code_points(padded[start : start + STRETCH_CHARS])]
        )
        is_word_char = code_points != _SPACE
        code_points = code_points[
            np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])
        ]
        for length, hashes in zip(lengths, rolling_hashes(code_points, lengths)):
            yield hashes[max(len(overlap) - length + 1, 0) :]
        overlap = code_points[-lengths[-1] :]


def hash_words(text: str | None) -> np.ndarray:
    """Return a hash of each word, ignoring case, Unicode composition and word separators."""
    chunk_hashes = [np.zeros(0, np.uint64)]
    for chunk in iter_text_chunks(text):
        normalized = (
            chunk
            if chunk.isascii()
            else unicodedata.normalize("NFKC", chunk).casefold()
        )
        words = (
            _fold_code_points(normalized).tobytes().decode("utf-32-le").encode().split()
        )
        chunk_hashes.append(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        )
    return np.concatenate(chunk_hashes)


class Vocabulary:
    """A sorted set of hashes, optimized for lookups that mostly miss. A bitmap on the high bits rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.view(np.uint64))
        prefix_bits = min(len(self.hashes).bit_length() + 6, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._is_used = np.zeros(2**prefix_bits, bool)
        self._is_used[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and vocabulary ids of the hashes present in the vocabulary."""
        hashes = hashes.view(np.uint64)
        positions = np.flatnonzero(
            self._is_used.take((hashes >> self._shift).view(np.int64))
        )
        vocab_ids = np.searchsorted(self.hashes, hashes[positions])
        is_match = self.hashes.take(vocab_ids, mode="clip") == hashes[positions]
        return positions[is_match], vocab_ids[is_match]
