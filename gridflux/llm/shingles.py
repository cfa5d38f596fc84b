"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WIDTH = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class WordHashes:
    """Numbers of words, computed once per distinct word of the given texts."""

    def numbers(self, words: list[bytes]) -> list[int]:
        return list(map(xxh3_64_intdigest, words))

    def of(self, texts: list[bytes]) -> list[np.ndarray]:
        """Numbers of each text's words in order, A-Z taken as a-z."""
        if not texts:
            return []
        lower = pc.ascii_lower(pa.array(texts, pa.binary()).view(pa.string()))
        split = pc.ascii_split_whitespace(lower)
        words = split.values.dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        at, begins = words.indices.to_numpy(), split.offsets.to_numpy()
        if b"" in distinct:  # white space at the ends of a text
            held = at != distinct.index(b"")
            at, begins = at[held], np.r_[0, np.cumsum(held)][begins]
        numbers = np.array(self.numbers(distinct), np.uint64)[at]
        return [numbers[begin:end] for begin, end in pairwise(begins.tolist())]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences between 64-bit values over all their bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words in order."""
    value = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for at in range(width):
        value = mixed(value * _MULTIPLIER + words[at : at + len(value)])
    return value


def shingle_sets(texts: list[np.ndarray], width: int = WIDTH) -> list[np.ndarray]:
    """``shingle_set`` of the words of each text, hashed for all texts at once."""
    if not texts:
        return []
    runs = _runs(np.concatenate(texts), width)
    begins = np.r_[0, np.cumsum(list(map(len, texts)))].tolist()
    spans = [slice(at, at + len(words) - width + 1) for at, words in zip(begins, texts, strict=False)]
    whole = [len(words) >= width for words in texts]
    for span in compress(spans, whole):
        runs[span].sort()
    fresh = np.r_[True, runs[1:] != runs[:-1]]
    fresh[[span.start for span in compress(spans, whole)]] = True
    return [
        runs[span][fresh[span]] if long else _runs(words, len(words)) if len(words) else words
        for span, long, words in zip(spans, whole, texts, strict=True)
    ]


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words make one run."""
    return shingle_sets([words], width)[0]
