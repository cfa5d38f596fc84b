"""Subword pieces looked up by pre-token.

The tokenizers handled here never join characters across white space, so a text's pieces are
those of its white-space separated words in order. Where the tokenizer also ignores case and keeps
letters apart from punctuation, a word like ``Then,`` is looked up as ``then`` and ``,``. Each
distinct pre-token is encoded once per worker.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable, Iterable
from functools import cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Estimated bytes of looked-up pre-tokens that one worker keeps before it starts afresh.
TABLE_BYTES = 120 << 20
_ENTRY_BYTES = 200
_PUNCTUATION = string.punctuation.encode()


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class WordTable:
    """Distinct words and what their pieces amount to.

    ``keep`` turns the piece ids of one pre-token into a value; the values of a word's pre-tokens
    are added.
    """

    def __init__(self, path: str, keep: Callable[[Iterable[int]], object]):
        tokenizer = _tokenizer(path)
        self.encode, self.model, self.keep = tokenizer.encode_batch_fast, tokenizer.model, keep
        probe = self.encode(["Ab.,", "ab", ".,"], add_special_tokens=False)
        whole, letters, rest = (e.ids for e in probe)
        self.splits = whole == letters + rest == self._letter_ids(b"ab") + rest
        self.entries: dict[bytes, object] = {}
        self.pre_tokens: dict[bytes, object] = {b"": keep([])}
        self.held = 0

    def _letter_ids(self, letters: bytes) -> list[int]:
        """Pieces of lower-case a-z, which no normalisation changes."""
        return [token.id for token in self.model.tokenize(letters.decode())]

    def _head(self, word: bytes) -> bytes:
        """The word's leading letters in lower case if only punctuation follows, else the word."""
        letters = word.rstrip(_PUNCTUATION)
        if self.splits and (letters.isalpha() or self._ends_in_letter(letters.decode("utf-8", "replace"))):
            return letters.lower()
        return word

    @staticmethod
    def _ends_in_letter(text: str) -> bool:
        """Whether all are letters, the last one also in lower case: İ leaves a dot that joins what follows."""
        return text.isalpha() and text.lower()[-1].isalpha()

    def _make_room(self) -> None:
        if self.held > TABLE_BYTES:
            self.entries.clear()
            self.pre_tokens = {b"": self.pre_tokens[b""]}
            self.held = 0

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode those that the table lacks. Call it before looking any of them up."""
        self._make_room()
        fresh = [word for word in words if word not in self.entries]
        heads = list(map(self._head, fresh))
        tails = [word[len(head) :] for word, head in zip(fresh, heads, strict=True)]
        self._encode_new({*heads, *tails} - self.pre_tokens.keys())
        known = self.pre_tokens.__getitem__
        self.entries.update(zip(fresh, map(add, map(known, heads), map(known, tails)), strict=True))
        self.held += sum(map(len, fresh)) + _ENTRY_BYTES * len(fresh)

    def _encode_new(self, new: set[bytes]) -> None:
        plain = {t for t in new if self.splits and t.isalpha() and t.islower()}
        self.pre_tokens.update((t, self.keep(self._letter_ids(t))) for t in plain)
        rest = list(new - plain)
        encoded = self.encode(
            [t.decode("utf-8", "replace") for t in rest], add_special_tokens=False
        )
        self.pre_tokens.update((t, self.keep(e.ids)) for t, e in zip(rest, encoded, strict=True))
        self.held += _ENTRY_BYTES * len(new)

    def of_texts(self, texts: list[bytes]) -> tuple[memoryview, list[int]]:
        """Values of all words of ``texts`` in one run of bytes, and where each text begins and the last ends.

        For tables whose ``keep`` gives bytes. Only distinct pre-tokens become Python objects, and whole
        words are not kept.
        """
        self._make_room()
        words = pc.ascii_split_whitespace(_readable(texts))
        first = words.offsets.to_numpy()
        pre_tokens, each = self._pre_tokens(words.values)
        coded = pre_tokens.dictionary_encode()
        distinct = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        self._encode_new(set(distinct).difference(self.pre_tokens))
        values = pa.array(list(map(self.pre_tokens.__getitem__, distinct)), pa.large_binary())
        run = values.take(coded.indices)
        _, offsets, data = run.buffers()
        begins = np.frombuffer(offsets, np.int64)[first.astype(np.int64) * each]
        return memoryview(data or b""), begins.tolist()

    def _pre_tokens(self, words: pa.StringArray) -> tuple[pa.StringArray, int]:
        """Pre-tokens of all words in order, and how many each word has: see ``_head``."""
        if not self.splits or not len(words):
            return words, 1
        letters = pc.ascii_rtrim(words, characters=string.punctuation)
        apart = pc.and_not(pc.utf8_is_alpha(letters), pc.ends_with(letters, "İ"))
        words = pc.if_else(apart, pc.ascii_lower(words), words)
        heads = pc.binary_length(pc.if_else(apart, letters, words)).to_numpy()
        _, offsets, data = words.buffers()
        begins = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1]
        cuts = np.empty(2 * len(words) + 1, np.int32)
        cuts[::2], cuts[1::2] = begins, begins[:-1] + heads
        return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), data), 2


def _readable(texts: list[bytes]) -> pa.StringArray:
    """The texts as strings, with a replacement character for what is not UTF-8."""
    try:
        return pa.array(texts, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in texts], pa.string())


@cache
def piece_counts(path: str) -> WordTable:
    """This worker's table of word -> number of pieces."""
    return WordTable(path, len)


@cache
def piece_ids(path: str) -> WordTable:
    """This worker's table of word -> piece ids as little-endian 32-bit integers."""
    return WordTable(path, lambda ids: struct.pack(f"<{len(ids)}I", *ids))
