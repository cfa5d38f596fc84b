"""Katz backoff language model over words, stored in partitioned tables.

A token's probability given the word before it is its discounted count after that word. Pairs that
training never saw back off to the token's own discounted probability, and tokens that it never saw to
the probability left for unknown words. Good-Turing estimates say how much is taken from counts up to
five, and the backoff weight of each word hands out exactly what was taken, so that the probabilities
after any word sum to one.

Pair counts live in parts by the hash of the first word; those of very frequent first words are spread
over all parts. Documents send their pairs to the parts and get back sums of logarithms. Pairs travel as
sorted, compressed blocks, a few bytes each.

Texts are split into words once. Counting and scoring read the tokens from compressed blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridflux.llm.corpus import byte_chunks, staged, table
from gridflux.llm.shingles import mixed

#: Counts above this are reliable and stay as they are.
RELIABLE = 5
#: First words with more than this share of all tokens, at most a thousand, are spread over the parts.
FREQUENT_SHARE = 0.001
#: The closing token of a text, which is also the context of the next text's first word.
END = np.uint64(0)
#: Bytes of text in a block of tokens, and blocks whose counts are added up before they travel.
BLOCK_BYTES, SUMMED_BLOCKS = 8 << 20, 3
_WORD_BITS = np.uint64(32)
_LOW = np.uint64(2**32 - 1)


def discounts(frequencies: np.ndarray) -> np.ndarray:
    """What remains of a count r = 0..RELIABLE+1, given how many things were seen r times each.

    Katz's Good-Turing discounts; where the estimates make no sense, as on tiny corpora, each count
    loses one half instead.
    """
    n = np.asarray(frequencies, float)
    r = np.arange(1, RELIABLE + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        kept = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        found = ((r + 1) * n[2 : RELIABLE + 2] / (r * n[1 : RELIABLE + 1]) - kept) / (1 - kept)
    if not np.all((found > 0) & (found < 1)):
        found = (r - 0.5) / r
    return np.concatenate([[1.0], found, [1.0]])


def _seen_often(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[: RELIABLE + 2]


@dataclass
class Vocabulary:
    """Training tokens by sorted hash, with their counts. An id is a place here plus one, 0 unknown."""

    hashes: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.total = int(self.counts.sum())
        share = discounts(_seen_often(self.counts))[np.minimum(self.counts, RELIABLE + 1)]
        known = share * self.counts / max(1, self.total)
        # if nothing was discounted, unknown words get the weight of half a token
        left = 1 - known.sum()
        if left < 1e-12:
            left = 0.5 / (self.total + 0.5)
            known = known * (1 - left)
        #: Probability of each id on its own.
        self.alone = np.concatenate([[left], known])
        #: Count of each id.
        self.seen = np.concatenate([[0], self.counts])

    def ids_of(self, values: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(values), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, values), len(self.hashes) - 1)
        return np.where(self.hashes[at] == values, at + 1, 0)

    @cached_property
    def end(self) -> int:
        return int(self.ids_of(np.array([END]))[0])

    def __getstate__(self) -> dict:
        return {"hashes": self.hashes, "counts": self.counts}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)


@dataclass
class Tokens:
    """One block: distinct token hashes in order, the place of each text's tokens among them, and where
    each text starts. A closing token ends every text."""

    hashes: np.ndarray
    places: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        lower = pc.ascii_lower(pa.array(texts, pa.binary()).view(pa.string()))
        split = pc.ascii_split_whitespace(lower)
        coded = split.values.dictionary_encode()
        words = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        found = coded.indices.to_numpy()
        blank = np.fromiter(map(len, words), np.int64, len(words)) == 0  # before or after white space
        real = ~blank[found]
        ends = np.r_[0, np.cumsum(real)][split.offsets.to_numpy()[1:]] + np.arange(1, len(texts) + 1)
        places = np.zeros(ends[-1], np.uint32)
        inside = np.ones(len(places), bool)
        inside[ends - 1] = False
        places[inside] = found[real] + 1
        hashes = np.fromiter(chain([int(END)], map(xxh3_64_intdigest, words)), np.uint64, len(words) + 1)
        hashes[1:][blank] = END  # so that every hash has a token
        hashes, order = np.unique(hashes, return_inverse=True)
        return cls(hashes, order.astype(np.uint32)[places], np.r_[0, ends[:-1]])

    def ids(self, vocabulary: Vocabulary) -> np.ndarray:
        return vocabulary.ids_of(self.hashes)[self.places]


def tokenize(docs: DataFrame) -> DataFrame:
    """Blocks of ``Tokens`` of all ``docs`` (doc_id, row, text), with each text's doc_id and row."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_chunks(batch, size=BLOCK_BYTES):
                tokens = Tokens.of(texts)
                own = batch.slice(first, len(texts))
                columns = [
                    pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays([own.column(name)]))
                    for name in ("doc_id", "row")
                ]
                packed = [pa.array([_packed(a)]) for a in (tokens.hashes, tokens.places, tokens.starts)]
                yield pa.RecordBatch.from_arrays([*columns, *packed], ["doc_id", "row", *_TOKENS])

    schema = "doc_id array<bigint>, row array<bigint>, hashes binary, places binary, starts binary"
    return staged(docs.select("doc_id", "row", "text").mapInArrow(split, schema), "tokens")


_TOKENS = ["hashes", "places", "starts"]


def _tokens(batch: pa.RecordBatch) -> Iterator[Tokens]:
    for hashes, places, starts in zip(*map(batch.column, _TOKENS), strict=True):
        yield Tokens(
            _unpacked(hashes.as_py(), np.uint64), _unpacked(places.as_py(), np.uint32),
            _unpacked(starts.as_py(), np.int64),
        )


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same blocks, ``SUMMED_BLOCKS`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SUMMED_BLOCKS):
            yield batch.slice(at, SUMMED_BLOCKS)


def fit_vocabulary(tokens: DataFrame) -> Vocabulary:
    """Count every token of the blocks ``tokens``, closing tokens included.

    The vocabulary is held by the driver and each worker, at 12 bytes a distinct word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            words, counts = _summed([(own.hashes, np.bincount(own.places)) for own in _tokens(batch)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"]
            )

    counted = tokens.select(_TOKENS).mapInArrow(count, "word long, n long")
    found = counted.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], found["n"].to_numpy()[order])


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of several (values, counts), with their counts added up."""
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    values, counts = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(values)
    values, starts = np.unique(values[order], return_index=True)
    return values.astype(np.uint64), np.add.reduceat(counts[order], starts)


def _packed(values: np.ndarray) -> bytes:
    """Integers as differences, byte by byte, compressed."""
    steps = np.diff(values, prepend=values[:1] * 0)
    planes = steps.view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


@dataclass
class PairParts:
    """Which part holds a pair of ids, packed as first << 32 | second."""

    parts: int
    frequent: np.ndarray

    def sorted_by_part(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of ``pairs`` by part and value, and the part of each in that order."""
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = pairs >> _WORD_BITS
        own = first.copy()
        begin = np.searchsorted(first, self.frequent)
        for start, end in zip(begin, np.searchsorted(first, self.frequent, side="right"), strict=True):
            own[start:end] = pairs[start:end]
        part = mixed(own) % np.uint64(self.parts)
        by_part = np.argsort(part.astype(np.min_scalar_type(self.parts)), kind="stable")
        return order[by_part], part[by_part].astype(np.int64)


def _pairs(vocabulary: Vocabulary, tokens: Tokens) -> np.ndarray:
    """Pairs of ids of all texts in order; the closing token before a text is its context."""
    second = tokens.ids(vocabulary).astype(np.uint64)
    return (np.roll(second, 1) << _WORD_BITS) | second


def _blocks(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(part)], strict=True):
        yield int(part[start]), slice(start, end)


@dataclass
class KatzModel:
    """A vocabulary, the written table of pair counts (part, pairs, counts) and global figures."""

    vocabulary: object  # a Spark broadcast of a Vocabulary
    pairs: DataFrame
    layout: PairParts
    discount: np.ndarray
    backoff: dict[int, float]  # of the frequent first words
    spent: np.ndarray  # frequent first words whose counts were all reliable

    def part(self, pairs: np.ndarray, counts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """P(second | first) of pairs of one part, given its sorted ``pairs`` and their counts."""
        vocabulary = self.vocabulary.value
        weights = np.ones(len(vocabulary.alone))
        if len(pairs):
            first, starts, each = np.unique(pairs >> _WORD_BITS, return_index=True, return_counts=True)
            kept = self.discount[np.minimum(counts, RELIABLE + 1)] * counts
            alone = vocabulary.alone[(pairs & _LOW).astype(np.int64)]
            total = vocabulary.seen[first.astype(np.int64)].astype(float)
            left = total - np.add.reduceat(kept, starts)
            weights[first.astype(np.int64)] = _backoff(left, total, 1 - np.add.reduceat(alone, starts))
            # what one part holds of a frequent word says nothing about the word as a whole
            spent = (left < 1e-9) & ~np.isin(first, self.layout.frequent) | np.isin(first, self.spent)
            known = kept / np.repeat(total + spent, each)
        for word, value in self.backoff.items():
            weights[word] = value

        def probabilities(asked: np.ndarray) -> np.ndarray:
            found = weights[(asked >> _WORD_BITS).astype(np.int64)]
            found *= vocabulary.alone[(asked & _LOW).astype(np.int64)]
            if len(pairs):
                at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
                hit = pairs[at] == asked
                found[hit] = known[at[hit]]
            return found

        return probabilities

    def probabilities(self, pairs: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """P(second | first) of ``asked`` pairs from one part's sorted ``pairs`` and their counts."""
        return self.part(pairs, counts)(asked)


def _backoff(left, total, unseen):
    """Weight that hands ``left`` of ``total`` counts to continuations with probability ``unseen``.

    A word whose counts were all reliable gives up the weight of one more count.
    """
    none = left < 1e-9
    return np.where(none, 1.0, left) / (total + none) / np.maximum(unseen, 1e-300)


def fit_katz(docs: DataFrame) -> KatzModel:
    """Train on all of ``docs`` (text). Null texts count as empty, repeated rows as often as they come."""
    none = F.lit(None).cast("long")
    return fit_tokens(tokenize(docs.select(none.alias("doc_id"), none.alias("row"), "text")))


def fit_tokens(tokens: DataFrame) -> KatzModel:
    """Train on all texts of the blocks ``tokens``."""
    spark = tokens.sparkSession
    vocabulary = fit_vocabulary(tokens)
    shared = spark.sparkContext.broadcast(vocabulary)
    frequent = np.flatnonzero(vocabulary.seen > FREQUENT_SHARE * vocabulary.total).astype(np.uint64)
    layout = PairParts(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            found = np.concatenate([_pairs(shared.value, own) for own in _tokens(batch)])
            pairs, counts = np.unique(found, return_counts=True)
            order, part = layout.sorted_by_part(pairs)
            rows = [
                (p, _packed(pairs[order[at]]), _packed(counts[order[at]]))
                for p, at in _blocks(part)
            ]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["part", "pairs", "counts"])

    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        pairs = np.concatenate([_unpacked(b, np.uint64) for b in blocks["pairs"]])
        counts = np.concatenate([_unpacked(b, np.int64) for b in blocks["counts"]])
        order = np.argsort(pairs)
        pairs, starts = np.unique(pairs[order], return_index=True)
        counts = np.add.reduceat(counts[order], starts)
        return pd.DataFrame(
            {"part": [key[0]], "pairs": [_packed(pairs)], "counts": [_packed(counts)]}
        )

    schema = "part long, pairs binary, counts binary"
    merged = tokens.select(_TOKENS).mapInArrow(count, schema).groupBy("part").applyInPandas(merge, schema)
    pairs = staged(merged, "pair-counts")

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Types by count over everything (first = -1) and after each frequent word."""
        for batch in batches:
            for data, numbers in zip(batch["pairs"], batch["counts"], strict=True):
                own, counts = _unpacked(data, np.uint64), _unpacked(numbers, np.int64)
                first = own >> _WORD_BITS
                rows = [(-1, *_seen_often(counts), 0.0)]
                for word in np.intersect1d(first, frequent):
                    at = slice(*np.searchsorted(first, [word, word + np.uint64(1)]))
                    alone = shared.value.alone[(own[at] & _LOW).astype(np.int64)].sum()
                    rows.append((int(word), *_seen_often(counts[at]), alone))
                yield pd.DataFrame(rows, columns=names)

    names = ["first", *(f"n{r}" for r in range(RELIABLE + 2)), "alone"]
    types = ", ".join(f"{name} {'double' if name == 'alone' else 'long'}" for name in names)
    sums = [F.sum(name).alias(name) for name in names[1:]]
    found = pairs.mapInPandas(figures, types).groupBy("first").agg(*sums).collect()
    by_first = {row["first"]: list(row)[1:] for row in found}
    discount = discounts(by_first.pop(-1, [0] * (RELIABLE + 3))[:-1])
    lost = (1 - discount[: RELIABLE + 1]) * np.arange(RELIABLE + 1)
    left = {word: float(np.dot(lost, row[: RELIABLE + 1])) for word, row in by_first.items()}
    backoff = {
        word: float(_backoff(left[word], vocabulary.seen[word], 1 - row[-1])) for word, row in by_first.items()
    }
    spent = np.array([word for word, rest in left.items() if rest < 1e-9], np.uint64)
    return KatzModel(shared, pairs, layout, discount, backoff, spent)


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Log10 probability of every row of ``docs`` (row, text): row, score.

    ``row`` is a unique long that grows along each partition. A null or empty text is its closing token alone.
    """
    return score_tokens(tokenize(docs.select(F.col("row").alias("doc_id"), "row", "text")), model)


def score_tokens(tokens: DataFrame, model: KatzModel) -> DataFrame:
    """Log10 probability of every text of the blocks ``tokens``: row, score."""
    shared, layout = model.vocabulary, model.layout

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, numbers in zip(_tokens(batch), batch.column("row"), strict=True):
                order, part = layout.sorted_by_part(pairs := _pairs(shared.value, own))
                numbers = numbers.values.to_numpy()
                first = int(numbers[0])
                numbers = np.repeat(numbers - first, np.diff(own.starts, append=len(pairs)))[order]
                pairs = pairs[order]
                rows = [(p, first, _packed(pairs[at]), _packed(numbers[at])) for p, at in _blocks(part)]
                columns = list(map(pa.array, zip(*rows, strict=True)))
                yield pa.RecordBatch.from_arrays(columns, ["part", "batch", "pairs", "rows"])

    light = KatzModel(shared, None, layout, model.discount, model.backoff, model.spent)

    def answer(key: tuple, asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(known):
            pairs = _unpacked(known["pairs"].iloc[0], np.uint64)
            counts = _unpacked(known["counts"].iloc[0], np.int64)
        probabilities = light.part(pairs, counts)
        sums = []
        for data, numbers in zip(asked["pairs"], asked["rows"], strict=True):
            own = probabilities(_unpacked(data, np.uint64))
            rows, at = np.unique(_unpacked(numbers, np.int64), return_inverse=True)
            sums.append((_packed(rows), np.bincount(at, np.log10(own)).tobytes()))
        answered = pd.DataFrame(sums, columns=["rows", "sums"])
        return answered.assign(batch=asked["batch"].to_numpy())

    def add(key: tuple, answers: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([_unpacked(data, np.int64) for data in answers["rows"]])
        sums = np.concatenate([np.frombuffer(data) for data in answers["sums"]])
        own, at = np.unique(rows, return_inverse=True)
        return pd.DataFrame({"row": key[0] + own, "score": np.bincount(at, sums)})

    asked = tokens.select("row", *_TOKENS).mapInArrow(
        ask, "part long, batch long, pairs binary, rows binary"
    )
    return (
        asked.groupBy("part").cogroup(model.pairs.groupBy("part"))
        .applyInPandas(answer, "rows binary, sums binary, batch long")
        .groupBy("batch").applyInPandas(add, "row long, score double")
    )


def _unigram_figures(tokens: DataFrame, vocabulary: object, smoothing: float = 0.1) -> DataFrame:
    """doc_id, row, n_tokens, n_known, train_tokens and base_score, the additive unigram model."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        size = known.total + smoothing * (len(known.counts) + 1)
        value = np.log10((known.seen + smoothing) / size)
        for batch in batches:
            for at, own in enumerate(_tokens(batch)):
                ids = own.ids(known)
                lengths = np.diff(own.starts, append=len(ids))
                seen = np.add.reduceat((ids > 0).astype(np.int64), own.starts)
                base = np.add.reduceat(value[ids], own.starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[at].values, batch.column("row")[at].values, pa.array(lengths),
                        pa.array(seen), pa.array(np.full(len(lengths), known.total)), pa.array(base),
                    ],
                    ["doc_id", "row", "n_tokens", "n_known", "train_tokens", "base_score"],
                )

    schema = (
        "doc_id long, row long, n_tokens long, n_known long, train_tokens long, base_score double"
    )
    return tokens.mapInArrow(measure, schema)


def held_out():
    """One document in ten, by its id, is kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0


def scored_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Log10 probability of every document under a model of nine documents in ten."""
    docs = table(spark, data_root, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    training = tokenize(rows.where(~held_out()))
    model = fit_tokens(training)
    tokens = training.union(tokenize(rows.where(held_out())))
    figures = _unigram_figures(tokens, model.vocabulary)
    return figures.join(score_tokens(tokens, model), "row").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score",
    )
