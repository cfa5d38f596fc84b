"""Best-fit packing of documents into fixed-length training sequences.

Lengths are at most one sequence, so their histogram has a fixed number of rows however large the
corpus is. The plan is made on that histogram by exact complements: the gap that the longest
remaining piece leaves is looked up among single lengths, sums of two and sums of three, and a match
is consumed as often as all its lengths are available. What has no exact complement is packed best
fit. Pieces then take the planned places by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.llm.corpus import byte_chunks, staged, table
from gridflux.llm.wordpieces import piece_ids

SEQUENCE_TOKENS = 2048
#: Bytes of text cut at once. Split words and their pieces take many times that memory.
CUT_BYTES = 2 << 20
END_ID = 0


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than ``size`` tokens.

    Every text gets one closing ``END_ID``, so an empty or null text is a piece of one token. Rows:
    doc_id, piece, start, length, ids_crc32, and the task that made the piece (part) with the
    piece's number among that task's pieces of equal length (nth).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_ids(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for first, texts in byte_chunks(batch, size=CUT_BYTES):
                run, begins = table.of_texts(texts)
                for at, span in enumerate(pairwise(begins), first):
                    ids = bytes(run[slice(*span)]) + end
                    for piece, begin in enumerate(range(0, len(ids), 4 * size)):
                        part_ids = ids[begin : begin + 4 * size]
                        length = len(part_ids) // 4
                        rows.append(
                            (at, piece, begin // 4, length, zlib.crc32(part_ids), seen[length])
                        )
                        seen[length] += 1
            at, *columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(at)),
                    pa.array(columns[0], pa.int32()),
                    *map(pa.array, columns[1:]),
                    pa.array(np.full(len(at), part), pa.int32()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"],
            )

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long, nth long, part int"
    )
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, schema)


def plan_sequences(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (how many sequences, lengths in each) that hold every piece of ``histogram``."""
    free = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        free[length] = count
    plan: list[tuple[int, tuple[int, ...]]] = []
    left: list[int] = []
    for longest in range(size, 0, -1):
        while free[longest]:
            found = _complement(free, longest, size - longest)
            if found is None:
                left.append(longest)
                break
            lengths = (longest, *found)
            times = min(int(free[n]) // k for n, k in Counter(lengths).items())
            for n in lengths:
                free[n] -= times
            plan.append((times, lengths))
    return plan + _best_fit({n: int(free[n]) for n in left}, size)


def _pair(free: np.ndarray, total: int, taken: tuple[int, ...]) -> tuple[int, int] | None:
    """Two available lengths that sum to ``total``, the larger one as large as possible."""
    if total < 2:
        return None
    rest = free
    if taken:
        rest = free.copy()
        for n in taken:
            rest[n] -= 1
    low = rest[1 : total // 2 + 1] > 0
    high = rest[total - 1 : total - 1 - len(low) : -1] > 0
    both = low & high
    if total % 2 == 0 and rest[total // 2] < 2:
        both[-1] = False
    at = int(both.argmax())
    return (total - at - 1, at + 1) if both[at] else None


def _complement(free: np.ndarray, longest: int, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill ``gap`` exactly, besides one ``longest``."""
    if gap == 0:
        return ()
    if free[gap] > (gap == longest):
        return (gap,)
    if pair := _pair(free, gap, (longest,)):
        return pair
    for third in range(min(gap - 2, longest), 0, -1):
        if free[third] > (third == longest) and (
            pair := _pair(free, gap - third, (longest, third))
        ):
            return (third, *pair)
    return None


def _best_fit(rest: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit, longest first, over groups of equally filled sequences."""
    open_by_gap: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(rest, reverse=True):
        count = rest[length]
        while count:
            gap = min((g for g, held in open_by_gap.items() if g >= length and held), default=None)
            if gap is None:
                each = min(size // length, count)
                used, lengths, room = count // each, (length,) * each, size - each * length
                count -= used * each
            else:
                times, lengths = open_by_gap[gap].pop()
                used = min(times, count)
                if times > used:
                    open_by_gap[gap].append((times - used, lengths))
                lengths, room = (*lengths, length), gap - length
                count -= used
            open_by_gap[room].append((used, lengths))
    return [group for held in open_by_gap.values() for group in held]


def _places(plan: list[tuple[int, tuple[int, ...]]], size: int) -> dict[str, np.ndarray]:
    """Runs of places by (length, rank): where each starts, its first sequence and its offset."""
    rank = np.zeros(size + 1, np.int64)
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    rows.sort()
    length, first, sequences, offsets = np.array(rows, np.int64).reshape(-1, 4).T.copy()
    return {"length": length, "first": first, "sequence": sequences, "offset": offsets}


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``cut_pieces`` its sequence_id and offset.

    ``pieces`` must read the same on each use (a written table). Pieces of equal length are
    interchangeable; ties go by task and then by order within the task.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    histogram = dict(
        pieces.groupBy("length").count().collect()  # at most ``size`` rows
    )
    places = _places(plan_sequences(histogram, size), size)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rank and length in one ascending key; a rank stays below 2**50
        keys = (places["length"] << 50) + places["first"]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 50) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:5],
                    pa.array(places["sequence"][at] + rank - places["first"][at]),
                    pa.array(places["offset"][at]),
                ],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(offsets, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("earlier") + F.col("nth")).alias("rank"),
    )
    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long, "
        "sequence_id long, offset long"
    )
    return ranked.mapInArrow(seat, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents longer than a sequence are cut. Null and empty texts hold the closing id alone;
    repeated rows are packed each; other columns are ignored; an empty table gives no rows.
    """
    return pack(staged(cut_pieces(docs, tokenizer, size), "pieces"), size)


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, data_root, "documents"), tokenizer)
