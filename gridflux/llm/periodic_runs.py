"""Stretches of a text that repeat themselves at once, such as looped log lines or generated babble.

Periods are handled by scale, from a power of two up to the next. For every scale a document is cut into
overlapping tiles around regular boundaries, close enough that each run crosses one. Tiles are solved on
their own, on any executor: Z-functions of the words after and before the boundary say how far each
period holds to both sides. The fragments are then brought together by document and period and stitched,
so a run of any length is found whole although no task looks at all of it.

Only tiles that may hold a run are made. In a run, every five words recur within one period, so a tile is
needed only near stretches in which that is so; ordinary prose has none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.corpus import byte_chunks, staged

LEAST_WORDS = 6
LEAST_TIMES = 4  # a run repeats its period at least so often
GRAM = 5  # words; a run matches itself one period later on at least so many

RUNS = "array<struct<start:long,period:long,length:long>>"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _matching(period: int) -> int:
    """Words of the shortest run of a period that equal the word one period later."""
    return max(LEAST_WORDS, LEAST_TIMES * period) - period


def _recurrence(codes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where five words occur again later in their document, and how far away at the least."""
    if len(codes) <= GRAM:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    n = len(codes) - GRAM + 1
    grams = np.zeros(n, np.uint64)
    for at in range(GRAM):
        grams = grams * _MULTIPLIER + codes[at : at + n].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    here, later = order[:-1], order[1:]
    again = (grams[here] == grams[later]) & (document[here] == document[later + GRAM - 1])
    at, distance = here[again], (later - here)[again]
    sort = np.argsort(at)
    return at[sort], distance[sort]


def _tiles(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, dict]]:
    """(document, tile) for all texts of a chunk; ``starts`` has each one's first word and the end."""
    document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    places, distances = _recurrence(codes, document)
    scale = 1
    while len(places) and LEAST_TIMES * scale <= np.diff(starts).max():
        close = places[distances < 2 * scale]
        ends = np.flatnonzero(np.diff(close, append=-1) != 1)
        firsts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
        enough = ends - firsts + 1 >= _matching(scale) - GRAM + 1
        step = _matching(scale)
        for first, last in zip(close[firsts[enough]].tolist(), close[ends[enough]].tolist(), strict=True):
            own = int(document[first])
            low, high = int(starts[own]), int(starts[own + 1])
            for around in range(low + -(-(first - low) // step) * step, last + GRAM, step):
                begin, end = max(low, around - step), min(high, around + step + 2 * scale)
                yield own, {
                    "scale": scale, "around": around - low, "begin": begin - low,
                    "codes": codes[begin:end].tobytes(),
                }
        scale *= 2


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their words joined by single spaces, and the tiles that may hold runs."""
    for batch in batches:
        for first, texts in byte_chunks(batch):
            numbers = defaultdict(count().__next__)
            split = [text.split() for text in texts]
            starts = np.cumsum([0, *map(len, split)])
            codes = np.fromiter(
                (numbers[word] for words in split for word in words), np.int32, int(starts[-1])
            )
            tiles: list[list[dict]] = [[] for _ in texts]
            for own, tile in _tiles(codes, starts):
                tiles[own].append(tile)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").slice(first, len(texts)),
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(map(b" ".join, split), pa.binary()).cast(pa.string()),
                    pa.array(tiles, _TILES),
                ],
                ["row", "doc_id", "text", "tiles"],
            )


_TILES = pa.list_(
    pa.struct([("scale", pa.int64()), ("around", pa.int64()), ("begin", pa.int64()), ("codes", pa.binary())])
)
_CUT = "row long, doc_id long, text string, tiles array<struct<scale:long,around:long,begin:long,codes:binary>>"


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those from the start."""
    found = [len(values)] + [0] * (len(values) - 1)
    left = right = 0
    for at in range(1, len(values)):
        length = min(right - at, found[at - left]) if at < right else 0
        while at + length < len(values) and values[length] == values[at + length]:
            length += 1
        found[at] = length
        if at + length > right:
            left, right = at, at + length
    return found


def fragments(tile: list[int], around: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, end) of the words around a boundary that equal the word one period later."""
    reach = min(len(tile), around + 2 * scale)
    onward = z_function(tile[around:])
    backward = z_function([*tile[:around][::-1], -1, *tile[:reach][::-1]])
    for period in range(scale, min(2 * scale, len(tile) - around)):
        if onward[period]:
            back = backward[reach + 1 - period] if around else 0
            first, end = around - back, around + onward[period]
            if first == 0 or end + period == len(tile) or end - first >= _matching(period):
                yield period, first, end


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            begin = row["begin"]
            tile = np.frombuffer(row["codes"], np.int32).tolist()
            for period, first, end in fragments(tile, row["around"] - begin, row["scale"]):
                found.append((row["row"], period, begin + first, begin + end))
        columns = np.array(found, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "period", "first", "end"])


def _stitched(parts: DataFrame) -> DataFrame:
    """Runs of every row from fragments (row, period, first, end): row, runs."""
    ordered = Window.partitionBy("row", "period").orderBy("first", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        parts.withColumn("fresh", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("fresh").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "run").agg(F.min("first").alias("start"), F.max("end").alias("end"))
        .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
        .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_TIMES * F.col("period")))
    )
    # The multiples of a run's period hold over the same words.
    least = runs.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    return least.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that a run repeats."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            words = text.as_py().split(" ")
            depth = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py():
                depth[run["start"] + run["period"]] += 1
                depth[run["start"] + run["length"]] -= 1
            kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()
            texts.append(" ".join(map(words.__getitem__, kept)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.string())],
            ["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs in each text, and the text with every run cut down to its first period.

    One row per row of ``docs`` (doc_id, text): doc_id, runs (start, period and length in words, ordered)
    and collapsed (the kept words, joined by one space). A run is a stretch of at least six words that
    repeats its smallest period four times or more and cannot be extended. Words are cut at ASCII white
    space. A null or empty text has no runs and collapses to an empty text; repeated rows and null ids are
    kept; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    cut = staged(rows.mapInArrow(_cut, _CUT), "periodic-runs")
    tiled = F.size("tiles") > 0
    tiles = cut.where(tiled).select("row", F.explode("tiles").alias("tile")).select("row", "tile.*")
    parts = tiles.repartition("row", "scale", "around").mapInArrow(
        _solve, "row long, period long, first long, end long"
    )
    none = F.array().cast(RUNS)
    found = cut.where(tiled).select("row", "doc_id", "text").join(_stitched(parts), "row", "left")
    repeating = found.select("doc_id", "text", F.coalesce("runs", none).alias("runs")).mapInArrow(
        _collapse, f"doc_id long, runs {RUNS}, collapsed string"
    )
    return cut.where(~tiled).select("doc_id", none.alias("runs"), F.col("text").alias("collapsed")).union(repeating)


def run_digests(found: DataFrame) -> DataFrame:
    """Comparable summary of ``periodic_runs``: number of runs, the longest one, and SHA-256 digests."""
    longest = F.element_at(
        F.sort_array(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))), 1
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.when(F.size("runs") > 0, longest))
    length, start, period = (F.col("best")[name] for name in ("col1", "start", "period"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), (-length).alias("length"),
        period.alias("period"), F.floor(-1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
