"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over a window of words. Only the kept positions are hashed, so a window still
matches when words at ignored positions were changed. The masks together find every passage of
``MIN_OVERLAP`` with up to three changed words, wherever they are, and most passages with more. Equal
hashes of a test item and a document put the two texts side by side, and the words around the hit
are compared one by one, changed words counting against equal ones. Everything is a column
expression or a join, so it all runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.corpus import staged, table, text_of

#: 1: hashed, 0: ignored. One changed word in 12, any two in 14 and any three in 16 leave one mask
#: intact in one of the windows; these are the shortest stretches in which so many changes still make
#: ``MIN_OVERLAP``.
MASKS = (
    "101101101101", "110110110110", "011011011011",
    "111000101011", "100111010011", "110101000111", "110010111001",
)
#: Equal words less changed words that make an overlap.
MIN_OVERLAP = 10
#: Seeds of test items that are broadcast at once; a larger benchmark is searched in blocks.
BROADCAST_SEEDS = 200_000


def _words() -> Column:
    """Hashes of the lower-case runs of letters, marks and digits; the first and last may be empty."""
    words = F.split(F.lower(text_of()), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, keep: list[str], masks: tuple[str, ...]) -> DataFrame:
    """One row per window and mask of ``texts`` (words, ...): at, seed and the columns ``keep``."""
    span = len(masks[0])
    last = F.size("words") - span
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    windows = texts.select(*keep, "words", F.explode(starts).alias("at"))
    word = lambda i: F.get("words", F.col("at") + i)
    hashes = [
        F.xxhash64(F.lit(number), *(word(i) for i, kept in enumerate(mask) if kept == "1"))
        for number, mask in enumerate(masks)
    ]
    return windows.select("*", F.explode(F.array(*hashes)).alias("seed"))


def _overlap(ours: Column, theirs: Column) -> Column:
    """The most that equal words exceed changed ones in any stretch of two aligned texts."""
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(seen: Column, equal: Column) -> Column:
        run = F.greatest(F.lit(0), seen["run"] + F.when(equal, 1).otherwise(-1))
        return F.struct(run.alias("run"), F.greatest(seen["best"], run).alias("best"))

    equal = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.aggregate(equal, start, step, lambda seen: seen["best"])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    min_overlap: int = MIN_OVERLAP,
) -> DataFrame:
    """Pairs of a document and a test item that share a passage, a few changed words allowed.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns distinct (doc_id, item_id)
    with overlap, the equal less the changed words of the best stretch, and first_word, where the
    item's start falls in the document (negative if its head is missing). Texts with fewer words than
    a mask is long, null and empty ones included, are too short to tell a leak from chance and match
    nothing. Repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _words().alias("words"))
    seeds = _seeds(items.distinct(), ["item_id"], masks).select(
        "item_id", F.col("words").alias("item_words"), F.col("at").alias("item_at"), "seed"
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words().alias("words"))
    windows = _seeds(texts, ["doc_id"], masks)
    blocks = -(-seeds.count() // BROADCAST_SEEDS) or 1
    block = F.pmod(F.xxhash64("item_id", "item_at"), F.lit(blocks))
    first = F.col("at") - F.col("item_at")
    length = F.size("item_words")
    ours = F.slice("words", F.greatest(first, F.lit(0)) + 1, length + F.least(first, F.lit(0)))
    theirs = F.slice("item_words", F.greatest(-first, F.lit(0)) + 1, length)
    aligned = [
        # one row for all hits that put the two texts side by side in the same way
        windows.join(F.broadcast(seeds.where(block == number)), "seed")
        .select("doc_id", "item_id", first.alias("first"), ours.alias("ours"), theirs.alias("theirs"))
        .distinct()
        for number in range(blocks)
    ]
    return (
        staged(reduce(DataFrame.union, aligned), "aligned-passages")
        .withColumn("overlap", _overlap(F.col("ours"), F.col("theirs")))
        .where(F.col("overlap") >= min_overlap)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("overlap", (-F.col("first")).alias("back"))).alias("best"))
        .select(
            "doc_id", "item_id",
            F.col("best.overlap").alias("overlap"), (-F.col("best.back")).alias("first_word"),
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``, all columns unchanged."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")


def leaked_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, to keep evaluation honest."""
    return find_leaks(table(spark, data_root, "documents"), table(spark, data_root, "benchmark"))
