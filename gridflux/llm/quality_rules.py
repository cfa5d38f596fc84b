"""Quality rules on documents as a short-circuit cascade.

A document is rejected by the first rule that it breaks, and later rules are not evaluated for it.
Rules are ordered by how many documents they reject per second of work, both estimated on a sample.
The order changes the cost and the name of the first broken rule, never which documents are kept.
Everything is a column expression, so the whole cascade runs inside the JVM.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.corpus import staged, table, text_of

#: Rows on which the cost and selectivity of rules are estimated, whatever the corpus size.
SAMPLE_ROWS = 2000
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``broken`` is true for documents to reject; it may read the columns of ``measured``."""

    name: str
    broken: Column


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _covered_by_repeats(windows: Column, width: int) -> Column:
    """Words inside windows that occur at least twice, from the hashes of all windows in order."""

    def repeated(pairs: Column) -> Column:
        same = lambda a, i: F.coalesce(F.get(pairs, i)["h"] == a["h"], F.lit(False))
        found = F.filter(pairs, lambda p, i: same(p, i - 1) | same(p, i + 1))
        return F.sort_array(found["at"])

    def covered(starts: Column) -> Column:
        following = lambda i: F.coalesce(F.get(starts, i + 1), F.lit(2**31 - 1))
        spans = F.transform(starts, lambda at, i: F.least(F.lit(width), following(i) - at))
        return F.aggregate(spans, F.lit(0), lambda total, n: total + n)

    places = F.sequence(F.lit(0), F.size(windows) - 1)
    pairs = F.sort_array(F.arrays_zip(windows.alias("h"), places.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _let(_let(pairs, repeated), covered)
    )


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with what the rules look at.

    n_words and word_chars (their code points); n_symbols; n_lines with a word and n_dup_lines equal
    to an earlier one; n_repeat_words inside three-word windows that occur twice or more. A null or
    empty text has none of these.
    """
    text = text_of()
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.select("doc_id", "text", words.alias("words"), lines.alias("lines"))
    hashed = split.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    h = F.col("hashes")
    windows = F.when(
        F.size(h) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(h) - 3),
            lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    return hashed.select("*", windows.alias("windows")).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0), lambda n, word: n + F.length(word))
        .cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered_by_repeats(F.col("windows"), 3).cast("long").alias("n_repeat_words"),
    )


def prose_rules() -> list[Rule]:
    """Rules that natural prose in any language passes."""
    n_words = F.col("n_words")
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    return [
        Rule("too_short", n_words < 50),
        Rule("repetitive", 100 * F.col("n_repeat_words") > 50 * n_words),
        Rule("symbols", 10 * F.col("n_symbols") > n_words),
        Rule("word_length", ~F.col("word_chars").between(2 * n_words, 15 * n_words)),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("few_letters", 2 * letters < F.col("word_chars")),
    ]


def by_rejection_per_cost(docs: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` with the cheapest rejections first, estimated on about ``rows`` rows of ``docs``."""
    total = docs.count()
    if not total:
        return rules
    sample = staged(
        docs.select("doc_id", "text").sample(fraction=min(1.0, rows / total), seed=7), "rule-sample"
    )
    value = {}
    for rule in rules:
        verdict = measured(sample).agg(F.count_if(rule.broken).alias("n"))
        verdict.first()  # compiles the plan, which is no cost of the rule
        began = time.perf_counter()
        rejected = verdict.first()["n"]
        value[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -value[rule.name])


def first_broken(rules: list[Rule]) -> Column:
    """Name of the first rule that a measured document breaks, null if it breaks none."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.broken, rule.name).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measures of every row of ``docs`` (doc_id, text), and broken_rule: null for those to keep.

    Null and empty texts are too short; repeated rows are judged each; other columns are ignored.
    """
    rules = by_rejection_per_cost(docs, rules or prose_rules())
    return measured(docs).select("*", first_broken(rules).alias("broken_rule"))


def judged_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Which documents are prose worth training on, with the measures behind the verdict."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(table(spark, data_root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        F.col("broken_rule").isNull().alias("kept"),
        "broken_rule",
    )
