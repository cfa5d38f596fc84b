"""Toxicity scores from a learned lexicon, misspellings included.

Terms that stand out in labelled toxic texts form a trie. A word is matched against all terms at once
by a Levenshtein automaton that runs over the trie, so ``idiiot`` finds ``idiot``; the combined
automaton is made deterministic as words ask for it. The words around a match then tell a quotation or
a remark about the term from abuse, and a logistic curve turns a text's evidence into a score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.corpus import staged, table, text_of

#: Labelled rows that the lexicon and the curve are fitted on at most.
FIT_ROWS = 40_000
#: Terms in the lexicon at most.
MAX_TERMS = 5_000
#: How much more common a term is in toxic than in other texts, and its least share of toxic texts.
MIN_LIFT, MIN_SHARE = 40, 0.01
#: Shorter terms must match exactly.
FUZZY_LENGTH = 5
FUZZY_WEIGHT = 0.6
#: Words on either side of a match that are looked at.
CONTEXT = 4
QUOTES = "\"'“”„‘’«»`"
#: Words that speak about a term instead of using it, and what is left of the match then.
REPORTING = {
    "word", "words", "term", "slur", "insult", "called", "calling", "quote", "quoted", "said",
    "wrote", "means", "definition",
}
REPORTED_WEIGHT = 0.2
#: Words that aim a term at somebody.
ADDRESSING = {"you", "your", "you're", "youre", "u", "such", "stupid", "fucking"}
ADDRESSED_WEIGHT = 1.5
_EDGES = ".,;:!?()[]{}*%$&#|<>…" + QUOTES


class LexiconAutomaton:
    """Words within one edit of a lexicon term.

    A state is a set of (trie node, edits so far). Transitions are computed when first taken and
    kept, so a word costs one lookup per character and most words end after a few.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term_length: list[int] = [0]  # of the term that ends here, 0 for none
        for term in terms:
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.term_length.append(0)
                node = self.children[node][char]
            self.term_length[node] = len(term)
        self.ids: dict[frozenset, int] = {frozenset(): 0}
        self.states: list[frozenset] = [frozenset()]
        self.steps: list[dict[str, int]] = [{}]
        self.weights: list[float] = [0.0]
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        # a term's letter that the word leaves out costs an edit
        skipped = {(child, 1) for node, edits in reached if not edits
                   for child in self.children[node].values()}
        state = frozenset(reached | skipped)
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            ends = [(edits, self.term_length[node]) for node, edits in state]
            exact = any(length and not edits for edits, length in ends)
            fuzzy = any(length >= FUZZY_LENGTH for _, length in ends)
            self.weights.append(1.0 if exact else FUZZY_WEIGHT if fuzzy else 0.0)
        return self.ids[state]

    def _step(self, state: int, char: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if char in self.children[node]:
                reached.add((self.children[node][char], edits))
            if not edits:
                reached.add((node, 1))  # a letter too many
                reached.update((child, 1) for child in self.children[node].values())
        self.steps[state][char] = target = self._state(reached)
        return target

    def weight(self, word: str) -> float:
        """1 for a term, ``FUZZY_WEIGHT`` within one edit of a long one, else 0."""
        state = self.start
        for char in word:
            following = self.steps[state].get(char)
            state = self._step(state, char) if following is None else following
            if not state:
                return 0.0
        return self.weights[state]


class _Matches(dict):
    """Word -> weight of its match, found once per distinct word."""

    LIMIT = 500_000

    def __init__(self, automaton: LexiconAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = found = self.automaton.weight(word.strip(_EDGES))
        return found


@dataclass
class ToxicityModel:
    """A lexicon and the curve over (log evidence, log evidence per hundred words, 1)."""

    terms: list[str]
    curve: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])

    @cached_property
    def _matches(self) -> _Matches:
        return _Matches(LexiconAutomaton(self.terms))

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "curve": self.curve}

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Weighted matches in a text, in all and per hundred words."""
        words = (text or "").lower().split()
        weights = list(map(self._matches.__getitem__, words))
        if not any(weights):
            return 0.0, 0.0
        total = sum(
            weight * self._context(words, at) for at, weight in enumerate(weights) if weight
        )
        return total, 100 * total / len(words)

    @staticmethod
    def _context(words: list[str], at: int) -> float:
        around = [w.strip(_EDGES) for w in words[max(0, at - CONTEXT) : at + CONTEXT + 1]]
        quoted = words[at][0] in QUOTES and words[at].rstrip(".,;:!?)")[-1] in QUOTES
        if quoted or not REPORTING.isdisjoint(around):
            return REPORTED_WEIGHT
        return ADDRESSED_WEIGHT if not ADDRESSING.isdisjoint(around) else 1.0

    def features(self, texts: pd.Series) -> np.ndarray:
        found = np.array([self.evidence(text) for text in texts], float).reshape(-1, 2)
        return np.column_stack([np.log1p(found), np.ones(len(found))])

    def scores(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.curve), -30, 30)))


def _fitted_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> list[float]:
    """Ridge logistic regression by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - y) + ridge * beta
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta -= np.linalg.solve(bend, slope)
    return beta.tolist()


def fit_toxicity(labelled: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic 0/1), at most ``rows`` of them, drawn by text hash.

    Equal texts count once. Rows without a label are left out. Without any toxic or any other text
    every score is the share of toxic texts.
    """
    sample = staged(
        labelled.where("toxic is not null")
        .select(F.lower(text_of()).alias("text"), "toxic", F.xxhash64(text_of()).alias("draw"))
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(rows)
        .repartition("draw"),
        "toxicity-sample",
    )
    totals = sample.agg(F.count("*").alias("all"), F.sum("toxic").alias("toxic")).first()
    n_toxic, n_clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    if not n_toxic or not n_clean:
        prior = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        return ToxicityModel([], [0.0, 0.0, math.log(prior / (1 - prior))])
    word = F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{M}\p{N}'-]+"))).alias("term")
    terms = (
        sample.select("toxic", word)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .withColumn("lift", F.col("toxic") / n_toxic / ((F.col("clean") + 0.5) / n_clean))
        .where((F.length("term") > 2) & (F.col("lift") >= MIN_LIFT))
        .where(F.col("toxic") >= max(3, MIN_SHARE * n_toxic))
        .orderBy(F.desc("toxic"), "term")
        .limit(MAX_TERMS)
    )
    model = ToxicityModel([row["term"] for row in terms.collect()])

    def features(batches):
        for batch in batches:
            x = model.features(batch["text"])
            yield pd.DataFrame({"total": x[:, 0], "share": x[:, 1], "toxic": batch["toxic"]})

    seen = sample.select("text", "toxic").mapInPandas(
        features, "total double, share double, toxic double"
    ).toPandas()  # three numbers for each of at most ``rows`` rows
    x = np.column_stack([seen["total"], seen["share"], np.ones(len(seen))])
    model.curve = _fitted_curve(x, seen["toxic"].to_numpy())
    return model


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text column from 0 to 1; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def training_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Labelled texts outside the held-out fifth, at most ``rows`` different ones, drawn by text hash.

    The draw needs ids and hashes only; the texts of the drawn ids are then picked out where they lie.
    """
    known = labels.select("doc_id", "toxic").where("toxic is not null").distinct()
    hashed = docs.where(~held_out()).select("doc_id", F.xxhash64(text_of()).alias("draw"))
    drawn = hashed.join(known, "doc_id").dropDuplicates(["draw"]).orderBy("draw").limit(rows)
    drawn = staged(drawn.select("doc_id", "toxic"), "toxicity-draw")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # ``rows`` rows at most


def held_out() -> Column:
    """One document in five, by its id, is kept for evaluation."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged."""
    return docs.where(toxicity_score(model) < threshold)


def document_toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = table(spark, data_root, "documents")
    model = fit_toxicity(training_labels(docs, table(spark, data_root, "labels")))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
