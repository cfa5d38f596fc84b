"""Secrets in source code, configuration and prose.

Three fixed patterns find well-known forms. Beside them, assignments are read as name-literal pairs,
as they stand in source code and configuration: a name, ``=``, ``:`` or ``=>``, and quoted or bare
literals, joined by ``+`` or named by an earlier constant. A literal is a secret if a sensitive name
receives it, also through constants, and if it looks like a credential rather than a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.corpus import byte_chunks, table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

_OPERATOR = re.compile(r"(?<![=!<>:])(?:=>|:=|=|:)(?![=:/])")
_NAME_BEFORE = re.compile(r"""([A-Za-z_][\w.-]*)["'\]]{0,2}[ \t]*$""")
_TERM = re.compile(
    r"""[ \t]*(?:"((?:\\.|[^"\\\n])*)"|'((?:\\.|[^'\\\n])*)'|([A-Za-z0-9_$][\w+/.=$-]*))"""
)
_PLUS = re.compile(r"[ \t]*\+")
_NAME_CHARS = 128
#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0,
    "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "private": 0.6, "auth": 0.6,
    "access": 0.5, "api": 0.5, "key": 0.5, "signature": 0.5, "session": 0.4,
}
_PLACEHOLDER = re.compile(r"(?i)x{4,}|\*{3,}|change.?me|example|placeholder|your|<.*>|\$\{.*\}")
MIN_SCORE = 0.5


class Span(NamedTuple):
    """A finding in code points, end exclusive; ``value_start`` is where the secret itself begins."""

    start: int
    kind: int
    end: int
    value_start: int


def _name_score(name: str) -> float:
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    return min(1.0, sum(SENSITIVE.get(part, 0.0) for part in re.split(r"[^a-z0-9]+", parts)))


def _literal_score(value: str) -> float:
    """0 for words and placeholders, towards 1 for long values of many different characters."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.search(value):
        return 0.0
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    if kinds < 2:
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, bits / 3)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name by assignment."""
    constants: dict[str, list[tuple[int, int]]] = {}
    found = []
    for operator in _OPERATOR.finditer(text):
        at = operator.start()
        name = _NAME_BEFORE.search(text, max(0, at - _NAME_CHARS), at)
        if not name:
            continue
        literals: list[tuple[int, int]] = []
        at = operator.end()
        while term := _TERM.match(text, at):
            if term[3] and term[3] in constants:
                literals += constants[term[3]]
            else:
                literals.append(term.span(term.lastindex))
            plus = _PLUS.match(text, term.end())
            if not plus:
                break
            at = plus.end()
        literals = list(dict.fromkeys(literals))  # a constant added to itself brings nothing new
        constants[name[1]] = literals
        if score := _name_score(name[1]):
            value = "".join(text[a:b] for a, b in literals)
            if score * _literal_score(value) >= MIN_SCORE:
                found += literals
    return sorted(set(found))


def find_secrets(text: str) -> list[Span]:
    """All findings in order of start and kind. Equal kinds never overlap in the fixed patterns."""
    spans = [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [
            Span(m.start(), 0, m.end(), m.start(2))
            for m in ASSIGN.finditer(text)
            if len(m[2]) >= 6
        ]
        spans += [Span(start, 3, end, start) for start, end in assigned_secrets(text)]
    return sorted(spans)


def redacted(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """``text`` with every secret value replaced by ``mark``; names and quotes stay."""
    out, at = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= at:
            out += text[at:start], mark
        at = max(at, end)
    return "".join(out) + text[at:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[span.kind]}:{span.start}:{span.end}" for span in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Findings in every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of each fixed pattern (n_assign, n_access, n_hex), spans as
    ``kind:start:end`` joined by commas, base_spans (those of the fixed patterns alone) and
    clean_text. Null and empty texts have no findings; repeated rows are scanned each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_chunks(batch):
                rows = []
                for text in (t.decode("utf-8", "replace") for t in texts):
                    spans = find_secrets(text)
                    kinds = Counter(span.kind for span in spans)
                    base = [span for span in spans if span.kind < 3]
                    clean = redacted(text, spans) if spans else text
                    rows.append((*(kinds[k] for k in range(3)), _listed(base), _listed(spans), clean))
                assign, access, hexes, base, spans, clean = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        *(pa.array(n, pa.int64()) for n in (assign, access, hexes)),
                        *(pa.array(s, pa.string()) for s in (base, spans, clean)),
                    ],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans", "clean_text"],
                )

    schema = (
        "doc_id long, n_assign long, n_access long, n_hex long, "
        "base_spans string, spans string, clean_text string"
    )
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, schema)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secret values in text replaced by a mark; n_chars, if there, is kept true.

    All other columns and all rows stay, and a null text stays null.
    """

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda text: redacted(text, find_secrets(text)), na_action="ignore")

    cleaned = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.select(docs.columns)


def document_secrets(spark: SparkSession, data_root: str) -> DataFrame:
    """Where documents leak credentials, with a checksum of the fixed patterns' findings."""
    return scan_secrets(table(spark, data_root, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2("base_spans", 256).alias("base_sha256"), "spans",
    )
