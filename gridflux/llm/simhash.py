"""Near-duplicates by SimHash fingerprints that differ in at most four bits.

A fingerprint is cut into three segments. Four different bits leave one of them with a single difference
at most, so two fingerprints within reach share a segment with one bit deleted. Every fingerprint is
indexed under its 64 deletion variants, equal variants meet, and the meeting pairs are verified on the
whole fingerprint. Copies are merged before, so that a text found a million times is indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridflux.llm.components import components
from gridflux.llm.corpus import byte_chunks, staged, table

WIDTH = 4  # words in a shingle
SEED = 42
DISTANCE = 4  # bits in which linked fingerprints may differ
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width; floor(DISTANCE / 3) = 1
FEW = 16  # members up to which all pairs of a bucket are compared side by side
FREQUENT = 1000  # a key with more than this fraction of the rows is joined apart from the others


def fingerprint(words: list[bytes]) -> int:
    """Majority of the bits of all shingle hashes; no words give 0."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]].tolist()
    ends = (ends - 1)[min(WIDTH, len(words)) - 1 :].tolist()
    shingles = [text[start:end] for start, end in zip(starts, ends, strict=False)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 16):
        part = shingles[at : at + (1 << 16)]
        hashes = np.fromiter(map(xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            fingerprint(text.lower().split()) for _, texts in byte_chunks(batch) for text in texts
        ]
        signed = np.array(found, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], ["doc_id", "print"])


def _variants(prints: DataFrame) -> DataFrame:
    """Every fingerprint under its deletion variants: key (bit, rest of the segment), print."""
    first = F.lit(SEGMENTS[0][0])
    width = F.lit(SEGMENTS[0][1])
    for start, wide in SEGMENTS[1:]:
        first = F.when(F.col("bit") >= start, start).otherwise(first)
        width = F.when(F.col("bit") >= start, wide).otherwise(width)
    bits = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
    bits = bits.withColumns({"first": first, "width": width})
    key = F.expr(
        "int(shiftrightunsigned(print, first) & (shiftleft(1L, width) - 1) & ~shiftleft(1L, bit - first))"
        " | shiftleft(bit, 22)"
    )
    return bits.select(key.alias("key"), "print")


def _near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right) <= DISTANCE


def spanning_links(members: np.ndarray) -> list[np.ndarray]:
    """Links that connect whatever is within reach in a large bucket, without listing all its pairs."""
    links, rest = [], members
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            here = waiting.pop()
            near = _near(rest, here)
            found, rest = rest[near], rest[~near]
            links.append(np.stack([np.full(len(found), here), found]))
            waiting.extend(found)
    return links


def bucket_links(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Verified links within runs of equal keys, as two rows of fingerprints."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    links = [np.empty((2, 0), np.uint64)]
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
        links += spanning_links(prints[start : start + size])
    small = np.repeat(sizes <= FEW, sizes)
    keys, prints = keys[small], prints[small]
    for apart in range(1, min(FEW, len(keys))):
        left, right = prints[:-apart], prints[apart:]
        linked = (keys[:-apart] == keys[apart:]) & _near(left, right)
        links.append(np.stack([left[linked], right[linked]]))
    return np.concatenate(links, axis=1)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a partition sorted by key; a bucket may span batches."""

    def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        links = np.unique(np.sort(bucket_links(keys, prints).view(np.int64), axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["u", "v"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        prints = batch.column("print").to_numpy().view(np.uint64)
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:  # a new key begins in this batch, so all before it is complete
            done = [*held, (keys[:last], prints[:last])]
            yield found(*map(np.concatenate, zip(*done, strict=True)))
            held = []
        elif held and len(keys) and held[-1][0][-1] != keys[0]:
            yield found(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        held.append((keys[last:], prints[last:]))
    if held:
        yield found(*map(np.concatenate, zip(*held, strict=True)))


def _labelled(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``labels`` (key, n: rows that have it, ...), however uneven the keys are.

    At most ``FREQUENT`` keys can each hold more than that fraction of the rows; their labels are
    broadcast, so that their rows stay where they are. All others are shuffled.
    """
    total = labels.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * FREQUENT > total
    frequent = F.broadcast(labels.where(often).drop("n"))
    others = rows.join(frequent, key, "left_anti").join(labels.where(~often).drop("n"), key)
    return rows.join(frequent, key).unionByName(others)


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """Groups of texts whose fingerprints are linked by at most four different bits.

    One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the least doc_id that links reach. A-Z count as a-z. Null, empty and blank texts have
    the fingerprint zero and are linked like any other. Repeated rows and null ids are kept; a group
    whose ids are all null has none. An empty table gives no rows; other columns are ignored.
    """
    rows = staged(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_fingerprints, "doc_id long, print long"),
        "simhash/fingerprints",
    )
    prints = staged(
        rows.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")),
        "simhash/distinct",
    )
    links = _variants(prints).repartition("key").sortWithinPartitions("key").mapInArrow(_link, "u long, v long")
    roots = components(links).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    rooted = staged(rooted, "simhash/rooted")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    labels = _labelled(rooted.select("print", "root", F.col("n").alias("copies")), groups, "root")
    labels = staged(labels.select("print", "component_id", F.col("copies").alias("n")), "simhash/labels")
    return _labelled(rows, labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprinted_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """SimHash groups among all documents."""
    return similar_fingerprints(table(spark, data_root, "documents"))
