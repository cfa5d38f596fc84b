"""Near-duplicate texts: an exact Jaccard join of word shingles with an R-tree of count vectors.

A text's shingles are hashed into groups, and the number in each group is its point. Two texts share at
most the sum of the coordinate minima of their points, so an R-tree whose boxes keep the largest
coordinates finds the possible partners of a text, and only those are compared shingle by shingle.

Points that can meet are brought together by their rarest shingles: of two texts that share three
quarters, each has a shared one among its rarest quarter, and longer texts share many of them. Texts are
first linked with the first text of their lists, which settles most lists; only the others give pairs.
Which shingles are rare is counted over all texts, in counters that several shingles share; it decides
how much work there is, never which links are found. Equal sets are one point, and a large cluster is cut
into tiles that are searched pair by pair, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridflux.llm.components import components
from gridflux.llm.corpus import byte_chunks, staged, table
from gridflux.llm.shingles import WordHashes, shingle_sets
from gridflux.operators.joins import bounded_broadcast

#: Groups of a point at least and at most. Long texts get more, since crowded groups all look alike.
GROUPS, MOST_GROUPS = 128, 4096
#: Counters of how many texts hold a shingle (a power of two), and how many of them travel as one row.
COUNTERS, BLOCK = 1 << 22, 1 << 10
#: Posting lists up to this length give pairs; longer ones are searched with trees.
SHORT_LIST = 64
#: Numbers held for one side of a tile: a text's shingles, and its point with its share of the tree.
TILE, POINT_COST = 4_000_000, 2 * GROUPS
LEAF, FANOUT = 16, 16


def _least_overlap(a, b):
    """Shared shingles that sets of sizes ``a`` and ``b`` need: 100 i >= 75 (a + b - i)."""
    return -(-3 * (a + b) // 7)


def _shared_keys(a, b):
    """Keys that similar sets of sizes ``a`` and ``b`` share at least.

    Keys are a set's first shingles in one order for all sets. At most ``a`` less the overlap of them
    belong to one set alone, so the rest of the shorter list of keys is shared.
    """
    return _least_overlap(a, b) + 1 - -(-3 * np.maximum(a, b) // 4)


def _point(shingles: np.ndarray) -> np.ndarray:
    """Shingles per group: about eight in each group, in a power of two of groups."""
    groups = min(max(GROUPS, 1 << (len(shingles) // 8).bit_length()), MOST_GROUPS)
    return np.bincount((shingles & np.uint64(groups - 1)).view(np.int64), minlength=groups).astype("<i4")


def _folded(points: list[np.ndarray]) -> np.ndarray:
    """Points as rows with the groups of the coarsest one."""
    groups = min(map(len, points), default=GROUPS)
    rows = np.empty((len(points), groups), np.int32)
    for at, point in enumerate(points):
        rows[at] = point.reshape(-1, groups).sum(axis=0)
    return rows


class CountTree:
    """An R-tree over count vectors, packed bottom up from points sorted by size."""

    def __init__(self, points: np.ndarray):
        self.sizes = points.sum(axis=1)
        self.order = np.lexsort((points.argmax(axis=1), self.sizes))
        self.points = points[self.order]
        sizes = self.sizes[self.order]
        self.levels = []  # from the leaves up: largest coordinates, least and largest size
        step, top, low, high = LEAF, self.points, sizes, sizes
        while len(top) > 1 or not self.levels:
            cuts = np.arange(0, len(top), step)
            top = np.maximum.reduceat(top, cuts)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.levels.append((top, low, high))
            step = FANOUT

    def partners(self, point: np.ndarray) -> np.ndarray:
        """Indexes of points that may share enough with ``point``."""
        size = point.sum()
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = (level[at] for level in self.levels[depth])
            fits = (4 * high >= 3 * size) & (3 * low <= 4 * size)
            fits &= np.minimum(top, point).sum(axis=1) >= _least_overlap(low, size)
            width, total = (FANOUT, len(self.levels[depth - 1][0])) if depth else (LEAF, len(self.points))
            at = (at[fits][:, None] * width + np.arange(width)).ravel()
            at = at[at < total]
        shared = np.minimum(self.points[at], point).sum(axis=1)
        enough = shared >= _least_overlap(self.sizes[self.order[at]], size)
        return self.order[at[enough]]


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared >= _least_overlap(len(a), len(b))


def joined(
    ids: list[int], points: np.ndarray, sets: list[np.ndarray] | None, split: int = 0
) -> list[tuple[int, int]]:
    """Links that connect all similar sets, without those between sets connected already.

    Without ``sets``, points that may belong to similar sets are linked. With ``split``, only the
    first ``split`` sets are compared with the others.
    """
    if not len(ids):
        return []
    tree = CountTree(points[: split or None])
    root = list(range(len(ids)))

    def find(at: int) -> int:
        while root[at] != at:
            root[at] = at = root[root[at]]
        return at

    links = []
    for at in range(split, len(ids)):
        for other in tree.partners(points[at]).tolist():
            if (split or other < at) and find(at) != find(other):
                if sets is None or _similar(sets[at], sets[other]):
                    root[find(at)] = find(other)
                    links.append((ids[at], ids[other]))
    return links


def _shingle_counts(docs: DataFrame) -> np.ndarray:
    """Texts that hold a shingle of each counter, over all rows of ``docs``.

    Shingles share ``COUNTERS`` counters by hash, so the result has one size for any corpus.
    """

    def packed(at: int, counts: np.ndarray) -> tuple[int, bytes]:
        return at, counts.astype(np.min_scalar_type(counts.max())).tobytes()

    def rows(blocks: list[tuple[int, bytes]]) -> pa.RecordBatch:
        at, counts = zip(*blocks, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts, pa.binary())], ["at", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, texts in byte_chunks(batch):
                for shingles in shingle_sets(hashes.of(texts)):
                    counts[_counter(shingles)] += np.uint32(1)
        if counts.any():
            yield rows([packed(at, own) for at, own in enumerate(counts.reshape(-1, BLOCK))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total = totals.setdefault(at, np.zeros(BLOCK, np.uint64))
                total += np.frombuffer(part, f"u{len(part) // BLOCK}")
        if totals:
            yield rows([packed(at, total) for at, total in totals.items()])

    schema = "at int, counts binary"
    totals = docs.select("text").mapInArrow(count, schema).repartition("at").mapInArrow(add, schema)
    counts = np.zeros((COUNTERS // BLOCK, BLOCK), np.float32)  # only their order matters
    for at, total in totals.collect():  # one row per block
        counts[at] = np.frombuffer(total, f"u{len(total) // BLOCK}")
    return counts.ravel()


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _profiles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), point and the rarest quarter as keys."""
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs))

    def rarest(shingles: np.ndarray) -> np.ndarray:
        kept = len(shingles) - -(-3 * len(shingles) // 4) + 1
        # a count above a position: counts are not negative, so their bits sort as they do
        order = counts.value[_counter(shingles)].view(np.uint32).astype(np.uint64) << np.uint64(32)
        order |= np.arange(len(shingles), dtype=np.uint64)
        order.sort()
        return shingles[order[:kept] & np.uint64(0xFFFFFFFF)]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for first, texts in byte_chunks(batch):
                sets = shingle_sets(hashes.of(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(_set_ids(sets)),
                        pa.array([_point(s).tobytes() for s in sets], pa.binary()),
                        pa.array([rarest(s).view(np.int64) if len(s) else [] for s in sets],
                                 pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "point", "keys"],
                )

    schema = "doc_id long, n_shingles long, set_id long, point binary, keys array<bigint>"
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return staged(texts.mapInArrow(profile, schema), "shingle-profiles")


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Posting lists in (key, set_id) order -> their members, each with the first of its list.

    Lists of one text are left out. Only one member is held back, so a list may have any length.
    """
    last = np.zeros((3, 0), np.int64)  # key, member and size read last, as its list may still go on
    first, open_list = None, False  # first member of that list, and whether it has been passed on
    for batch in batches:
        keys = np.r_[last[0], batch.column("key").to_numpy()]
        ids = np.r_[last[1], batch.column("set_id").to_numpy()]
        sizes = np.r_[last[2], batch.column("n_shingles").to_numpy()]
        begins = np.r_[True, keys[1:] != keys[:-1]]
        firsts = ids[np.flatnonzero(begins)]
        if open_list:
            firsts[0] = first
        least = firsts[np.cumsum(begins) - 1]
        shared = ~begins | np.r_[~begins[1:], False]
        shared[0] |= open_list
        last, first = np.array([keys[-1:], ids[-1:], sizes[-1:]]), least[-1]
        open_list = bool(shared[-1])
        yield _record(_MEMBER, [column[:-1][shared[:-1]] for column in (keys, ids, sizes, least)])
    if open_list:
        yield _record(_MEMBER, [*last, np.array([first])])


_MEMBER = ["key", "set_id", "n_shingles", "least"]
_EDGE = ["u", "v", "need", "weight", "long"]


def _record(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)


def _lists_to_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Posting lists in (key, set_id) order -> pairs (u, v) of short ones, (member, first member) of long ones.

    A pair has the number of keys that it needs and how many this list stands for. Members with the same
    ``root`` are connected already, and those of too different sizes cannot be similar.
    """
    key, weight = None, 0
    held = np.zeros((3, 0), np.int64)  # members, roots and sizes of a list that is still short

    def pairs() -> list[np.ndarray]:
        ids, roots, sizes = held
        a, b = np.triu_indices(len(ids), 1)
        fits = (roots[a] != roots[b]) & (
            _least_overlap(sizes[a], sizes[b]) <= np.minimum(sizes[a], sizes[b])
        )
        a, b = a[fits], b[fits]
        need = _shared_keys(sizes[a], sizes[b])
        return [ids[a], ids[b], need, np.full(len(a), weight), np.zeros(len(a), bool)]

    for batch in batches:
        keys, weights = batch.column("key").to_numpy(), batch.column("weight").to_numpy()
        rows = np.array([batch.column(name).to_numpy() for name in ("set_id", "root", "n_shingles")])
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        found = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True):
            if keys[start] != key:
                if held.shape[1] <= SHORT_LIST:
                    found.append(pairs())
                key, weight, held = keys[start], weights[start], held[:, :0]
            run = rows[:, start:end]
            if held.shape[1] <= SHORT_LIST:
                held = run = np.concatenate([held, run], axis=1)
            if held.shape[1] > SHORT_LIST:
                n = run.shape[1]
                none = np.zeros(n, np.int64)
                found.append([run[0], np.full(n, held[0, 0]), none, none, np.ones(n, bool)])
        if found:
            yield _record(_EDGE, list(map(np.concatenate, zip(*found, strict=True))))
    if held.shape[1] <= SHORT_LIST:
        yield _record(_EDGE, pairs())


def _unsettled(lists: DataFrame, near: DataFrame) -> DataFrame:
    """Posting lists (key, set_id) whose members ``near`` (node, root) does not connect, with root.

    Of lists with the same members one is kept, with their number as its weight.
    """
    rooted = lists.join(near.toDF("set_id", "root"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    kept = (
        rooted.groupBy("key").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("set_id")).alias("a"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("b"),
        )
        .where("low <> high").groupBy("n", "a", "b").agg(
            F.min("key").alias("key"), F.count("*").alias("weight")
        )
    )
    return rooted.join(kept.select("key", "weight"), "key")


def _within_bound(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs (u, v) whose points allow enough shared shingles."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.array(batch.column(side).to_pylist(), object) for side in ("a", "b")]
            widths = np.array([[len(point) // 4 for point in side] for side in sides])
            enough = np.zeros(len(batch), bool)
            for pair in np.unique(widths, axis=1).T:
                rows = np.flatnonzero((widths.T == pair).all(axis=1))
                a, b = (
                    np.frombuffer(b"".join(side[rows]), "<i4").reshape(len(rows), -1, pair.min()).sum(axis=1)
                    for side in sides
                )
                shared = np.minimum(a, b).sum(axis=1)
                enough[rows] = shared >= _least_overlap(a.sum(axis=1), b.sum(axis=1))
            yield batch.select(["u", "v"]).filter(pa.array(enough))

    at = lambda id_, point: points.select(F.col("set_id").alias(id_), F.col("point").alias(point))
    return pairs.join(at("u", "a"), "u").join(at("v", "b"), "v").mapInArrow(bound, "u long, v long")


def _within_long_lists(members: DataFrame, points: DataFrame) -> DataFrame:
    """Links (u, v) that connect the points of long posting lists that may be similar.

    ``members`` has set_id and root, the first member of its list. Near copies share many lists, most of
    them with the same first member; these are searched as one, with every text in it once.
    """

    def link(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        _, left, right = key
        tile = tile.sort_values(["run", "set_id"])
        own = _folded([np.frombuffer(point, "<i4") for point in tile["point"]])
        split = int((tile["run"] == left).sum()) if left != right else 0
        return pd.DataFrame(joined(tile["set_id"].tolist(), own, None, split), columns=["u", "v"])

    sized = members.join(points.select("set_id", "n_shingles"), "set_id")
    return (
        _tiles(sized).join(points.select("set_id", "point"), "set_id")
        .groupBy("root", "left", "right").applyInPandas(link, "u long, v long")
    )


def _tiles(clusters: DataFrame) -> DataFrame:
    """Every text of a cluster once for each tile it is compared in.

    A cluster's texts are cut into runs by size class, and large classes further by hash, so that a run
    holds about ``TILE`` numbers; a tile is a pair of runs whose sizes allow links.
    """
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(4 / 3)))
    classed = clusters.withColumn("class", size_class)
    large = (
        classed.groupBy("root", "class").agg(F.sum(F.col("n_shingles") + POINT_COST).alias("held"))
        .where(F.col("held") > TILE)
        .select("root", "class", F.ceil(F.col("held") / TILE).alias("parts"))
    )
    part = F.pmod(F.xxhash64("set_id"), F.coalesce("parts", F.lit(1)))
    runs = classed.join(bounded_broadcast(large), ["root", "class"], "left").select(
        "set_id", "n_shingles", "root", (F.col("class") * 2**40 + part).alias("run")
    )
    spans = runs.groupBy("root", "run").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    )
    other = spans.toDF("root", "right", "least_right", "most_right")
    pairs = (
        spans.withColumnRenamed("run", "left").join(other, "root")
        .where("left <= right and 4 * most >= 3 * least_right")
        .select("root", "left", "right")
    )
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("run"))
    return runs.join(sides, ["root", "run"]).select("set_id", "root", "left", "right", "run")


def _verified(docs: DataFrame, profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links between similar texts of one cluster, enough to connect them all."""
    wanted = profiles.join(clusters.select("set_id"), "set_id").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(
        bounded_broadcast(wanted.select("doc_id").distinct()), "doc_id", "left_semi"
    )

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for _, own in byte_chunks(batch):
                sets = shingle_sets(hashes.of(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["set_id", "shingles"],
                )

    sets = texts.mapInArrow(shingle, "set_id long, shingles binary")

    def link(key: tuple, tile: pa.Table) -> pa.Table:
        _, left, right = (part.as_py() for part in key)
        ids, runs = tile["set_id"].to_numpy(), tile["run"].to_numpy()
        order = np.lexsort((ids, runs))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
        shingles = tile["shingles"]
        own = [np.frombuffer(shingles[at].as_buffer(), np.uint64) for at in order.tolist()]
        points = _folded(list(map(_point, own)))
        split = int((runs[order] == left).sum()) if left != right else 0
        links = np.array(joined(ids[order].tolist(), points, own, split), np.int64).reshape(-1, 2)
        return pa.table({"u": links[:, 0], "v": links[:, 1]})

    tiles = bounded_broadcast(staged(_tiles(clusters), "tiles"))
    return (
        sets.join(tiles, "set_id").groupBy("root", "left", "right")
        .applyInArrow(link, "u long, v long")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of texts connected by a shingle similarity of 0.75 or more.

    One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the least doc_id
    that links reach. Null, empty and blank texts have no shingles and are linked with nothing. Repeated
    rows are linked with each other; other columns are ignored.
    """
    profiles = _profiles(docs)
    distinct = profiles.where("n_shingles > 0").dropDuplicates(["set_id"])
    points = profiles.select("set_id", "n_shingles", "point").dropDuplicates(["set_id"])
    lists = staged(
        distinct.select(F.explode("keys").alias("key"), "set_id", "n_shingles")
        .repartition("key").sortWithinPartitions("key", "set_id")
        .mapInArrow(_shared_lists, "key long, set_id long, n_shingles long, least long"),
        "shared-shingles",
    )
    # most copies are connected through the first text of their lists, before any pairs are made
    stars = (
        lists.where("set_id <> least").groupBy("set_id", "least", "n_shingles").count()
        .where("10 * count >= n_shingles").selectExpr("set_id u", "least v")
    )
    close = staged(_within_bound(stars, points), "close-to-first")
    edges = staged(
        _unsettled(lists.drop("least"), components(close))
        .repartition("key").sortWithinPartitions("key", "set_id")
        .mapInArrow(_lists_to_edges, "u long, v long, need long, weight long, long boolean")
        .groupBy("u", "v", "need", "long").agg(F.sum("weight").alias("shared"))
        .where("shared >= need").select("u", "v", "long"),
        "possible-pairs",
    )
    members = edges.where("long").select(F.col("u").alias("set_id"), F.col("v").alias("root"))
    possible = close.union(_within_bound(edges.where("not long").select("u", "v"), points)).union(
        _within_long_lists(members, points)
    )
    near = components(possible)
    sizes = points.select("set_id", "n_shingles")
    members = near.select("node", "root").union(near.select("root", "root")).distinct()
    clusters = staged(members.toDF("set_id", "root").join(sizes, "set_id"), "clusters")
    linked = components(_verified(docs, profiles, clusters)).toDF("set_id", "root")
    rows = profiles.select("doc_id", "n_shingles", "set_id").join(linked, "set_id", "left")
    rows = rows.withColumn("root", F.coalesce("root", "set_id"))
    least = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the least doc_id of their group, each once, all columns unchanged."""
    found = staged(similar_documents(docs), "similar-documents")
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(docs.columns)
    repeated = bounded_broadcast(repeated)
    single = kept.join(repeated, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).union(once.select(docs.columns))


def document_components(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return similar_documents(table(spark, data_root, "documents"))
