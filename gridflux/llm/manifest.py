"""Merkle manifest of a corpus: prove that a copy of a document is the one that was published.

Every document is a leaf of its source's tree, and the roots of the sources are the leaves of one tree
above them. A node carries the interval of leaf ranks that it covers. Ranks are dealt into buckets of
``SPAN`` nodes, and one grouping builds the ``BAND`` levels inside a bucket, so a tree over billions of
documents takes a handful of shuffles of digests and no task ever holds more than one bucket, however
large a source is. Going down again, each bucket is joined to the ancestors of its top node; inside it,
the siblings of a node are what is left of the parent's interval without the node's own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.corpus import staged

ARITY = 3  # nodes that share a parent
BAND = 4  # levels that one grouping builds
SPAN = ARITY**BAND

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _leaf(fields: list[Column]) -> Column:
    """Digest of a row: each value after its UTF-8 length, so that no two rows run together."""
    texts = [field.cast("string") for field in fields]
    framed = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in framed]), 256)


def _ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with tree (a number that ascends with column ``tree``), rank inside it and leaves.

    Rows are sorted over range partitions; the counts of each partition give the ranks before it, so a
    tree may spread over any number of partitions.
    """
    keys = [tree, *order]
    placed = staged(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("block", F.shiftright("place", 33)),
        "manifest/places",
    )
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("block", tree).agg(F.min("place").alias("start"), F.count("*").alias("n"))
    parts = parts.select(  # one row per partition and tree in it
        F.col("block").alias("part"), F.col(tree).alias("name"), "start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.min("start").over(whole).alias("tree"), F.sum("n").over(whole).alias("leaves"),
    )
    same = (F.col("block") == F.col("part")) & F.col(tree).eqNullSafe(F.col("name"))
    return placed.join(parts, same).withColumn("rank", F.expr("place - start + before"))


def _parents(nodes: Column) -> Column:
    """The level above ``nodes`` (an array in order): every three neighbours become one."""
    n = F.size(nodes)

    def parent(at: Column) -> Column:
        family = F.slice(nodes, at * ARITY + 1, ARITY)
        digests = F.transform(family, lambda node: node["digest"])
        return F.struct(
            F.element_at(family, 1)["first"].alias("first"),
            F.element_at(family, -1)["last"].alias("last"),
            F.sha2(F.array_join(digests, ""), 256).alias("digest"),
        )

    return F.transform(F.sequence(F.lit(0), F.floor((n - 1) / ARITY).cast("int")), parent)


def _band(nodes: DataFrame, unit: int) -> DataFrame:
    """Buckets of ``nodes`` that cover ``unit`` ranks each, with the levels above them.

    level_0 holds a bucket's nodes and level_4 its top. A tree that fits into one bucket is whole and
    ends at its root; in all others even a single node gets a parent.
    """
    extra = [c for c in nodes.columns if c not in ("tree", "leaves")]
    found = nodes.groupBy(
        "tree", "leaves", F.expr(f"first div {unit * SPAN}").alias("bucket")
    ).agg(F.sort_array(F.collect_list(F.struct(*extra))).alias("level_0"))
    found = found.withColumn("whole", F.col("leaves") <= unit * SPAN)
    for level in range(BAND):
        below = F.col(f"level_{level}")
        plain = F.transform(below, lambda node: F.struct(node["first"], node["last"], node["digest"]))
        found = found.withColumn(
            f"level_{level + 1}",
            F.when(F.col("whole") & (F.size(below) == 1), plain).otherwise(_parents(below)),
        )
    return staged(found.withColumn("top", F.element_at(f"level_{BAND}", 1)), "manifest/band")


def _bands(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, leaves, first, last, digest, ...), lowest first."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    bands, unit = [_band(leaves, 1)], SPAN
    while unit < most:
        tops = bands[-1].where("not whole").select("tree", "leaves", "top.*")
        bands.append(_band(tops, unit))
        unit *= SPAN
    return bands


def _roots(bands: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree, digest."""
    return reduce(DataFrame.union, [b.where("whole").select("tree", "top.digest") for b in bands])


def _siblings(node: Column, level: int, unit: int) -> Column:
    """Digests in the parent's interval before and after that of ``node`` or its ancestor."""
    width = unit * ARITY**level
    inside = node["first"] - F.col("bucket") * (unit * SPAN)
    at = F.floor(inside / (width * ARITY)).cast("int")
    family = F.slice(F.col(f"level_{level}"), at * ARITY + 1, ARITY)

    def joined(kept) -> Column:
        return F.array_join(F.transform(F.filter(family, kept), lambda n: n["digest"]), "")

    return F.struct(
        joined(lambda n: n["last"] <= node["first"]).alias("before"),
        joined(lambda n: n["first"] > node["first"]).alias("after"),
    )


def _paths(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with the siblings on its way up, one entry per level.

    ``above`` gives for each tree the entries over its root (tree, path, ...); its other columns stay.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    below_top = None
    for height in reversed(range(len(bands))):
        unit = SPAN**height
        band = bands[height]
        ends = band.where("whole").join(above, "tree")
        if below_top is not None:
            tops = below_top.select("tree", F.expr(f"first div {unit * SPAN}").alias("bucket"), "path", *carried)
            ends = ends.unionByName(band.where("not whole").join(tops, ["tree", "bucket"]))

        def path(node: Column, unit: int = unit) -> Column:
            steps = []
            for level in range(BAND):
                ended = F.col("whole") & (F.size(f"level_{level}") == 1)
                steps.append(F.when(~ended, _siblings(node, level, unit)))
            return F.concat(F.array_compact(F.array(*steps)), F.col("path"))

        met = ends.withColumn("node", F.explode("level_0"))
        below_top = met.select("tree", "node.*", path(F.col("node")).alias("path"), *carried)
    return below_top


def audited(docs: DataFrame, received: str = "text", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Manifest of ``docs``, and whether the copy of each text in column ``received`` matches it.

    One row per row of ``docs``: doc_id, leaf, subroot (root of its source), root, siblings (the digests
    before and after the path at each level, leaf first), proof_sha256, folded_root (what the received
    copy and the siblings give) and verified. Leaves ascend by doc_id inside a source and sources by
    name, null first. Rows with equal ids are ordered by their digest; equal rows are leaves of their own.
    Nulls are values that differ from empty texts. An empty table gives no rows; other columns are ignored.
    """
    text = fields.index("text")
    values = [F.col(name) for name in fields]
    copy = [*values[:text], F.col(received), *values[text + 1 :]]
    changed = ~F.col(received).eqNullSafe(F.col("text"))
    rows = staged(
        docs.select(
            F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
            _leaf(values).alias("digest"), F.when(changed, _leaf(copy)).alias("copy"),
        ),
        "manifest/leaves",
    )
    ranked = _ranked(rows, "source", ["doc_id", "digest"])
    interval = [F.col("rank").alias("first"), (F.col("rank") + 1).alias("last")]
    bands = _bands(ranked.select("tree", "leaves", *interval, "digest", "doc_id", "copy"))

    subroots = _roots(bands).select(F.col("tree").alias("member"), "digest", F.lit("all").alias("name"))
    upper = _bands(
        _ranked(subroots.withColumnRenamed("name", "group"), "group", ["member"])
        .select("tree", "leaves", *interval, "digest", "member")
    )
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top = _roots(upper).select("tree", F.col("digest").alias("root"), nothing.alias("path"))
    sources = _paths(upper, top).select(
        F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", "path"
    )
    proven = _paths(bands, staged(sources, "manifest/sources"))

    others = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    folded = F.aggregate(
        "path", F.coalesce("copy", "digest"),
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("path").alias("siblings"),
        F.sha2(F.array_join(others, ""), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
