"""Isolation Forest anomaly scores (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest, so the algorithm is written out, with Spark
doing all data movement:

1. Sampling: a hash of (row id, seed) picks a bounded candidate set, then every
   tree takes the ``sample`` candidates with the smallest hash of (row id, tree,
   seed). The same seed and data give the same samples on any cluster layout.
2. Growing: ``applyInPandas`` grows one tree per group; a group holds at most
   ``sample`` rows, so no task sees more than that.
3. Scoring: the forest (``trees × (2·sample − 1)`` nodes at most, a fixed bound
   independent of the data size) is shipped to the executors and ``mapInPandas``
   scores every row in Arrow batches, vectorised over rows with NumPy.

Score: ``s = 2^(−E[h(x)] / c(ψ))`` with ``c(n) = 2·H(n−1) − 2(n−1)/n``; values
near 1 are anomalies, well below 0.5 normal.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from gridflux.session import materialize

NODE_SCHEMA = StructType(
    [
        StructField("tree", IntegerType()),
        StructField("node", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("threshold", DoubleType()),
        StructField("left", IntegerType()),
        StructField("right", IntegerType()),
        StructField("size", IntegerType()),
    ]
)


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful binary-search-tree lookup among n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + np.euler_gamma) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; nodes are (node, feature, threshold, left, right, size), leaves have feature −1."""
    nodes: list[tuple] = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append(None)
        sub = x[rows]
        if depth >= max_depth or len(rows) <= 1:
            nodes[idx] = (idx, -1, 0.0, -1, -1, len(rows))
            return idx
        spread = sub.max(axis=0) - sub.min(axis=0)
        usable = np.flatnonzero(spread > 0)
        if usable.size == 0:
            nodes[idx] = (idx, -1, 0.0, -1, -1, len(rows))
            return idx
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        t = float(rng.uniform(lo, hi))
        go_left = sub[:, f] < t
        left = build(rows[go_left], depth + 1)
        right = build(rows[~go_left], depth + 1)
        nodes[idx] = (idx, f, t, left, right, len(rows))
        return idx

    build(np.arange(len(x)), 0)
    return nodes


def _grower(feature_cols: Sequence[str], seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[list(feature_cols)].to_numpy(dtype=float)
        nodes = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32", "size": "int32"})

    return grow


def _scorer(forest: pd.DataFrame, feature_cols: Sequence[str], sample: int):
    trees = [g.sort_values("node") for _, g in forest.groupby("tree")]
    arrays = [
        (g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(), g["right"].to_numpy(), g["size"].to_numpy())
        for g in trees
    ]
    norm = float(average_path(np.array([float(sample)]))[0])

    def score(batches):
        for pdf in batches:
            x = pdf[list(feature_cols)].to_numpy(dtype=float)
            depth_sum = np.zeros(len(pdf))
            for feat, thr, left, right, size in arrays:
                node = np.zeros(len(pdf), dtype=int)
                depth = np.zeros(len(pdf))
                active = feat[node] >= 0
                while active.any():
                    rows = np.flatnonzero(active)
                    f = feat[node[rows]]
                    go_left = x[rows, f] < thr[node[rows]]
                    node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])
                    depth[rows] += 1
                    active = feat[node] >= 0
                depth_sum += depth + average_path(size[node].astype(float))
            mean_depth = depth_sum / len(arrays)
            out = pdf.copy()
            out["score"] = np.power(2.0, -mean_depth / norm)
            yield out

    return score


def isolation_scores(
    features: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str],
    trees: int = 100,
    sample: int = 256,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Score every row of ``features``; returns (scored rows, forest nodes).

    NULL features are filled with the feature's mean, so rows missing one
    sensor type still get a score without looking unusual on that type.
    """
    means = features.agg(*[F.avg(c).alias(c) for c in feature_cols]).first()
    filled = materialize(features.fillna({c: float(means[c]) if means[c] is not None else 0.0 for c in feature_cols}))
    rid = F.xxhash64(*[F.col(c) for c in id_cols], F.lit(seed))
    n = filled.count()
    keep = min(1.0, 4.0 * sample * trees / max(n, 1))
    candidates = filled.where(F.pmod(rid, F.lit(2**53)) < F.lit(int(keep * 2**53)))
    per_tree = candidates.select(*feature_cols, *id_cols, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree"))
    order = F.xxhash64(*[F.col(c) for c in id_cols], F.col("_tree"), F.lit(seed))
    chosen = per_tree.withColumn("_rank", F.row_number().over(Window.partitionBy("_tree").orderBy(order))).where(
        F.col("_rank") <= sample
    )
    max_depth = int(np.ceil(np.log2(max(sample, 2))))
    forest = chosen.groupBy("_tree").applyInPandas(_grower(feature_cols, seed, max_depth), NODE_SCHEMA)
    nodes = forest.toPandas()
    out_schema = StructType([*filled.schema.fields, StructField("score", DoubleType())])
    scored = filled.mapInPandas(_scorer(nodes, feature_cols, sample), out_schema)
    return scored, forest
