"""The Merkle manifest against a tree built by hand."""

import hashlib

import pytest

from gridflux.llm.manifest import audited

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, leaf string, path int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row, text) -> str:
    return digest(*map(framed, row[:4]), framed(text))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][at : at + 3]) for at in range(0, len(found[-1]), 3)])
    return found


def steps(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for level in tree[:-1]:
        first = at // 3 * 3
        found.append(("".join(level[first:at]), "".join(level[at + 1 : first + 3])))
        at //= 3
    return found


def expected(rows) -> list[tuple]:
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        sources[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[4])))
    trees = [levels([leaf(row, row[4]) for row in sources[name]]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    found = []
    for place, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for at, row in enumerate(sources[name]):
            path = steps(tree, at) + steps(top, place)
            node = leaf(row, row[5])
            for before, after in path:
                node = digest(before, node, after)
            proof = digest(*[before + after for before, after in path])
            found.append((row[0], tree[0][at], tree[-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return found


def order(row):
    return tuple((value is not None, value) for value in row)


def collected(spark, rows) -> list[tuple]:
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    return sorted((tuple(row) for row in audited(docs, "received").drop("siblings").collect()), key=order)


def test_manifest_of_odd_rows(spark):
    long_text = "grid " * 50_000
    rows = [
        (1, "logs", "en", 3, "a\nb", "ab"), (2, "logs", None, 0, "", None), (3, "logs", "en", None, None, None),
        (3, "logs", "en", None, None, None), (None, "logs", "en", 1, "x", "x"), (4, "ärger", "de", 1, "ö", "ö"),
        (5, None, "en", 250_000, long_text, long_text), (6, None, "en", 1, "y", "z"),
    ]  # null, empty, repeated, long and altered rows
    assert collected(spark, rows) == sorted(expected(rows), key=order)


@pytest.mark.parametrize("n", [1, 81, 82, 250])
def test_trees_of_several_buckets(spark, n):
    rows = [(i, "big", "en", i, f"text {i}", f"text {i}") for i in range(n)]
    rows += [(1000 + i, "small", "en", i, f"text {i}", "forged") for i in range(3)]
    assert collected(spark, rows) == sorted(expected(rows), key=order)


def test_siblings_lead_from_leaf_to_root(spark):
    rows = [(i, f"s{i % 4}", "en", i, f"text {i}", f"text {i}", "x", 1) for i in range(40)]
    for row in audited(spark.createDataFrame(rows, SCHEMA)).collect():
        node = row["leaf"]
        for step in row["siblings"]:
            node = digest(step["before"], node, step["after"])
        assert node == row["root"] and row["verified"]


def test_empty_table(spark):
    assert audited(spark.createDataFrame([], SCHEMA)).collect() == []
