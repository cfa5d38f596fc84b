"""Periodic runs against a search over all periods."""

import numpy as np

from gridflux.llm.periodic_runs import fragments, periodic_runs, run_digests, z_function

SCHEMA = "doc_id long, text string, row string, runs int"


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by comparing the words with themselves at each distance."""
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for at in range(len(words) - period + 1):
            same = at + period < len(words) and words[at] == words[at + period]
            if same and start is None:
                start = at
            if not same and start is not None:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words: list[str], runs) -> str:
    dropped = {at for start, period, length in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def invented_texts() -> list[str]:
    """Babble over small alphabets, with loops of many lengths put into it."""
    rng = np.random.default_rng(5)
    texts = []
    for letters in (1, 2, 3, 50):
        for n in (4, 5, 6, 7, 30, 300):
            words = [f"w{i}" for i in rng.integers(0, letters, n)]
            at, period = int(rng.integers(0, n)), int(rng.integers(1, 20))
            loop = [f"w{i}" for i in rng.integers(0, letters, period)] * int(rng.integers(3, 9))
            texts.append(" ".join(words[:at] + loop + words[at:]))
    return texts


def test_runs_of_odd_rows(spark):
    texts = [None, "", " \n\t ", "a a a a a", "a\ta\na a  a a", "b " * 3000, *invented_texts()]
    texts.append(" ".join(f"line{i % 700}" for i in range(3500)))  # one long period over many tiles
    rows = [(i if i else None, text, "x", 1) for i, text in enumerate(texts)] * 2
    got = {}
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        got.setdefault(row["doc_id"] or 0, set()).add((tuple(map(tuple, row["runs"])), row["collapsed"]))
    for at, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_of(words)
        assert got[at] == {(tuple(runs), collapsed(words, runs))}, text


def test_summary_names_the_longest_run(spark):
    text = "x x x x x x y " + "a b c " * 4
    row = run_digests(periodic_runs(spark.createDataFrame([(7, text, "", 0)], SCHEMA))).first()
    assert tuple(row)[:6] == (7, 2, 7, 12, 3, 4000)
    plain = run_digests(periodic_runs(spark.createDataFrame([(7, "a b", "", 0)], SCHEMA))).first()
    assert tuple(plain)[1:6] == (0, None, None, None, None)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_z_function():
    assert z_function([1, 1, 2, 1, 1, 2, 1]) == [7, 1, 0, 4, 1, 0, 1]


def test_fragment_reaches_to_both_sides_of_the_boundary():
    tile = [9, 1, 2, 1, 2, 1, 2, 1, 2, 8, 7, 7]
    assert (2, 1, 7) in list(fragments(tile, 4, 2))
