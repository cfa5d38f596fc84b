"""SimHash groups against comparing all pairs."""

import numpy as np
from xxhash import xxh64

from gridflux.llm import simhash

SCHEMA = "doc_id long, text string, print string, least int"


def bits_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))]
    hashes = [xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_reachable(ids: list, prints: list[int]) -> list:
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    least: dict = {}
    for own, doc_id in zip(group, ids, strict=True):
        least[own] = min((x for x in (least.get(own), doc_id) if x is not None), default=None)
    return [least[own] for own in group]


def order(row):
    return tuple((value is not None, value) for value in row)


def test_groups_of_odd_rows(spark):
    rng = np.random.default_rng(3)
    base = [f"word{i}" for i in rng.integers(0, 500, 400)]
    texts = [None, "", " \t", "Two words", "two WORDS", "ünï 'tis", " ".join(base * 50)]
    for _ in range(60):  # near copies of each other
        copy = list(base)
        copy[int(rng.integers(0, 400))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(f"word{i}" for i in rng.integers(0, 500, 80)) for _ in range(60)]
    ids = [None, 9, 8, 7, 6, 5, 5, *range(10, 130)]
    rows = list(zip(ids, texts, strict=True)) * 2
    prints = [bits_of(text) for _, text in rows]
    least = least_reachable([doc_id for doc_id, _ in rows], prints)
    want = [(doc_id, f"{own:016x}", low) for (doc_id, _), own, low in zip(rows, prints, least, strict=True)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(4)
    got = [tuple(row) for row in simhash.similar_fingerprints(docs).collect()]
    assert sorted(got, key=order) == sorted(want, key=order)


def test_every_pair_within_reach_shares_a_variant(spark):
    rng = np.random.default_rng(4)
    left = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    flips = [sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False)) for _ in left]
    right = left ^ np.array(flips, np.uint64)
    prints = np.concatenate([left, right]).view(np.int64).tolist()
    frame = simhash._variants(spark.createDataFrame([(p,) for p in prints], "print long"))
    keys: dict = {}
    for key, own in frame.collect():
        keys.setdefault(own, set()).add(key)
    assert all(keys[a] & keys[b] for a, b in zip(prints[:200], prints[200:], strict=True))


def test_large_buckets_stay_connected():
    rng = np.random.default_rng(6)
    chain = [0]
    for _ in range(200):
        chain.append(chain[-1] ^ (1 << int(rng.integers(0, 64))))
    members = np.unique(np.array(chain, np.uint64))
    links = np.concatenate(simhash.spanning_links(members), axis=1)
    reached, size = {int(members[0])}, 0
    while len(reached) > size:
        size = len(reached)
        for a, b in links.T.tolist():
            if a in reached or b in reached:
                reached |= {a, b}
    assert len(reached) == len(members) and links.shape[1] < len(members)


def test_empty_table(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []
