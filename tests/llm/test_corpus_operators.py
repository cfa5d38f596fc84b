"""Corpus operators against brute-force versions and exact round trips on small rows."""

import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridflux.llm import (
    decontamination,
    extraction,
    jaccard_join,
    language_model,
    packing,
    quality_rules,
    secrets,
    shards,
    token_counts,
    toxicity,
)

WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
SCHEMA = "doc_id long, text string, shingles int, row string"  # extra columns with odd names


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200)
    near = " ".join("changed" if i == 50 else w for i, w in enumerate(base.split()))
    return [
        (1, base), (2, near), (3, base), (3, base), (4, prose(2, 5000)), (5, None), (6, ""),
        (7, " \n\t "), (8, "Two words"), (9, "two WORDS"), (None, prose(3, 60)), (10, "ünï, 'tis <|x|> It's"),
    ]  # null, empty, blank, repeated, long and tied rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def key(row):
    return tuple((value is not None, value) for value in row)


def test_token_counts_equal_the_tokenizer(docs, texts, tokenizer_path, encode):
    got = token_counts.count_tokens(docs, tokenizer_path).collect()
    want = [(i, len((t or "").encode()), len(encode(t)), len(encode(t)) > 2048) for i, t in texts]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_packing_places_every_token_once(docs, texts, tokenizer_path, encode):
    rows = packing.pack_documents(docs, tokenizer_path, 512).collect()
    ids = {i: [*encode(t), 0] for i, t in texts}
    assert sum(r.length for r in rows) == sum(len(ids[i]) for i, _ in texts)
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert zlib.crc32(piece) == r.ids_crc32
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512


def test_plan_fills_gaps_exactly():
    plan = packing.plan_sequences({7: 3, 3: 3, 5: 2, 4: 1, 1: 1, 2: 5}, 10)
    assert sum(times for times, _ in plan) == 6  # 55 tokens
    assert all(sum(lengths) <= 10 for _, lengths in plan)


def test_components_equal_all_pairs(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in texts]
    label = [i for i, _ in texts]
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 75 * len(one | other) and label[b] is not None:
                    label[a] = min(label[a] if label[a] is not None else label[b], label[b])
    want = [(i, len(s), c) for (i, _), s, c in zip(texts, sets, label, strict=True)]
    got = jaccard_join.similar_documents(docs).collect()
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert jaccard_join.one_of_each(docs).columns == docs.columns


def test_components_do_not_depend_on_tile_size(spark, monkeypatch):
    # a chain in which each text lacks the first two words of the one before it, and a copy of the first
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(words[2 * i :])) for i in range(30)] + [(90, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "TILE", 600)
    assert {r.component_id for r in jaccard_join.similar_documents(docs).collect()} == {0}


def test_tree_finds_every_similar_set():
    rng = np.random.default_rng(4)
    pool = np.sort(rng.integers(0, 2**63, 400).astype(np.uint64))
    sets = [np.sort(rng.choice(pool, n, replace=False)) for n in rng.integers(250, 390, 120)]
    points = jaccard_join._folded([jaccard_join._point(s) for s in sets])
    tree = jaccard_join.CountTree(points)
    for a, one in enumerate(sets):
        similar = {b for b, other in enumerate(sets) if jaccard_join._similar(one, other)}
        assert similar <= set(tree.partners(points[a]).tolist())


def test_leaks_tolerate_changed_words(spark, docs):
    item = prose(9, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    planted = spark.createDataFrame(
        [(100, prose(10, 50) + " " + " ".join(item)), (101, " ".join(changed) + " " + prose(11, 40))],
        "doc_id long, text string",
    )
    bench = spark.createDataFrame(
        [(1, " ".join(item)), (1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string"
    )
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(planted), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100, 1), (101, 1)]
    assert decontamination.without_leaks(docs, bench).count() == docs.count()


def test_leaks_are_found_wherever_words_changed(spark):
    def overlap(equal):
        run = best = 0
        for same in equal:
            run = max(0, run + (1 if same else -1))
            best = max(best, run)
        return best

    rows, bench, expected = [], [], set()
    for item_id, (length, changes) in enumerate([(12, 1), (15, 2), (16, 3)]):
        item = [f"i{item_id}w{i}" for i in range(length)]
        bench.append((item_id, " ".join(item)))
        for places in itertools.combinations(range(length), changes):
            if overlap(i not in places for i in range(length)) >= decontamination.MIN_OVERLAP:
                expected.add((len(rows), item_id))
            changed = ["other" if i in places else word for i, word in enumerate(item)]
            rows.append((len(rows), f"before {' '.join(changed)} after"))
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(bench, "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_shards_are_contiguous_and_even(docs, texts):
    rows = shards.shard_by_bytes(docs, 4).collect()
    sizes = [len((t or "").encode()) + 1 for _, t in texts]
    assert sorted(r["size"] for r in rows) == sorted(sizes)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert sum(r["size"] for r in own) <= sum(sizes) / 4 + max(sizes)


def test_quality_measures_and_order(spark):
    rows = [(1, "a b c a b c x\nsame\nsame\n \n"), (2, None), (3, prose(5, 80)), (4, "# a " * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_dup_lines, got[1].n_repeat_words) == (9, 15, 1, 6)
    assert got[2].broken_rule == "too_short" and got[3].broken_rule is None
    assert got[4].broken_rule and got[4].n_symbols == 60


def test_secrets_follow_assignments():
    # made-up credentials
    value = "Zx81kQ0pLm47"
    text = f'base = "{value}"\nuser = "someone"\napi_secret_key = base\npassword: hunter2x'
    spans = [(secrets.KINDS[s.kind], text[s.start : s.end]) for s in secrets.find_secrets(text)]
    assert ("literal", value) in spans and ("assign", "password: hunter2x") in spans
    clean = secrets.redacted(text, secrets.find_secrets(text))
    assert value not in clean and "hunter2x" not in clean and "someone" in clean


def test_page_text_without_template():
    page = (
        "<html><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p><b>One<br>two<p>Three</p>"
        "<div class='comments'>Nice</div></article><footer>end</footer></html>"
    )
    assert extraction.main_texts([page, page, None, ""]) == ["A & B\n\nOne two\n\nThree"] * 2 + ["", ""]


def test_page_text_leaves_out_what_the_host_repeats():
    menu = ["News", "Sport", "About us"]

    def page(number, article):
        entries = "".join(
            f"<div class='{'k2' if i == number % 3 else 'k1'}'>{entry}</div>" for i, entry in enumerate(menu)
        )
        return (
            f"<html><body class='p-{number}'><div class='c3'>{entries}</div><div class='c7'>{article}</div>"
            "<div class='c9'>We store data on your device.</div></body></html>"
        )

    articles = [f"<p>{prose(i, 30)}</p><p>{prose(i + 50, 9)}</p>" for i in range(6)]
    expected = [f"{prose(i, 30)}\n\n{prose(i + 50, 9)}" for i in range(6)]
    articles[3] = f"<div class='t'>News</div>{articles[3]}"  # a heading that equals the marked menu entry
    expected[3] = f"News\n\n{expected[3]}"
    pages = [page(i, article) for i, article in enumerate(articles)]
    assert extraction.main_texts(pages) == expected
    # an article that some pages copy is no template
    copies = [page(i, articles[0]) for i in (1, 2)]
    assert extraction.main_texts(pages + copies) == expected + expected[:1] * 2


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><p>{}</p></body>",
        "<body class='sidebar'><p>{}</p></body>",
        "<div class='content no-sidebar'><p>{}</p></div>",
        "<div class='wrap sidebar-left'><article><p>{}</p></article><div class='sidebar'>Aside</div></div>",
        "<form id='page'><div class='menu'>Home</div><main><p>{}</p></main></form>",
        "<div class='ad'>Left open<article><p>{}</p></article>",
        "<article><section id='discussion'><p>{}</p></section><div class='comments'>Nice</div></article>",
        "<article><h2 id='related-work'>{}</h2><div id='comments'>Nice</div></article>",
        "<article><header><h1>{}</h1></header></article><aside><article>Teaser</article></aside>",
        "<h2 id='main-results'>{}</h2>",
        "<p>{}</p><aside><article>Teaser</article></aside><nav class='main-menu'>Home</nav>",
    ],
)
def test_names_never_hide_the_article(page):
    text = prose(1, 30)
    assert extraction.main_texts([page.format(text)]) == [text]


def test_rare_names_are_no_part_of_the_template():
    pages = [f"<p>{prose(i, 20)}</p><div class='share'>{prose(i + 9, 3)}</div>" for i in range(4)]
    pages[0] += "<div class='share-price'>Up by a tenth</div>"
    expected = [prose(i, 20) for i in range(4)]
    expected[0] += "\n\nUp by a tenth"
    assert extraction.main_texts(pages) == expected


def test_pages_of_a_large_host_are_dealt_by_part(spark):
    rows = [(i, f"https://a.example/{i}", f"<p>{prose(i, 9)}</p>") for i in range(20)] + [(20, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extraction.extract_texts(pages, per_template=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.page_id: r.text for r in found.collect()} == {i: prose(i, 9) for i in range(20)} | {20: ""}


def test_lexicon_automaton_allows_one_edit():
    automaton = toxicity.LexiconAutomaton(["idiot", "scum"])
    weights = {w: automaton.weight(w) for w in ("idiot", "idot", "idiiot", "ibiot", "idxxt", "scam", "scum", "")}
    fuzzy = toxicity.FUZZY_WEIGHT
    assert list(weights.values()) == [1.0, fuzzy, fuzzy, fuzzy, 0.0, 0.0, 1.0, 0.0]


def test_quotation_weighs_less_than_abuse():
    model = toxicity.ToxicityModel(["idiot"])
    abuse, remark = model.evidence("you are an idiot today"), model.evidence("the word idiot is rude")
    assert abuse[0] > 1 > remark[0] > 0 == model.evidence(None)[0]


def test_toxicity_without_labels_is_flat(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(toxicity.training_labels(docs, none))
    assert {r[0] for r in docs.select(toxicity.toxicity_score(model)).collect()} == {0.5}


def test_probabilities_after_a_word_sum_to_one(docs):
    model = language_model.fit_katz(docs)
    vocabulary = model.vocabulary.value
    parts = {
        r.part: (language_model._unpacked(r.pairs, np.uint64), language_model._unpacked(r.counts, np.int64))
        for r in model.pairs.collect()
    }
    nothing = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for first in range(0, len(vocabulary.seen), 25):
        asked = (np.uint64(first) << np.uint64(32)) | np.arange(len(vocabulary.seen), dtype=np.uint64)
        order, part = model.layout.sorted_by_part(asked)
        total = sum(
            model.probabilities(*parts.get(p, nothing), asked[order[at]]).sum()
            for p, at in language_model._blocks(part)
        )
        assert total == pytest.approx(1, abs=1e-9)


def test_empty_tables_give_no_rows(docs, tokenizer_path):
    empty = docs.where("false")
    assert token_counts.count_tokens(empty, tokenizer_path).count() == 0
    assert packing.pack_documents(empty, tokenizer_path).count() == 0
    assert jaccard_join.similar_documents(empty).count() == 0
    assert shards.shard_by_bytes(empty, 8).count() == 0
    assert quality_rules.judge(empty).count() == 0
    assert secrets.scan_secrets(empty).count() == 0
    assert decontamination.find_leaks(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    model = language_model.fit_katz(empty)
    rows = empty.selectExpr("doc_id as row", "text")
    assert language_model.score_texts(rows, model).count() == 0
