"""Cases in which corpus operators once lost text, miscounted or never came to an end."""

import os
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridflux.llm import extraction, jaccard_join, language_model, secrets, toxicity, wordpieces
from gridflux.llm.shingles import WordHashes, shingle_set, shingle_sets


def test_shared_headings_and_bylines_stay_in_their_article():
    pages = [
        f"<nav><a>Home</a></nav><article><h1>Dish {i}</h1><p>By Jo</p><h2>Ingredients</h2><p>{i} eggs</p>"
        f"<h2>Method</h2><p>Stir {i} times.</p></article>"
        for i in range(6)
    ]
    for i, text in enumerate(extraction.main_texts(pages)):
        assert text.split("\n\n") == [f"Dish {i}", "By Jo", "Ingredients", f"{i} eggs", "Method", f"Stir {i} times."]


def test_shared_headings_stay_without_an_article_tag():
    pages = [
        f"<div class='c1'><ul><li>News</li><li>Sport</li></ul></div>"
        f"<div class='c2'><h2>Ingredients</h2><p>{i} eggs</p></div>"
        for i in range(6)
    ]
    assert extraction.main_texts(pages) == [f"Ingredients\n\n{i} eggs" for i in range(6)]


def test_attributes_may_hold_markup():
    page = """<article><p>One <a title="a > b">two</a> <i title='x <b> y'>three</i> isn't "four"</p></article>"""
    assert extraction.main_texts([page]) == ["""One two three isn't "four\""""]


@pytest.mark.parametrize("text", ["İ,", "İSTANBUL, İ. (İ)", "DİYARBAKIRLI! ß. ŉ,", "İİ...", "Ab., ÇAĞRİ?"])
def test_turkish_capitals_before_punctuation(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = wordpieces.piece_counts(path)
    words = text.encode().split()
    pieces.learn(words)
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert sum(pieces.entries[word] for word in words) == len(whole)


def test_constants_added_to_themselves():
    # A made-up credential, so doubled that its copies could not be listed.
    text = 'x = "aB3$kL9!"\n' + "x = x + x\n" * 60 + "password = x\n"
    start = time.monotonic()
    assert secrets.assigned_secrets(text) == [(5, 13)]
    assert time.monotonic() - start < 5


def test_probabilities_after_a_frequent_word_sum_to_one(spark):
    # "a" is always followed by "b", often enough to be reliable
    texts = ["a b " * 30 + "c d e"] * 4 + ["f g", "h"]
    model = language_model.fit_katz(spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1))
    vocabulary = model.vocabulary.value
    for first in range(1, len(vocabulary.seen)):
        asked = np.array([(first << 32) | second for second in range(len(vocabulary.seen))], np.uint64)
        total = 0.0
        parts = {row["part"]: row for row in model.pairs.collect()}
        order, part = model.layout.sorted_by_part(asked)
        for number in np.unique(part).tolist():
            known = parts.get(number)
            pairs = language_model._unpacked(known["pairs"], np.uint64) if known else np.zeros(0, np.uint64)
            counts = language_model._unpacked(known["counts"], np.int64) if known else np.zeros(0, np.int64)
            total += model.probabilities(pairs, counts, asked[order][part == number]).sum()
        assert total == pytest.approx(1, abs=1e-9)


def test_training_draw_keeps_to_its_bound(spark):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200, 2)], "doc_id long, toxic int")
    drawn = toxicity.training_labels(docs, labels, 10).collect()
    assert len(drawn) == len({row["text"] for row in drawn}) == 10
    assert all(row["doc_id"] % 2 == 0 for row in drawn)


def test_scoring_reads_the_tokens_that_training_made(spark):
    """Texts are split into words once: nothing after ``tokenize`` reads them again."""
    texts = ["The cat\x0bsat ", None, "", " \n", "the CAT\x1fsat É é", "the cat sat on the mat"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string").selectExpr("row doc_id", "*")
    tokens = language_model.tokenize(rows)
    model = language_model.fit_tokens(tokens)
    scores = language_model.score_tokens(tokens, model)
    assert "text" not in scores._jdf.queryExecution().optimizedPlan().toString()
    got, again = (dict(map(tuple, df.collect())) for df in (scores, language_model.score_texts(rows, model)))
    assert got == pytest.approx(again) and got.keys() == set(range(6))
    assert got[1] == got[2] == got[3]
    own = language_model.Tokens.of([(text or "").encode() for text in texts])
    assert np.diff(own.starts, append=len(own.places)).tolist() == [4, 1, 1, 1, 5, 7]
    assert np.bincount(own.places, minlength=len(own.hashes)).all()


def test_shingles_of_a_few_texts_among_many_count_as_frequent(spark):
    passage = " ".join(f"p{i}" for i in range(24))
    texts = [f"{i} b{i} c{i} d{i} e{i} f{i}" for i in range(12_000)]
    for i in range(0, 12_000, 2_000):  # six texts share a passage
        texts[i] = " ".join(f"own{i}x{j}" for j in range(40)) + f" {passage}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    (words,) = WordHashes().of([passage.encode()])
    shared = set(shingle_set(words).view("int64").tolist())
    rows = jaccard_join._profiles(docs).where("n_shingles > 2").collect()
    assert len(rows) == 6
    assert all(shared.isdisjoint(row["keys"]) for row in rows)


def test_near_copies_in_many_long_lists_are_searched_once():
    # 100 texts in 30 lists: every text is named once, with the first one
    keys, ids = np.repeat(np.arange(30), 100), np.tile(np.arange(100), 30)
    columns = [keys, ids, np.full(3000, 396), ids, np.ones(3000, np.int64)]
    names = ["key", "set_id", "n_shingles", "root", "weight"]
    parts = slice(0, 1070), slice(1070, 3000)
    batches = [jaccard_join._record(names, [column[part] for column in columns]) for part in parts]
    edges = [row for batch in jaccard_join._lists_to_edges(iter(batches)) for row in batch.to_pylist()]
    assert {(row["u"], row["v"]) for row in edges if row["long"]} == {(i, 0) for i in range(100)}


def test_pieces_of_whole_chunks_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # made-up texts: white space at the ends, capitals, accents, marks inside words, broken UTF-8
    texts = [b"", b"  ", b" Then, then. THEN!\n", "İ, İSTANBUL. Été (été)".encode(), b"don't <|endoftext|>, it's",
             "a b été, 你好。 42nd".encode(), b"cut \xe4\xbd off\xff. End"]
    table = wordpieces.WordTable(path, lambda ids: np.array(ids, "<u4").tobytes())
    run, begins = table.of_texts(texts)
    tokenizer = Tokenizer.from_file(path)
    for text, begin, end in zip(texts, begins, begins[1:], strict=False):
        whole = tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        assert np.frombuffer(run[begin:end], "<u4").tolist() == whole
    assert len(begins) == len(texts) + 1
    assert {b"then", b",", b".", b"!"} <= table.pre_tokens.keys()
    assert not table.entries  # whole words, of which there are many more, are not kept


def test_shingles_of_whole_chunks_equal_those_of_each_text():
    # made-up texts: white space at the ends, fewer words than a shingle, repeats
    texts = [b"", b" ", b" a B ", b"a b", b"A b c d e", b"x y " * 9, b"\na b c d e f g\t", b"one"]
    words = WordHashes().of(texts)
    assert [len(own) for own in words] == [len(text.split()) for text in texts]
    for text, own, found in zip(texts, words, shingle_sets(words), strict=True):
        split = text.lower().split()
        runs = {tuple(split[at : at + 5]) for at in range(max(1, len(split) - 4))} if split else set()
        assert len(found) == len(runs)
        assert found.tolist() == sorted(set(found.tolist())) == shingle_set(own).tolist()
