"""The corpus pipeline on a few documents: what has to go goes, and clean documents reach the sequences."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up tables: insults, near copies, a benchmark passage and a credential among clean texts."""
    texts = {i: prose(i) for i in range(60)}
    labels = [(i, 0) for i in range(60)]
    for i in range(60, 100):
        texts[i] = f"{prose(i, 40)} you zorgish blemfart {prose(i + 500, 40)}"
        labels.append((i, 1))
    texts[100] = texts[7].replace(texts[7].split()[50], "changed", 1)  # a near copy
    passage = prose(900, 30)
    texts[101] = f"{prose(901, 50)} {passage} {prose(902, 50)}"
    texts[102] = f"{prose(903)} password = 'aB3$kL9!xQ7z'"
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, toxic) for i, toxic in labels], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet"
    )
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_pipeline_keeps_clean_documents_only(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    kept = {row["doc_id"] for row in packed.select("doc_id").distinct().collect()}
    assert kept == set(range(60)) | {102}
    assert packed.agg({"length": "sum"}).first()[0] > 61 * 80


def test_secrets_are_redacted_in_place(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id = 102")
    (row,) = corpus_pipeline.redact_secrets(spark, docs, corpus).collect()
    assert "aB3$kL9!xQ7z" not in row["text"] and row["n_chars"] == len(row["text"])
