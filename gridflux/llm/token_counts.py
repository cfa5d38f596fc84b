"""Token counts per document without materialising token ids.

A document is reduced to the frequencies of its distinct pre-tokens. The pieces of a pre-token are
counted once, the counts are joined to the frequencies, and the products are summed. Frequencies and
counts meet inside the partition that read the texts, so nothing is shuffled and a hot source or a
group of copies weighs no more than its bytes.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridflux.llm.corpus import byte_chunks, table
from gridflux.llm.wordpieces import piece_counts

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is the path of a ``tokenizers`` file whose pieces never cross white space. The
    counts equal the library's own over the whole text, without added special tokens. A null or
    empty text has 0 bytes and 0 tokens; repeated rows are counted each; a null doc_id is kept;
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_counts(tokenizer)
        for batch in batches:
            sizes, tokens = [], []
            for _, texts in byte_chunks(batch):
                frequencies = [Counter(text.split()) for text in texts]
                pieces.learn(set().union(*frequencies))
                known = pieces.entries.__getitem__
                sizes += map(len, texts)
                tokens += (sum(map(mul, f.values(), map(known, f))) for f in frequencies)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Tokens of every document, to plan context windows and training budgets."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, data_root, "documents"), tokenizer)
