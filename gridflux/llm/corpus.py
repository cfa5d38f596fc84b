"""Helpers that the corpus operators share: reading, staging and walking text columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.session import run_dir

#: Bytes of text that an Arrow-based operator works on at once.
CHUNK_BYTES = 4 << 20


def table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and continue from the files, so that a
    lost executor costs no recomputation and repeated uses read the same rows."""
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text"):
    """The text as a column, a null counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def byte_chunks(
    batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Walk a text column in runs of about ``size`` bytes: (first row, UTF-8 texts).

    A null becomes an empty text. A text longer than a chunk is a chunk of its own.
    """
    values = batch.column(column).cast(pa.binary())
    first, held, texts = 0, 0, []
    for row, value in enumerate(values):
        text = value.as_py() or b""
        if texts and held + len(text) > size:
            yield first, texts
            first, held, texts = row, 0, []
        texts.append(text)
        held += len(text)
    if texts:
        yield first, texts
