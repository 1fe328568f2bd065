"""Reading corpus tables, and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import checkpoint_root

#: Rows that a table may have to be sent whole to every executor.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where lost executors take nothing with them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a settled table for broadcast when it has at most ``max_rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth of the corpus that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0,
                      F.lit(False))


def text_slices(texts: pd.Series, max_chars: int = 2_000_000) -> Iterator[slice]:
    """Cut a batch of texts into runs of at most ``max_chars`` characters, or of one longer text, to bound memory."""
    start, total = 0, 0
    for end, size in enumerate(texts.str.len().fillna(0)):
        if total and total + size > max_chars:
            yield slice(start, end)
            start, total = end, 0
        total += size
    if start < len(texts):
        yield slice(start, len(texts))
