"""Exact deduplication that takes the most repeated texts out before the shuffle.

A Misra-Gries summary of each partition, merged over all partitions, holds every digest that makes up
more than ``1 / counters`` of the rows. Those candidates are counted exactly and broadcast with the row
that stays, so their copies are dropped where they are read. Only the other digests, none of which is
frequent, are shuffled and grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.corpus import read_table, settled


def misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Summarise a column ``digest``: every value in more than ``1 / (counters + 1)`` of the rows is in the result."""
    held: dict[str, int] = {}
    for batch in batches:
        for digest, n in batch["digest"].value_counts(sort=False).items():
            held[digest] = held.get(digest, 0) + int(n)
        if len(held) > counters:
            spare = sorted(held.values(), reverse=True)[counters]
            held = {digest: n - spare for digest, n in held.items() if n > spare}
    yield pd.DataFrame({"digest": list(held), "n": list(held.values())}, columns=["digest", "n"]).astype({"digest": str, "n": "int64"})


def heavy_hitters(digests: DataFrame, counters: int = 1000) -> DataFrame:
    """At most ``counters`` rows of ``digest``, among them each one in more than ``2 / counters`` of the rows."""
    summaries = digests.select("digest").mapInPandas(lambda batches: misra_gries(batches, counters), "digest string, n long")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows with identical texts form a group, a null text counting as empty. The row with the largest id
    is ``kept``; a null id is smaller than any other. Where rows repeat both id and text, exactly one of
    them is kept. An empty table gives no rows.
    """
    outputs = ("text_sha256", "keep_id", "group_size", "kept")
    hashed = (docs.drop(*(c for c in outputs if c not in (id_col, text_col)))
              .withColumn("text_sha256", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))
    columns = hashed.columns

    candidates = heavy_hitters(hashed.select(F.col("text_sha256").alias("digest")), counters).withColumnRenamed("digest", "__digest")
    winners = settled(hashed.join(F.broadcast(candidates), F.col("text_sha256") == F.col("__digest"))
                      .groupBy("__digest").agg(F.max(id_col).alias("__keep"), F.count("*").alias("__size"))
                      .filter("__size > 1"))
    looked_up = hashed.join(F.broadcast(winners), F.col("text_sha256") == F.col("__digest"), "left")  # at most `counters` rows
    lost = F.col("__digest").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("__keep"))

    same_text = Window.partitionBy("text_sha256")
    dropped = looked_up.filter(lost).select(*columns, F.col("__keep").alias("keep_id"), F.col("__size").alias("group_size"),
                                            F.lit(False).alias("kept"))
    others = looked_up.filter(~lost).select(
        *columns,
        F.max(id_col).over(same_text).alias("keep_id"),
        F.coalesce("__size", F.count("*").over(same_text)).alias("group_size"),
        (F.row_number().over(same_text.orderBy(F.col(id_col).desc_nulls_last())) == 1).alias("kept"))
    return dropped.unionByName(others)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """The rows of ``docs`` without those whose text another kept row has."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.struct("*").alias("__row"))
    return mark_duplicates(rows, counters=counters).filter("kept").select("__row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, whether it stays when of identical texts only the one with the largest id does."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
