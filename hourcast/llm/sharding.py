"""Cutting a corpus into contiguous shards of equal bytes.

The corpus is laid out in id order. Rows are dealt to many id ranges; a running sum over the ranges'
byte totals gives each range its global offset, and a running sum inside the range gives each row its
own. Cutting that offset at equal targets yields contiguous shards, and no task ever sees more than
one range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.corpus import read_table

#: Id ranges for each shuffle partition, so that partitions hold several ranges and come out even.
RANGES_PER_PARTITION = 8


def _with_id_range(docs: DataFrame, id_col: str, text_hash: str) -> DataFrame:
    """Add ``__range``, the number of the row's id range; ranges have about as many rows each."""
    wanted = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile(id_col, [i / wanted for i in range(1, wanted)], 1 / (4 * wanted))
    splits = [-math.inf, *(sorted(set(bounds)) or [0.0]), math.inf]
    cut = Bucketizer(splits=splits, inputCol="__id", outputCol="__range", handleInvalid="keep")
    ranged = cut.transform(docs.withColumn("__id", F.coalesce(F.col(id_col).cast("double"), F.lit(0.0)))).drop("__id")
    without_id = -1 - F.pmod(F.col(text_hash), F.lit(wanted))
    return ranged.withColumn("__range", F.when(F.col(id_col).isNull(), without_id).otherwise(F.col("__range")).cast("long"))


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  row_overhead: int = 8) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row.

    ``size`` is the text's UTF-8 bytes (none for a null text) plus ``row_overhead``; ``shard`` runs from
    0 to ``n_shards - 1`` in the order of the numeric ``id_col``; ``slot`` counts a shard's rows from 0
    without gaps. Shard sizes differ from the equal target by at most the row at either cut. A row goes
    where its middle byte falls, so a row larger than a shard can leave a neighbouring shard empty.
    Rows without an id come first, in the order of a text hash; rows that repeat an id follow one
    another in that order, and rows alike in both are interchangeable. An empty table gives no rows.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + row_overhead
    sized = (docs.drop(*(c for c in ("size", "shard", "slot") if c not in (id_col, text_col)))
             .withColumn("size", size).withColumn("__tie", F.xxhash64(text_col)))
    ranged = _with_id_range(sized, id_col, "__tie")

    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (ranged.groupBy("__range").agg(F.sum("size").alias("__bytes"), F.count("*").alias("__rows"))
               .select("__range",
                       F.coalesce(F.sum("__bytes").over(earlier), F.lit(0)).alias("__bytes_before"),
                       F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows_before"),
                       F.sum("__bytes").over(everything).alias("__total")))

    inside = Window.partitionBy("__range").orderBy(id_col, "__tie").rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumn("__end", F.sum("size").over(inside)).withColumn("__nth", F.count("*").over(inside))
              .join(F.broadcast(offsets), "__range")  # one row for each range
              .withColumn("shard", F.expr(f"int(least({n_shards - 1}, (2 * (__bytes_before + __end) - size) * {n_shards} div (2 * __total)))"))
              .withColumn("__rank", F.col("__rows_before") + F.col("__nth")))
    first = placed.groupBy("shard").agg(F.min("__rank").alias("__first"))
    return (placed.join(F.broadcast(first), "shard")  # one row for each shard
            .withColumn("slot", F.col("__rank") - F.col("__first"))
            .select(*sized.drop("__tie").columns, "shard", "slot"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lands when the corpus is cut into 24 contiguous shards of equal bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"))
    return assign_shards(docs, 24).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))
