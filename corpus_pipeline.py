"""The training-corpus pipeline: from raw documents to balanced shards of a clean, mixed corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which ``run`` writes and reads
again before the next stage. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.corpus import held_out, read_table
from hourcast.llm.decontamination import drop_contaminated
from hourcast.llm.language import identify_language, learn_languages
from hourcast.llm.mixing import mix_sources
from hourcast.llm.near_dedup import drop_near_duplicates
from hourcast.llm.sharding import assign_shards
from hourcast.session import new_work_dir

N_SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    model = learn_languages(docs.filter(~held_out("doc_id")))
    rows = docs.select("text", F.struct("*").alias("row"))
    return identify_language(rows, model).filter("lang_pred != 'und'").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mix_sources(docs, (1, 2, 3))


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard and its place there."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each returns is kept as Parquet in the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus-pipeline")
    for nth, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{nth}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
