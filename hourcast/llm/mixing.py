"""Mixing sources to target weights by repeating documents.

Words are summed per source, targets and repetition rates follow from those few rows, and every
document is then emitted ``floor(rate)`` times plus one more time with the fraction as probability. The draw is a hash of the
document; of all draws, the bound that lets a document in is set where the words let in come closest to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.corpus import broadcast_if_small, read_table, settled

#: Runs of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the draw at which its bound can lie.
STEPS = 4096


def source_targets(sized: DataFrame, source_col: str, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row for each source of ``sized`` (which has a ``size`` column): its size and target.

    Sources in code-point order, null last, get ``weights`` in turn. The targets share the size of all
    sources by weight, but none exceeds ``max_repeats`` times its source's size: sources are ranked by
    the level at which they fill up, and the level that the rest can share then follows from running
    sums.
    """
    by_name = Window.orderBy(F.col("__source").asc_nulls_last())
    by_level = Window.orderBy("__fills_at", "__nth")
    full = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("__nth") % len(weights) + 1)
    return (sized.groupBy(F.col(source_col).alias("__source")).agg(F.sum("size").alias("source_size"))
            .withColumn("__nth", F.row_number().over(by_name) - 1)
            .withColumn("__weight", weight)
            .withColumn("__limit", (F.col("source_size") * max_repeats).cast("double"))
            .withColumn("__fills_at", F.col("__limit") / F.col("__weight"))
            .withColumn("__level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("__limit").over(full), F.lit(0.0)))
                        / F.sum("__weight").over(rest))
            # The first source in this order that doesn't fill up sets the level; later ones can only give lower ones.
            .withColumn("__level", F.max(F.when(F.col("__fills_at") >= F.col("__level"), F.col("__level"))).over(everything))
            .select("__source", "source_size",
                    F.least("__limit", F.col("__level") * F.col("__weight")).alias("target")))


def draw_bounds(steps: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` how often every document of a source is emitted, and below which step of the draw once more.

    ``steps`` has the size of each source's documents at each step.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    so_far = Window.partitionBy("__source").orderBy("__step").rowsBetween(Window.unboundedPreceding, 0)  # at most STEPS rows
    gap = F.abs(F.col("__sum") - F.col("__missing"))
    asked = targets.withColumn("__times", F.floor(rate)).withColumn("__missing", F.col("target") - F.col("__times") * F.col("source_size"))
    sums = steps.withColumn("__sum", F.sum("size").over(so_far)).withColumnRenamed("__source", "__of")
    columns = ["__source", "source_size", "target", "__times"]
    return (sums.join(asked, F.col("__of").eqNullSafe(F.col("__source"))).groupBy(*columns, "__missing")
            .agg(F.min_by(F.col("__step") + 1, F.struct(gap, "__step")).alias("__bound"), F.min(gap).alias("__gap"))
            .select(*columns, F.when(F.col("__missing") > F.col("__gap"), F.col("__bound")).otherwise(0).alias("__bound")))


def plan_mix(docs: DataFrame, weights: Sequence[float], max_repeats: int = 3, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every row.

    ``copies`` is how often the mix emits the document, 0 to ``max_repeats``. The draw depends on
    ``seed``, id and text only, so reruns agree and rows that repeat both share it. A source misses its target by about half a document, or
    by what one of 4,096 steps of the draw holds. A null source is a source of
    its own; texts that are null or have no words have size 0, and a source of only such texts target 0. Texts of any length are
    counted whole. An empty table gives no rows; columns named like the new ones are replaced.
    """
    kept = docs.drop(*(c for c in ("size", "source_size", "target", "copies") if c not in (id_col, text_col, source_col)))
    step = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 52)
    sized = (kept.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")).withColumn("__step", step))
    steps = settled(sized.groupBy(F.col(source_col).alias("__source"), "__step").agg(F.sum("size").alias("size")))
    bounds = broadcast_if_small(settled(draw_bounds(steps, source_targets(steps, "__source", weights, max_repeats))))
    return (sized.join(bounds, F.col(source_col).eqNullSafe(F.col("__source")))
            .withColumn("copies", (F.col("__times") + F.when(F.col("__step") < F.col("__bound"), 1).otherwise(0)).cast("int"))
            .select(*kept.columns, "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``plan_mix`` says."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"),
                       F.struct("*").alias("__row"))
    return (plan_mix(rows, weights, **options).filter("copies > 0")
            .select("__row", F.explode(F.sequence(F.lit(1), "copies"))).select("__row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document when sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, (1, 2, 3)).select("doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))
