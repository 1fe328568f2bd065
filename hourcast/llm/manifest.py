"""A Merkle manifest: one digest for a whole dataset, and for each row a proof that it is part of it.

The digests of a group's rows, in id order, are the leaves of a tree in which each run of ``FAN`` nodes is hashed
into one; the groups' roots are the leaves of another. The leaves are split into blocks of consecutive
ones. A first pass reduces each block to one node, and the few nodes above are reduced likewise. Every block then
meets the outer nodes that its proofs need, which is all that a task must see to prove its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.corpus import broadcast_if_small, read_table, settled

#: Nodes hashed into one, and the levels that one task reduces.
FAN, LEVELS = 16, 2
BLOCK = FAN ** LEVELS
#: Where a node's own digest goes among those of its run.
OWN = "*"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row as lower-case hex: of each value its UTF-8 length, a colon and the value, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def fold(digest: str, proof: Sequence[str]) -> str:
    """The root that follows from a row's digest and its proof."""
    for run in proof:
        digest = sha256(run.replace(OWN, digest).encode()).hexdigest()
    return digest


def _reduce(digests: list[str], n: int) -> tuple[list[list[str]], str]:
    """The runs of each level over a block of a tree with ``n`` nodes, and the node that remains of the block."""
    levels = []
    while n > 1 and len(levels) < LEVELS:
        runs = ["".join(digests[i:i + FAN]) for i in range(0, len(digests), FAN)]
        digests, n = [sha256(run.encode()).hexdigest() for run in runs], -(-n // FAN)
        levels.append(runs)
    return levels, digests[0]


def _path(levels: list[list[str]], nth: int) -> list[str]:
    """The runs that lead from the ``nth`` node of a block to what remains of it, without the node's own digests."""
    path = []
    for runs in levels:
        nth, place = divmod(nth, FAN)
        path.append(f"{runs[nth][:64 * place]}{OWN}{runs[nth][64 * place + 64:]}")
    return path


def _above(nodes: DataFrame, largest: int) -> DataFrame:
    """For each node (``tree``, ``nth``, ``n`` in its tree, ``digest``) the ``path`` to the ``top`` of its tree.

    ``largest`` is the largest ``n``.
    """
    if largest <= 1:
        return nodes.select("tree", "nth", F.expr("cast(array() as array<string>)").alias("path"), F.col("digest").alias("top"))

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("nth")
        levels, remains = _reduce(block["digest"].tolist(), int(block["n"].iloc[0]))
        return pd.DataFrame({"tree": block["tree"], "nth": block["nth"], "n": block["n"],
                             "path": [_path(levels, i) for i in range(len(block))], "remains": remains})

    inner = settled(nodes.groupBy("tree", F.expr(f"nth div {BLOCK}"))
                    .applyInPandas(reduce, "tree long, nth long, n long, path array<string>, remains string"))
    outer = _above(inner.filter(F.col("nth") % BLOCK == 0).select(
        "tree", F.expr(f"nth div {BLOCK}").alias("nth"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("remains").alias("digest")),
        -(-largest // BLOCK))
    return (inner.withColumn("block", F.expr(f"nth div {BLOCK}"))
            .join(outer.select("tree", F.col("nth").alias("block"), F.col("path").alias("rest"), "top"), ["tree", "block"])
            .select("tree", "nth", F.concat("path", "rest").alias("path"), "top"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Settle rows (``group``, ``id``, ``leaf``, ...) with their group's number ``tree`` and size ``n``, and their place ``nth`` in it.

    Groups are numbered in their order, with gaps. Rows are sorted in ranges, so a large group is spread over many tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "leaf")]
    placed = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
    in_group = Window.partitionBy("group")  # a row for each range that the group touches
    earlier = in_group.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    runs = settled(placed.groupBy("part", "group").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
                   .select(F.col("part").alias("in_part"), F.col("group").alias("in_group"), "first",
                           F.min("first").over(in_group).alias("tree"), F.sum("rows").over(in_group).alias("n"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    return (placed.join(broadcast_if_small(runs), (F.col("part") == F.col("in_part")) & F.col("group").eqNullSafe(F.col("in_group")))
            .withColumn("nth", F.col("row") - F.col("first") + F.col("before"))
            .drop("row", "part", "in_part", "in_group", "first", "before"))


def build_manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
                   found: Column | None = None) -> DataFrame:
    """The manifest of ``docs``: one row for each of theirs, with ``id_col`` and the columns below.

    ``leaf`` is the digest of the row's ``columns``, ``subroot`` that of its group and ``root`` that of the dataset.
    ``proof`` has the digests beside the row's way to the root, a string for each level, with ``*`` in its own place.
    ``folded_root`` follows from the proof and ``found``, the digest that the row has now (``leaf`` by default);
    ``verified`` tells whether it is the root.

    Groups are in order of their UTF-8 bytes, and a group's rows in order of id, null first. Rows that repeat an id are
    in order of their digest. Null values count as such, unlike empty ones. An empty table gives no rows. Other columns are ignored, whatever their names.
    """
    leaf = row_digest(columns)
    rows = _numbered(docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.unhex(leaf).alias("leaf"),
                                 F.unhex(leaf if found is None else found).alias("found")))
    leaves = rows.select("id", "leaf", "found", "tree", "n", "nth", F.expr(f"nth div {BLOCK}").alias("block"))

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("nth")
        _, remains = _reduce([d.hex() for d in block["leaf"]], int(block["n"].iloc[0]))
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "nth": block["block"].iloc[:1], "n": -(-block["n"].iloc[:1] // BLOCK),
                             "digest": remains})

    blocks = settled(leaves.select("tree", "block", "nth", "n", "leaf").groupBy("tree", "block")
                     .applyInPandas(reduce, "tree long, nth long, n long, digest string"))
    in_group = settled(_above(blocks, blocks.agg(F.max("n")).first()[0] or 0))
    groups = settled(in_group.filter("nth = 0").select(F.lit(0).alias("group"), F.col("tree").alias("id"), F.lit(0).alias("leaf"), "top"))
    n_groups = groups.count()
    groups = _numbered(groups).select(F.col("id").alias("of"), F.lit(0).cast("long").alias("tree"), "nth", "n", F.col("top").alias("digest"))
    overall = _above(groups, n_groups).select("nth", F.col("path").alias("rest"), F.col("top").alias("root"))
    of_group = groups.select(F.col("of").alias("tree"), "nth").join(overall, "nth").drop("nth")
    outer = in_group.join(of_group, "tree").select(
        "tree", F.col("nth").alias("block"), F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("nth")
        digests, known = [d.hex() for d in block["leaf"]], outer.iloc[0]
        levels, _ = _reduce(digests, int(block["n"].iloc[0]))
        proofs = [[*_path(levels, i), *known["path"]] for i in range(len(block))]
        return pd.DataFrame({"id": block["id"], "leaf": digests, "subroot": known["subroot"], "root": known["root"], "proof": proofs,
                             "folded_root": [fold(d.hex(), proof) for d, proof in zip(block["found"], proofs)]})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (leaves.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(finish, f"id {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string")
            .withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root")))


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which a fifth had their capitals A-Z lowered."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered).otherwise(F.col("text"))
    manifest = build_manifest(read_table(spark, data_dir, "documents"), columns, found=row_digest((*columns[:-1], altered)))
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(F.replace(F.array_join("proof", ""), F.lit("*"), F.lit("")), 256).alias("proof_sha256"),
                           "folded_root", "verified")
