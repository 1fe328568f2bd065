"""Near-duplicate detection with ProbMinHash signatures, banding and exact verification.

Each distinct text is a set of shingles of equal weight, however often it repeats them. They arrive in a
Poisson process and claim the places of the signature; arrivals stop as soon as none can win a place any
more. Two signatures agree in a place with the probability Jaccard similarity of their texts. Texts
whose signatures agree in a whole band meet in a bucket.

A bucket of n texts gives n - 1 pairs at first, each of a member and the bucket's hub. Verified pairs
form groups. Only members that are still in different groups are then compared with one another, so
large groups of copies never yield all their pairs, and no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.corpus import broadcast_if_small, read_table, settled

#: Bands and places in each: texts of similarity 0.8 meet with probability 0.9998, of 0.5 with 0.25, of 0.3 with 0.01.
BANDS, ROWS = 36, 7
PLACES = BANDS * ROWS
#: Words handled at once in a task.
SLICE_WORDS = 300_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of texts given as word hashes one after another: owner, 40-bit hash and count of each.

    A text of fewer than ``width`` words has one shingle of all its words. Shingles come in order of owner and hash.
    """
    ends = np.cumsum(sizes)
    padded = np.append(words.view(np.uint64), np.zeros(width, dtype=np.uint64))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[owner] - np.arange(len(words))  # words from here to the end of the text
    total = np.zeros(len(words), dtype=np.uint64)
    for i in range(width):
        total = _mixed(total * GOLDEN + np.where(left > i, padded[i:i + len(words)], np.uint64(0)) + np.uint64(i))
    full = (left >= width) | (left == sizes[owner])
    both, count = np.unique((owner[full].astype(np.uint64) << np.uint64(40)) | (total[full] >> np.uint64(24)), return_counts=True)
    return (both >> np.uint64(40)).astype(np.int64), both & np.uint64((1 << 40) - 1), count


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that holds each of the ``PLACES`` places of each text."""
    first = np.full(texts * PLACES, np.inf)
    holder = np.zeros(texts * PLACES, dtype=np.uint64)
    time, made = np.zeros(len(owner)), 0
    while len(owner):
        more = max(1, made)  # as many arrivals again as each shingle has had so far
        number = np.arange(made + 1, made + more + 1, dtype=np.uint64)
        drawn = _mixed((shingle[:, None] + np.uint64(1)) * GOLDEN + _mixed(number))
        wait = -np.log((drawn >> np.uint64(11)).astype(np.float64) + 0.5) + 53 * np.log(2)
        arrival = time[:, None] + np.cumsum(wait, axis=1) / weight[:, None]
        place = owner[:, None] * PLACES + (_mixed(drawn + GOLDEN) % np.uint64(PLACES)).astype(np.int64)
        early = arrival < first[place]
        at, when = place[early], arrival[early]
        np.minimum.at(first, at, when)
        won = first[at] == when
        holder[at[won]] = np.broadcast_to(shingle[:, None], early.shape)[early][won]
        time, made = arrival[:, -1], made + more
        alive = time < first.reshape(texts, PLACES).max(axis=1)[owner]
        owner, shingle, weight, time = owner[alive], shingle[alive], weight[alive], time[alive]
    return holder.reshape(texts, PLACES)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, word hashes and word counts of runs of texts of bounded size."""
    for batch in batches:
        lists = batch.column("words")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        words, start = lists.values.to_numpy(zero_copy_only=False), 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_WORDS, side="right")) - 1)
            end = min(end, start + 2000, len(batch))
            yield batch.column("key").slice(start, end - start), words[offsets[start]:offsets[end]], np.diff(offsets[start:end + 1])
            start = end


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for keys, words, sizes in _slices(batches):
        owner, shingle, _ = shingles(words, sizes, width)
        held = signatures(owner, shingle, np.ones(len(owner)), len(sizes))  # as verified: repeats don't count
        bands = np.zeros((len(sizes), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for column in range(ROWS):
            bands = _mixed(bands * GOLDEN + held[:, column::ROWS])
        bits = np.zeros((len(sizes), 256), dtype=np.uint8)
        bits[:, :PLACES] = _mixed(held + np.arange(PLACES, dtype=np.uint64) * GOLDEN) & np.uint64(1)
        bits = np.packbits(bits, axis=1).view(np.int64)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.view(np.int64).ravel()), a.shape[1]).cast(pa.list_(pa.int64())) for a in (bands, bits)]
        yield pa.RecordBatch.from_arrays([keys, *lists], ["key", "bands", "bits"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for keys, words, sizes in _slices(batches):
        owner, shingle, _ = shingles(words, sizes, width)
        offsets = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle.astype(np.uint32).view(np.int32)))], ["key", "shingles"])


def _words(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _with_bits(pairs: DataFrame, signed: DataFrame, side: str) -> DataFrame:
    return pairs.join(signed.select(F.col("key").alias(side), F.col("bits").alias(f"bits_{side}")), side)


def _alike(threshold: float) -> Column:
    """Whether ``bits_a`` and ``bits_b``, one bit for each place, differ no more than similar texts do but once in 100,000 pairs."""
    share = (1 - threshold) / 2
    most = PLACES * share + 4.5 * (PLACES * share * (1 - share)) ** 0.5
    return F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x) <= most


def _sets(texts: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """The distinct shingles of the texts whose ``key`` is among ``keys``."""
    wanted = texts.join(broadcast_if_small(settled(keys.distinct())), "key", "left_semi").dropDuplicates(["key"])
    return settled(wanted.select("key", _words(F.col("text")).alias("words"))
                   .mapInArrow(lambda batches: _shingle_sets(batches, width), "key long, shingles array<int>"))


def _with_set(pairs: DataFrame, sets: DataFrame, side: str) -> DataFrame:
    return pairs.join(sets.select(F.col("key").alias(side), F.col("shingles").alias(f"set_{side}")), side)


def _similar(threshold: float) -> Column:
    """Whether the Jaccard similarity of ``set_a`` and ``set_b`` is at least ``threshold``."""
    return F.size(F.array_intersect("set_a", "set_b")) * (1 + threshold) >= threshold * (F.size("set_a") + F.size("set_b")) - 1e-9


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member ``group`` of the connected group of each ``key`` in the links ``a``, ``b``.

    In turn, every key hands its larger and then its smaller neighbours on to the smallest one, until all hang on it.
    """
    edges, before = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = settled(smaller.filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("group"))
        before = now


def similar_texts(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The group of each ``key`` in ``texts`` (``key``, ``text``) that has a near-duplicate with another key."""
    hashed = texts.select("key", _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    signed = settled(hashed.mapInArrow(lambda batches: _sign(batches, width), "key long, bands array<long>, bits array<long>").dropDuplicates(["key"]))
    members = signed.select("key", F.explode("bands").alias("bucket"))
    # Mixed with the bucket, keys come in another order in each, so a text has other hubs in other bands.
    buckets = (members.groupBy("bucket").agg(F.min(F.col("key").bitwiseXOR(F.col("bucket"))).alias("hub"), F.count("*").alias("n")).filter("n > 1"))
    met = settled(members.join(buckets, "bucket").select("bucket", "key", F.col("hub").bitwiseXOR(F.col("bucket")).alias("hub"), "n"))

    stars = met.filter("key != hub").select(F.greatest("key", "hub").alias("a"), F.least("key", "hub").alias("b")).distinct()
    likely = settled(_with_bits(_with_bits(stars, signed, "a"), signed, "b").filter(_alike(threshold)).select("a", "b"))
    sets = _sets(texts, likely.select(F.explode(F.array("a", "b")).alias("key")), width)
    links = settled(_with_set(_with_set(likely, sets, "a"), sets, "b").filter(_similar(threshold)).select("a", "b"))
    groups = connected_groups(links)

    # Both ends of a missed link sat in one bucket; at least one of them is outside the group of its hub.
    label = lambda key, name: groups.select(F.col("key").alias(key), F.col("group").alias(name))
    grouped = (met.filter("n > 2").join(label("key", "group"), "key", "left").join(label("hub", "hub_group"), "hub", "left")
               .select("bucket", "key", F.coalesce("group", "key").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group")))
    open_ = grouped.filter("group != hub_group").select("bucket").distinct()
    rest = settled(grouped.join(open_, "bucket", "left_semi"))
    sets = _sets(texts, rest.select("key"), width)
    side = lambda name, rows: _with_set(_with_bits(rows.select("bucket", F.col("key").alias(name), F.col("group").alias(f"group_{name}"),
                                                               (F.col("group") != F.col("hub_group")).alias(f"outside_{name}")), signed, name), sets, name)
    across = (F.col("group_a") != F.col("group_b")) & (~F.col("outside_b") | (F.col("a") > F.col("b")))
    missed = settled(side("a", rest.filter("group != hub_group")).join(side("b", rest), "bucket")
                     .filter(across & _alike(threshold) & _similar(threshold)).select("a", "b").distinct())
    return groups if missed.isEmpty() else connected_groups(links.union(missed))


def mark_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``kept`` to every row.

    Texts are compared by the Jaccard similarity of their distinct shingles of ``width`` words in lower case; a shorter text is one
    shingle. Rows linked by a similarity of at least ``threshold``, directly or through others, form a class named by
    its smallest id (null when no row has one), and the row with that id is kept. Rows that repeat its id and text are kept too. Texts that are null or have no word resemble nothing: each such row is a class of its own.
    """
    outputs = ("class_id", "class_size", "kept")
    rows = (docs.drop(*(c for c in outputs if c not in (id_col, text_col)))
            .withColumn("__key", F.when(F.col(text_col).rlike(r"[\p{L}\p{N}]"), F.xxhash64(text_col))))
    groups = similar_texts(rows.filter("__key is not null").select(F.col("__key").alias("key"), F.col(text_col).alias("text")), width, threshold)
    per_text = rows.filter("__key is not null").groupBy(F.col("__key").alias("key")).agg(F.min(id_col).alias("id"), F.count("*").alias("n"))
    labelled = per_text.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    classes = labelled.groupBy("group").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size")).filter("class_size > 1")
    of_text = broadcast_if_small(settled(labelled.select("key", "group").join(classes, "group").select(F.col("key").alias("__key"), "class_id", "class_size")))
    shared = F.col("class_size").isNotNull()
    return (rows.join(of_text, "__key", "left")
            .withColumn("class_id", F.when(shared, F.col("class_id")).otherwise(F.col(id_col)))
            .withColumn("kept", F.col("class_id").eqNullSafe(F.col(id_col)))
            .withColumn("class_size", F.coalesce("class_size", F.lit(1)))
            .select(*rows.drop("__key").columns, *outputs))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, one of each class of near-duplicates."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.struct("*").alias("__row"))
    kept = mark_near_duplicates(rows, **options).filter("kept")
    # Only rows that repeat an id can still be double.
    alone = F.col("class_size") == 1
    return (kept.filter(alone).select("__row.*")
            .unionByName(kept.filter(~alone).dropDuplicates(["doc_id", "text"]).select("__row.*")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, at a similarity of 0.8 on shingles of five words."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
