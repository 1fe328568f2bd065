"""Finding and removing benchmark passages in a training corpus.

Benchmark texts are cut into windows of consecutive words, whose hashes are sent to every executor. The
documents' windows are looked up there. Only the few that match are shuffled, verified word for word, and marked in
their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.corpus import broadcast_if_small, read_table, settled

#: What separates words: every ASCII character that is neither a letter nor a digit.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), lambda w: w != "")


def _windows(size: int | str, *more: str) -> Column:
    """From a column ``words``: place (from 1) and hash of each run of ``size`` words, and ``more`` made of the run ``slice(words, i, size)``."""
    run = f"slice(words, i, {size})"
    parts = ", ".join(["i as at", f"xxhash64({run}) as hash", *(m.format(run=run) for m in more)])
    return F.expr(f"transform(sequence(1, size(words) - {size} + 1), i -> struct({parts}))")


#: The text of a window, for :func:`_windows`.
WINDOW = "array_join({run}, ' ') as window"


def benchmark_windows(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """One row for each window of each item: ``item`` (its id as a string), ``n`` (the window's words), ``hash`` and ``window`` (its text)."""
    split = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).filter("size(words) > 0")
    return (split.withColumn("n", F.least(F.size("words"), F.lit(size)))
            .select("item", "n", F.explode(_windows("n", WINDOW)).alias("place"))
            .select("item", "n", "place.hash", "place.window").distinct())


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", size: int = 10, max_hashes: int = 1_000_000) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_words`` and ``contaminated`` to every row.

    A word is hit when it lies inside an occurrence of a benchmark window: ``size`` consecutive words of
    an item, or all words of a shorter item. ``hit_words`` lists the places of hit words from 1, and
    ``item_ids`` the items whose windows occur, as sorted strings without null ids. Texts that are null or have no words are
    clean, as is every text when there are no items. Rows that repeat a text share its result. Texts of any length are read
    whole. An empty table gives no rows; columns named like the new ones are replaced.

    Executors get the hashes of at most ``max_hashes`` windows at a time; for each further lot, the documents are scanned once more.
    """
    outputs = ("n_words", "n_hit", "item_ids", "hit_words", "contaminated")
    known = settled(benchmark_windows(items, item_col, item_text_col, size))
    lengths = {row["n"]: row["count"] for row in known.groupBy("n").count().collect()}  # at most `size` rows
    rows = docs.drop(*(c for c in outputs if c != text_col)).withColumn("__digest", F.sha2(text_col, 256))
    columns = rows.drop("__digest").columns

    def look_up(texts: DataFrame, *more: str) -> DataFrame:
        """The windows of some texts whose hash the benchmark has."""
        found, split = None, texts.select("__digest", words(F.col("text")).alias("words"))
        for n, count in sorted(lengths.items()):
            # No filter on the number of words: it would be moved down and split every text twice.
            places = split.select("__digest", F.lit(n).alias("n"), F.inline(F.when(F.size("words") >= n, _windows(n, *more))))
            hashes, lots = known.filter(F.col("n") == n).select("hash"), -(-count // max_hashes)
            for lot in range(lots):
                some = F.broadcast(hashes.filter(F.pmod("hash", F.lit(lots)) == lot).distinct())  # about `max_hashes` numbers
                hits = places.join(some, "hash", "left_semi")
                found = hits if found is None else found.unionByName(hits)
        return found

    texts = rows.select("__digest", F.col(text_col).alias("text"))
    if lengths:
        # Few texts have a hit, and only theirs are cut into windows of text.
        suspects = broadcast_if_small(settled(look_up(texts).select("__digest").distinct()))
        hits = look_up(texts.join(suspects, "__digest", "left_semi"), WINDOW).dropDuplicates(["__digest", "at", "n"])
    else:
        hits = rows.sparkSession.createDataFrame([], "__digest string, at int, n int, window string")
    by_text = (hits.join(known.select("n", "window", "item"), ["n", "window"])
               .groupBy("__digest").agg(F.collect_set(F.struct("at", "n")).alias("__hits"), F.array_sort(F.collect_set("item")).alias("__items")))

    n_words = F.size(F.filter(F.split(F.coalesce(text_col, F.lit("")), NOT_WORD), lambda w: w != "")).cast("long")
    return (rows.withColumn("n_words", n_words).join(by_text, "__digest", "left")
            .withColumn("hit_words", F.coalesce(F.expr("array_sort(array_distinct(flatten(transform(__hits, h -> sequence(h.at, h.at + h.n - 1)))))"),
                                                F.expr("cast(array() as array<int>)")))
            .withColumn("item_ids", F.coalesce("__items", F.expr("cast(array() as array<string>)")))
            .withColumn("n_hit", F.size("hit_words").cast("long"))
            .withColumn("contaminated", F.col("n_hit") > 0)
            .select(*columns, *outputs))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("__row"))
    return find_contamination(rows, items, **options).filter("not contaminated").select("__row.*")


def cut_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every hit word, and what separates it from the next word, cut from the text."""
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("__row"))
    cut = F.expr("""
        concat(gaps[0], array_join(transform(sequence(1, size(gaps) - 1),
                                             i -> if(array_contains(hit_words, i), '', concat(found[i - 1], gaps[i]))), ''))""")
    return (find_contamination(rows, items, **options)
            .withColumn("found", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
            .withColumn("gaps", F.split("text", WORD, -1))
            .withColumn("text", F.when(F.col("contaminated"), cut).otherwise(F.col("text")))
            .select("text", "__row").select(*(F.col("text") if c == text_col else F.col("__row")[c].alias(c) for c in docs.columns)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word windows of the benchmark, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
