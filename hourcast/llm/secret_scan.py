"""Finding secrets in text: known forms, and strings too random to be words.

Passwords and tokens that are assigned, access key ids and long hexadecimal strings are found by
pattern. Other candidate strings are judged by their Shannon entropy in a sliding window, with a
threshold for each class of characters; each step updates the entropy from the counts of the two
characters that leave and enter the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.corpus import read_table

#: Pattern of each known kind, the group that holds the secret, and the characters that group must have.
KNOWN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings of these characters, at least as long as the window, are candidates for the entropy test.
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Least entropy in bits for each class; the first class whose characters make up the string counts. None: never a secret.
#: Strings without a digit need more than long words and most identifiers have.
CLASSES = {r"^[0-9_=-]+$": None, r"^[A-Za-z_=-]+$": 3.9, r"^[0-9A-Fa-f]+$": 3.0, r"^[A-Za-z0-9+/_=-]+$": 3.7}
#: Random-looking strings that aren't secret: UUIDs, and paths of words.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^/?(?:[a-z]+[/_-])++[a-z]*[0-9]*$")


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (exclusive) and one group of each leftmost non-overlapping match, in code points."""
    whole, part = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    before = F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), match["part"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    pieces = F.arrays_zip(F.slice(before, 1, F.size(whole)).alias("before"), whole.alias("whole"), part.alias("part"))
    located = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), located).otherwise(none)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` consecutive characters of a string."""
    weigh = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))
    count = lambda chars, c: F.size(F.filter(chars, lambda x: x == c))

    def of(chars: Column) -> Column:
        first = F.slice(chars, 1, window)
        total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + weigh(count(first, c)))
        steps = F.filter(F.sequence(F.lit(window), F.size(chars)), lambda i: i > window)

        def slide(state: Column, i: Column) -> Column:
            stay = F.slice(chars, i - window + 1, window - 1)
            leaves, enters = count(stay, chars[i - window - 1]), count(stay, chars[i - 1])
            now = state["now"] - weigh(leaves + 1) + weigh(leaves) - weigh(enters) + weigh(enters + 1)
            return F.struct(now.alias("now"), F.least(state["least"], now).alias("least"))

        return F.aggregate(steps, F.struct(total.alias("now"), total.alias("least")), slide,
                           lambda done: F.log2(F.lit(float(window))) - done["least"] / window)

    return F.transform(F.array(F.split(value, "")), of)[0]


def _is_random(value: Column, allowed: Sequence[str]) -> Column:
    needed = F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES.items()):
        needed = F.when(value.rlike(pattern), F.lit(least).cast("double")).otherwise(needed)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | value.rlike(pattern)
    return F.coalesce(F.when(~suppressed & needed.isNotNull(), highest_entropy(value) >= needed), F.lit(False))


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``secrets``, an array of (start, kind, end) in code points, end exclusive, by start and then kind.

    Kinds are those of ``KNOWN`` and ``entropy`` for random strings found by the sliding window. Strings that match
    a pattern in ``allowed`` are no entropy secrets, but known forms count all the same. Spans of different kinds can
    overlap. A null text has no secrets. Texts of any length are searched whole. An empty table gives no rows; a column named
    ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    def known(pattern: str, group: int, least: int) -> Column:
        return F.filter(_matches(text, pattern, group), lambda s: F.length(s["value"]) >= least)

    def labelled(nth: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(nth).alias("nth"), s["end"].alias("end"),
                                                     F.lit(kind).alias("kind")))

    spans = {kind: known(*form) for kind, form in KNOWN.items()}
    spans["entropy"] = F.filter(_matches(text, CANDIDATE), lambda s: _is_random(s["value"], allowed))
    found = [labelled(nth, kind, of_kind) for nth, (kind, of_kind) in enumerate(spans.items())]
    return docs.withColumn("secrets", F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in KNOWN),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), count("entropy"))
