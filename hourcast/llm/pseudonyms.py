"""Replacing personal data by format-preserving pseudonyms.

Card and account numbers, phone numbers, social security numbers, IPv4 addresses and dates are permuted
within their own format by a keyed Feistel network. A value always gets the same pseudonym, different values get
different ones, and whatever reads the text still finds a well-formed value. The text around them stays
as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.corpus import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Country codes of phone numbers; none begins with another.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What can stand between two digits of a phone number.
GAP = r"(?: ?\(|\) ?| ?/ ?|[ .-])?"
#: Digits after the country code, where a country has numbers of one length; they tell where a number ends.
LENGTHS = {8: "4[57]", 9: "3[134]|4[018]|5[16]|61|351|380|42[01]", 10: "1|7|30|44|52|57|9[01]"}
#: Forms of phone numbers: with country code; then French, Spanish and German ones without.
PHONES = (
    *(rf"\+(?:{codes})(?: ?\(0\))?(?:{GAP}\d){{{n}}}" for n, codes in LENGTHS.items()),
    rf"{COUNTRY}(?: ?\(0\))?{GAP}(?:\d{{1,5}}{GAP}\d{{5,9}}(?:-\d{{1,4}})?|\d{{1,5}}(?:{GAP}\d{{2,4}}){{2,4}}|\d{{6,12}})",
    r"0[1-9](?:[ .-]\d\d){4}", r"[6-9]\d\d(?:(?:[ .-]\d{3}){2}|(?:[ .-]\d\d){3})", r"0[1-9]\d{8,9}",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?|[ -]))(?:\d{5,8}|\d{3,4}[ -]\d{2,4}(?:[ -]\d\d)?)",
)
#: Patterns of each kind, in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "date": r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "number": r"(?<!\d)(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?<![\p{L}\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\d)"
             rf"|(?<![\p{{L}}\d+]|\d[.,/-])(?:{'|'.join(PHONES)})(?![\p{{L}}\d])",
}
ANY = "|".join(PATTERNS.values())
#: Dates are permuted within spans of 250 x 292 days, counted from 1900-01-01.
SPAN = (250, 292)
ROUNDS = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _keyed_number(key: str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permuted(left: Column, right: Column, m: Column, n: Column, kind: str, key: str) -> Column:
    """A keyed permutation of the pairs (left below m, right below n): in turn, each half is shifted by a hash of the other."""
    def one_round(pair: Column, nth: Column) -> Column:
        shift = lambda half: _keyed_number(key, F.lit(kind), m, n, nth, half)
        return F.when(nth % 2 == 0, F.struct(((pair["l"] + shift(pair["r"])) % m).alias("l"), pair["r"].alias("r"))
                      ).otherwise(F.struct(pair["l"].alias("l"), ((pair["r"] + shift(pair["l"])) % n).alias("r")))
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def _permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """The pseudonym of a string of 2 to 36 digits, of the same length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda places: F.rpad(F.lit("1"), places + 1, F.lit("0")).cast("long")
    pair = _permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(size - half), kind, key)
    return _let(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, F.lit("0")), F.lpad(p["r"].cast("string"), size - half, F.lit("0"))))


def _digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its last digits replaced by ``digits``."""
    def char(i: Column) -> Column:
        own = F.substr(shape, i, F.lit(1))
        place = F.length(digits) + 1 - F.length(_digits_of(F.substr(shape, i)))
        return F.when(own.between("0", "9") & (place > 0), F.substr(digits, place, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), char), "")


def _number(match: Column, key: str) -> Column:
    """The last digit keeps its distance from the Luhn check digit, so valid numbers stay valid and others stay invalid."""
    check = lambda digits: F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(digits, c.cast("string"))))[0]
    def renumbered(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        distance = F.right(digits, F.lit(1)).cast("int") - check(body)
        return _let(_permuted_digits(body, "number", key), lambda new: F.concat(new, F.pmod(check(new) + distance, F.lit(10)).cast("string")))
    return _refilled(match, _let(_digits_of(match), renumbered))


def _ip(match: Column, key: str) -> Column:
    octets = F.transform(F.split(match, "[.]"), lambda o: o.cast("int"))
    pair = _let(octets, lambda o: _permuted(o[0] * 256 + o[1], o[2] * 256 + o[3], F.lit(65536), F.lit(65536), "ip", key))
    return _let(pair, lambda p: F.concat_ws(".", *(x.cast("string") for h in ("l", "r") for x in (F.floor(p[h] / 256), p[h] % 256))))


def _moved(day: Column, key: str) -> Column:
    place = F.pmod(F.datediff(day, F.lit("1900-01-01").cast("date")), F.lit(SPAN[0] * SPAN[1]))
    pair = _permuted(F.floor(place / SPAN[1]), place % SPAN[1], F.lit(SPAN[0]), F.lit(SPAN[1]), "date", key)
    return _let(pair, lambda p: F.date_add(day, (p["l"] * SPAN[1] + p["r"] - place).cast("int")))


def _date(match: Column, form: str, key: str) -> Column:
    """Dates that no calendar has stay as they are."""
    return F.coalesce(_let(F.try_to_timestamp(match, F.lit(form)).cast("date"), lambda day: F.date_format(_moved(day, key), form)), match)


def _slashed_date(match: Column, key: str) -> Column:
    """Day/month, or month/day where the second number can only be a day.

    Dates of the second form are moved on until they have that form again, so none meets the pseudonym of a first-form date.
    """
    def month_first(day: Column) -> Column:
        moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), _moved(day, key), lambda d, _: F.when(F.dayofmonth(d) > 12, d).otherwise(_moved(d, key)))
        return F.date_format(moved, "MM/dd/yyyy")
    swapped = F.coalesce(_let(F.try_to_timestamp(match, F.lit("MM/dd/yyyy")).cast("date"), month_first), match)
    return F.when(F.substr(match, F.lit(4), F.lit(2)) > "12", swapped).otherwise(_date(match, "dd/MM/yyyy", key))


def _pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of a match of any of the patterns."""
    plain = lambda kind, kept="^$": _let(_digits_of(F.regexp_replace(match, kept, "")), lambda d: _refilled(match, _permuted_digits(d, kind, key)))
    email = F.concat(F.lit("user"), F.lpad((_keyed_number(key, F.lower(match)) % 10**12).cast("string"), 12, "0"), F.lit("@example.com"))
    return (F.when(match.contains("@"), email)
            .when(match.rlike(r"^\d+(\.\d+){3}$"), _ip(match, key))
            .when(match.rlike(r"^\d{4}-\d\d-\d\d$"), _date(match, "yyyy-MM-dd", key))
            .when(match.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(match, "dd.MM.yyyy", key))
            .when(match.rlike(r"^\d\d/\d\d/\d{4}$"), _slashed_date(match, key))
            .when(match.rlike(r"^\d{3}-\d\d-\d{4}$"), plain("ssn"))
            .when(match.rlike(r"^\d{4}") & (F.length(_digits_of(match)) >= 13), _number(match, key))
            .otherwise(plain("phone", rf"^(?:{COUNTRY}(?: ?\(0\))?|\(?0[1-9])")))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text and add ``n_replaced``, the number of values replaced.

    The same ``key`` gives the same pseudonyms in every run and document. Numbers keep their separators, their country
    code or leading zero and the digit after it, and whether their Luhn check holds; e-mail addresses, which have no fixed format, become a keyed ``user`` number.
    A null text stays null, with 0 values; a text without personal data stays as it is. Texts of any length are read whole. An
    empty table gives no rows; a column named ``n_replaced`` is replaced.
    """
    found = F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0))
    between = F.split(text_col, ANY, -1)
    replaced = F.concat(F.element_at("__between", 1), F.array_join(F.zip_with(
        "__new", F.slice("__between", 2, F.size("__found")), lambda new, after: F.concat(new, after)), ""))
    some = F.col("__found").isNotNull()
    marked = docs.withColumn("__found", F.when(F.col(text_col).rlike(ANY), found))
    changed = F.filter(F.zip_with("__found", "__new", lambda old, new: old != new), lambda differs: differs)
    return (marked.withColumn("__between", F.when(some, between))
            .withColumn("__new", F.when(some, F.transform("__found", lambda m: _pseudonym(m, key))))
            .withColumn(text_col, F.when(some, replaced).otherwise(F.col(text_col)))
            .withColumn("n_replaced", F.when(some, F.size(changed)).otherwise(0).cast("long"))
            .drop("__found", "__between", "__new"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    # A key made up for data that is public; real corpora take a secret one.
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key="synthetic-corpus")
