"""The jobs over whole tables and the pipeline, against brute force, on a small corpus made up for the tests."""

from __future__ import annotations

import collections
import random
import re
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from hourcast.llm import decontamination, exact_dedup, language, mixing, near_dedup, pseudonyms, quality, secret_scan, sharding

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id long, text string",
          "labels": "doc_id long, quality int, toxic int"}
SYLLABLES = {"xx": ["ba", "ko", "lu", "mi", "ta", "re"], "yy": ["sch", "ung", "ent", "ich", "ver", "ö"]}


def prose(rng, n, lang="xx"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def tables():
    """Documents with copies, benchmark passages, secrets, nulls, junk and a very long text. The secrets are made up."""
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 4, 25])] + [(5, None), (6, "..."), (None, prose(rng, 15))]
    docs = []
    for i in range(300):
        lang = "xx" if i % 3 else "yy"
        text = prose(rng, rng.randint(20, 120), lang)
        if i % 17 == 0:
            text = re.sub(" ", "%%% ", text)
        if i % 23 == 0:
            words = items[i % 5][1].upper().split()
            text += ", " + "! ".join(words[:11]) + " end"
        if i % 29 == 0:
            text += rng.choice([" Token = 'abcdef12345'", " AKIA" + "Q7" * 9, " " + "0a1b2c3d" * 4, " api-key:short secret: x"])
        docs.append((i, text, lang if i % 4 else None, f"s{i % 3}", len(text)))
    docs += [(300 + i, docs[7][1], "xx", "s0", 1) for i in range(20)]
    docs += [(400, None, None, None, None), (401, "", "xx", "s1", 0), (402, "12 !", None, "s1", 4), (403, prose(rng, 30_000), "xx", "s2", 9)]
    labels = [(r[0], int(r[0] % 17 > 0), 0) for r in docs[:300]] + [(999, 1, 0), (7777, None, None)]
    return {"documents": docs, "benchmark": items, "labels": labels}


@pytest.fixture(scope="module")
def folders(spark, tables, tmp_path_factory):
    """The tables as files, and the same tables without rows."""
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame(tables[name], schema).repartition(3).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_benchmark_leaks(spark, tables, folders):
    windows = collections.defaultdict(set)
    for item, text in tables["benchmark"]:
        found = words(text)
        n = min(10, len(found))
        for at in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[at:at + n])].add(item)
    expected = {}
    for doc_id, text, *_ in tables["documents"]:
        found, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(found) - n + 1):
                if tuple(found[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    items |= {str(i) for i in windows[tuple(found[at:at + n])] if i is not None}
        expected[doc_id] = (len(found), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert {r.doc_id: tuple(r)[1:] for r in decontamination.benchmark_leaks(spark, folders[0]).collect()} == expected
    assert 10 < sum(e[-1] for e in expected.values()) < 100
    # However few hashes are sent at a time, the result is the same.
    docs, items = (spark.read.parquet(f"{folders[0]}/{name}.parquet") for name in ("documents", "benchmark"))
    again = decontamination.find_contamination(docs, items, max_hashes=7).collect()
    assert {r.doc_id: (r.n_words, r.n_hit) for r in again} == {i: e[:2] for i, e in expected.items()}


def test_large_benchmarks_are_looked_up_without_shuffling_words(spark):
    long = " ".join(f"w{i}" for i in range(210_000))
    items = spark.createDataFrame([(1, long)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(f"W{i}" for i in range(500, 520)) + " other"), (2, "w1 w2 w3")], "doc_id long, text string")
    found = decontamination.find_contamination(docs, items)
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()} == {1: (20, ["1"]), 2: (0, [])}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_leaked_secrets(spark, tables, folders):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    expected = {}
    for doc_id, text, *_ in tables["documents"]:
        spans = [(m.start(), nth, f"{kind}:{m.start()}:{m.end()}") for nth, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        counts = [sum(s[1] == nth for s in spans) for nth in range(3)]
        expected[doc_id] = (*counts, sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest())
    got = secret_scan.leaked_secrets(spark, folders[0]).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == expected and sum(sum(e[:3]) for e in expected.values()) >= 6


def test_quality_and_language_of_held_out_documents(spark, tables, folders):
    text, lang = ({r[0]: r[i] for r in tables["documents"]} for i in (1, 2))
    good = {r[0]: r[1] for r in tables["labels"]}
    held = {i for i in text if crc32(str(i).encode()) % 5 == 0}
    scored = {r.doc_id: r for r in quality.document_quality(spark, folders[0]).collect()}
    spoken = {r.doc_id: r for r in language.document_languages(spark, folders[0]).collect()}
    for found in (scored, spoken):
        assert found.keys() == text.keys() and {i for i, r in found.items() if r.held_out} == held
        assert all(0 <= r.score <= 1 for r in found.values())
    tested = [i for i in held if good.get(i) is not None]
    assert sum(scored[i].predicted == good[i] for i in tested) >= 0.9 * len(tested)
    assert all(spoken[i].lang_pred == (lang[i] or ("xx" if i % 3 else "yy")) for i in held if i < 300)


def test_sharding_copies_and_mix(spark, tables, folders):
    text = {r[0]: r[1] for r in tables["documents"]}
    shards = sharding.corpus_shards(spark, folders[0]).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in shards} == {i: (len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t in text.items()}
    last = {}
    for i, t in sorted(text.items()):
        last[t or ""] = i
    sizes = collections.Counter(t or "" for t in text.values())
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(spark, folders[0]).collect()}
    assert got == {i: (last[t or ""], sizes[t or ""], last[t or ""] == i, sha256((t or "").encode()).hexdigest()) for i, t in text.items()}
    clashing = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "doc_id long, text string, digest string")
    assert {(r.digest, r.kept) for r in exact_dedup.mark_duplicates(clashing).collect()} == {("x", False), ("y", True)}
    mixed = mixing.source_mix(spark, folders[0]).collect()
    assert {r.doc_id: r["size"] for r in mixed} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in text.items()}
    assert all(r.taken <= 3 * r["size"] for r in mixed)
    source, taken, target = {r[0]: r[3] for r in tables["documents"]}, collections.Counter(), {}
    for r in mixed:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    largest = {s: max(r["size"] for r in mixed if source[r.doc_id] == s) for s in target}
    assert all(abs(taken[s] - target[s]) <= max(0.03 * target[s], largest[s]) for s in target)


def test_mix_meets_targets_of_small_sources(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 60), f"s{i % 12}", 1, 2) for i in range(12 * 60)]
    got = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string, weight int, `__x` int"), (1, 2, 3)).collect()
    taken = collections.Counter()
    for r in got:
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[r.source] - r.target) <= 60 for r in got) and got[0].weight == 1


def test_one_long_text_harms_no_job(spark):
    texts = ["a-" * 20_000, "x@y" + ".a" * 20_000, "A1b2" * 10_000, "1 " * 20_000, "(0" * 20_000, "token=" * 7_000, " " * 40_000, "+49 " * 10_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secret_scan.find_secrets(docs).select("doc_id", "secrets").count() == len(docs.collect())
    assert [len(r.secrets) >= 0 for r in secret_scan.find_secrets(docs).collect()] == [True] * len(texts)
    assert len(pseudonyms.pseudonymise(docs, "k").collect()) == len(texts)


def test_pipeline_keeps_clean_documents_once(spark, tables, folders):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folders[0]).collect()]
    text = {r[0]: r[1] for r in tables["documents"]}
    assert not {400, 401, 402} & set(kept)
    assert len({i for i in kept if text[i] == text[7]}) <= 1
    leaks = {r.doc_id for r in decontamination.benchmark_leaks(spark, folders[0]).collect() if r.contaminated}
    assert leaks and not leaks & set(kept) and len(set(kept)) > 150


def test_empty_tables(spark, folders):
    jobs = (sharding.corpus_shards, language.document_languages, exact_dedup.exact_duplicates, pseudonyms.private_data, mixing.source_mix,
            near_dedup.near_duplicates, decontamination.benchmark_leaks, quality.document_quality, secret_scan.leaked_secrets, corpus_pipeline.run)
    assert [job(spark, folders[1]).count() for job in jobs] == [0] * len(jobs)
