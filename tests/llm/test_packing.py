"""Packing: every token lands in exactly one place, on texts made up for the tests."""

from __future__ import annotations

import collections
import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourcast.llm.packing import Encoder, Packer, pack_documents, packed_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, start string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["one", "Zwei", "três", "\n"], k=rng.randint(1, 200))) for _ in range(300)]
    texts += [None, "", "é" * 5, texts[0], texts[0], "<|endoftext|>", " ".join(["long"] * 30_000)]
    return [(i, t, "a", "b") for i, t in enumerate(texts)]


def joined(pieces):
    """Each document's tokens, and the length of each window; checks that neither has gaps."""
    docs, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        docs[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for parts in (*docs.values(), *windows.values()):
        parts.sort()
        at = 0
        for part in parts:
            assert part[0] == at
            at += part[1] if isinstance(part[1], int) else len(part[1])
    assert all(parts[0][2] == sum(len(ids) for _, ids, _ in parts) for parts in docs.values())
    return {i: [t for _, ids, _ in parts for t in ids] for i, parts in docs.items()}, [sum(n for _, n in parts) for parts in windows.values()]


@pytest.mark.parametrize("max_open", [5, 4096])
def test_round_trip_without_padding(spark, rows, max_open):
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), VOCABULARY, length=256, end_id=7, max_open=max_open).collect()
    docs, windows = joined(pieces)
    encoder = Tokenizer.from_file(VOCABULARY)
    encoder.encode_special_tokens = True
    assert docs == {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 7] for i, t, *_ in rows}
    assert max(windows) == 256 and all(n & (n - 1) == 0 for n in windows)
    assert sum(n < 256 for n in windows) <= 3 * 8


def test_documents_that_fit_stay_whole(spark, rows):
    pieces = pack_documents(spark.createDataFrame(rows[:300], SCHEMA).coalesce(1), VOCABULARY).collect()
    cut = collections.Counter(r.doc_id for r in pieces if r.doc_tokens <= 1024)
    assert sum(n > 1 for n in cut.values()) < 30


def test_remembered_words_give_the_same_tokens():
    """Made-up texts of all that could shift where words end: white space, apostrophes, digits, punctuation, controls."""
    rng = random.Random(3)
    parts = ["a", "Don't", "'s", "é", "×", "ß", "ɐ", "中", "12", "٣", "_", "-", "...", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "\u200b", "\u3000", "\r\n", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = Encoder(file.read(), end_id=7, remembered=1000)
    assert encoder.by_word
    for at in range(0, 5000, 1000):
        part = texts[at:at + 1000]
        ids, ends = encoder.encode_whole(part)
        assert [found.tolist() for found in encoder.encode(part)] == [[*found.tolist(), 7] for found in np.split(ids, ends[:-1])]


def test_levels_follow_the_sum_of_squares():
    """Every choice against trying all of them."""
    rng, packer, levels = random.Random(2), Packer(12, 10**6), collections.Counter()
    for i in range(400):
        size = rng.choice([2, 3, 5, 7])
        squares = {}
        for level in [0, *(h for h in levels if levels[h] and h + size <= 12)]:
            after = levels + collections.Counter([level + size])
            after.subtract([level])
            squares[level] = sum(n * n for h, n in after.items() if 0 < h < 12)
        packer.add({"id": i}, np.zeros(size, dtype="<u4"))
        now = collections.Counter({h: len(windows) for h, windows in enumerate(packer.waiting) if windows})
        assert sum(n * n for n in now.values()) == min(squares.values())
        levels = now


def test_query_and_empty_table(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = packed_documents(spark, str(tmp_path)).collect()
    first = Tokenizer.from_file(VOCABULARY).encode(rows[302][1]).ids + [0]
    whole = next(r for r in got if r.doc_id == 302)
    assert (whole.length, whole.ids_crc32) == (len(first), crc32(np.array(first, dtype="<u4").tobytes()))
    assert pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
