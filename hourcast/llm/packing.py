"""Packing documents into token windows of fixed length, almost always without cutting them.

Each document goes where it keeps partially filled windows varied: of all fill levels that leave room, the one
after which the sum of squares of the numbers of windows at each level is smallest. Varied levels leave few windows that nothing fits.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm.corpus import read_table, text_slices

#: A piece of a document: its row in the output, where it starts in the document, and its token ids.
Piece = tuple[dict, int, np.ndarray]
#: White space as byte-level vocabularies see it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word before ASCII punctuation (but for the apostrophe) or white space, or else all up to the next white space.
WORD = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^{SPACE}!-&(-/:-@\[-`{{-~])|[{SPACE}]*+[^{SPACE}]++|[{SPACE}]++")


class Words(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists those not yet encoded."""

    def __init__(self, known: dict[str, int]):
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class Encoder:
    """The token ids of texts, each followed by ``end_id``, by the tokenizer that a JSON ``definition`` describes.

    Byte-level vocabularies split texts where words end before they form tokens. With them, each word is encoded once and then
    remembered, until there are more than ``remembered`` words.
    """

    def __init__(self, definition: str, end_id: int, remembered: int = 1_500_000):
        self.definition, self.end_id, self.remembered = definition, end_id, remembered
        described = json.loads(definition)
        split = described.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                        and not described.get("normalizer"))
        self._forget()

    def _forget(self) -> None:
        """``ids`` has the tokens of all known words, and those of word ``n`` run from ``ends[n]`` to ``ends[n + 1]``.

        The empty word stands for the end of a text.
        """
        self.known, self.ids, self.ends = Words({"": 0}), np.array([self.end_id], dtype="<u4"), np.array([0, 1])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        return tokenizer

    def __reduce__(self):
        return Encoder, (self.definition, self.end_id, self.remembered)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.by_word:
            ids, ends = self.encode_whole(texts)
            return [np.append(found, self.ids[0]) for found in np.split(ids, ends[:-1])]
        if len(self.known) > self.remembered:
            self._forget()
        words = [[*WORD.findall(text), ""] for text in texts]
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        if self.known.new:
            ids, ends = self.encode_whole(self.known.new)
            self.known.new = []
            self.ids, self.ends = np.append(self.ids, ids), np.append(self.ends, self.ends[-1] + ends)
        starts = self.ends[numbers]
        ends = np.cumsum(self.ends[numbers + 1] - starts)
        sizes = np.diff(ends, prepend=0)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
        return np.split(ids, np.append(0, ends)[np.cumsum([len(found) for found in words])][:-1])

    def encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text ends there."""
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), dtype="<u4"), np.cumsum([len(found) for found in ids])


def _tokens(window: list[Piece]) -> int:
    return sum(len(ids) for _, _, ids in window)


def _move(source: list[Piece], window: list[Piece], room: int) -> int:
    """Move the last piece of ``source``, or as much of it as there is room for, and return its size."""
    doc, start, ids = source.pop()
    window.append((doc, start, ids[:room]))
    if len(ids) > room:
        source.append((doc, start + room, ids[room:]))
    return len(window[-1][2])


class Packer:
    """Windows of ``length`` tokens that are being filled, and those that are full.

    ``waiting[level]`` has the windows with ``level`` tokens so far. When more than ``max_open`` windows wait, some of what they hold is
    cut to fill them. ``leaving`` and ``reaching`` are what the sum of squares gains when a window leaves or reaches each level.
    """

    def __init__(self, length: int, max_open: int):
        self.length, self.max_open = length, max_open
        self.full: list[list[Piece]] = []
        self._restart()

    def _restart(self) -> None:
        self.open = 0
        self.waiting: list[list[list[Piece]]] = [[] for _ in range(self.length)]
        self.leaving = np.full(self.length, self.length ** 4)  # none waits there
        self.reaching = np.ones(self.length + 1, dtype=np.int64)
        self.leaving[0] = self.reaching[self.length] = 0  # empty and full windows don't count

    def _count(self, level: int) -> None:
        """Note how many windows now wait at a level."""
        n = len(self.waiting[level])
        self.leaving[level] = 1 - 2 * n if n else self.length ** 4
        self.reaching[level] = 2 * n + 1

    def add(self, doc: dict, ids: np.ndarray) -> None:
        """Place a document. What it has beyond whole windows is kept in one piece."""
        whole = len(ids) - len(ids) % self.length
        self.full += [[(doc, at, ids[at:at + self.length])] for at in range(0, whole, self.length)]
        if whole < len(ids):
            self._place((doc, whole, ids[whole:].copy()))  # no view, which would keep the whole document
        if self.open > self.max_open:
            self.close()

    def _place(self, piece: Piece) -> None:
        size = len(piece[2])
        gain = self.leaving[:self.length - size + 1] + self.reaching[size:]
        level = len(gain) - 1 - int(gain[::-1].argmin())  # on a tie, the fullest
        window = []
        if level:
            window = self.waiting[level].pop()
            self._count(level)
            self.open -= 1
        window.append(piece)
        self._wait(window, level + size)

    def _wait(self, window: list[Piece], level: int) -> None:
        if level == self.length:
            self.full.append(window)
        else:
            self.waiting[level].append(window)
            self._count(level)
            self.open += 1

    def close(self, last: bool = False) -> None:
        """Fill the fullest windows that wait with what the emptiest hold, cut where a window ends.

        The rest, less than a window, waits on, or at the ``last`` time goes to windows of 2^k tokens, which need no padding.
        """
        windows = deque(window for at_level in reversed(self.waiting) for window in at_level)
        self._restart()
        rest: list[Piece] = []
        while windows:
            window = windows.popleft()
            room = self.length - _tokens(window)
            while room and (rest or windows):
                rest = rest or windows.pop()
                room -= _move(rest, window, room)
            if room:
                rest = window
            else:
                self.full.append(window)
        size = _tokens(rest)
        if rest and not last:
            self._wait(rest, size)
        elif rest:
            for room in (1 << k for k in reversed(range(size.bit_length())) if size >> k & 1):
                window = []
                while room:
                    room -= _move(rest, window, room)
                self.full.append(window)

    def take(self) -> list[list[Piece]]:
        """The windows that have become full since the last call."""
        full, self.full = self.full, []
        return full


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", max_open: int = 4096) -> DataFrame:
    """Tokenize all documents and deal their tokens out to windows of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file that the driver can read; ``end_id`` follows each document's tokens. The result has a
    row for each piece of a document: ``id_col``, ``start`` (in the document's tokens), ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the window).

    Documents longer than a window fill whole ones first. Otherwise only some of what waits at the end of a partition is cut. Every window is full, but for a few
    at each partition's end that have 2^k tokens. Null and empty texts are a single ``end_id``. Rows that repeat an id or
    text are documents of their own. An empty table gives no rows. Other columns are ignored, whatever their names.
    A task holds at most ``max_open`` windows, and the tokens of one long text or two million characters.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(file.read(), end_id))  # a vocabulary of fixed size

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(length, max_open)
        number = TaskContext.get().partitionId() << 40

        def rows() -> pd.DataFrame:
            nonlocal number
            found = []
            for window in packer.take():
                offset = 0
                for doc, start, ids in window:
                    found.append((doc["id"], start, ids.tobytes(), doc["tokens"], number, offset))
                    offset += len(ids)
                number += 1
            return pd.DataFrame(found, columns=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in text_slices(batch["text"]):
                texts = batch["text"].iloc[part].fillna("").tolist()
                for doc_id, ids in zip(batch["id"].iloc[part], shared.value.encode(texts)):
                    packer.add({"id": doc_id, "tokens": len(ids)}, ids)
                yield rows()
        packer.close(last=True)
        yield rows()

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(pack, f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go when the corpus is packed into windows of 1,024; the vocabulary is in ``TOKENIZER_DIR``."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
