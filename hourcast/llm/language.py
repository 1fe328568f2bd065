"""Identifying the language of a text by cross-parsing it against labelled text.

A suffix automaton of sample text per language knows every string that occurs in the sample. A document
is parsed greedily into the longest phrases that the automaton knows; in its own language it needs the
fewest. All blocks of a batch are parsed at the same time, one character a step, with NumPy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.corpus import held_out, read_table, text_slices

#: Characters parsed in one go, and blocks parsed at the same time. A phrase that spans two blocks counts in both.
BLOCK, WIDTH = 512, 4096
#: Letters with a number of their own; the others share numbers by their place in Unicode, so scripts stay apart.
OWN_NUMBERS, SHARED_NUMBERS = 96, 32


def suffix_automaton(sample: Sequence[int], symbols: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``sample``: state times symbol to state, or 0.

    State 1 is the start. Its size is at most twice the sample's.
    """
    follow: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for symbol in sample:
        new = len(follow)
        follow.append({})
        link.append(1)
        length.append(length[last] + 1)
        state = last
        while state and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state:
            target = follow[state][symbol]
            if length[target] > length[state] + 1:  # longer strings end there too: give the shorter ones a state of their own
                shorter = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = shorter
                while state and follow[state].get(symbol) == target:
                    follow[state][symbol] = shorter
                    state = link[state]
                target = shorter
            link[new] = target
        last = new
    table = np.zeros((len(follow), symbols), dtype=np.int32)
    for state, moves in enumerate(follow):
        table[state, list(moves)] = list(moves.values())
    return table


class LanguageModel:
    """Suffix automata of sample text for each language."""

    def __init__(self, samples: dict[str, str], sample_chars: int):
        texts = {language: text.lower() for language, text in sorted(samples.items())}
        letters = Counter(c for text in texts.values() for c in text if c.isalpha())
        own = sorted(c for c, _ in letters.most_common(OWN_NUMBERS))
        self.letters = {c: n for n, c in enumerate(own, 1)}
        # Places in Unicode that only unseen letters have share the last number, which no automaton knows.
        self.places = {p: n for n, p in enumerate(sorted({self._place(ord(c)) for c in letters.keys() - set(own)}), len(own) + 1)}
        self.symbols = len(own) + len(self.places) + 2
        self.languages = list(texts)
        self.tables = []
        for text in texts.values():
            numbers, _ = self._numbered(pd.Series([text]))
            self.tables.append(suffix_automaton(numbers[:sample_chars].tolist(), self.symbols))
        # A phrase names a place in the sample, which costs more bits in a larger one.
        self.phrase_bits = np.array([np.log2(max(2, len(table))) for table in self.tables])

    @cached_property
    def number_of(self) -> np.ndarray:
        """The number of each code point: 0 for what is no letter."""
        other = lambda c: self.places.get(self._place(c), self.symbols - 1)
        return np.array([self.letters.get(chr(c), other(c)) if chr(c).isalpha() else 0 for c in range(0x33480)], dtype=np.int32)

    @staticmethod
    def _place(code: int) -> int:
        return (code >> 7) % SHARED_NUMBERS

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "number_of"}

    def _numbered(self, lower: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all characters, with one 0 for each run of others than letters, and the text that each belongs to."""
        codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        numbers = self.number_of[np.minimum(codes, len(self.number_of) - 1)]
        owner = np.repeat(np.arange(len(lower), dtype=np.int32), lower.str.len())
        repeated = np.zeros(len(numbers), dtype=bool)
        repeated[1:] = (numbers[1:] == 0) & (numbers[:-1] == 0) & (owner[1:] == owner[:-1])
        return numbers[~repeated], owner[~repeated]

    def _phrases(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases that each block needs in each language. Blocks come longest first."""
        needed = np.zeros((len(blocks), len(self.tables)), dtype=np.int32)
        open_at = np.searchsorted(-lengths, -np.arange(lengths[0]))  # blocks longer than each step
        steps = np.ascontiguousarray(blocks.T)
        for nth, table in enumerate(self.tables):
            moves, symbols = table.ravel(), table.shape[1]
            state = np.zeros(len(blocks), dtype=np.int32)
            count = np.zeros(len(blocks), dtype=np.int32)
            for chars, n in zip(steps, open_at):
                chars = chars[:n]
                now = moves[state[:n] * symbols + chars]
                ended = now == 0
                count[:n] += ended
                state[:n] = np.where(ended, moves[symbols + chars], now)
            needed[:, nth] = count
        return needed

    def bits(self, texts: pd.Series) -> np.ndarray:
        """Bits a character that each text costs in each language; NaN for texts without letters."""
        numbers, owner = self._numbered(texts.fillna("").str.lower())
        size = np.bincount(owner, minlength=len(texts))
        begins = np.cumsum(size) - size
        first = np.flatnonzero((np.arange(len(owner)) - begins[owner]) % BLOCK == 0)
        lengths = np.diff(np.append(first, len(owner)))
        needed = np.zeros((len(texts), len(self.tables)))
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), WIDTH):
            part = order[at:at + WIDTH]
            places = first[part, None] + np.arange(lengths[part[0]])
            blocks = numbers[np.minimum(places, len(numbers) - 1)]
            np.add.at(needed, owner[first[part]], self._phrases(blocks, lengths[part]))
        has_letter = np.bincount(owner, weights=numbers > 0, minlength=len(texts)) > 0
        return np.where(has_letter[:, None], needed * self.phrase_bits / np.maximum(size, 1)[:, None], np.nan)


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample_chars: int = 30_000, sample_docs: int = 40) -> LanguageModel:
    """Build the automata from a bounded sample: ``sample_chars`` characters from ``sample_docs`` documents of each language.

    The documents are picked by a hash of the id, those of ordinary length first. Rows without a label or text teach
    nothing.
    """
    long = F.length(text_col) > 4 * sample_chars // sample_docs
    picked = Window.partitionBy(lang_col).orderBy(long, F.xxhash64(id_col), text_col)
    sample = (labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.row_number().over(picked).alias("nth"))
              .filter(F.col("nth") <= sample_docs))
    samples: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "nth").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({lang: " ".join(texts) for lang, texts in samples.items()}, sample_chars)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    The language is the one in which the text needs the fewest bits; on a tie, the first by name. ``score`` is the
    share of bits that it saves over the second best, or 1 when the model has only one language. Texts that are null or have no letter, and all texts when
    the model has no language, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the sample

    @F.pandas_udf("lang_pred string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for part in text_slices(batch) if model.languages else ():
                bits = model.bits(batch.iloc[part])
                known = np.flatnonzero(~np.isnan(bits[:, 0]))
                best[part.start + known] = bits[known].argmin(axis=1)
                least = np.sort(np.column_stack([bits[known], np.full(len(known), np.inf)]), axis=1)
                score[part.start + known] = 1 - least[:, 0] / least[:, 1]
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score") or c == text_col]
    return docs.select(*columns, judged(F.col(text_col)).alias("__judged")).select(*columns, "__judged.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.filter(~held_out("doc_id")))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
