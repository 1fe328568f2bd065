"""Scoring text quality by how well it compresses beside good and bad text.

Labelled documents give two Zstandard dictionaries. A text that resembles good documents is smaller
when compressed with theirs; the difference of both sizes, and the size itself, which shows repetition and noise,
become a probability by logistic regression on other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.corpus import held_out, read_table

#: Bytes compressed in one go, so that the dictionary matters as much for long texts as for short ones.
BLOCK = 4096


def logistic_weights(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Fit a logistic regression by Newton's method; the first feature is taken as the unpenalised constant."""
    weights = np.zeros(features.shape[1])
    shrink = np.diag([1e-9, *[penalty] * (features.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - shrink @ weights
        curve = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + shrink
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -10, 10)
        if np.abs(step).max() < 1e-8:
            break
    return weights


class QualityModel:
    """Two dictionaries and the weights that turn compressed sizes into a probability of good quality."""

    def __init__(self, good: Sequence[str], bad: Sequence[str], dictionary_bytes: int):
        """Of each class, every other text feeds the dictionary and the rest the regression."""
        self.samples = [self._sample(texts[::2], dictionary_bytes) for texts in (good, bad)]
        rest = [t for t in (*good[1::2], *bad[1::2]) if t]
        labels = np.array([1.0] * sum(map(bool, good[1::2])) + [0.0] * sum(map(bool, bad[1::2])))
        self.share = (len(good) + 0.5) / (len(good) + len(bad) + 1)
        self.weights = logistic_weights(self._features(rest), labels) if 0 < labels.sum() < len(labels) else None

    @staticmethod
    def _sample(texts: Sequence[str], size: int) -> bytes:
        """An equal share of each text, from a place picked by a hash, so that every part of the texts is represented."""
        each = max(1, size // max(1, len(texts)))
        def share(raw: bytes) -> bytes:
            start = crc32(raw) % max(1, len(raw) - each + 1)
            return raw[start:start + each]
        return b"\n".join(share(_utf8(t)) for t in texts)[:size]

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        kind = zstandard.DICT_TYPE_RAWCONTENT
        known = [zstandard.ZstdCompressionDict(s or b"\n" * 8, dict_type=kind) for s in self.samples]
        for dictionary in known:
            dictionary.precompute_compress(level=3)
        return [zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False) for d in known]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def _features(self, texts: Sequence[str]) -> np.ndarray:
        rows = []
        for text in texts:
            raw = _utf8(text)
            blocks = [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]
            good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
            rows.append((1.0, 10 * (bad - good) / (bad + good), good / len(raw), min(1.0, 0.05 * len(raw) / good)))
        return np.array(rows).reshape(-1, 4)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        scores = np.full(len(texts), self.share)
        full = [i for i, text in enumerate(texts) if text]
        if full and self.weights is not None:
            scores[full] = 1 / (1 + np.exp(-np.clip(self._features([texts[i] for i in full]) @ self.weights, -30, 30)))
        return scores


def _utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  sample_docs: int = 2000, max_chars: int = 20_000, dictionary_bytes: int = 262_144) -> QualityModel:
    """Fit the model on at most ``sample_docs`` documents of each class, picked from ``labels`` by a hash of the id.

    Only then are texts read, and of each no more than ``max_chars`` characters in a row, from a place picked by a hash: that bounds what
    is collected. Of a class with many rows, only those with the lowest hashes, about twice the sample, are sorted. Rows without
    a label or text teach nothing. A dictionary holds at most ``dictionary_bytes``, shared equally by the texts that feed it.
    """
    good = F.col(label_col) == 1
    rows = {row["label"]: row["count"] for row in labels.groupBy(good.alias("label")).count().collect()}
    draw = F.shiftrightunsigned(F.xxhash64(id_col), 11) / F.lit(float(1 << 53))
    in_class = F.when(good, rows.get(True, 0)).otherwise(rows.get(False, 0))
    lowest = Window.partitionBy("label").orderBy("draw", "id")
    picked = (labels.select(F.col(id_col).alias("id"), good.alias("label"), draw.alias("draw"), in_class.alias("in_class"))
              .filter("label is not null and id is not null").filter(F.col("draw") * F.col("in_class") <= 2 * sample_docs)
              .withColumn("nth", F.row_number().over(lowest)).filter(F.col("nth") <= sample_docs).select("id", "label", "nth"))
    start = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - max_chars + 1, F.lit(1))) + 1
    sample = (docs.filter(F.col(text_col).isNotNull())
              .join(F.broadcast(picked), F.col(id_col) == F.col("id"))  # at most `sample_docs` rows of each class
              .select("label", "nth", F.substr(text_col, start.cast("int"), F.lit(max_chars)).alias("text")))
    texts: dict[bool, list[str]] = {True: [], False: []}
    for row in sorted(sample.collect(), key=lambda r: (r["label"], r["nth"], r["text"])):
        texts[row["label"]].append(row["text"])
    return QualityModel(texts[True], texts[False], dictionary_bytes)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a document is good.

    Null and empty texts, and all texts when the model has seen only one class, get the share of good documents in the sample.
    Texts of any length are compressed whole. An empty table gives no rows; a column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the dictionaries

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch.tolist()))

    return docs.withColumn("score", scored(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = learn_quality(docs, labels.filter(~held_out("doc_id")))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))
