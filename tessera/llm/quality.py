"""Document quality by co-training two classifiers on separate views.

One classifier sees only the text, the other only what is known about the document: its
language, source and length. Both start from the same labelled documents. In each round
both score all other documents, and each hands those it is surest about to the other as
further training data. Their outputs are calibrated on held-out labels and combined to
score all documents.

Only the rows that a fit sees are bounded: the labelled ones and those handed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm import tokens
from tessera.session import ship_package

#: Labelled documents used for training at most, chosen by hash.
LABELLED = 6000
#: Co-training: rounds, probability from which a view is sure, and documents it hands over
#: per class and round.
ROUNDS, SURE, HANDED = 4, 0.95, 300
#: Documents scored at least this high are kept.
KEEP_AT = 0.5

#: What the two classifiers see of a document.
VIEW = ("text", "lang", "source", "n_chars")
_SOURCES = 64


def text_features(texts: tokens.Texts) -> np.ndarray:
    """Byte frequencies, length, and how much the words of each text repeat."""
    n = len(texts)
    size = np.diff(texts.offsets)
    owner = np.repeat(np.arange(n, dtype=np.int64) << 8, size)
    counts = np.bincount(owner | texts.data, minlength=n << 8).reshape(n, 256)
    found = tokens.words(texts)
    text, words = tokens.text_of_word(found), np.maximum(found.counts(), 1)
    bits = np.uint64(max(1, n.bit_length()))
    keys = np.sort((text.astype(np.uint64) << (np.uint64(64) - bits)) | (found.hashes >> bits))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> (np.uint64(64) - bits)).astype(np.int64), minlength=n)
    again = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
    repeated = np.bincount(text[1:][again], minlength=n)
    more = [np.log1p(size), np.log1p(words), size / words, distinct / words, repeated / words]
    return np.column_stack([np.sqrt(counts / np.maximum(size, 1)[:, None]), *more]).astype(np.float32)


def metadata_features(texts: tokens.Texts) -> np.ndarray:
    """Hashed language and source, and the length on record."""
    rows = texts.rows
    out = np.zeros((len(texts), 2 * _SOURCES + 3), np.float32)
    for k, name in enumerate(("lang", "source")):
        for i, value in enumerate(rows.column(name).to_pylist()):
            out[i, k * _SOURCES + xxhash.xxh32_intdigest(str(value)) % _SOURCES] = 1
    length = np.log1p(np.maximum(np.nan_to_num(
        rows.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)), 0))
    out[:, -3:] = np.column_stack([length, length ** 2 / 10, length == 0])
    return out


@dataclass
class Logistic:
    """Ridge logistic regression on standardised features, fitted with Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 3.0) -> Logistic:
        x = x.astype(np.float64)
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale[scale < 1e-6] = np.inf
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        weights, penalty = np.zeros(z.shape[1]), np.full(z.shape[1], ridge)
        penalty[-1] = 1e-3
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            slope = z.T @ (p - y) + penalty * weights
            step = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty), slope)
            weights -= step
            if np.abs(step).max() < 1e-5:
                break
        return cls(mean, scale, weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        raw = (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return self.shift + self.slope * np.clip(raw, -30, 30)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit the final slope and shift on labels not used for training."""
        held = Logistic.fit(self.logit(x)[:, None], y, ridge=1.0)
        slope = max(0.0, held.weights[0] / held.scale[0])
        self.slope, self.shift = slope, held.weights[1] - slope * held.mean[0] if slope else held.weights[1]


Models = tuple[Logistic, Logistic]


def co_train(text: np.ndarray, metadata: np.ndarray, y: np.ndarray,
             surest: Callable[[Models], list[tuple]]) -> tuple[Logistic, Logistic, float]:
    """Fit both views from labelled documents; returns them with the prior logit.

    ``surest`` takes the models of a round and returns for each view the documents it is
    surest about: their text features, metadata features and the labels it gives them.
    """
    rows = np.arange(len(y))
    held, train = rows[::5], np.delete(rows, np.s_[::5])
    if len(np.unique(y[held])) < 2 or len(np.unique(y[train])) < 2:
        held = train = rows
    views = text, metadata
    own = [(view[train], y[train]) for view in views]
    for turn in range(ROUNDS + 1):
        models = tuple(Logistic.fit(x, labels) for x, labels in own)
        for model, view in zip(models, views):
            model.calibrate(view[held], y[held])
        if turn == ROUNDS:
            break
        for k, found in enumerate(surest(models)):
            x, labels = own[1 - k]
            own[1 - k] = np.vstack([x, found[1 - k]]), np.append(labels, found[2])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    return *models, float(np.log(share / (1 - share)))


def _sure(models: Models, known: np.ndarray):
    """A task's surest documents for each view and label, without those in ``known``."""
    least = np.log(SURE / (1 - SURE))

    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, np.int64))] * 4
        for texts in tokens.slices(batches):
            ids = texts.rows.column("doc_id").to_numpy()
            free = ~np.isin(ids, known)
            by_text, by_metadata = models[0].logit(text_features(texts)), models[1].logit(metadata_features(texts))
            for k, logit in enumerate((-by_text, by_text, -by_metadata, by_metadata)):
                near = free & (logit >= least)
                logit, found = np.append(best[k][0], logit[near]), np.append(best[k][1], ids[near])
                first = np.lexsort((found, -logit))[:HANDED]
                best[k] = logit[first], found[first]
        for k, (logit, found) in enumerate(best):
            yield pa.record_batch([pa.array(np.full(len(found), k)), pa.array(logit), pa.array(found)],
                                  names=["kind", "logit", "doc_id"])
    return sure


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in tokens.slices(batches):
        lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.record_batch([texts.rows.column("y"), lists(text_features(texts)), lists(metadata_features(texts))],
                              names=["y", "text", "metadata"])


def _score(models: tuple[Logistic, Logistic, float] | None, constant: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tokens.slices(batches):
            if models:
                by_text, by_metadata, prior = models
                a, b = by_text.logit(text_features(texts)), by_metadata.logit(metadata_features(texts))
                columns = [1 / (1 + np.exp(-x)) for x in (a, b, a + b - prior)]
            else:
                columns = [np.full(len(texts), constant)] * 3
            yield pa.record_batch([texts.rows.column("key"), texts.rows.column("text"), *map(pa.array, columns)],
                                  names=["key", "text", "p_text", "p_metadata", "score"])
    return score


def _training_rows(documents: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Text and metadata features of the documents named in ``chosen`` (doc_id, y), a bounded table."""
    found = documents.join(F.broadcast(chosen), "doc_id").select("y", *VIEW) \
        .mapInArrow(_features, "y double, text array<float>, metadata array<float>").toArrow()
    y = found.column("y").to_numpy()
    matrix = lambda name: found.column(name).combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    return (matrix("text"), matrix("metadata"), y) if len(y) else (np.empty((0, 0)), np.empty((0, 0)), y)


def _scored(documents: DataFrame, key: list[str], labels: DataFrame) -> DataFrame:
    """(key, text, p_text, p_metadata, score) of all documents."""
    spark = documents.sparkSession
    ship_package(spark)
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.max("quality").cast("double").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    chosen = chosen.toArrow()
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *VIEW).where("doc_id is not null")
    text, metadata, known = _training_rows(named, spark.createDataFrame(chosen, "doc_id long, y double"))
    used = chosen.column("doc_id").to_numpy()

    def surest(models: Models) -> list[tuple]:
        nonlocal used
        place = F.row_number().over(W.partitionBy("kind").orderBy(F.desc("logit"), "doc_id"))
        found = named.mapInArrow(_sure(models, used), "kind long, logit double, doc_id long") \
            .withColumn("place", place).where(F.col("place") <= HANDED).select("kind", "doc_id").distinct().collect()
        used = np.union1d(used, np.array([row.doc_id for row in found], np.int64))
        # A view's own answers are told apart by adding 2 to those of the second.
        rows = _training_rows(named, spark.createDataFrame(
            [(row.doc_id, float(row.kind)) for row in found], "doc_id long, y double"))
        views = []
        for view in range(2):
            mine = rows[2] // 2 == view
            views.append((rows[0][mine], rows[1][mine], rows[2][mine] % 2) if mine.any() else
                         (text[:0], metadata[:0], known[:0]))
        return views

    models = co_train(text, metadata, known, surest) if len(np.unique(known)) == 2 else None
    inputs = documents.select(F.struct(*key).alias("key"), *VIEW)
    schema = StructType(inputs.schema.fields[:2] + StructType.fromDDL(
        "p_text double, p_metadata double, score double").fields)
    return inputs.mapInArrow(_score(models, float(known.mean()) if len(known) else 1.0), schema)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 (poor) to 1 (good).

    ``documents`` needs doc_id, text, lang, source and n_chars; ``labels`` has doc_id and
    quality (0 or 1) for some of them. Nulls count as an empty text or as a value of
    their own. If the labels name one class only, its share is everyone's score; without
    labels all score 1. Returns one row per document: doc_id, p_text, p_metadata, score
    and keep.
    """
    found = _scored(documents, ["doc_id"], labels)
    return found.select("key.doc_id", "p_text", "p_metadata", "score", (F.col("score") >= KEEP_AT).alias("keep"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are scored well enough to keep, with all their columns."""
    found = _scored(documents, [c for c in documents.columns if c != "text"], labels).where(F.col("score") >= KEEP_AT)
    return found.select(*["text" if c == "text" else F.col("key")[c].alias(c) for c in documents.columns])
