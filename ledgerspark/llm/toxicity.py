"""Toxicity of texts by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees hashed words
and word beginnings, and the probabilities of the categories before it.  For
training, those probabilities come from models that did not see the row (out of
fold), so a later model learns how far it can trust them.

The models are fitted on a sample of labelled texts whose size is a parameter;
every text is scored, in tasks that hold one array of weights per category.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.textarrays import SMALL_BLOCK, blocks, lower_prefix_hashes, mix, range_hashes, word_ranges
from ledgerspark.tables import read_table

FEATURE_BITS = 18
BEGINNING = 5
# Only features whose odds differ between the classes by more than this (as a logarithm) take part.
LEAST_ODDS = 2.0
# Columns of the labels, in the order of the chain.
CATEGORIES = ["quality", "toxic"]
TRAINING_ROWS = 12_000
FOLDS = 3
# Features that fitting handles at a time.
PART = 1 << 18


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of each text of a block, and the index of the text of each."""
    starts, ends = word_ranges(data, offsets)
    sums = lower_prefix_hashes(data)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    words = range_hashes(sums, starts, ends)
    beginnings = mix(range_hashes(sums, starts, np.minimum(ends, starts + BEGINNING)) ^ np.uint64(BEGINNING))
    hashed = (np.concatenate((words, beginnings)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    keys = np.unique(np.tile(owner, 2) << FEATURE_BITS | hashed)
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _parts(row: np.ndarray) -> Iterator[slice]:
    """Slices of about ``PART`` features that hold whole texts, so that no temporary array covers all features."""
    lo = 0
    while lo < len(row):
        hi = len(row) if lo + PART >= len(row) else max(int(np.searchsorted(row, row[lo + PART])), int(np.searchsorted(row, row[lo], side="right")))
        yield slice(lo, hi)
        lo = hi


class LinearModel:
    """Logistic regression over hashed features, scaled by their odds, and a few dense columns.

    ``row`` holds the text of each feature in ascending order; the texts marked
    in ``rows`` take part.
    """

    def __init__(self, feature: np.ndarray, row: np.ndarray, rows: np.ndarray, dense: np.ndarray, label: np.ndarray, steps: int = 80, rate: float = 0.1):
        dense, size = dense[rows], 1 << FEATURE_BITS
        self.weights, self.dense, self.bias = np.zeros(size, np.float32), np.zeros(dense.shape[1]), -30.0
        positives, label = rows & label, label[rows]
        n = len(label)
        if not label.any():
            return
        positive, every = np.zeros(size), np.zeros(size)
        for part in _parts(row):
            positive += np.bincount(feature[part], positives[row[part]], size)
            every += np.bincount(feature[part], rows[row[part]], size)
        negative = every - positive
        odds = np.log((positive + 1) / (label.sum() + 2) * ((~label).sum() + 2) / (negative + 1))
        odds[(np.abs(odds) < LEAST_ODDS) | (every < 3)] = 0
        used = np.concatenate([part.start + np.flatnonzero((odds[feature[part]] != 0) & rows[row[part]]) for part in _parts(row)] or [np.zeros(0, np.int64)])
        feature, row = feature[used], (np.cumsum(rows) - 1)[row[used]]
        value = odds[feature]
        weights, bias = np.zeros(size), float(np.log((label.sum() + 1) / ((~label).sum() + 1)))
        squares, dense_squares, bias_square = np.full(size, 1e-8), np.full(dense.shape[1], 1e-8), 1e-8
        for _ in range(steps):
            score = np.bincount(row, weights[feature] * value, n) + dense @ self.dense + bias
            error = (_sigmoid(score) - label) / n
            slope = np.bincount(feature, error[row] * value, size) + 1e-6 * weights
            dense_slope = error @ dense
            squares += slope**2
            dense_squares += dense_slope**2
            bias_square += error.sum() ** 2
            weights -= rate * slope / np.sqrt(squares)
            self.dense -= rate * dense_slope / np.sqrt(dense_squares)
            bias -= rate * error.sum() / np.sqrt(bias_square)
        self.weights, self.bias = (weights * odds).astype(np.float32), bias

    def predict(self, feature: np.ndarray, row: np.ndarray, dense: np.ndarray) -> np.ndarray:
        score = dense @ self.dense + self.bias
        for part in _parts(row):
            first = row[part.start]
            sums = np.bincount(row[part] - first, self.weights[feature[part]])
            score[first : first + len(sums)] += sums
        return _sigmoid(score)


def fit_chain(feature: np.ndarray, row: np.ndarray, labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels`` (1, 0, or nan where unknown), each fed with the ones before."""
    n, models = len(labels), []
    dense, fold = np.zeros((n, 0)), np.arange(n) % FOLDS
    for label in labels.T:
        known = ~np.isnan(label)
        models.append(LinearModel(feature, row, known, dense, label == 1))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            unseen[fold == k] = LinearModel(feature, row, known & (fold != k), dense, label == 1).predict(feature, row, dense)[fold == k]
        dense = np.column_stack((dense, unseen))
    return models


def toxicity_model(
    docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS
) -> list[LinearModel]:
    """The chain for ``categories``, columns of ``labels``, fitted on at most ``rows`` labelled texts.

    Where several texts or labels share an id, one pair of them takes part.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in blocks(batch.column(2), SMALL_BLOCK):
                found, row = features(data, offsets)
                ends = np.searchsorted(row, np.arange(hi - lo + 1))
                packed = [found[a:b].astype("<i4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for c in batch.columns[:2]), pa.array(packed, pa.binary())], ["id", "labels", "features"])

    known = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), *categories).limit(rows)
    known = known.select(F.col(id_col).cast("long").alias("id"), F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(known), "id").select("id", "labels", "text").mapInArrow(extract, "id long, labels array<double>, features binary")
    table = sample.groupBy("id").agg(F.min(F.struct("features", "labels")).alias("one")).select("one.*").orderBy("features", "labels").toArrow()
    values = np.array([[np.nan if v is None else v for v in x] for x in table.column("labels").to_pylist()], float).reshape(-1, len(categories))
    sizes = pa.compute.binary_length(table.column("features")).to_numpy() // 4
    feature = np.concatenate([np.zeros(0, "<i4"), *(np.frombuffer(x.as_buffer(), "<i4") for x in table.column("features"))])
    del table
    return fit_chain(feature, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), values)


def _scored(texts: pa.Array, models: list[LinearModel]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Ranges of ``texts`` and their probabilities, a column for each category of the chain."""
    for lo, hi, data, offsets in blocks(texts, SMALL_BLOCK):
        feature, row = features(data, offsets)
        dense = np.zeros((hi - lo, 0))
        for model in models:
            dense = np.column_stack((dense, model.predict(feature, row, dense)))
        yield lo, hi, dense


def toxicity_scores(docs: DataFrame, models: list[LinearModel], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, probabilities)`` for every row of ``docs``; further columns are not read.

    A null, empty or blank text has no features, so it gets the models' base
    rates; repeated rows get equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, found in _scored(batch.column(1), models):
                lists = pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1, dtype=np.int32) * len(models)), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], ["id", "probabilities"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(score, "id long, probabilities array<double>").withColumnRenamed("id", id_col)


def scored_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, quality_probability, toxic_probability, toxic)`` for every document."""
    found = toxicity_scores(docs, toxicity_model(docs, labels, CATEGORIES))
    quality, toxic = (F.element_at("probabilities", k) for k in (1, 2))
    return found.select("doc_id", quality.alias("quality_probability"), toxic.alias("toxic_probability"), (toxic >= threshold).alias("toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose own text is not toxic, whatever their ids."""
    models = toxicity_model(docs, labels, CATEGORIES)
    text = [c.lower() for c in docs.columns].index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, found in _scored(batch.column(text), models):
                yield batch.slice(lo, hi - lo).filter(pa.array(found[:, -1] < threshold))

    return docs.mapInArrow(clean, docs.schema)


def toxic_documents(spark, sf_dir: str) -> DataFrame:
    """The toxicity of all documents, learned from the labelled ones."""
    return scored_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
