"""Text quality by positive-unlabelled learning.

Some documents are trusted to be good; of all others nothing is known but that a share of them, the
class prior, is good too. A small network is fitted by the non-negative unbiased risk: what good
texts would add to the unlabelled ones' risk as bad texts is taken off, but never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.batches import checkpointed, held_out, sampled, utf8, with_text_columns
from plantstream.llm.words import hashed, words_of
from plantstream.sources.tables import read_table

#: Rows of either kind that the network is fitted on at most, chosen by the hash of their id.
SAMPLE_ROWS = 20_000
HIDDEN, STEPS, RATE = 16, 600, 0.02
#: Kinds of bytes whose shares are told apart; all other punctuation is a kind of its own.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\r\n", ".", ",", "!", "?",
         "|", "#$%&*", "'\"", "-_", "()[]{}<>", "/\\@:;"]
_KIND = np.full(256, len(KINDS))
for _number, _kind in enumerate(KINDS):
    _KIND[list(_kind.encode())] = _number
_KIND[128:] = len(KINDS) + 1
N_KINDS = len(KINDS) + 2


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of the kinds of bytes, and of words that repeat, for each whole text."""
    data, cuts = utf8(texts)
    rows, sizes = len(cuts) - 1, np.diff(cuts)
    text = np.repeat(np.arange(rows) * N_KINDS, sizes)
    shares = np.bincount(text + _KIND[data], minlength=rows * N_KINDS).reshape(rows, N_KINDS) / np.maximum(sizes, 1)[:, None]
    words = words_of(texts, lower=True)
    hashes, counts = hashed(words), words.counts()
    inner = np.ones(len(hashes), bool)
    inner[words.first[:-1][counts > 0]] = False
    again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)] & inner
    order = np.lexsort((hashes, words.texts()))
    seen = np.append(False, hashes[order][1:] == hashes[order][:-1])[: len(hashes)] & inner
    per_text = [np.append(0, np.cumsum(x))[words.first] for x in (again, seen, words.ends - words.starts)]
    repeated, known, letters = (np.diff(x) / np.maximum(counts, 1) for x in per_text)
    return np.column_stack([np.sqrt(shares), repeated, known, letters / 10, np.log1p(counts) / 10, counts == 0]).astype(np.float32)


@dataclass
class Network:
    """Scores features; mean and spread are those of the fitted rows."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def margin(self, features: np.ndarray) -> np.ndarray:
        first, bias, last, shift = self.weights
        return np.tanh((features - self.mean) / self.spread @ first + bias) @ last + shift

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -40, 40)))


def fit_network(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Network:
    """A network of least non-negative risk for features of good and of unlabelled texts."""
    every = np.concatenate([positive, unlabelled]).astype(np.float64)
    random = np.random.default_rng(0)
    weights = [random.normal(0, every.shape[1] ** -0.5, (every.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    network = Network(every.mean(axis=0), every.std(axis=0) + 1e-3, weights)
    inputs, cut = (every - network.mean) / network.spread, len(positive)
    first = [np.zeros_like(x) for x in weights]
    second = [np.zeros_like(x) for x in weights]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(inputs @ weights[0] + weights[1])
        score = 1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -40, 40)))
        # The sigmoid loss of a text as good is 1 - score, as bad it is the score.
        as_bad = score[cut:].mean() - prior * score[:cut].mean()
        slope = score * (1 - score)
        good, rest = slope[:cut] / cut, slope[cut:] / max(1, len(slope) - cut)
        # Below zero, the risk of bad texts is raised again instead of lowered further.
        error = np.concatenate([-2 * prior * good, rest] if as_bad >= 0 else [prior * good, -rest])
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        gradients = [inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum()]
        for k, gradient in enumerate(gradients):
            gradient = gradient + 1e-5 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.999 * second[k] + 0.001 * gradient**2
            weights[k] = weights[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    network.weights = weights
    return network


def with_features(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row with the features of its whole text; null counts as empty."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = text_features(batch.column(text_column))
        ends = np.arange(0, found.size + 1, found.shape[1])
        return {"features": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))}

    return with_text_columns(docs, text_column, "features array<float>", compute, keep)


def learn_quality(featured: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality") -> Network | None:
    """A network from rows that are not held out; None if no row is labelled good.

    The class prior is the share of good ones among the labelled rows. Null labels teach nothing.
    """
    known = featured.where(~held_out(id_column)).select(id_column, "features")
    labels = labels.where(~held_out(id_column)).where(F.col(label).isNotNull()).select(id_column, label).distinct()
    prior = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    good = known.join(labels.where(F.col(label) == 1), id_column, "left_semi")
    positive, unlabelled = (
        np.array([row.features for row in sampled(rows, id_column, SAMPLE_ROWS).collect()])
        for rows in (good, known))
    return fit_network(positive, unlabelled, prior) if len(positive) else None


def score_quality(featured: DataFrame, network: Network | None) -> DataFrame:
    """Each row with score, from 0 to 1 for the best, instead of its features; 0.5 without a network."""
    kept = [name for name in featured.columns if name not in ("features", "score")]
    schema = ", ".join([*(f"`{name}` {featured.schema[name].dataType.simpleString()}" for name in kept), "score double"])

    def run(batches):
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            found = network.score(values) if network else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(found, pa.float64())], [*kept, "score"])

    return featured.select(*kept, "features").mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from labels of two thirds of them."""
    featured = checkpointed(with_features(read_table(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"]))
    network = learn_quality(featured, read_table(spark, folder, "labels"))
    return score_quality(featured, network).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
