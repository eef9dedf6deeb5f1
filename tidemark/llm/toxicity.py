"""Toxicity classifier that does not judge a text by the groups it names.

A logistic model looks at which words a text has.  While it is fitted, every
labelled text that names an identity group is also seen with the term swapped
for others, and changes of its score are penalised.  So a word that only names
a group cannot carry toxicity, though toxic texts may name some groups more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.linear import curvature, minimise, sigmoid
from tidemark.llm.text_blocks import SPACE, Block, blocks

# Words that name a group of people, in lower case; those of a row can replace each other.
IDENTITY_TERMS = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"],
    ["black", "white", "asian", "african", "latino", "hispanic", "arab", "indigenous"],
    ["woman", "man", "women", "men", "female", "male", "girl", "boy"],
    ["gay", "lesbian", "straight", "bisexual", "transgender", "queer", "heterosexual"],
    ["old", "young", "elderly", "disabled", "deaf", "blind", "immigrant", "refugee"],
]
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
# Words the model can weigh: those that tell the labels apart best.
VOCABULARY = 1_000
FEWEST_TEXTS = 3

_EDGE = SPACE.copy()
_EDGE[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word, in lower case and without punctuation around it."""
    plain = Block(np.where(_EDGE[block.data], np.uint8(32), block.data), block.offsets)
    starts, ends, text = plain.words()
    return text, plain.hashes(starts, ends, lower=True)


def term_hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([terms(b)[1] for b in blocks(pa.array(words))])


def _distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        out = []
        for block in blocks(texts):
            text, term = terms(block)
            for own in np.split(term, np.searchsorted(text, np.arange(1, block.size))):
                out.append(np.unique(own).tobytes())
        yield pa.array(out, pa.binary())


@dataclass
class ToxicityModel:
    """Weights of words, by their sorted hashes."""

    words: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, block: Block) -> np.ndarray:
        """Probability that each text is toxic; a word counts once however often it stands there."""
        if not len(self.words):
            return np.full(block.size, float(sigmoid(np.array(self.constant))))
        text, term = terms(block)
        at = np.minimum(np.searchsorted(self.words, term), len(self.words) - 1)
        hit = self.words[at] == term
        pairs = np.unique(text[hit] * len(self.words) + at[hit])
        total = block.per_text(pairs // len(self.words), self.weights[pairs % len(self.words)])
        return sigmoid(total + self.constant)


def fit_sample(sample: pd.DataFrame, swap_penalty: float = 1.0, ridge: float = 2e-5) -> ToxicityModel:
    """Fit on ``terms`` (packed distinct word hashes) and ``toxic`` of labelled texts."""
    if not len(sample):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -2.0)
    y = sample["toxic"].to_numpy(float) > 0
    bags = [np.frombuffer(t, np.uint64) for t in sample["terms"]]
    row = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    words, column = np.unique(np.concatenate(bags), return_inverse=True)
    n = np.bincount(column, minlength=len(words))
    bad = np.bincount(column, y[row], minlength=len(words))
    # Log-likelihood ratio of each word's share of toxic texts against the share among all.
    rate = min(max(y.mean(), 1e-6), 1 - 1e-6)
    good = n - bad
    signal = 2 * (bad * np.log(np.maximum(bad, 1e-9) / (n * rate)) + good * np.log(np.maximum(good, 1e-9) / (n - n * rate)))
    identity = [term_hashes(group) for group in IDENTITY_TERMS]
    # Of so many words some stand out by chance; only stronger ones count.
    signal[(n < FEWEST_TEXTS) | (signal < 2 * np.log((n >= FEWEST_TEXTS).sum() + 1))] = 0
    chosen = np.argsort(-signal, kind="stable")[:VOCABULARY]
    chosen = np.union1d(words[chosen[signal[chosen] > 0]], np.intersect1d(words, np.concatenate(identity)))
    size = len(chosen)
    place = np.minimum(np.searchsorted(chosen, words), max(size - 1, 0))
    used = (chosen[place] == words)[column] if size else np.zeros(len(column), bool)
    x = np.zeros((len(bags), size + 1), np.float32)
    x[row[used], place[column[used]]] = 1
    x[:, -1] = 1
    # Each swap of a term in a text changes the score by the difference of two weights.
    # A text without any term of the group is the neutral case, so single weights count too.
    swaps = []
    for group in identity:
        known = np.flatnonzero(np.isin(chosen, group))
        for term in known:
            seen = np.sqrt(x[:, term].sum() / len(bags))
            change = np.zeros(size + 1)
            change[term] = seen
            swaps.append(change)
            for other in known[known != term]:
                change = np.zeros(size + 1)
                change[term], change[other] = seen, -seen
                swaps.append(change)
    swaps = np.array(swaps).reshape(-1, size + 1)
    swaps, y = swaps.astype(np.float32), y.astype(np.float32)
    free = np.append(np.ones(size, np.float32), np.float32(0))
    weight = swap_penalty * 10
    steep = curvature(x) / len(x) / 4 + ridge + weight * (curvature(swaps) if len(swaps) else 0)
    w = minimise(lambda w: x.T @ (sigmoid(x @ w) - y) / len(x) + ridge * free * w + weight * swaps.T @ (swaps @ w),
                 size + 1, 1 / steep, rounds=1500)
    return ToxicityModel(chosen, w[:-1], float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on the whole texts of at most ``training_rows`` labelled documents, chosen by a hash of their id."""
    drawn = (labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows))
    # The sample is bounded, so every task can have its ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return fit_sample(rows.select(F.arrow_udf(_distinct_terms, "binary")("text").alias("terms"), "toxic").toPandas())


def score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that the whole ``text`` is toxic; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(b) for b in blocks(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(scores, "double")("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them.

    One row per document: ``doc_id``, ``held_out`` (a label would not have been
    used to learn), ``score`` from 0 to 1, and ``predicted``, 1 from 0.7 on.
    """
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    held_out = corpus.fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit(docs, corpus.read(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
