"""Quality classifier that also looks at where a document comes from.

A logistic model gives the evidence of each document's own text.  Grouped
aggregation turns it into hierarchical empirical Bayes estimates: the share of
good documents of a host is shrunk toward the global share, that of a path on
the host toward the host's, and the fewer documents a site has, the more.  A
document's odds are those of its text, times the odds of its path against the
global odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.linear import logistic
from tidemark.llm.text_blocks import SPACE, Block, blocks, ngram_keys, repeated
from tidemark.operators.dims import checked_broadcast

# Labelled documents that the text model is fitted on, at most.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
FEATURES = ["log_words", "word_length", "symbols", "bars", "exclamations", "capitals", "digits", "stops",
            "repeated_pairs", "long_words"]


def _of(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOLS, _BARS, _EXCLAMATIONS = _of(b"#*$%&<>{}[]\\^~=_+@"), _of(b"|"), _of(b"!?")
_CAPITALS, _DIGITS, _STOPS = _of(bytes(range(65, 91))), _of(bytes(range(48, 58))), _of(b".,;:")


def text_features(block: Block) -> np.ndarray:
    """The ``FEATURES`` of each text of a block, one row per text."""
    data = block.data
    starts, ends, text = block.words()
    words = block.per_text(text)
    some = np.maximum(words, 1)
    chars = np.maximum(block.sums(~SPACE[data]), 1)
    first, pairs = ngram_keys(block.hashes(starts, ends), text, 2)
    salt = text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = block.per_text(text[first[repeated(pairs + salt)]])
    share = [block.sums(kind[data]) for kind in (_SYMBOLS, _BARS, _EXCLAMATIONS, _CAPITALS, _DIGITS, _STOPS)]
    return np.stack([np.log1p(words), np.log(chars / some),
                     *(np.sqrt(s / chars) for s in share), again / some,
                     block.per_text(text[ends - starts > 20]) / some], axis=1)


def _feature_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = [text_features(b) for b in blocks(texts)]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
        offsets = np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def features(text: Column) -> Column:
    """Array of the ``FEATURES`` of a whole text; NULL counts as empty."""
    return F.arrow_udf(_feature_rows, "array<double>")(text)


@dataclass
class TextModel:
    """Logistic regression over ``FEATURES``."""

    weights: list[float]
    constant: float

    def share(self, values: Column) -> Column:
        """Probability that a text is good, kept away from 0 and 1."""
        score = F.lit(self.constant)
        for i, w in enumerate(self.weights):
            score = score + F.lit(w) * F.get(values, F.lit(i))
        return F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), 1 / (1 + F.exp(-score))))


def fit_text_model(evidence: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> TextModel:
    """Fit on at most ``training_rows`` labelled documents, chosen by a hash of their id.

    ``evidence`` has ``doc_id`` and ``features``, ``labels`` has ``doc_id`` and
    ``quality``, where NULL labels are left out.  Without labels every text is
    as likely good as bad.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    rows = (evidence.join(known, "doc_id").select("doc_id", "features", "quality")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)
            .select("features", "quality").toPandas())
    if not len(rows):
        return TextModel([0.0] * len(FEATURES), 0.0)
    x, y = np.stack(rows["features"].to_list()), rows["quality"].to_numpy(float) > 0
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    w = logistic(np.column_stack([(x - mean) / spread, np.ones(len(x))]), y.astype(float))
    weights = w[:-1] / spread
    return TextModel(weights.tolist(), float(w[-1] - mean @ weights))


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior of a group counts for, by the method of moments.

    ``groups`` has ``n`` and ``good`` of each group, and ``mean`` is the share it
    is shrunk toward.  The less the groups differ beyond chance, the stronger the prior.
    """
    gap = F.col("good") / F.col("n") - mean
    row = groups.agg(F.sum(F.col("n") * gap * gap).alias("between"), F.sum(mean * (1 - mean)).alias("chance"),
                     F.sum("n").alias("n"), F.avg(mean * (1 - mean)).alias("spread")).first()
    if not row["n"]:
        return 1.0
    variance = max((row["between"] - row["chance"]) / row["n"], 1e-6)
    return float(min(max(row["spread"] / variance - 1, 1.0), 1e5))


def site_shares(documents: DataFrame) -> tuple[DataFrame, float]:
    """Posterior share of good documents of every path on every host, and the global share.

    ``documents`` has ``host``, ``path`` and ``share``, the text model's
    probability.  NULL is a host or path like any other.
    """
    paths = corpus.kept(documents.groupBy("host", "path").agg(F.sum("share").alias("good"),
                                                              F.count(F.lit(1)).alias("n")))
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    world = min(max(total if total is not None else 0.5, 1e-4), 1 - 1e-4)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    strength = _strength(hosts, F.lit(world))
    hosts = hosts.select(F.col("host").alias("of_host"),
                         ((F.col("good") + strength * world) / (F.col("n") + strength)).alias("host_share"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    strength = _strength(paths, F.col("host_share"))
    posterior = (F.col("good") + strength * F.col("host_share")) / (F.col("n") + strength)
    return corpus.kept(paths.select("host", "path", "host_share", posterior.alias("path_share"))), world


def judge(documents: DataFrame, sites: DataFrame, world: float, host: Column, path: Column,
          share: Column, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``__host_share``, ``__path_share``, ``__quality`` and ``__keep`` to every document."""
    def odds(p: Column) -> Column:
        return p / (1 - p)

    names = ["__host", "__path", "__host_share", "__path_share"]
    joined = documents.join(checked_broadcast(sites.toDF(*names)),
                            host.eqNullSafe(F.col("__host")) & path.eqNullSafe(F.col("__path")))
    product = odds(share) * odds(F.col("__path_share")) / F.lit(world / (1 - world))
    return (joined.withColumn("__quality", product / (1 + product))
            .withColumn("__keep", F.col("__quality") >= threshold))


def evidence_of(docs: DataFrame) -> DataFrame:
    """One slim row per document: id, host (its source), path (its language section), features."""
    return corpus.kept(docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"),
                                   features(F.col("text")).alias("features")), corpus.TEXT_BATCH)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose quality reaches the threshold, with the columns of ``docs``."""
    evidence = evidence_of(docs)
    model = fit_text_model(evidence, labels)
    sites, world = site_shares(evidence.select("host", "path", model.share(F.col("features")).alias("share")))
    scored = docs.withColumn("__features", features(F.col("text")))
    judged = judge(scored, sites, world, F.col("source"), F.col("lang"), model.share(F.col("__features")), threshold)
    return judged.where("__keep").select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its site.

    One row per document: ``doc_id``, ``text_share`` (the text alone),
    ``host_share``, ``path_share`` (good documents there), ``quality`` from 0 to
    1, and ``kept``.
    """
    evidence = evidence_of(corpus.read(spark, folder, "documents"))
    model = fit_text_model(evidence, corpus.read(spark, folder, "labels"))
    rated = evidence.withColumn("share", model.share(F.col("features")))
    sites, world = site_shares(rated)
    return judge(rated, sites, world, F.col("host"), F.col("path"), F.col("share")).select(
        "doc_id", F.col("share").alias("text_share"), F.col("__host_share").alias("host_share"),
        F.col("__path_share").alias("path_share"), F.col("__quality").alias("quality"), F.col("__keep").alias("kept"))
