"""Language identification in two steps: the language family, then the language within it.

Both steps are linear support vector machines over the frequencies of three-byte
strings of letters.  Families are told apart one against the rest; within the
family found, every pair of languages has a machine of its own and the votes,
weighted by margin, decide.  So closely related languages are compared only with
each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.linear import sigmoid, support_vectors
from tidemark.llm.text_blocks import Block, blocks

# Families of languages by code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
# Documents that the models are fitted on, at most, spread evenly over the languages.
TRAINING_ROWS = 3_000
SLOTS = 2048
# Bytes of text that are read at a time.  The strings at a text's ends reach into its neighbours in the block.
_BLOCK_BYTES = 1 << 20

# Letters in lower case keep a code of their own, bytes outside ASCII too; everything else is a gap.
_CODE = np.zeros(256, np.uint32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = np.arange(27, 155)


def slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature slot and position of every three-byte string with a letter in its middle."""
    code = _CODE[block.data]
    if len(code) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero(code[1:-1])
    key = (code[at] * np.uint32(24593) + code[at + 1]) * np.uint32(24593) + code[at + 2]
    return (key * np.uint32(2654435761) >> np.uint32(21)).astype(np.int64), at + 1


def _histograms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        out = []
        for block in blocks(texts, _BLOCK_BYTES):
            slot, at = slots(block)
            text = np.searchsorted(block.offsets, at, side="right") - 1
            counts = np.bincount(text * SLOTS + slot, minlength=block.size * SLOTS).reshape(-1, SLOTS)
            share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            out.extend(row.astype(np.float32).tobytes() for row in share)
        yield pa.array(out, pa.binary())


@dataclass
class LanguageModel:
    """Languages by family, and the weights of each machine: a row of slots and a constant."""

    families: list[list[str]]
    weights: np.ndarray
    constants: np.ndarray

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language and its score for rows of margins, one column per machine."""
        several = len(self.families) > 1
        family = margins[:, :len(self.families)] if several else np.zeros((len(margins), 1))
        chosen, column = family.argmax(axis=1), len(self.families) if several else 0
        best = np.empty(len(margins), object)
        ordered = np.sort(family, axis=1)
        score = sigmoid(2 * (ordered[:, -1] - ordered[:, -2])) if several else np.ones(len(margins))
        for number, languages in enumerate(self.families):
            rows = np.flatnonzero(chosen == number)
            votes = np.zeros((len(rows), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                for_a = sigmoid(4 * margins[rows, column])
                votes[:, a] += for_a
                votes[:, b] += 1 - for_a
                column += 1
            best[rows] = np.array(languages, object)[votes.argmax(axis=1)]
            if len(languages) > 1:
                score[rows] *= votes.max(axis=1) / (len(languages) - 1)
        return best, score


def fit(rows: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on ``text`` and ``lang`` of at most ``training_rows`` rows, chosen by hash for each language.

    Rows without text or language are left out.  None if there is no language to learn.
    """
    known = rows.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = training_rows / len(counts)
    chance = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(share / n, 1.0))]),
                          F.col("lang"))
    drawn = (F.xxhash64("text") % 1_000_003 + 1_000_003) % 1_000_003 < chance * 1_000_003
    sample = (known.where(drawn).select(F.arrow_udf(_histograms, "binary")("text").alias("x"), "lang")
              .limit(2 * training_rows).toPandas())
    sample = sample.sort_values(["lang", "x"])
    x = np.stack([np.frombuffer(v, np.float32) for v in sample["x"]]) if len(sample) else np.zeros((0, SLOTS))
    scale = (1 / (x.std(axis=0) + 1e-3) / np.sqrt(SLOTS)).astype(np.float32) if len(x) else np.ones(SLOTS)
    x = np.column_stack([x * scale * 8, np.ones(len(x), np.float32)]).astype(np.float32)
    labels = sample["lang"].to_numpy()
    family_of = {lang: name for name, languages in FAMILIES.items() for lang in languages}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(family_of.get(lang, lang), []).append(lang)
    groups = [families[name] for name in sorted(families)]
    machines = []
    if len(groups) > 1:
        machines += [support_vectors(x, np.where(np.isin(labels, g), 1.0, -1.0)) for g in groups]
    for group in groups:
        for a, b in combinations(group, 2):
            of = np.isin(labels, [a, b])
            machines.append(support_vectors(x[of], np.where(labels[of] == a, 1.0, -1.0)))
    w = np.array(machines).reshape(-1, SLOTS + 1)
    return LanguageModel(groups, (w[:, :-1] * scale * 8).astype(np.float32), w[:, -1])


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``__language``, a struct of ``lang`` and ``score``, from the whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            best, score = [], []
            for block in blocks(texts, _BLOCK_BYTES):
                slot, at = slots(block)
                bounds = np.searchsorted(at, block.offsets)
                size = np.maximum(np.diff(bounds), 1)
                margins = np.empty((block.size, len(model.weights)))
                for i, weights in enumerate(model.weights):
                    sums = np.append(0.0, np.cumsum(weights[slot], dtype=np.float64))
                    margins[:, i] = (sums[bounds[1:]] - sums[bounds[:-1]]) / size + model.constants[i]
                lang, sure = model.predict(margins)
                best.extend(lang)
                score.append(sure)
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(
                np.concatenate(score) if score else [], pa.float64())], names=["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("__language", none)
    found = docs.withColumn("__found", F.arrow_udf(languages, "struct<lang: string, score: double>")(text))
    return found.withColumn("__language", F.when(F.col(text).rlike(r"\p{L}"), F.col("__found")).otherwise(none)
                            ).drop("__found")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    One row per document: ``doc_id``, ``held_out`` (its language was not used to
    learn), ``lang_pred`` and ``score`` from 0 to 1.
    """
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = corpus.fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit(docs.where(~held_out))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("__language.lang").alias("lang_pred"),
        F.col("__language.score").alias("score"))
