"""Quality rules from repetition: how much of a text lies inside repeated n-grams and lines.

Words and n-grams of several lengths are hashed with rolling hashes in numpy,
many texts at a time.  For each length the rules compare the share of a text's
word characters inside n-grams that occur twice or more with a limit; the same
goes for repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.text_blocks import SPACE, Block, blocks, covered, ngram_keys, repeated

# Most of a text's word characters that may lie in repeated n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.25, 8: 0.20, 12: 0.20}
# Most of a text's word characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30
FEWEST_WORDS = 10
REPEAT_PERCENT = 20
WINDOW = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
           *(f"dup_chars_{n}" for n in NGRAM_LIMITS)]


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts of ``_FIELDS`` for every text of a block."""
    data, offsets = block.data, block.offsets
    starts, ends, text = block.words()
    # Characters begin at every byte that does not continue one.
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum(((data & 0xC0) != 0x80) & ~SPACE[data], out=begins[1:])
    chars = begins[ends] - begins[starts]
    out = {"n_words": block.per_text(text), "word_chars": block.per_text(text, chars),
           "n_symbols": block.sums(_SYMBOL[data])}

    # Lines with a word; all but the first of equal lines of a text count.
    breaks = np.flatnonzero(data == 10)
    line_start = np.union1d(offsets[:-1][offsets[:-1] < len(data)], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10))
    chars_in = begins[line_end] - begins[line_start]
    line_start, line_end, chars_in = (x[chars_in > 0] for x in (line_start, line_end, chars_in))
    line_text = np.searchsorted(offsets, line_start, side="right") - 1
    key = np.stack([line_text.astype(np.uint64), block.hashes(line_start, line_end)])
    order = np.lexsort((np.arange(len(line_start)), key[1], key[0]))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (key[:, order[1:]] == key[:, order[:-1]]).all(axis=0)
    out["n_dup_lines"] = block.per_text(line_text[again])
    out["dup_line_chars"] = block.per_text(line_text[again], chars_in[again])

    word_hash = block.hashes(starts, ends)
    salt = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for n in NGRAM_LIMITS:
        first, gram = ngram_keys(word_hash, text, n)
        inside = covered(len(starts), first[repeated(gram + salt[first])], n)
        out[f"dup_chars_{n}"] = block.per_text(text[inside], chars[inside])
        if n == WINDOW:
            out["n_repeat_words"] = block.per_text(text[inside])
    return out


def _repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [measure(b) for b in blocks(texts)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else [], pa.int64())
             for name in _FIELDS], names=_FIELDS)


def repetition(text: Column) -> Column:
    """Struct of counts for a whole text; NULL counts as empty, and has zeros."""
    kind = "struct<" + ", ".join(f"{name}: long" for name in _FIELDS) + ">"
    return F.arrow_udf(_repetition, kind)(text)


def verdict(counts: Column) -> tuple[Column, Column]:
    """Whether a text fails the base rules, and whether it is kept.

    A text fails with fewer than 10 words, or with over 20 % of its words in
    repeated five-word windows.  It is kept if it also stays within the limits
    for each n-gram length and for repeated lines.
    """
    failed = ((counts["n_words"] < FEWEST_WORDS)
              | (100 * counts["n_repeat_words"] > REPEAT_PERCENT * counts["n_words"]))
    within = counts["dup_line_chars"] <= LINE_LIMIT * counts["word_chars"]
    for n, limit in NGRAM_LIMITS.items():
        within = within & (counts[f"dup_chars_{n}"] <= limit * counts["word_chars"])
    return failed, ~failed & within


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the repetition rules for every document.

    One row per document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, and the
    characters inside repeated lines and n-grams.
    """
    docs = corpus.read(spark, folder, "documents").select("doc_id", repetition(F.col("text")).alias("counts"))
    failed, keep = verdict(F.col("counts"))
    return docs.select("doc_id", "counts.*", failed.alias("base_failed"), keep.alias("kept"))
