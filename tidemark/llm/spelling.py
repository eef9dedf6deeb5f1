"""Spelling variants: rare words one letter away from a much more frequent one.

Words are compared as multisets of letters, that is, as binary vectors with a place
for the first, second, ... time of each letter.  Two words of equal length that
differ in one letter are at a Hamming distance of two; if one has a letter more,
the distance is one.  The places are dealt to a few parts.  Words that near agree in
all parts but two, or but one, so a signature is made for every choice of the
parts that are left out.  Similar words share one of them exactly: an equi-join
finds all of them, and the edit distance decides.

Words of equal length keep their letters' places, so for them letters are also told
apart by place, modulo ``PLACES``, which leaves the distance as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.text_blocks import mix

PARTS = 5
PLACES = 8
# Letters of Latin script, without and with accents.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least so many times as frequent as its variants.
MARGIN = 10


def words_of(text: Column, min_length: int = 1) -> Column:
    """The runs of at least ``min_length`` letters of a text, with A to Z in lower case; none for NULL."""
    lower = F.translate(corpus.whole_text(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))


def _part_sums(letter: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    """For each word and part, a hash of the multiset of its letters there."""
    order = np.lexsort((letter, word))
    word, letter = word[order], letter[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (letter[1:] != letter[:-1])
    first = np.flatnonzero(new)
    turn = np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))
    place = mix((letter * 0x9E3779B1 + turn).astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))
    part = (place % np.uint64(PARTS)).astype(np.int64)
    sums = np.zeros(n * PARTS, np.uint64)
    np.add.at(sums, word * PARTS + part, mix(place))
    return sums.reshape(n, PARTS)


def _signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for words in batches:
        n = len(words)
        size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        letter = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(n), size)
        at = np.arange(len(letter)) - np.repeat(np.cumsum(size) - size, size)
        plain, placed = _part_sums(letter, word, n), _part_sums(letter * PLACES + at % PLACES, word, n)
        length = size.astype(np.uint64)

        def signature(sums: np.ndarray, out: tuple[int, ...], length: np.ndarray) -> np.ndarray:
            rest = sums.sum(axis=1) - sums[:, out].sum(axis=1)
            kind = sum(1 << part for part in out) * 2 + len(out)
            return mix(rest + mix(length * np.uint64(64 * PLACES) + np.uint64(kind)))

        # Of two words that differ in length, the longer one signs with the shorter one's length.
        equal = [signature(placed, out, length) for out in combinations(range(PARTS), 2)]
        short = [signature(plain, (part,), length) for part in range(PARTS)]
        long = [signature(plain, (part,), length - np.uint64(1)) for part in range(PARTS)]
        lists = []
        for columns in (equal + long, equal + short):
            keys = np.stack(columns, axis=1).ravel().view(np.int64)
            lists.append(pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * len(columns)), pa.array(keys)))
        yield pa.StructArray.from_arrays(lists, names=["left", "right"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has different, non-NULL values of ``word`` and their count ``n``.
    Returns ``word``, ``near`` and ``near_n``.
    """
    signed = corpus.kept(words.select("word", "n", F.arrow_udf(
        _signed, "struct<left: array<long>, right: array<long>>")("word").alias("s")))
    x = signed.select(F.explode("s.left").alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    y = signed.select(F.explode("s.right").alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    longer = F.length("a") > F.length("b")
    pairs = corpus.kept(x.join(y, "key").where((longer | (F.col("a") < F.col("b")))
                                               & (F.levenshtein("a", "b", 1) == 1))
                        .select("a", "b", "a_n", "b_n").distinct())
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "a", "a_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Where a chain of forms ends: ``word`` and ``root``.

    ``forms`` has ``word`` and ``form``; no chain may be a circle.  Each round
    doubles the steps taken, so their number is the logarithm of the longest chain.
    """
    ends = corpus.kept(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ends.join(further, "root", "left_semi").isEmpty():
            return ends
        ends = corpus.kept(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
             margin: int = MARGIN) -> DataFrame:
    """Every word of a corpus with the form it is a variant of, if any.

    ``occurrences`` has a row with ``word`` for each time a word occurs; NULL is no
    word.  Words are those of ``min_length`` letters or more that occur
    ``min_count`` times or more.  A word's ``form`` is its near word with the largest
    count, the first in code-point order of equal ones, if that count is ``margin``
    times its own or more, else NULL.  ``root`` is the end of the chain of forms,
    the word itself if it has none.  ``n`` counts the word, ``form_n`` its form, and
    ``n_near`` the words near it.
    """
    words = corpus.kept(occurrences.where(F.length("word") >= min_length).groupBy("word")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    rows = words.join(near, "word", "left")
    known = -F.col("best.minus_n") >= margin * F.col("n")
    rows = corpus.kept(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(known, F.col("best.near")).alias("form"),
                                   F.when(known, -F.col("best.minus_n")).alias("form_n")))
    ends = roots(rows.where(F.col("form").isNotNull()))
    return rows.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
