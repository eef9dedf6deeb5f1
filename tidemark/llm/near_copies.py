"""Near-copies by BagMinHash signatures of word shingles.

A text is a bag of five-word shingles, each with the number of times it occurs.
For every shingle, Poisson processes over dyadic ranges of that number throw
points at the registers of a signature; a register keeps its earliest point.
Two texts agree in a register with a probability equal to their weighted
Jaccard similarity, the shared part of both bags.  Bands of registers bring
similar texts together, and the exact overlap of the bags decides.

Equal texts are one text here until the end, so large groups of copies cost
nothing.  Within a band's bucket texts are first compared with one of its members
at a time, which settles large groups of near-copies.  What is still apart then
is compared in full if the bucket is small.  Texts of large buckets are brought
together by their rarest shingles: similar texts share one of the first few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.llm.components import components
from tidemark.llm.text_blocks import Block, blocks, mix, ngram_keys
from tidemark.operators.dims import checked_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4
_REGISTERS = BANDS * BAND_ROWS
# Rounds in which a member of each bucket meets the others; they settle large groups of copies.
PIVOT_ROUNDS = 3
# Share of its pairs that a round must link for another one to follow.
FRUITFUL = 0.1
# Buckets of up to this many texts are compared all with all.
SMALL_BUCKET = 8
# Shingles are counted by hash, in so many slots.
_SLOTS = 1 << 20


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every different shingle; short texts are one shingle."""
    starts, ends, text = block.words()
    words = block.hashes(starts, ends)
    first, gram = ngram_keys(words, text, SHINGLE_WORDS)
    per_text = block.per_text(text)
    short = np.flatnonzero((per_text > 0) & (per_text < SHINGLE_WORDS))
    if len(short):
        begin = np.searchsorted(text, short)
        whole = [ngram_keys(words[b:b + n], text[b:b + n], n)[1][0] for b, n in zip(begin, per_text[short])]
        owner = np.concatenate([text[first], short])
        gram = np.concatenate([gram, np.array(whole, np.uint64)])
    else:
        owner = text[first]
    order = np.lexsort((gram, owner))
    owner, gram = owner[order], gram[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], gram[at], np.diff(np.append(at, len(gram)))


def signatures(block: Block) -> np.ndarray:
    """BagMinHash signature of each text: the earliest point of every register."""
    owner, gram, count = shingles(block)
    earliest = np.full((block.size, _REGISTERS), np.inf)
    flat = earliest.reshape(-1)
    # One process for the counts 1, 2-3, 4-7, ... of each shingle, as far as its own count reaches.
    levels = np.frexp(count.astype(float))[1]
    item = np.repeat(np.arange(len(gram)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = mix(gram[item] + level.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    owner, most, width = owner[item], count[item], np.left_shift(1, level)
    time = np.zeros(len(item))
    turn = 0
    while len(seed):
        turn += 1
        draw = mix(seed + np.uint64(turn * 0x2545F4914F6CDD1D & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(12)).astype(float) + 0.5) / 2.0 ** 52) / width
        live = time < earliest.max(axis=1)[owner]
        seed, owner, most, width, time, draw = (x[live] for x in (seed, owner, most, width, time, draw))
        place = mix(draw ^ np.uint64(0x9E3779B97F4A7C15))
        register = ((place >> np.uint64(32)) % np.uint64(_REGISTERS)).astype(np.int64)
        # A point stands for one count of its range and holds for bags that reach it.
        reached = width + (place.astype(np.int64) & (width - 1)) <= most
        np.minimum.at(flat, (owner * _REGISTERS + register)[reached], time[reached])
    return earliest


def _signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    band = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)
    for texts in batches:
        keys, sizes, sketches = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], []
        for block in blocks(texts):
            found = signatures(block)
            some = np.isfinite(found[:, 0])
            bits = found.view(np.uint64)
            sketches.extend(row.tobytes() for row in (mix(bits) >> np.uint64(56)).astype(np.uint8))
            bits = bits[some].reshape(-1, BANDS, BAND_ROWS)
            key = np.broadcast_to(band, bits.shape[:2])
            for row in range(BAND_ROWS):
                key = mix(key + bits[:, :, row])
            keys.append(key.ravel())
            sizes.append(some * BANDS)
        offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).view(np.int64))),
             pa.array(sketches, pa.binary())], names=["keys", "sketch"])


def signed(text: Column) -> Column:
    """Struct of ``keys``, one for each band of the text's signature, and ``sketch``, a byte for each register.

    A text without a word has no keys.
    """
    return F.arrow_udf(_signed, "struct<keys: array<long>, sketch: binary>")(text)


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, _REGISTERS) for x in (left, right))
    return pa.array((a == b).sum(axis=1).astype(np.int32), pa.int32())


def agreement(left: Column, right: Column) -> Column:
    """Number of registers in which two sketches agree."""
    return F.arrow_udf(_agreement, "int")(left, right)


def fewest_agreements(similarity: float) -> int:
    """Registers in which texts so similar agree at least; fewer happen once in over 10**8 pairs."""
    return int(_REGISTERS * similarity - 6 * (_REGISTERS * similarity * (1 - similarity)) ** 0.5)


def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right):
        owner, gram, count = shingles(next(blocks(pa.array([a.as_py(), b.as_py()], pa.string()), 1 << 62)))
        cut = np.searchsorted(owner, 1)
        _, mine, other = np.intersect1d(gram[:cut], gram[cut:], assume_unique=True, return_indices=True)
        shared = np.minimum(count[:cut][mine], count[cut:][other]).sum()
        out.append(float(shared / max(count.sum() - shared, 1)))
    return pa.array(out, pa.float64())


def overlap(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of the shingle bags of two texts, exactly."""
    return F.arrow_udf(_overlap, "double")(left, right)


def _elements(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; the n-th one of a kind differs from the others in its hash."""
    owner, gram, count = shingles(block)
    item = np.repeat(np.arange(len(gram)), count)
    turn = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    return owner[item], mix(gram[item] + turn.astype(np.uint64) * np.uint64(0x8EBC6AF09C88C6E3))


def _slot(element: np.ndarray) -> np.ndarray:
    return (element % np.uint64(_SLOTS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = np.zeros(_SLOTS, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            np.add.at(count, _slot(_elements(block)[1]), 1)
    some = np.flatnonzero(count)
    yield pa.record_batch({"slot": pa.array(some), "n": pa.array(count[some])})


def _rarity(texts: DataFrame) -> np.ndarray:
    """For each slot, the number of binary digits of its count of shingles: 1 if it has a single one."""
    rows = (texts.select(corpus.whole_text(F.col("text"))).mapInArrow(_slot_counts, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    digits = np.zeros(_SLOTS, np.uint8)
    digits[rows.column("slot").to_numpy()] = np.frexp(rows.column("n").to_numpy().astype(float))[1]
    return digits


def rarest(text: Column, digits: np.ndarray, similarity: float) -> Column:
    """The rarest shingles of a text: ``element``, ``place`` from 0 on, and ``size``, the number of all.

    So many that texts as similar as asked share one of them.  Any order common to
    all texts is right; that by ``digits`` keeps common shingles out.
    """
    kind = pa.struct([("element", pa.int64()), ("place", pa.int32()), ("size", pa.int32())])

    def first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, parts = [np.zeros(1, np.int64)], [(np.zeros(0, np.int64),) * 3]
            for block in blocks(texts):
                owner, element = _elements(block)
                level = digits[_slot(element)]
                order = np.lexsort((element, level, owner))
                owner, element, level = owner[order], element[order], level[order]
                size = block.per_text(owner)
                place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                size = size[owner]
                # A shingle alone in its slot is in no other text.
                wanted = (place <= size * (1 - similarity) + 1e-6) & (level > 1)
                counts.append(block.per_text(owner[wanted]))
                parts.append((element[wanted].view(np.int64), place[wanted], size[wanted]))
            rows = [pa.array(np.concatenate(c)).cast(f.type) for c, f in zip(zip(*parts), kind)]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
                                           pa.StructArray.from_arrays(rows, fields=list(kind)))

    return F.arrow_udf(first, "array<struct<element: long, place: int, size: int>>")(text)


def _close_pairs(texts: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of the texts ``digest`` with different ``root`` that can be so similar, and some others."""
    nodes = nodes.toDF("wanted", "root")
    texts = texts.join(checked_broadcast(nodes), F.col("digest") == F.col("wanted"))
    first = rarest(corpus.whole_text(F.col("text")), _rarity(texts), similarity)
    rows = corpus.kept(texts.select("digest", "root", first.alias("r")).groupBy("digest", "root")
                       .agg(F.first("r").alias("r")).select("digest", "root", F.inline("r")), corpus.TEXT_BATCH)
    # Of two texts the smaller one shares more of its own shingles, so fewer of its first ones are needed.
    share = similarity / (1 + similarity)
    less = rows.where(F.col("place") <= F.col("size") * (1 - 2 * share) + 1e-6)
    less, more = less.alias("x"), rows.alias("y")
    shared = (F.col("x.size") + F.col("y.size")) * share - 1e-6
    return less.join(more, (F.col("x.element") == F.col("y.element")) & (F.col("x.root") != F.col("y.root"))
                     & (F.struct("x.size", "x.digest") < F.struct("y.size", "y.digest"))
                     & (F.col("x.size") - F.col("x.place") >= shared)
                     & (F.col("y.size") - F.col("y.place") >= shared)).select(
        F.least("x.digest", "y.digest").alias("a"), F.greatest("x.digest", "y.digest").alias("b"))


def _links(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of text digests whose bags overlap enough."""
    left, right = sketches.toDF("a", "left"), sketches.toDF("b", "right")
    likely = corpus.kept(pairs.join(left, "a").join(right, "b").where(
        agreement(F.col("left"), F.col("right")) >= fewest_agreements(similarity)).select("a", "b"))
    wanted = likely.select("a").union(likely.select("b")).distinct().withColumnRenamed("a", "wanted")
    wanted = corpus.kept(texts.join(checked_broadcast(wanted), F.col("digest") == F.col("wanted"), "left_semi")
                         .groupBy("digest").agg(F.first("text").alias("text")))
    left, right = wanted.toDF("a", "left"), wanted.toDF("b", "right")
    return corpus.kept(likely.join(left, "a").join(right, "b")
                       .where(overlap(F.col("left"), F.col("right")) >= similarity).select("a", "b"),
                       corpus.TEXT_BATCH)


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of different texts that are near-copies: ``node``, ``root``, both MD5 digests of texts.

    Each round takes one member of every bucket, its pivot, and compares it with
    the members that no link joins it to yet.  The pivot has then met the whole
    bucket and leaves it.  It is the member that shares the most buckets with the
    most texts: copies of one original differ more from each other than from it,
    so it settles a large group at once.  When a round links few texts, or after
    the last one, all pairs still apart that share a bucket are settled together:
    small buckets in full, the texts of others by their rarest shingles.
    """
    texts = docs.select(F.md5(corpus.whole_text(F.col("text"))).alias("digest"), "text")
    marks = corpus.kept(texts.select("digest", signed(F.col("text")).alias("s")).groupBy("digest")
                        .agg(F.first("s").alias("s")).select("digest", "s.keys", "s.sketch"), corpus.TEXT_BATCH)
    sketches = marks.select("digest", "sketch")
    keyed = marks.select("digest", F.explode("keys").alias("bucket"))
    buckets = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = corpus.kept(keyed.join(buckets, "bucket").select(
        "bucket", "digest", F.col("digest").alias("root"),
        F.sum("members").over(Window.partitionBy("digest")).alias("centrality")))
    links, groups = None, None
    for _ in range(PIVOT_ROUNDS):
        # The buckets of a large group share their pivots, and pairs repeat.
        pivots = members.groupBy("bucket").agg(F.max(F.struct("centrality", "digest", "root")).alias("p"))
        pivots = pivots.select("bucket", F.col("p.digest").alias("pivot"), F.col("p.root").alias("pivot_root"))
        met = members.join(pivots, "bucket")
        pairs = corpus.kept(met.where("root != pivot_root").select(
            F.least("digest", "pivot").alias("a"), F.greatest("digest", "pivot").alias("b")).distinct())
        found = _links(pairs, texts, sketches, similarity)
        links = found if links is None else links.union(found)
        n_found = found.count()
        if groups is None or n_found:
            groups = corpus.kept(components(links))
        # Only buckets with texts that are still apart go on, without their pivots.
        members = (met.where("digest != pivot").select("bucket", "digest", "centrality")
                   .join(groups, F.col("digest") == F.col("node"), "left")
                   .select("bucket", "digest", F.coalesce("root", "digest").alias("root"), "centrality"))
        apart = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        members = corpus.kept(members.join(apart.where("low < high").select("bucket"), "bucket"))
        if members.isEmpty():
            return groups
        if n_found < FRUITFUL * pairs.count():
            break
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    members = corpus.kept(members.join(sizes, "bucket"))
    small, large = members.where(F.col("size") <= SMALL_BUCKET), members.where(F.col("size") > SMALL_BUCKET)
    x, y = small.alias("x"), small.alias("y")
    pairs = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.digest") < F.col("y.digest"))
                   & (F.col("x.root") != F.col("y.root"))).select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b"))
    if not large.isEmpty():
        pairs = pairs.union(_close_pairs(texts, corpus.kept(large.select("digest", "root").distinct()), similarity))
    found = _links(corpus.kept(pairs.distinct()), texts, sketches, similarity)
    return groups if found.isEmpty() else corpus.kept(components(links.union(found)))


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of each document: ``doc_id``, ``digest`` of its text, ``class_id``, ``class_size`` and ``root``.

    Documents are in one class if their texts are equal or linked by texts that
    are near-copies; its id is its smallest ``doc_id``.  Where ids repeat or are
    NULL, only ``root``, a digest, tells classes apart.  NULL texts count as
    empty, and all empty texts are one class.
    """
    groups = similar_texts(docs, similarity)
    members = docs.select("doc_id", F.md5(corpus.whole_text(F.col("text"))).alias("digest"))
    ids = members.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    ids = ids.join(groups, F.col("digest") == F.col("node"), "left").withColumn("root", F.coalesce("root", "digest"))
    roots = ids.groupBy(F.col("root").alias("class")).agg(F.min("least").alias("class_id"),
                                                          F.sum("copies").alias("class_size"))
    ids = corpus.kept(ids.join(roots, F.col("root") == F.col("class"))
                      .select(F.col("digest").alias("text_digest"), "class_id", "class_size", "root"))
    return members.join(ids, F.col("digest") == F.col("text_digest")).select(
        "doc_id", "digest", "class_id", "class_size", "root")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class, with the columns of ``docs``: that with the smallest id, NULL last.

    Of rows that repeat an id, that with the smallest text digest stays.
    """
    rows = classes(docs, similarity).groupBy("root", "doc_id", "digest").agg(F.count(F.lit(1)).alias("times"))
    first = corpus.kept(rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "times"))
                                                 .alias("f"))
                        .select(F.col("f.doc_id").alias("__first_id"), F.col("f.digest").alias("__first_digest"),
                                "f.times"))
    digest = F.md5(corpus.whole_text(F.col("text")))

    def rows_of(chosen: DataFrame) -> DataFrame:
        return docs.join(checked_broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("__first_id"))
                         & (digest == F.col("__first_digest")), "left_semi").select(*docs.columns)

    stay, twice = rows_of(first.where("times = 1")), first.where("times > 1")
    if twice.isEmpty():
        return stay
    # Only rows equal in id and text are shuffled to choose one.
    # Maps can't be hashed; rows that differ in nothing else are as good as each other.
    plain = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    again = rows_of(twice).groupBy(digest.alias("__digest")).agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(*plain)).alias("__row"))
    return stay.union(again.select("__row.*"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-copies among all documents.

    One row per document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of
    the class) and ``class_size``.
    """
    return classes(corpus.read(spark, folder, "documents")).select("doc_id", "class_id", "class_size")
