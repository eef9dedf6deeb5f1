"""Removing passages that repeat: suffix-array deduplication across all documents.

Every byte goes that lies in a 100-byte string which also starts earlier, in a
document with a smaller id or further up in the same one.  One suffix array
over the corpus fits nowhere, so texts are cut into segments such that equal
100-byte strings are always in segments with the same key: the smallest hash of
the short strings inside.  Segments with a key of their own cannot repeat.
Whole copies of a segment are settled by its first occurrence; segments that
share a key but differ are sorted by suffix, shard by shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus, suffix_sort
from tidemark.llm.text_blocks import Block, blocks, rolling, sliced
from tidemark.operators.dims import checked_broadcast

LENGTH = suffix_sort.DEPTH
# Lengths of the short strings whose smallest hash is a segment's key: the first one, and those for keys with too
# many different segments.
ANCHORS = (40, 70, LENGTH)
# Bytes of text that one task sorts by suffix, about; it needs some 40 times as much memory.
SHARD_BYTES = 1 << 20
_SEGMENT = pa.struct([("key", pa.int64()), ("content", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])


def segments(block: Block, short: int = ANCHORS[0]) -> tuple[np.ndarray, ...]:
    """Text number, start, end, key and content hash of the segments of each text, in order."""
    data, offsets = block.data, block.offsets
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    codes = data.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25) ^ np.uint64(0x5851F42D4C957F2D)
    at = np.arange(len(data) - short + 1)
    anchor = rolling(codes, at, at + short)
    # Smallest anchor of each 100-byte window, by windows of doubled width.
    span, width, least = LENGTH - short + 1, 1, anchor
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    # A window belongs to its text only if it ends there.
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    inside = np.zeros(n + 1, np.int64)
    some = sizes > 0
    begins, ends = offsets[:-1][some], offsets[:-1][some] + sizes[some]
    inside[begins] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    # A segment ends when its smallest anchor changes or leaves the window.
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (anchor[:n - 1] == least[:-1])
    new[begins] = True
    new &= inside
    starts = np.flatnonzero(new)
    text = np.searchsorted(offsets, starts, side="right") - 1
    last = np.minimum(np.append(starts[1:], n), offsets[text] + np.maximum(np.diff(offsets)[text] - LENGTH + 1, 0))
    stops = last + LENGTH - 1
    return text, starts, stops, least[starts], rolling(codes, starts, stops)


def _segment_rows(anchor: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def rows_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if pa.types.is_binary(texts.type):  # pieces may begin or end inside a character
                texts = texts.view(pa.string())
            # The segments of a text take as much room as itself, so each block's are handed on at once.
            for block in blocks(texts):
                text, start, stop, key, content = segments(block, anchor)
                offsets = pa.array(np.append(0, np.cumsum(block.per_text(text))).astype(np.int32))
                columns = (key.view(np.int64), content.view(np.int64), start - block.offsets[text], stop - start)
                rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_SEGMENT))
                yield pa.ListArray.from_arrays(offsets, rows)

    return rows_of


def _slices(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())]))
    for texts, spans in sliced(batches):
        out = []
        for text, cuts in zip(texts, spans):
            data = (text.as_py() or "").encode()
            out.append([{"key": c["key"], "start": c["start"], "piece": data[c["start"]:c["start"] + c["length"]]}
                        for c in cuts.as_py() or ()])
        yield pa.array(out, kind)


def _sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of a shard's pieces that also start earlier; pieces arrive in the order of the corpus.

    A piece that comes again, from a row that repeats a document, counts once.
    """
    pieces, origin, last = [], [], None
    for batch in batches:
        places = batch.select(["doc_id", "version", "start"])
        new = []
        for place, piece in zip(zip(*(c.to_pylist() for c in places.columns)), batch.column("piece")):
            new.append(place != last)
            if place != last:
                pieces.append(np.append(np.frombuffer(piece.as_py(), np.uint8) + np.uint8(1), np.uint8(0)))
            last = place
        origin.append(places.filter(pa.array(new, pa.bool_())))
    if not pieces:
        return
    begins = np.append(0, np.cumsum([len(p) for p in pieces]))
    found = suffix_sort.repeats(np.concatenate(pieces))
    if not len(found):
        return
    # Runs of consecutive positions become one span.
    piece = np.searchsorted(begins, found, side="right") - 1
    head = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(piece) != 0)))
    length = found[np.append(head[1:], len(found)) - 1] - found[head] + LENGTH
    rows = pa.Table.from_batches(origin).take(pa.array(piece[head]))
    start = rows.column("start").to_numpy() + found[head] - begins[piece[head]]
    yield from pa.table({"doc_id": rows.column("doc_id"), "version": rows.column("version"),
                         "start": pa.array(start), "length": pa.array(length)}).to_batches()


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for texts, spans in sliced(batches):
        out = []
        for text, cuts in zip(texts, spans):
            data = (text.as_py() or "").encode()
            kept, at, removed, runs = [], 0, 0, 0
            for cut in sorted((c["start"], c["start"] + c["length"]) for c in cuts.as_py() or ()):
                if cut[0] > at or not runs:
                    kept.append(data[at:cut[0]])
                    runs, at = runs + 1, cut[0]
                removed += max(cut[1] - at, 0)
                at = max(at, cut[1])
            kept.append(data[at:])
            out.append({"kept": b"".join(kept), "n_removed": removed, "n_spans": runs})
        yield pa.array(out, kind)


def _versioned(docs: DataFrame) -> DataFrame:
    """Add ``__own``, which tells apart texts that share a ``doc_id``.

    It is 0 throughout where no id repeats, since it goes with every segment.
    """
    again = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return docs.withColumn("__own", F.xxhash64(corpus.whole_text(F.col("text"))) if again else F.lit(0).cast("long"))


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``__spans``, the different spans of a document, NULL if it has none."""
    fields = [c for c in spans.columns if c not in ("doc_id", "version")]
    lists = corpus.kept(spans.groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version"))
                        .agg(F.collect_set(F.struct(*fields)).alias("__spans")), corpus.TEXT_BATCH)
    return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("__id"))
                     & (F.col("__own") == F.col("__version")), "left")


def _segments_of(texts: DataFrame, column: str, anchor: int) -> DataFrame:
    """One row per segment of ``column``, whose bytes begin at ``begin`` in their document."""
    rows = texts.select("doc_id", "version", "begin", F.explode(F.arrow_udf(
        _segment_rows(anchor), "array<struct<key: long, content: long, start: long, length: long>>")(column)).alias("s"))
    return rows.select("doc_id", "version", (F.col("begin") + F.col("s.start")).alias("start"), "s.length", "s.key",
                       "s.content")


def _settled(rows: DataFrame) -> DataFrame:
    """Segments that are a ``copy`` of an earlier one, and first ones whose key has different segments.

    Both are found from one row per key or content, which is reduced before it is
    shuffled; the joins back can split a key with very many segments.
    """
    keys = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                    F.max("content").alias("high"))
            .where("n > 1").select("key", (F.col("low") != F.col("high")).alias("mixed")))
    shared = corpus.kept(rows.join(keys, "key"), corpus.TEXT_BATCH)
    place = F.struct("doc_id", "version", "start")
    first = shared.groupBy("key", "content").agg(F.min(place).alias("first"))
    return corpus.kept(shared.join(first, ["key", "content"]).withColumn("copy", ~place.eqNullSafe(F.col("first")))
                       .where("copy or mixed").select("doc_id", "version", "start", "length", "key", "copy"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans to remove, which may overlap: ``doc_id``, ``version``, ``start`` and ``length`` in bytes.

    ``docs`` comes from ``_versioned``.

    Different segments of one key are sorted together.  If they are too many for a
    shard, they are cut again by longer short strings, which fewer of them share.
    """
    slices = F.arrow_udf(_slices, "array<struct<key: long, start: long, piece: binary>>")
    rows = _segments_of(docs.select("doc_id", F.col("__own").alias("version"), F.lit(0).alias("begin"), "text"),
                        "text", ANCHORS[0])
    spans = None
    for longer in (*ANCHORS[1:], None):
        rows = _settled(rows)
        open_ = rows.where("not copy")
        pieces = _with_spans(docs.select("doc_id", "text", "__own"), open_.select("doc_id", "version", "start", "length", "key"))
        pieces = pieces.where(F.col("__spans").isNotNull()).select(
            "doc_id", F.col("__version").alias("version"), F.explode(slices("text", "__spans")).alias("p"))
        pieces = pieces.select("doc_id", "version", "p.*")
        sizes = open_.groupBy("key").agg(F.sum("length").alias("size"))
        large = corpus.kept(sizes.where(F.col("size") > SHARD_BYTES).select("key"))
        # Strings of full length have no different segments under one key.
        again = longer is not None and not large.isEmpty()
        if again:
            large = checked_broadcast(large)
            rest = corpus.kept(pieces.join(large, "key", "left_semi"), corpus.TEXT_BATCH)
            pieces = pieces.join(large, "key", "left_anti")
            sizes = sizes.where(F.col("size") <= SHARD_BYTES)
        size = sizes.agg(F.sum("size")).first()[0] or 0
        shards = (pieces.repartition(size // SHARD_BYTES + 1, "key").sortWithinPartitions("doc_id", "version", "start"))
        found = rows.where("copy").select("doc_id", "version", "start", "length").union(
            shards.mapInArrow(_sort_shard, "doc_id long, version long, start long, length long"))
        spans = found if spans is None else spans.union(found)
        if not again:
            return spans
        rows = _segments_of(rest.withColumnRenamed("start", "begin"), "piece", longer)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Add ``__cut``: what is ``kept`` of each text, in bytes, ``n_removed`` bytes and ``n_spans`` runs removed.

    NULL texts count as empty.  Rows that agree in id and text are one document
    and all get its result.  Texts under 100 bytes stay whole.
    """
    cut = F.arrow_udf(_cut, "struct<kept: binary, n_removed: long, n_spans: long>")
    docs = _versioned(docs)
    return _with_spans(docs, repeated_spans(docs)).withColumn("__cut", cut("text", "__spans"))


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars`` to match.

    Documents of which nothing is left go.  A cut inside a character drops the
    rest of that character.
    """
    cut = without_repeats(docs).where((F.col("__cut.n_removed") == 0) | (F.octet_length("__cut.kept") > 0))
    text = F.when(F.col("__cut.n_removed") == 0, F.col("text")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("__cut.kept").cast("string")), "\uFFFD", ""))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages does to every document.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept_sha256``, the digest of the remaining bytes.
    """
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.octet_length(corpus.whole_text(F.col("text"))).cast("long").alias("n_bytes"),
        F.col("__cut.n_removed").alias("n_removed"), F.col("__cut.n_spans").alias("n_spans"),
        F.sha2(F.col("__cut.kept"), 256).alias("kept_sha256"))
