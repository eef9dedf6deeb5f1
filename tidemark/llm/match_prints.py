"""I-Match fingerprints: hashes of the terms that are neither common nor rare.

A term counts if the share of documents that have it lies within a band, that
is, if its inverse document frequency does.  A text's terms in the band, sorted
and without repeats, are hashed once for each of several random subsets of the
lexicon, so that an edit changes only the hashes of the subsets it touches.  The
subsets are the smaller the more terms a text has; two sizes are kept, so texts
of similar length always have one in common.

All of it is DataFrame functions.  Terms are hashed to a fixed number of slots,
which bounds the lexicon whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm import corpus

SLOTS = 1 << 18
# Share of documents that have a term, at least and at most.
BAND = (0.002, 0.1)
SUBSETS = 32
# Ranges of ids, each sorted by one task.
DOCS_PER_RANGE = 5_000
MOST_RANGES = 1 << 14
_GROUP = 128


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _longs(values: list[int]) -> Column:
    """A constant array; written as one string, which is quick to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def term_slots(text: Column) -> Column:
    """Slots of the distinct terms of a text: runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(corpus.whole_text(text)), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int")))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> Column:
    """The slots within the band as a constant bitmap, from the document frequencies of all documents."""
    total = docs.count()
    used = (docs.select(F.explode(term_slots(F.col("text"))).alias("slot")).groupBy("slot").count()
            .where(F.col("count").between(band[0] * total, band[1] * total)))
    word = F.shiftright("slot", 6)
    bits = used.groupBy(word.alias("word")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63))).alias("bits"))
    found = dict(bits.collect())
    return _longs([found.get(i, 0) for i in range(SLOTS // 64)])


def _subset_hashes(terms: Column, level: Column) -> Column:
    """A hash of the terms in each of ``SUBSETS`` random parts of the lexicon, 0 where there are none.

    A part holds one term in ``2 ** level``.
    """
    parts = F.call_function("shiftleft", F.lit(1).cast("long"), level)
    drawn = F.filter(F.transform(terms, lambda t: F.struct(F.pmod(F.xxhash64(t), parts).alias("part"), t.alias("term"))),
                     lambda x: x["part"] < SUBSETS)

    def hashed(own: Column) -> Column:
        return F.when(F.size(own) == 0, F.lit(0)).otherwise(F.hash(own))

    return _let(drawn, lambda d: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda j: _let(
        F.transform(F.filter(d, lambda x: x["part"] == j), lambda x: x["term"]), hashed)))


def fingerprint(text: Column, words: Column) -> Column:
    """Struct of ``level`` and the hashes for two subset sizes, ``wide`` and ``narrow``.

    ``words`` is the lexicon.  A text without a term in the band uses all its
    terms, and one without any term its own hash.
    """
    def known(slot: Column) -> Column:
        return F.getbit(F.get(words, F.shiftright(slot, 6)), slot.bitwiseAND(63)) == 1

    def chosen(every: Column) -> Column:
        return _let(F.filter(every, known), lambda some: F.when(F.size(some) > 0, some).when(
            F.size(every) > 0, every).otherwise(F.array(F.hash(corpus.whole_text(text)))))

    def printed(terms: Column) -> Column:
        level = (F.floor(F.log2(F.size(terms).cast("double"))) + 1).cast("int")
        return F.struct(level.alias("level"), _subset_hashes(terms, level).alias("wide"),
                        _subset_hashes(terms, level + 1).alias("narrow"))

    return _let(F.array_sort(_let(term_slots(text), chosen)), printed)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, from 0 to 1, among the subsets in which either text has a term."""
    def share(x: Column, y: Column) -> Column:
        used = F.filter(F.arrays_zip(x.alias("x"), y.alias("y")), lambda p: (p["x"] != 0) | (p["y"] != 0))
        return _let(used, lambda u: F.when(F.size(u) == 0, F.lit(0.0)).otherwise(
            F.size(F.filter(u, lambda p: p["x"] == p["y"])) / F.size(u)))

    return (F.when(a == b, 1.0)
            .when(a["level"] == b["level"], (share(a["wide"], b["wide"]) + share(a["narrow"], b["narrow"])) / 2)
            .when(a["level"] + 1 == b["level"], share(a["narrow"], b["wide"]))
            .when(a["level"] - 1 == b["level"], share(a["wide"], b["narrow"])).otherwise(0.0))


def as_text(prints: Column) -> Column:
    """A fingerprint as one string."""
    def joined(hashes: Column) -> Column:
        return F.array_join(F.transform(hashes, lambda h: F.when(h == 0, "-").otherwise(F.hex(h.cast("long").bitwiseAND(
            F.lit(0xFFFFFFFF))))), ".")

    return F.concat_ws(":", prints["level"].cast("string"), joined(prints["wide"]), joined(prints["narrow"]))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the next document by ``doc_id``; the first follows the last.

    Ids are cut into ranges of about equal numbers of documents.  The first
    document of each range is also sent to the range before, so every range is
    sorted on its own.  NULL ids come first; equal ids are ordered by text.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    total, low = docs.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    count = min(MOST_RANGES, total // DOCS_PER_RANGE + 1)
    splits = [] if low is None or count == 1 else sorted(set(docs.agg(F.percentile_approx(
        "doc_id", [i / count for i in range(1, count)], 10 * count)).first()[0]))
    # Two short searches instead of one long one.
    groups = [splits[i:i + _GROUP] for i in range(0, len(splits), _GROUP)]
    span = F.lit(0)
    if groups:
        heads = _longs([g[0] for g in groups])
        group = F.greatest(F.size(F.filter(heads, lambda s: s <= F.col("doc_id"))), F.lit(1)) - 1
        inner = F.get(F.split(F.lit(";".join(",".join(map(str, g)) for g in groups)), ";"), group)
        span = F.coalesce(group * _GROUP + F.size(F.filter(F.split(inner, ",").cast("array<bigint>"),
                                                           lambda s: s <= F.col("doc_id"))), F.lit(0))
    docs = docs.withColumn("__range", span).withColumn("__version", version)
    firsts = docs.groupBy("__range").agg(F.min(F.struct("doc_id", "__version")).alias("f"))
    firsts = sorted((r[0], r[1][0], r[1][1]) for r in firsts.collect())
    before = [(firsts[i - 1][0], f[1], f[2]) for i, f in enumerate(firsts)]
    # At most one row for each range.
    ends = docs.sparkSession.createDataFrame(before, "__end int, __id long, __id_version long")
    rows = (docs.join(F.broadcast(ends), F.col("doc_id").eqNullSafe(F.col("__id"))
                      & (F.col("__version") == F.col("__id_version")), "left")
            .withColumn("__at", F.explode(F.when(F.col("__end").isNull(), F.array(F.struct(
                F.col("__range").alias("range"), F.lit(False).alias("end")))).otherwise(F.array(
                    F.struct(F.col("__range").alias("range"), F.lit(False).alias("end")),
                    F.struct(F.col("__end").alias("range"), F.lit(True).alias("end"))))))
            # Plain columns, so that one shuffle serves all the values below.
            .withColumn("__at_range", F.col("__at.range")).withColumn("__at_end", F.col("__at.end")).drop("__at"))
    order = W.partitionBy("__at_range").orderBy("__at_end", "doc_id", "__version")
    for c in columns:
        rows = rows.withColumn(f"next_{c}", F.lead(c).over(order))
    return rows.where(~F.col("__at_end")).drop("__range", "__version", "__end", "__id", "__id_version", "__at_range",
                                               "__at_end")


def match_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version that ends like the next document begins.

    In the edited text the last quarter of the characters is replaced by as many
    from the start of the next document.  One row per document: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of the text's fingerprint to the edited text's, ``near_edited``, and
    to the next document's, ``near_next``.
    """
    docs = corpus.read(spark, folder, "documents").select("doc_id", corpus.whole_text(F.col("text")).alias("text"))
    words = lexicon(docs)
    rows = with_next(docs.withColumn("print", fingerprint(F.col("text"), words)), ["text", "print"])
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", "print", "next_print", size.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.select("doc_id", "print", "next_print", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("edited"), words).alias("edited_print"))
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
                       as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("print"), F.col("next_print")).alias("near_next"))
