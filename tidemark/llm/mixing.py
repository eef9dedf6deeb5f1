"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a ticket, a hash of its content.  A source that must give
more or less than all its words takes whole passes over its documents and then
those with a ticket below a threshold.  The threshold comes from histograms of
words by source and ticket range: one pass finds the range in which the budget
ends, and only that boundary range is refined.  Documents are never sorted,
and the documents of a smaller budget are always among those of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.operators.dims import checked_broadcast

TICKET_BITS = 60
STEP_BITS = 12
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2


def ticket(doc_id: Column, text: Column) -> Column:
    """A hash from 0 to ``2**60 - 1``, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - TICKET_BITS)


def source_targets(units: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Words wanted from each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``most_passes`` times its
    source; what is over goes to the others by weight.  The targets are then
    ``min(limit, level * weight)`` for one level, found from running sums over
    the sources, of which there is one row each.
    """
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = sources.select("source", "source_size", weight.alias("weight"),
                             (F.col("source_size") * F.lit(float(most_passes))).alias("limit"))
    fill = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(W.unboundedPreceding, -1), fill.rowsBetween(0, W.unboundedFollowing)
    every = fill.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    total = F.sum("source_size").over(every) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    # The level falls once sources below their limit are counted as full, so the first that fits is the largest.
    sources = sources.withColumn("level", F.max(reached).over(every))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_size", target.alias("target"))


def thresholds(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole passes and the ticket threshold of each source.

    ``units`` has one row per document: ``source``, ``size`` and ``ticket``.
    ``targets`` has ``source``, ``source_size`` and ``target``.  Adds
    ``passes`` and ``threshold``: a document is taken ``passes`` times, and
    once more if its ticket is below the threshold.  The last document is taken
    when that brings the source nearer to its target.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = corpus.kept(targets.withColumn("passes", passes.cast("long")).select(
        "source", "source_size", "target", "passes",
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("threshold"), (F.col("source_size") > 0).alias("open")))
    shift = TICKET_BITS
    while shift > 0:
        shift -= STEP_BITS
        edge = plan.where("open").select(F.col("source").alias("edge_source"), "rest",
                                         F.col("threshold").alias("edge"))
        inside = F.shiftright("ticket", shift + STEP_BITS) == F.shiftright("edge", shift + STEP_BITS)
        histogram = (units.join(checked_broadcast(edge),
                                F.col("source").eqNullSafe(F.col("edge_source")) & inside)
                     .groupBy("source", "rest", F.shiftright("ticket", shift).alias("range"))
                     .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")))
        upto = F.sum("size").over(W.partitionBy("source").orderBy("range"))
        # The range in which the budget ends; past the last one if the words run out first.
        found = (histogram.withColumn("upto", upto)
                 .groupBy(F.col("source").alias("found_source"))
                 .agg(F.min(F.when(F.col("upto") > F.col("rest"),
                                   F.struct("range", (F.col("rest") - F.col("upto") + F.col("size")).alias("rest"),
                                            "size", "docs"))).alias("b"),
                      F.max("range").alias("last")))
        begin = F.shiftleft(F.col("b.range"), shift)
        done = (F.col("b.docs") == 1) | F.lit(shift == 0)
        # A settled boundary: the whole range counts when half of its words or more are wanted.
        settled = F.when(F.col("b.rest") * 2 >= F.col("b.size"), begin + (1 << shift)).otherwise(begin)
        step = (F.when(F.col("found_source").isNull() & F.col("last").isNull(), F.col("threshold"))
                .when(F.col("b").isNull(), F.shiftleft(F.col("last") + 1, shift))
                .when(done, settled).otherwise(begin))
        plan = corpus.kept(plan.join(checked_broadcast(found),
                                     F.col("source").eqNullSafe(F.col("found_source")) & F.col("open"), "left")
                           .select("source", "source_size", "target", "passes",
                                   F.coalesce("b.rest", "rest").alias("rest"), step.alias("threshold"),
                                   (F.col("open") & F.col("b").isNotNull() & ~done).alias("open")))
        if plan.where("open").isEmpty():
            break
    return plan.select("source", "source_size", "target", "passes", "threshold")


def units_of(docs: DataFrame) -> DataFrame:
    """One slim row per document: id, source, size in words, and ticket."""
    return corpus.kept(docs.select("doc_id", "source", corpus.word_count(F.col("text")).alias("size"),
                                   ticket(F.col("doc_id"), F.col("text")).alias("ticket")))


def with_copies(docs: DataFrame, plan: DataFrame, tickets: Column) -> DataFrame:
    """Join each document's source plan; ``__mix_copies`` is how often the document is taken."""
    names = [f"__mix_{c}" for c in plan.columns]
    joined = docs.join(checked_broadcast(plan.toDF(*names)), F.col("source").eqNullSafe(F.col("__mix_source")))
    extra = F.when(tickets < F.col("__mix_threshold"), 1).otherwise(0)
    return joined.withColumn("__mix_copies", F.col("__mix_passes") + extra)


def mix_documents(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                  most_passes: float = MOST_PASSES) -> DataFrame:
    """The mix itself: documents of ``docs``, each repeated as often as it is taken.

    Documents without a word add nothing to a source; they follow the same
    tickets.  Rows that agree in id and text are taken or left together.  An
    empty table gives an empty mix.  All columns of ``docs`` are returned.
    """
    units = units_of(docs)
    plan = thresholds(units, source_targets(units, weights, share, most_passes))
    mixed = with_copies(docs, plan, ticket(F.col("doc_id"), F.col("text")))
    return (mixed.withColumn("__mix_copy", F.explode(F.array_repeat(F.lit(True), F.col("__mix_copies").cast("int"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes.

    One row per document: ``doc_id``, ``size`` in words, ``source_size``, the
    source's ``target`` and ``taken``, the words taken with repeats counted.
    """
    units = units_of(corpus.read(spark, folder, "documents"))
    plan = thresholds(units, source_targets(units))
    return with_copies(units, plan, F.col("ticket")).select(
        "doc_id", "size", F.col("__mix_source_size").alias("source_size"), F.col("__mix_target").alias("target"),
        (F.col("size") * F.col("__mix_copies")).alias("taken"))
