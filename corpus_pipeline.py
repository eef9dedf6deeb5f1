"""From raw documents to token ids for training, in five stages.

``STAGES`` lists each stage's name and function.  A function takes the session,
the documents left by the stage before, and the folder of the other input
tables; its result is written as Parquet before the next stage reads it, so a
failed stage is repeated alone.  All but the last return documents with the
columns they came with.

The stages that hand whole texts to Python limit its batches for the session,
unless a limit is set: see ``corpus.small_batches``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, corpus, mixing, near_copies, passages, site_quality
from tidemark.sources.store import shared_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, by their text and their site."""
    corpus.small_batches(spark)
    return site_quality.keep_good(docs, corpus.read(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-copies."""
    return near_copies.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    corpus.small_batches(spark)
    return passages.keep_first_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents left out or repeated to meet the sources' weights."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    corpus.small_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    coded = byte_pairs.decode(byte_pairs.encode(docs.select("doc_id", "source", "text"), path), path)
    return coded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids", (F.col("decoded") == corpus.whole_text(F.col("text")).cast("binary"))
                        .alias("round_trip"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's result."""
    root = os.path.join(shared_dir(spark), "corpus-pipeline", uuid.uuid4().hex)
    docs = corpus.read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
