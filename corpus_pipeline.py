"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack documents.

Each stage takes the documents that the one before kept, as written to the shared folder. All
but the last return the columns of ``documents``; the last returns packed pieces of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcast.llm import decontamination, line_dedup, ngram_join, packing, repetition
from callcast.llm.storage import stored
from callcast.sources.tables import read_table

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
"""Bytes that Spark hands to Python at once. With its default of 64 MB, long texts take much more of an executor's memory."""

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """The stage in a session with ``BATCH_BYTES``, unless the session has a size of its own.

    The setting stays, because the stage's result is only computed when it is read.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        if BATCH_SETTING not in spark.conf.getAll:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, folder)

    return run_stage


def _boxed(docs: DataFrame) -> DataFrame:
    """Key, text and all other columns as one, so that none clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct([c for c in docs.columns if c != "text"]).alias("document"))


def _unboxed(boxed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length that goes with a changed text."""
    columns = {c: F.col("text") if c == "text" else F.col("document")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return boxed.select([column.alias(name) for name, column in columns.items()])


@_in_small_batches
def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are long enough and don't repeat themselves."""
    return _unboxed(repetition.measure_repetition(_boxed(docs)).where("kept"), docs)


def _near_copies(docs: DataFrame) -> DataFrame:
    """Documents (a) with a similarity of 0.8 or more on five-word shingles to others, and the first of each group (b)."""
    return ngram_join.link_documents(docs, size=5, threshold=0.8)


@_in_small_batches
def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more different documents share, and documents that have no others.

    Near copies count as one document. Their common lines would go from all of them otherwise,
    and nothing would be left of the text that the next stage keeps once.
    """
    texts = docs.select("doc_id", "text", F.col("text").alias("whole"))
    sharing = line_dedup.drop_shared_lines(texts, min_docs=10).where("n_dropped > 0")
    sharing = stored(sharing.select("doc_id", F.col("whole").alias("text")), "sharing-texts")
    copies = _near_copies(sharing)
    different = sharing.join(copies, sharing["doc_id"] == copies["a"], "left_anti")
    return _unboxed(line_dedup.drop_shared_lines(_boxed(docs), min_docs=10, counted=different), docs).where("text <> ''")


@_in_small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = _near_copies(docs)
    return docs.join(copies, docs["doc_id"] == copies["a"], "left_anti")


@_in_small_batches
def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and drop documents of which nothing is left."""
    found = decontamination.find_contamination(_boxed(docs), read_table(spark, folder, "benchmark"))
    left = decontamination.remove_spans(found).where(r"n_hit = 0 OR text RLIKE '\\S'")
    return _unboxed(left, docs)


@_in_small_batches
def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.assign_slots(packing.cut_documents(docs.select("doc_id", "text"), tokenizer))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("n-gram join", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
