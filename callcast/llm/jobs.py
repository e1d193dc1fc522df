"""Corpus jobs over the stored tables of a folder; each returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callcast.llm import chat_format, decontamination, line_dedup, ngram_join, packing, periodic_runs, personal_data, prefix_trie, repetition, substring_dedup, token_files, toxicity, warc
from callcast.sources.tables import new_run_folder, read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as binary shards; return each document as read back from them."""
    target = new_run_folder(spark, "token-files")
    shards = token_files.write_token_files(read_table(spark, folder, "documents"), target, _tokenizer("word_bpe_49k.json"), end_id=2)
    rows = token_files.read_token_files(spark, target, shards)
    return rows.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, min_docs=10).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces stand in training sequences of 2,048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(docs, _tokenizer("byte_bpe_50k.json")).withColumn("ids", F.crc32("ids"))
    return packing.assign_slots(pieces.withColumnRenamed("ids", "ids_crc32"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts on words, symbols and repetition of every document, and whether it is kept."""
    return repetition.measure_repetition(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in ten-word windows of benchmark items, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what their tokens and loss masks say when read back."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    read = chat_format.read_conversations(chat_format.format_conversations(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.sample_examples(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "evidence")


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word trigrams, directly or through others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    joined = ngram_join.join_documents(docs, size=3, threshold=0.9)
    return joined.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal identifiers in every document."""
    found = personal_data.find_identifiers(read_table(spark, folder, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    every = F.array_sort(F.concat("found", "learned"))
    return found.select("doc_id", *map(number, personal_data.KINDS), F.sha2(listed(F.col("found")), 256).alias("base_sha256"), listed(every).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of fifty bytes or more that earlier documents have too."""
    kept = substring_dedup.remove_repeats(read_table(spark, folder, "documents"), length=50)
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, with what a cache of it saves and which ones end there."""
    trie = prefix_trie.build_trie(turns, conversations)
    nodes = trie.nodes.join(prefix_trie.digest_ends(trie.ends), "node", "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), ends)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives; return each page as read back from them."""
    target = new_run_folder(spark, "archives")
    names = warc.write_archives(read_table(spark, folder, "pages"), target)
    read = warc.read_archives(spark, target, names).where("problem is null")
    return read.select(
        warc.page_key("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), warc.page_key("refers_to").alias("refers_to")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document, the strongest one, and the text without their repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
