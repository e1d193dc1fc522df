"""Stages of the corpus pipeline together, on small texts that are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline


def _lines(name: str, edited: int = -1) -> list[str]:
    """Ten lines of 30 words; one word of every second line differs with ``edited``."""
    lines = [[f"{name}{line}x{word}" for word in range(30)] for line in range(10)]
    for line in lines[::2] if edited >= 0 else []:
        line[-1] += f"edit{edited}"
    return [" ".join(line) for line in lines]


def test_one_of_many_copies_stays_whole(spark):
    texts = [_lines("exact") for _ in range(12)] + [_lines("near", i) for i in range(12)] + [_lines(f"other{i}") for i in range(12)]
    rows = [(i, "\n".join([*lines, "Same footer"])) for i, lines in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.shared_lines, corpus_pipeline.near_duplicates):
        docs = stage(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == {i: "\n".join(texts[i]) for i in (0, 12, *range(24, 36))}


SCHEMA = "doc_id long, text string, n_words int, a string, items string, n_chars int"


def _varied(name: str, number: int) -> str:
    return " ".join(f"{name}{i}" for i in range(number))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, a loop, copies, a benchmark passage and columns that operators add too."""
    passage = _varied("question", 40)
    texts = [None, "", _varied("short", 10), "again and again " * 40, _varied("good", 90), _varied("good", 90), f"{_varied('mixed', 60)} {passage} end", passage + " " + passage[::-1], None]
    texts += [_varied("x", 60) + "\n\tshared" if i % 2 else _varied(f"y{i}z", 60) + "\nShared" for i in range(20)]
    rows = [(i, text, 7, "mine", None, -1) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == f"struct<{SCHEMA.replace(' long', ':bigint').replace(' ', ':').replace(',:', ',')}>"
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept) == sorted([4, 6, 7, 10, *range(9, 29, 2)]) and kept[4]["text"] == _varied("good", 90)
    assert "question5" not in kept[6]["text"] and "mixed59" in kept[6]["text"]
    assert all(r["n_words"] == 7 and r["a"] == "mine" and r["n_chars"] == len(r["text"]) for r in kept.values())


def test_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {4, 6} <= {p["doc_id"] for p in pieces} and all(p["offset"] + p["length"] <= 2048 for p in pieces)


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_python_gets_long_texts_in_small_batches(spark, folder, stage):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    spark.conf.unset(corpus_pipeline.BATCH_SETTING)
    stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    texts = spark.range(0, 2000, 1, 1).selectExpr("id", "repeat('word ', 2000) AS text")
    sizes = [r["bytes"] for r in texts.mapInArrow(measure, "bytes long").collect()]
    assert sum(sizes) > 20_000_000 and max(sizes) < 2_200_000


def test_stages_keep_a_batch_size_that_the_session_has(spark, folder):
    spark.conf.set(corpus_pipeline.BATCH_SETTING, "1m")
    corpus_pipeline.quality_rules(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == "1m"
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)
