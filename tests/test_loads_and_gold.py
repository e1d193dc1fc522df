"""Jobs that store loads: reruns, stops between two writes, tables by name, and reads of bronze."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from callcast.operators import backfill, clean, gold_update, ingest, series
from callcast.plans import folder
from callcast.sources.catalog import append_to_table, create_schema, publish_table, switch_table
from callcast.sources.tables import read_table
from callcast.streaming import refresh

AS_OF = "2026-05-30"


def _tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    return read_table(spark, root, "call_records"), read_table(spark, root, "call_pages"), root


def test_backfill_twice_appends_nothing(spark, data_root, scratch):
    bronze, _, root = _tables(spark, data_root)
    loads = read_table(spark, root, "backfill_pages")
    path = f"{scratch}/bronze"
    first = backfill.backfill_loads(loads, path, archive=bronze).collect()
    stored = spark.read.parquet(path).count()
    assert stored == sum(r.records_appended for r in first) > 0
    again = backfill.backfill_loads(loads, path, archive=bronze).collect()
    assert [r.records_appended for r in again] == [0] * len(first)
    assert spark.read.parquet(path).count() == stored


def _expected_gold(spark, archive, path):
    everything = archive.unionByName(spark.read.parquet(path))
    return sorted(series.gold_sparse(clean.clean_calls(everything), AS_OF).collect())


def test_gold_update_survives_a_stop_and_a_retry_with_other_loads(spark, data_root, scratch, monkeypatch):
    bronze, pages, _ = _tables(spark, data_root)
    path, gold = f"{scratch}/bronze", f"{scratch}/gold"
    gold_update.start_gold(series.hourly_counts(clean.clean_calls(bronze)), gold)
    first, second, last = (pages.where(F.col("pull_id") == row.pull_id) for row in pages.select("pull_id").distinct().orderBy("pull_id").collect())

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(gold_update, "stream_counts", stop)
        gold_update.update_gold(first, path, gold, AS_OF, archive=bronze)
    changed = gold_update.update_gold(second, path, gold, AS_OF, archive=bronze)
    assert changed.count() > 0 and changed.where("new_count <= old_count").count() == 0
    assert sorted(gold_update.read_gold(spark, gold, AS_OF).collect()) == _expected_gold(spark, bronze, path)
    gold_update.update_gold(pages, path, gold, AS_OF, archive=bronze)
    assert sorted(gold_update.read_gold(spark, gold, AS_OF).collect()) == _expected_gold(spark, bronze, path)
    assert gold_update.update_gold(last, path, gold, AS_OF, archive=bronze).isEmpty()


def test_gold_update_counts_the_records_that_a_returning_load_adds(spark, scratch):
    """A load of made-up calls comes back with one more record."""

    def load(*ids):
        calls = [{"attributes": {"incident_id": i, "called_at": 1_772_330_400_000, "priority": "2", "council_district": 3.0}} for i in ids]
        row = (1, 1, "2026-03-02", 0, len(ids), 200, json.dumps({"features": calls}))
        columns = "page_id long, pull_id long, since_date string, result_offset long, reported_count long, http_status int, body string"
        return spark.createDataFrame([row], columns).withColumn("requested_at", F.timestamp_seconds(F.lit(1_772_460_000)))

    path, gold = f"{scratch}/bronze", f"{scratch}/gold"
    for ids, counts in ((("a", "b"), (0, 2)), (("a", "b", "c"), (2, 3))):
        changed = gold_update.update_gold(load(*ids), path, gold, AS_OF).collect()
        assert [(r["old_count"], r["new_count"]) for r in changed] == [counts]
    assert [r["call_count"] for r in gold_update.read_gold(spark, gold, AS_OF).collect()] == [3]


def test_streams_between_named_tables(spark, data_root, scratch):
    bronze, pages, _ = _tables(spark, data_root)
    create_schema(spark, "streamed", f"{scratch}/tables")
    publish_table(bronze, "streamed.bronze")
    landing = f"{scratch}/landing"
    loads = [row.pull_id for row in pages.select("pull_id").distinct().orderBy("pull_id").collect()]
    for load in loads:
        pages.where(F.col("pull_id") == load).coalesce(1).write.mode("append").parquet(landing)
        refresh.stream_refresh(spark, landing, "streamed", f"{scratch}/state")
    refresh.stream_refresh(spark, landing, "streamed", f"{scratch}/state")
    stored = spark.table("streamed.bronze")
    assert stored.count() == bronze.count() + ingest.records_to_append(pages, bronze).count()
    assert spark.table("streamed.silver").exceptAll(clean.clean_calls(stored)).isEmpty()
    assert spark.table("streamed.silver").count() == clean.clean_calls(stored).count()
    expected = series.gold_sparse(clean.clean_calls(stored), AS_OF)
    assert sorted(refresh.current_gold(spark, "streamed", AS_OF).collect()) == sorted(expected.collect())


def test_tables_are_created_and_appended_by_name(spark, scratch):
    create_schema(spark, "named_tables", f"{scratch}/named")
    rows = spark.createDataFrame([(1, "a")], "n int, t string")
    append_to_table(rows, "named_tables.rows")
    append_to_table(rows.select("t", "n"), "named_tables.rows")
    assert spark.table("spark_catalog.named_tables.rows").collect() == [(1, "a"), (1, "a")]


@pytest.mark.parametrize("job", ["gold_dense", "stats_cards", "area_chart_data"])
def test_jobs_count_stored_calls_once(spark, data_root, job, monkeypatch):
    reads = []
    count = series.hourly_counts

    def counted(*args, **kwargs):
        reads.append(1)
        return count(*args, **kwargs)

    monkeypatch.setattr(series, "hourly_counts", counted)
    df = getattr(folder, job)(spark, f"{data_root}/sf0.001")
    assert len(reads) == 1
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "call_code" not in plan and "called_at#" not in plan


def test_readers_keep_the_old_table_when_a_new_version_fails(spark, scratch):
    create_schema(spark, "versions", f"{scratch}/versions")
    rows = spark.range(5)
    assert switch_table(rows, "versions.numbers").count() == 5
    with pytest.raises(Exception, match="stopped"):
        switch_table(rows.select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), "versions.numbers")
    assert spark.table("versions.numbers").count() == 5
    assert switch_table(spark.table("versions.numbers").where("id > 2"), "versions.numbers").count() == 2


def test_filled_hours_take_one_shuffle_of_the_counts(spark, data_root):
    bronze, _, _ = _tables(spark, data_root)
    counts = series.hourly_counts(clean.clean_calls(bronze)).checkpoint()
    keys = series.distinct_keys(counts).checkpoint()
    plan = series.gap_fill(keys, counts)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("Window [") == 1
