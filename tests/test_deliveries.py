"""Table layouts a stream must read, clean history of a growing export, publishing of finished results, and incomplete holiday rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators.holidays import audit_holiday_rules
from panelcast.session import new_run_dir, publish, published
from panelcast.sources.history import load_clean_history
from panelcast.sources.tables import SALES_HISTORY_SCHEMA, data_fingerprint, read_table, stream_table


def test_stream_reads_folders_of_part_files(spark, sf001):
    folder = new_run_dir(spark, "layout")
    rows = read_table(spark, sf001, "request_log")
    rows.repartition(5).write.parquet(f"{folder}/request_log.parquet")
    query = (stream_table(spark, folder, "request_log").writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", f"{folder}/state").start(f"{folder}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{folder}/out").exceptAll(rows).count() == 0
    assert spark.read.parquet(f"{folder}/out").count() == rows.count()


def test_only_finished_folders_are_known(spark):
    name = new_run_dir(spark, "model")
    assert published(spark, name) is None
    assert publish(spark, name, "/first") == "/first"
    assert publish(spark, name, "/second") == published(spark, name) == "/first"


def test_rules_with_missing_parts_are_incomplete(spark, sf001):
    rules = read_table(spark, sf001, "holiday_rules")
    broken = rules.where("kind in ('fixed', 'nth_weekday')").withColumns(
        {"month": F.lit(None).cast(rules.schema["month"].dataType), "day": F.lit(None).cast(rules.schema["day"].dataType)})
    audited = audit_holiday_rules(broken, rules.select("country").distinct()).collect()
    assert audited and all(r["issue"] == "incomplete" and not r["expands"] for r in audited)


def test_clean_history_is_written_once_for_each_state_of_the_export(spark, tmp_path):
    rows = [(1, dt.date(2020, 1, 1), "A", "S", "P", 2.0)] * 2 + [(2, dt.date(2020, 1, 2), "A", "S", None, 3.0)]
    export = spark.createDataFrame(rows, SALES_HISTORY_SCHEMA)
    export.write.parquet(f"{tmp_path}/sales_history.parquet")
    first, again = (load_clean_history(spark, str(tmp_path)) for _ in range(2))
    assert [tuple(r) for r in first.collect()] == rows[:1] and first.inputFiles() == again.inputFiles()
    late = spark.createDataFrame([(3, dt.date(2020, 1, 3), "A", "S", "P", None)], SALES_HISTORY_SCHEMA)
    late.write.mode("append").parquet(f"{tmp_path}/sales_history.parquet")
    assert sorted(r.id for r in load_clean_history(spark, str(tmp_path)).collect()) == [1, 3]


def test_clean_history_is_kept_in_little_room(spark, sf001):
    files = load_clean_history(spark, sf001).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_fingerprint_sees_files_of_nested_partitions(spark):
    folder = new_run_dir(spark, "nested")
    rows = spark.createDataFrame([(1, 1, 1)], "year int, month int, id long")
    rows.write.partitionBy("year", "month").parquet(f"{folder}/sales_history.parquet")
    before = data_fingerprint(spark, folder, ["sales_history"], {})
    assert data_fingerprint(spark, folder, ["sales_history"], {}) == before
    rows.select("id").write.mode("append").parquet(f"{folder}/sales_history.parquet/year=1/month=1")
    assert data_fingerprint(spark, folder, ["sales_history"], {}) != before
