"""Hand-computed cases for the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt
import gzip
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns, clip_nonnegative, day_name, weekday_code
from panelcast.functions.time_features import time_feature_columns
from panelcast.operators import boxstats, collinear, ordering, panel, sizing, spectrum, stats
from panelcast.operators.holidays import add_holiday_flag, easter_sunday, expand_holiday_rules, holiday_days
from panelcast.plans.context import Panel
from panelcast.plans.evaluation import leak_free_features, write_forecast_csv
from panelcast.sources import history
from panelcast.sources.history import clean_history
from panelcast.sources.tables import HOLIDAY_RULES_SCHEMA, SALES_HISTORY_SCHEMA

D = dt.date


def series(spark, values, start=D(2010, 1, 1), keys=("A", "s", "p")):
    rows = [(i, start + dt.timedelta(days=i), *keys, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SALES_HISTORY_SCHEMA)


def test_calendar_columns(spark):
    df = spark.createDataFrame([(D(2010, 1, 1),), (D(2010, 1, 2),), (D(2012, 12, 31),)], "date date")
    rows = df.select(day_name("date").alias("n"), weekday_code("date").alias("c"), *calendar_columns("date")).collect()
    assert (rows[0]["n"], rows[0]["c"], rows[0]["is_weekend"]) == ("Friday", 0, 0)
    assert (rows[1]["n"], rows[1]["c"], rows[1]["is_weekend"]) == ("Saturday", 2, 1)
    assert rows[2]["day_of_year"] == 366


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-3.0,), (2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(clip_nonnegative("x")).collect()] == [0.0, 2.5, None]


def test_time_features(spark):
    df = spark.createDataFrame([(D(2010, 1, 1),), (D(2017, 1, 1),), (D(2012, 7, 2),), (D(2009, 12, 30),)], "date date")
    rows = df.select(*time_feature_columns("date", D(2010, 1, 1))).collect()
    assert rows[0]["trend"] == 1.0 and all(rows[0][f"s_{j}"] == 0.0 for j in range(2, 8))
    assert rows[0]["sin_1"] == pytest.approx(0.0) and rows[0]["cos_2"] == pytest.approx(1.0)
    assert rows[1]["trend"] == 2558.0 and rows[1]["s_3"] == 1.0
    assert rows[2]["cos_1"] == pytest.approx(-1.0) and rows[2]["cos_2"] == pytest.approx(1.0)
    # two days before the origin: t = -2, phase 5, so s_6 is set
    assert rows[3]["trend"] == -1.0 and rows[3]["s_6"] == 1.0


def test_collinear_drops_planted(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=50), rng.normal(size=50)
    df = spark.createDataFrame([(float(x), float(y), float(x + y)) for x, y in zip(a, b)], "a double, b double, c double")
    assert collinear.drop_collinear(df, ["a", "b", "c"]) == ["a", "b"]


def test_easter_dates(spark):
    df = spark.createDataFrame([(2010,), (2016,), (2019,), (2000,)], "y int")
    got = [r[0] for r in df.select(easter_sunday(F.col("y"))).collect()]
    assert got == [D(2010, 4, 4), D(2016, 3, 27), D(2019, 4, 21), D(2000, 4, 23)]


def test_holiday_rules_expand_and_flag_once(spark):
    rules = spark.createDataFrame([
        (1, "A", "New Year", "fixed", 1, 1, None, None, None, None),
        (2, "A", "Other", "fixed", 1, 1, None, None, None, None),
        (3, "A", "Leap", "fixed", 2, 29, None, None, None, None),
        (4, "A", "Last Monday of May", "nth_weekday", 5, None, 1, -1, None, None),
        (5, "A", "Second Sunday of May", "nth_weekday", 5, None, 7, 2, None, None),
        (6, "A", "Good Friday", "easter", None, None, None, None, -2, None),
        (7, "A", "Once", "explicit", None, None, None, None, None, D(2011, 3, 3)),
        (7, "A", "Once", "explicit", None, None, None, None, None, D(2011, 3, 3)),
        (8, "A", "No date", "explicit", None, None, None, None, None, None),
        (9, "A", "Odd", "moonrise", 1, 1, None, None, None, None),
    ], HOLIDAY_RULES_SCHEMA)
    cal = expand_holiday_rules(rules, 2011, 2012)
    got = {(r["date"], r["name"]) for r in cal.collect()}
    assert (D(2012, 2, 29), "Leap") in got and (D(2011, 2, 28), "Leap") not in got
    assert (D(2011, 5, 30), "Last Monday of May") in got and (D(2012, 5, 28), "Last Monday of May") in got
    assert (D(2011, 5, 8), "Second Sunday of May") in got
    assert (D(2011, 4, 22), "Good Friday") in got and (D(2012, 4, 6), "Good Friday") in got
    assert sum(1 for d, n in got if n == "Once") == 1
    assert not any(n in ("No date", "Odd") for _, n in got)
    rows = spark.createDataFrame([(1, "A", D(2011, 1, 1)), (2, "a", D(2011, 1, 1)), (3, "A", D(2011, 1, 2))],
                                 "id long, country string, date date")
    flags = {r["id"]: r["is_holiday"] for r in add_holiday_flag(rows, holiday_days(cal)).collect()}
    assert flags == {1: 1, 2: 0, 3: 0}


def test_median_fill_and_encoding(spark):
    df = series(spark, [1, 2, 4, 10, None])
    filled = stats.median_impute(df).orderBy("id").collect()
    assert filled[4]["num_sold"] == 3.0 and filled[4]["imputed"] and not filled[0]["imputed"]
    assert np.mean([r["num_sold"] for r in filled]) == 4.0
    enc = stats.fit_target_encoding(df).first()["target_mean_enc"]
    assert enc == 4.25


def test_all_missing_series_stays_missing(spark):
    df = series(spark, [None, None])
    assert all(r["num_sold"] is None for r in stats.median_impute(df).collect())
    assert stats.fit_target_encoding(df).first()["target_mean_enc"] is None


def test_clean_history_drops_copies_and_keyless_rows(spark):
    rows = [(1, D(2010, 1, 1), "A", "s", "p", 1.0), (1, D(2010, 1, 1), "A", "s", "p", 1.0),
            (2, D(2010, 1, 2), "A", None, "p", 2.0), (3, D(2010, 1, 3), "A", "s", "p", float("nan"))]
    clean = clean_history(spark.createDataFrame(rows, SALES_HISTORY_SCHEMA)).orderBy("id").collect()
    assert [r["id"] for r in clean] == [1, 3] and clean[1]["num_sold"] is None


def test_box_stats(spark):
    df = series(spark, [1, 2, 3, 4, 100]).withColumn("g", F.lit(1))
    r = boxstats.box_stats(df, ["g"]).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (2, 3, 4, 1, 4, 1)


def test_periodogram_pure_cycle():
    t = np.arange(70)
    k, power = spectrum.periodogram_of(3 * np.cos(2 * np.pi * t / 7), detrend=False)
    assert power[10] == pytest.approx(4.5)
    assert np.delete(power, 10).max() < 1e-20
    assert 365 * 10 / 70 == pytest.approx(52.142857, rel=1e-6)


def test_periodogram_sums_to_residual_variance():
    rng = np.random.default_rng(0)
    for n in (40, 41):
        y = rng.normal(size=n) + 0.3 * np.arange(n)
        _, power = spectrum.periodogram_of(y)
        t = np.arange(n)
        resid = y - np.polyval(np.polyfit(t, y, 1), t)
        assert power.sum() == pytest.approx(resid.var())


def test_spectrum_jobs_on_a_dense_series(spark):
    dense = series(spark, [3 * math.cos(2 * math.pi * t / 7) + 10 for t in range(70)])
    spec = spectrum.periodogram(dense).cache()
    top = spectrum.dominant_cycles(spec).orderBy("rank").collect()
    assert top[0]["k"] == 10 and top[0]["period_days"] == pytest.approx(7.0)
    bands = {r["band"]: r["k"] for r in spectrum.seasonality_bands(spec).collect()}
    assert bands["Weekly (52)"] == 10 and bands["Annual (1)"] == 0 and bands["Semiweekly (104)"] == 20


def test_ordinal_split_and_folds(spark):
    rows = [(i, D(2010, 1, 1 + i // 3), "A", f"s{i % 3}", "p", 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, SALES_HISTORY_SCHEMA).repartition(4)
    ordered = ordering.with_ordinal(df, partitions=3)
    assert sorted((r["id"], r["ordinal"]) for r in ordered.collect()) == [(i, i) for i in range(10)]
    split = ordering.chronological_split(ordered, 10).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split} == {"train": 7, "valid": 3}
    assert ordering.expanding_fold_bounds(2000) == [(905, 1270), (1270, 1635), (1635, 2000)]
    with pytest.raises(ValueError):
        ordering.expanding_fold_bounds(1095)


def test_gaps_runs_and_densify(spark):
    rows = [(1, D(2010, 1, 1), "A", "s", "p", 1.0), (2, D(2010, 1, 2), "A", "s", "p", None),
            (3, D(2010, 1, 3), "A", "s", "p", None), (4, D(2010, 1, 5), "A", "s", "p", 3.0),
            (5, D(2010, 1, 6), "A", "s", "p", None)]
    df = spark.createDataFrame(rows, SALES_HISTORY_SCHEMA)
    assert [r["date"] for r in panel.series_gaps(df).collect()] == [D(2010, 1, 4)]
    runs = sorted((r["first_date"], r["n_days"]) for r in panel.missing_label_runs(df).collect())
    assert runs == [(D(2010, 1, 2), 2), (D(2010, 1, 6), 1)]
    dense = {r["date"]: (r["num_sold"], r["source"]) for r in panel.densify(df).collect()}
    assert dense[D(2010, 1, 4)] == (2.0, "filled_day") and dense[D(2010, 1, 2)] == (2.0, "filled_label")
    assert len(dense) == 6


def test_forecast_file_is_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(400, numPartitions=2).select((399 - F.col("id")).alias("id"), (F.col("id") / 7).alias("num_sold"))
    write_forecast_csv(rows, str(tmp_path / "forecast"))
    files = sorted((tmp_path / "forecast").glob("part-*.csv.gz"))
    tables = [gzip.open(f, "rt").read().splitlines() for f in files]
    assert len(tables) == 2 and all(lines[0] == "id,num_sold" for lines in tables)
    assert [int(line.split(",")[0]) for lines in tables for line in lines[1:]] == [*range(200, 400), *range(200)]


def test_rows_that_share_a_hash_stay(spark, monkeypatch):
    monkeypatch.setattr(history, "HASH_BITS", 1)
    rows = spark.range(50).selectExpr("id", "DATE'2010-01-01' AS date", "'A' AS country", "'s' AS store", "'p' AS product", "1.0D AS num_sold")
    assert sorted(r["id"] for r in clean_history(rows.unionByName(rows.where("id < 5"))).collect()) == list(range(50))


def test_csv_scan_round_trip(spark, sf001):
    import os
    import tempfile

    from panelcast.sources.tables import read_csv_table, read_table

    hist = read_table(spark, sf001, "sales_history")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "history")
    hist.write.option("header", True).csv(path)
    back = read_csv_table(spark, path, "sales_history")
    assert back.schema == hist.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, hist.collect()), key=str)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dense_days_are_made_after_all_joins(spark):
    dense = panel.densify(series(spark, [1, None, 3]).where("id != 1").unionByName(series(spark, [5, None, 7], D(2010, 1, 5))))
    plan = plan_of(dense)
    assert plan.index("Generate") < plan.index("Join")  # a join's inputs are as small as the history, so none of them is broadcast whole
    got = {(r["date"].day, r["num_sold"], r["source"]) for r in dense.collect()}
    assert got == {(1, 1.0, "reported"), (2, 4.0, "filled_day"), (3, 3.0, "reported"), (4, 4.0, "filled_day"),
                   (5, 5.0, "reported"), (6, 4.0, "filled_label"), (7, 7.0, "reported")}


def test_bands_read_the_spectrum_once(spark):
    bands = spectrum.seasonality_bands(spectrum.periodogram(series(spark, np.arange(400) % 7)))
    assert plan_of(bands).count("FlatMapGroupsInPandas") == 1
    assert {r["cycles_per_year"]: r["k"] for r in bands.collect()} == {c: round(c * 400 / 365) for _, c in spectrum.SEASONAL_BANDS}


def test_only_rows_that_may_have_copies_are_compared_whole(spark):
    rows = series(spark, range(50))
    clean = clean_history(rows.unionByName(rows.where("id < 3")).unionByName(rows.where("id = 9").withColumn("num_sold", F.lit(1.5))))
    assert "Union" in plan_of(clean).splitlines()[0]  # no aggregate above it takes all rows
    assert sorted(r["id"] for r in clean.collect()) == sorted([*range(50), 9])


def test_partitions_follow_the_rows(spark):
    assert sizing.partitions_for(spark.range(100), rows=5) == 20
    assert sizing.partitions_for(spark.range(100)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_encoding_joins_without_a_shuffle_of_the_rows(spark):
    rows = series(spark, [1, 3])
    joined = stats.apply_target_encoding(rows, stats.fit_target_encoding(rows))
    assert "rightHint=(strategy=broadcast)" in plan_of(joined)
    assert [r["target_mean_enc"] for r in joined.collect()] == [2.0, 2.0]


def test_holiday_calendar_needs_no_clean_history(spark, sf001):
    loaded = Panel.load(spark, sf001)
    assert loaded.holiday_calendar().count() > 0
    assert "history" not in vars(loaded)


def test_dense_series_are_made_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(panel, "DENSE_PARTITION_ROWS", 2)
    dense = panel.densify(series(spark, range(40)))
    assert "RepartitionByExpression" in plan_of(dense) and ", 20" in plan_of(dense)
    assert dense.count() == 40


def test_spectra_keep_the_partitions_of_dense_series(spark, monkeypatch):
    monkeypatch.setattr(panel, "DENSE_PARTITION_ROWS", 10)
    found = spectrum.periodogram(panel.densify(series(spark, [i % 7 for i in range(140)])))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")] and ", 14), REPARTITION_BY_NUM" in plan
    assert [r["k"] for r in spectrum.dominant_cycles(found).where("rank = 1").collect()] == [20]


def test_tables_of_one_row_a_series_join_without_a_shuffle_of_the_rows(spark):
    rows = series(spark, [1, None, 3, 9])
    filled = stats.median_impute(rows)
    assert plan_of(filled).count("strategy=broadcast") == 1
    assert sorted(r["num_sold"] for r in filled.collect()) == [1.0, 3.0, 3.0, 9.0]
    split = leak_free_features(rows.withColumn("split", F.when(F.col("id") < 3, "train").otherwise("valid")))
    assert plan_of(split).count("strategy=broadcast") == 3  # the medians twice, as the means are taken of filled rows
    assert sorted((r["id"], r["num_sold"], r["target_mean"]) for r in split.collect()) == [(0, 1.0, 2.0), (1, 2.0, 2.0), (2, 3.0, 2.0), (3, 9.0, 2.0)]


def test_split_at_orders_only_the_day_of_the_cut(spark, monkeypatch):
    rows = spark.range(40).selectExpr("id", "date_add(DATE'2010-01-01', cast(id div 8 as int)) AS date", "'A' AS country",
                                      "cast(7 - id % 8 AS string) AS store", "'p' AS product", "1.0D AS num_sold")
    ordered, counts = ordering.with_ordinal, []
    monkeypatch.setattr(ordering, "with_ordinal", lambda df: counts.append(df.count()) or ordered(df))
    for cut in (0, 8, 19, 39, 40):
        places = {r["id"]: r["ordinal"] for r in ordered(rows).collect()}
        first, last = ordering.split_at(rows, cut)
        assert {r["id"] for r in first.collect()} == {i for i, place in places.items() if place < cut}
        assert {r["id"] for r in last.collect()} == {i for i, place in places.items() if place >= cut}
    assert max(counts) == 8


def test_repeated_hashes_are_found_in_packed_steps(spark):
    hashes = np.random.default_rng(5).integers(0, 1 << 40, 30_000)
    assert np.array_equal(history.unpack_sorted(history.pack_sorted(np.sort(hashes))), np.sort(hashes))
    assert len(history.pack_sorted(np.sort(hashes))) < 4.5 * len(hashes)
    table = spark.createDataFrame([(int(h),) for h in [*hashes, *hashes[:20], *hashes[:5], 0, 0, (1 << 40) - 1, (1 << 40) - 1]], "_hash long")
    found = [r["_hash"] for r in history.repeated_hashes(table.repartition(3), 40, 7).collect()]
    assert sorted(found) == sorted({*hashes[:20].tolist(), 0, (1 << 40) - 1})


def test_hashes_of_neighbouring_ids_take_little_room(spark):
    rows = spark.range(50_000).selectExpr("id", "date'2010-01-01' as date", "'A' as country", "'B' as store", "'C' as product", "rand(1) as num_sold")
    hashes = np.array([h for h, in rows.select(history.row_hash()).collect()])
    assert len(np.unique(hashes)) == len(hashes) and hashes.min() >= 0 and hashes.max() < 1 << history.HASH_BITS
    assert len(history.pack_sorted(np.sort(hashes))) < 0.1 * len(hashes)


def test_copies_without_an_id_are_dropped(spark):
    rows = spark.range(40).selectExpr("if(id < 20, null, id) as id", "date'2010-01-01' as date", "'A' as country", "'B' as store",
                                      "'C' as product", "cast(id as double) as num_sold")
    clean = history.clean_history(rows.unionByName(rows.where("num_sold < 5 or num_sold > 35")))
    assert sorted(r["num_sold"] for r in clean.collect()) == list(range(40))
