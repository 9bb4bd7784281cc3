"""Streaming jobs end equal to the batch queries, across a restart."""

from __future__ import annotations

import os

from builders import accidents
from pyspark.sql import functions as F

from roadrisk.operators.cleaning import CLEAN_COLUMNS, accident_rejects, clean_accidents
from roadrisk.operators.features import county_features
from roadrisk.operators.quality import latest_versions
from roadrisk.operators.rates import county_rates
from roadrisk.streaming import accidents as st


def _batches(spark):
    day = "2020-01-0{}"
    first = [
        {"id": "A-1", "county": "Elm", "start_time": day.format(3) + " 10:00:00"},
        {"id": "A-2", "county": "Elm", "start_time": day.format(3) + " 23:00:00"},
        {"id": "A-3", "county": "Oak", "severity": "high"},
    ]
    second = [
        {"id": "A-4", "county": "Elm", "start_time": day.format(4) + " 10:00:00"},
        {"id": None, "county": "Oak", "start_time": day.format(5) + " 10:00:00"},
        {"id": "A-5", "county": "Elm", "start_time": "2019-10-01 10:00:00"},  # arrives late
        {"id": "A-5", "county": "Elm", "start_time": "2019-10-01 10:00:00"},  # repeated
    ]
    return accidents(spark, first), accidents(spark, second)


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_ingest_resumes_after_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    first, second = _batches(spark)
    first.write.parquet(os.path.join(src, "d1"))
    paths = [os.path.join(scratch_dir, p) for p in ("clean", "quarantine", "ck")]
    st.start_ingest(spark, src + "/*/*.parquet", *paths).awaitTermination()
    second.write.parquet(os.path.join(src, "d2"))
    st.start_ingest(spark, src + "/*/*.parquet", *paths).awaitTermination()
    # A third run with nothing new adds nothing.
    st.start_ingest(spark, src + "/*/*.parquet", *paths).awaitTermination()
    everything = first.unionByName(second)
    _same(st.read_batches(spark, paths[0], CLEAN_COLUMNS), clean_accidents(everything))
    _same(st.read_batches(spark, paths[1], st.QUARANTINE_COLUMNS), accident_rejects(everything))
    _same(st.current_versions(spark, paths[0]), latest_versions(clean_accidents(everything)))


def test_county_tables_equal_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    first, second = _batches(spark)
    first.write.parquet(os.path.join(src, "d1"))
    table, ck = os.path.join(scratch_dir, "features"), os.path.join(scratch_dir, "ck")
    daily, ck2 = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ck2")
    rates, ck3 = os.path.join(scratch_dir, "rates"), os.path.join(scratch_dir, "ck3")
    pop = spark.createDataFrame([("Ohio", "Elm County", 1000.0), ("Ohio", "Elm", 500.0)],
                                "state string, county string, adult_population double")
    for _ in range(2):
        st.start_county_features(spark, src + "/*/*.parquet", table, ck).awaitTermination()
        st.start_daily_county_counts(spark, src + "/*/*.parquet", daily, ck2).awaitTermination()
        st.start_rate_refresh(spark, src + "/*/*.parquet", pop, rates, ck3).awaitTermination()
        second.write.mode("ignore").parquet(os.path.join(src, "d2"))
    clean = clean_accidents(first.unionByName(second))
    _same(st.current_rows(spark, table, ("state", "county")), county_features(clean))
    _same(
        st.current_rows(spark, daily, ("state", "county", "day")),
        clean.groupBy("state", "county", F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("accidents")),
    )
    _same(st.current_rates(spark, rates), county_rates(county_features(clean), pop))


def test_watermarked_hours_close_and_drop_late(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    first, second = _batches(spark)
    first.write.parquet(os.path.join(src, "d1"))
    second.write.parquet(os.path.join(src, "d2"))
    out, ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck")
    st.start_hourly_counts_watermarked(spark, src + "/*/*.parquet", out, ck, lateness="1 hour").awaitTermination()
    rows = spark.read.parquet(out).select("hour_start", "accidents").collect()
    hours = {r["hour_start"].strftime("%Y-%m-%d %H") for r in rows}
    # The late 2019 record arrives after its hour closed and is not counted.
    assert not any(h.startswith("2019") for h in hours)
    assert all(r["accidents"] >= 1 for r in rows)
