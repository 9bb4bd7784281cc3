"""Relational results do not depend on partitioning, row order or the
session time zone."""

from __future__ import annotations

import os

from compare import normalized

from roadrisk.plans import accidents, rates, risk


def _rows(df):
    return normalized([tuple(r) for r in df.collect()], 12)


def test_same_under_other_layout(spark, sf_mid, scratch_dir):
    # A copy of the accident table in reversed, reshuffled order and many files.
    src = spark.read.parquet(os.path.join(sf_mid, "accident_reports.parquet"))
    other = os.path.join(scratch_dir, "other")
    os.makedirs(other)
    src.orderBy(src.ingested_at.desc()).repartition(13).write.parquet(os.path.join(other, "accident_reports.parquet"))
    for t in ("population_cells", "county_shapes", "vehicle_registrations"):
        os.symlink(os.path.join(sf_mid, f"{t}.parquet"), os.path.join(other, f"{t}.parquet"))
    queries = [rates.county_rates, rates.top_counties_by_rate, accidents.accident_duration_by_state,
               accidents.source_profile, risk.holdout_split]
    before = [_rows(q(spark, sf_mid)) for q in queries]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [_rows(q(spark, other)) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for b, a in zip(before, after):
        assert b == a
