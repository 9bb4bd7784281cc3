"""Validation, quarantine reasons and time flags."""

from __future__ import annotations

from builders import accidents

from roadrisk.operators.cleaning import accident_rejects, clean_accidents


def test_kept_and_rejected_add_up(spark):
    rows = [
        {"id": "ok"},
        {"id": "ok"},  # an exact repeat stays
        {"id": "no-county", "county": "NA"},
        {"id": "empty-county", "county": ""},
        {"id": "no-lat", "start_lat": None},
        {"id": "nan-lat", "start_lat": float("nan")},
        {"id": "bad-end", "end_time": "2020-02-30 10:00:00"},
        {"id": "end-first", "end_time": "2020-01-03 09:00:00"},
        {"id": "fraction", "start_time": "2020-01-03 10:00:00.123456789"},
        {"id": "precip-null", "precipitation_in": None},
        {"id": "precip-comma", "precipitation_in": "1,234"},
        {"id": "precip-nan", "precipitation_in": "NaN"},
        {"id": "sev-neg", "severity": "-1"},
        {"id": "sev-exp", "severity": "1e3"},
        {"id": "both-bad", "county": None, "start_time": "unknown"},
        {"id": "time-and-measure", "start_time": "unknown", "severity": "high"},
    ]
    raw = accidents(spark, rows)
    clean = clean_accidents(raw).collect()
    rejects = {r["id"]: r["reason"] for r in accident_rejects(raw).collect()}
    assert len(clean) + len(rejects) == len(rows)
    assert sorted(r["id"] for r in clean) == sorted(
        ["ok", "ok", "end-first", "fraction", "sev-neg", "sev-exp"]
    )
    assert rejects == {
        "no-county": "missing_location",
        "empty-county": "missing_location",
        "no-lat": "missing_location",
        "nan-lat": "missing_location",
        "bad-end": "bad_time",
        "precip-null": "bad_measure",
        "precip-comma": "bad_measure",
        "precip-nan": "bad_measure",
        "both-bad": "missing_location",
        "time-and-measure": "bad_time",
    }


def test_time_flags(spark):
    rows = [
        {"id": "a", "start_time": "2020-01-03 05:59:00"},
        {"id": "b", "start_time": "2020-01-04 06:00:00"},
        {"id": "c", "start_time": "2020-01-05 19:59:00"},
        {"id": "d", "start_time": "2020-01-06 20:00:00"},
    ]
    got = {
        r["id"]: (r["hour"], r["is_night"], r["day_of_week"], r["is_weekend"])
        for r in clean_accidents(accidents(spark, rows)).collect()
    }
    assert got == {
        "a": (5, 1, 4, 0),
        "b": (6, 0, 5, 1),
        "c": (19, 0, 6, 1),
        "d": (20, 1, 0, 0),
    }


def test_state_expansion_per_row(spark):
    rows = [{"id": "1", "state": "Ohio"}, {"id": "2", "state": "CA"}, {"id": "3", "state": "ca"}]
    got = {r["id"]: r["state"] for r in clean_accidents(accidents(spark, rows)).collect()}
    assert got == {"1": "Ohio", "2": "California", "3": "ca"}
