"""Accident versions: what was current at any time, in whatever order reports are processed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import accidents

from roadrisk.operators.cleaning import clean_accidents
from roadrisk.operators.history import VALUES, version_history
from roadrisk.operators.quality import latest_versions
from roadrisk.streaming import history


def _at(day, hour=0):
    return dt.datetime(2022, 1, day, hour)


#: Made-up reports: (id, severity, arrival).
REPORTS = [
    ("A", "2", _at(1)), ("A", "2", _at(1, 5)), ("A", "3", _at(2)), ("A", "3", _at(4)), ("A", "2", _at(9)), ("A", "2", _at(9)),
    ("B", "1", _at(3)), ("B", "4", _at(3)), ("B", "4", _at(5)), ("B", "high", _at(6)),
    ("C", "1", _at(2, 1)), ("C", "2", _at(2, 2)), ("C", "1", _at(2, 3)), (None, "1", _at(1)),
]
VERSIONS = {
    ("A", 2.0, _at(1), _at(2)), ("A", 3.0, _at(2), _at(9)), ("A", 2.0, _at(9), None),
    ("B", 4.0, _at(3), None),
    ("C", 1.0, _at(2, 1), _at(2, 2)), ("C", 2.0, _at(2, 2), _at(2, 3)), ("C", 1.0, _at(2, 3), None),
}


def _raw(spark, reports):
    return accidents(spark, [{"id": i, "severity": s, "ingested_at": t} for i, s, t in reports])


def _versions(table):
    rows = [tuple(r) for r in table.select("id", "severity", "valid_from", "valid_to").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_versions(spark):
    assert _versions(version_history(clean_accidents(_raw(spark, REPORTS)))) == VERSIONS
    assert version_history(clean_accidents(_raw(spark, REPORTS).limit(0))).count() == 0


def test_history_gives_the_current_versions_of_any_time(spark, sf_small):
    clean = clean_accidents(spark.read.parquet(os.path.join(sf_small, "accident_reports.parquet"))).persist()
    versions = version_history(clean).persist()
    for time in ("2019-06-01", "2021-03-05", "2030-01-01"):
        then = versions.where(f"valid_from <= timestamp_ntz '{time}' and (valid_to is null or valid_to > timestamp_ntz '{time}')").select("id", *VALUES)
        current = latest_versions(clean.where(f"ingested_at <= timestamp_ntz '{time}'")).select("id", *VALUES)
        assert current.count() == then.count() > 0
        assert current.exceptAll(then).count() == 0
    clean.unpersist()
    versions.unpersist()


@pytest.mark.parametrize("order", [1, -1])
def test_recording_in_any_order_and_after_a_stop(spark, scratch_dir, monkeypatch, order):
    """Late reports split versions; a batch that was written but not committed is repeated."""
    source, log, checkpoint, table = (os.path.join(scratch_dir, name) for name in ("source", "log", "checkpoint", "history"))
    for part in range(3):
        _raw(spark, REPORTS[::order][part::3]).coalesce(1).write.parquet(os.path.join(source, f"part={part}"))
    write = history.write_batch

    def failing(rows, path, number):
        write(rows, path, number)
        if number == 1:
            raise OSError("stopped")

    monkeypatch.setattr(history, "write_batch", failing)
    with pytest.raises(Exception, match="stopped"):
        history.start_recording(spark, source + "/*/*.parquet", log, checkpoint).awaitTermination()
    monkeypatch.setattr(history, "write_batch", write)
    history.start_recording(spark, source + "/*/*.parquet", log, checkpoint).awaitTermination()
    for _ in range(2):
        history.write_history(spark, log, table)
        assert _versions(spark.read.parquet(table)) == VERSIONS


def test_reports_are_read_once(spark):
    """Also with a made-up report whose time of arrival is missing; it is left out."""
    clean = clean_accidents(_raw(spark, [*REPORTS, ("D", "1", None)]))
    seen = spark.sparkContext.accumulator(0)
    counted = spark.createDataFrame(clean.rdd.map(lambda row: seen.add(1) or row), clean.schema)
    assert _versions(version_history(counted)) == VERSIONS
    assert seen.value == len(REPORTS)
