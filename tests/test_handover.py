"""Backlog and stream in one table: same rows for any cut and after any stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import accidents

from roadrisk.operators.cleaning import accident_rejects, clean_accidents
from roadrisk.streaming import handover


def _arrivals(spark, folder):
    """Made-up deliveries, one file a day; two rows are equal and one is rejected."""
    days = []
    for day in range(1, 7):
        rows = [{"id": f"A-{day}", "start_time": f"20{15 + day}-01-01 10:00:00"}] * 2 + [{"id": f"B-{day}", "severity": "high"}]
        days.append(accidents(spark, [r | {"ingested_at": dt.datetime(2022, 1, day)} for r in rows]))
        days[-1].coalesce(1).write.parquet(os.path.join(folder, f"day={day}"))
    everything = days[0]
    for one in days[1:]:
        everything = everything.unionByName(one)
    return everything, folder + "/*/*.parquet"


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.mark.parametrize("cut", [dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 4, 12), dt.datetime(2023, 1, 1)])
def test_any_cut_gives_the_same_table(spark, scratch_dir, cut):
    raw, source = _arrivals(spark, os.path.join(scratch_dir, "source"))
    table, quarantine, checkpoint = (os.path.join(scratch_dir, name) for name in ("table", "quarantine", "checkpoint"))
    for _ in range(2):  # the backlog is loaded again after a stop
        handover.load_backlog(raw, cut, table, quarantine)
    handover.start_appending(spark, source, cut, table, quarantine, checkpoint).awaitTermination()
    clean = handover.read_table(spark, table)
    _same(clean.drop("start_year"), clean_accidents(raw))
    _same(handover.read_quarantine(spark, quarantine), accident_rejects(raw))
    assert clean.where("start_year = 2018").count() == 2


def test_stop_between_writing_and_committing(spark, scratch_dir, monkeypatch):
    """The third micro-batch fails after it has written its clean rows; a restart repeats it."""
    raw, source = _arrivals(spark, os.path.join(scratch_dir, "source"))
    table, quarantine, checkpoint = (os.path.join(scratch_dir, name) for name in ("table", "quarantine", "checkpoint"))
    cut, write = dt.datetime(2022, 1, 2), handover._write
    handover.load_backlog(raw, cut, table, quarantine)

    def failing(rows, load, path, partitions):
        if load == 2 and path == quarantine:
            raise OSError("stopped")
        write(rows, load, path, partitions)

    monkeypatch.setattr(handover, "_write", failing)
    with pytest.raises(Exception, match="stopped"):
        handover.start_appending(spark, source, cut, table, quarantine, checkpoint).awaitTermination()
    monkeypatch.setattr(handover, "_write", write)
    handover.start_appending(spark, source, cut, table, quarantine, checkpoint).awaitTermination()
    _same(handover.read_table(spark, table).drop("start_year"), clean_accidents(raw))
    _same(handover.read_quarantine(spark, quarantine), accident_rejects(raw))
