"""Estimates of recent months, worked out by hand on made-up reports."""

from __future__ import annotations

import datetime as dt

from builders import accidents

from roadrisk.operators.cleaning import clean_accidents
from roadrisk.operators.completeness import recent_month_estimates

UNTIL = dt.date(2023, 1, 1)


def _report(start, arrival):
    return {"start_time": f"{start} 10:00:00", "ingested_at": dt.datetime.fromisoformat(arrival)}


def _estimates(spark, reports):
    rows = recent_month_estimates(clean_accidents(accidents(spark, reports)), UNTIL).collect()
    return {r["month"]: (r["arrived"], r["share"], r["estimated"], r["final"]) for r in rows}


def test_estimates(spark):
    learned = [
        _report("2020-01-01", "2020-01-31 23:59:59"),  # within one month
        _report("2021-12-31", "2022-01-01"),  # a day late, yet in the second month
        _report("2021-05-10", "2021-07-01"),  # in the third
        _report("2021-05-10", "2022-12-31"),  # in none of the first six
        _report("2021-05-10", "2023-01-01"),  # not arrived yet
    ]
    outside = [_report("2019-12-31", "2020-01-01"), _report("2022-01-01", "2022-01-02")]
    recent = [_report("2022-12-05", "2022-12-06"), _report("2022-12-05", "2023-01-01"), _report("2022-11-05", "2022-11-06"), _report("2022-07-01", "2023-02-01")]
    expected = {"2022-12": (1, 0.25, 4.0, 2), "2022-11": (1, 0.5, 2.0, 1), "2022-07": (0, 0.75, 0.0, 1)}
    assert _estimates(spark, learned + outside + recent) == expected
    later = [_report("2022-12-07", "2023-03-01"), _report("2021-03-07", "2023-03-01")]
    assert _estimates(spark, learned + outside + recent + later)["2022-12"] == (1, 0.25, 4.0, 3)


def test_without_older_months_there_is_no_estimate(spark):
    assert _estimates(spark, [_report("2022-12-05", "2022-12-06")]) == {"2022-12": (1, None, None, 1)}
    none_in_time = [_report("2021-05-10", "2022-12-31"), _report("2022-12-05", "2022-12-06")]
    assert _estimates(spark, none_in_time) == {"2022-12": (1, 0.0, None, 1)}
