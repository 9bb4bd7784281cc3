"""Final accident counts of recent months, for which reports are still missing.

How much of a month is usually known after so many months is learned from older
months, whose late reports have come in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.lineage import materialize

#: Months that get an estimate, and the months before ``until`` (first and last) that it is learned from.
RECENT, LEARNED = 6, (36, 13)


def recent_month_estimates(clean: DataFrame, until: dt.date) -> DataFrame:
    """Per state and recent month the accidents ``arrived`` before ``until`` (the
    first day of a month), the ``share`` that usually arrives by then, the
    ``estimated`` final count, and the ``final`` count known today.

    Estimates use nothing that arrived later. The accidents are read once; what
    follows works on a row per state and month."""
    end = F.lit(until).cast("date")
    month = F.trunc("start_time", "month")
    arrived = F.col("ingested_at") < end.cast("timestamp_ntz")
    ages = range(1, RECENT + 1)
    early = [F.count_if(arrived & (F.col("ingested_at") < F.add_months("month", age).cast("timestamp_ntz"))).alias(f"early{age}") for age in ages]
    spanned = clean.select("state", "ingested_at", month.alias("month")).where((F.col("month") >= F.add_months(end, -LEARNED[0])) & (F.col("month") < end))
    months = materialize(spanned.groupBy("state", "month").agg(F.count_if(arrived).alias("arrived"), F.count(F.lit(1)).alias("final"), *early))

    learned = months.where(F.col("month") <= F.add_months(end, -LEARNED[1]))
    totals = learned.agg(F.sum("arrived").alias("all"), *[F.sum(f"early{age}").alias(f"early{age}") for age in ages])
    by_age = F.inline(F.array(*[F.struct(F.add_months(end, -age).alias("month"), F.try_divide(f"early{age}", "all").alias("share")) for age in ages]))
    recent = months.select("state", "month", "arrived", "final").join(totals.select(by_age), "month")
    estimated = F.try_divide("arrived", "share").alias("estimated")
    return recent.select("state", F.date_format("month", "yyyy-MM").alias("month"), "arrived", "share", estimated, "final")
