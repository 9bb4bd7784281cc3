"""Vehicle registration cleaning and county roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.text import ustrip

REGISTRATION_COLUMNS = (
    "record_id", "report_month", "transaction_county", "residential_county",
    "vehicle_class", "fuel_type", "vehicle_count",
)


def _bad_count():
    return F.col("vehicle_count").isNull() | (F.col("vehicle_count") <= 0)


def _missing_county():
    return F.col("transaction_county").isNull() | F.col("residential_county").isNull()


def clean_registrations(regs: DataFrame) -> DataFrame:
    """Rows with a positive count and both counties present, unchanged."""
    return regs.where(~_bad_count() & ~_missing_county()).select(*REGISTRATION_COLUMNS)


def registration_rejects(regs: DataFrame) -> DataFrame:
    reason = F.when(_bad_count(), F.lit("bad_count")).when(
        _missing_county(), F.lit("missing_county")
    )
    return (
        regs.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def registrations_by_county_month(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        ustrip("transaction_county").alias("county"), "report_month"
    ).agg(
        F.sum("vehicle_count").alias("vehicles"),
        F.count(F.lit(1)).alias("rows"),
    )


def fuel_mix(clean: DataFrame) -> DataFrame:
    per = clean.groupBy(ustrip("transaction_county").alias("county"), "fuel_type").agg(
        F.sum("vehicle_count").alias("vehicles")
    )
    w = Window.partitionBy("county")
    return per.withColumn("share", F.col("vehicles") / F.sum("vehicles").over(w))


def county_registration_rates(clean_accidents: DataFrame, clean_regs: DataFrame, state: str = "Texas",
                              state_code: str = "TX") -> DataFrame:
    """Accidents per 1,000 registered vehicles per county of one state.

    Registrations name counties in upper case; accident county texts vary, so
    both sides are keyed on the trimmed, upper-cased name without a final
    ' COUNTY'. Accident rows count when their state, trimmed and upper-cased,
    is the state's name or postal code. Both sides are aggregated to county
    grain before the join; only counties present on both sides appear."""
    def key(c):
        return F.regexp_replace(F.upper(ustrip(c)), " COUNTY$", "")

    st = F.upper(ustrip("state"))
    acc = (
        clean_accidents.where(st.isin(state.upper(), state_code.upper()))
        .groupBy(key("county").alias("county"))
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    veh = clean_regs.groupBy(key("transaction_county").alias("county")).agg(
        F.sum("vehicle_count").alias("vehicles")
    )
    return acc.join(veh, "county").select(
        "county", "accidents", "vehicles",
        (F.try_divide(F.col("accidents").cast("double"), F.col("vehicles").cast("double")) * 1000.0)
        .alias("accidents_per_1000_vehicles"),
    )
