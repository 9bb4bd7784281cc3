"""Feed quality over raw accident records: re-deliveries, versions, rejects,
measure parsing and arrival monitoring.

Exact re-deliveries are found with one aggregation over the whole row (a hash
of all columns spreads rows evenly whatever their keys); the per-id and
per-source tables are then built from that already-reduced table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.text import hours_between, is_missing_text, parse_number, parse_timestamp
from roadrisk.operators.cleaning import CLEAN_COLUMNS, reject_reason
from roadrisk.operators.profiles import LATE_AFTER_HOURS

QUALITY_MEASURES = (
    "severity", "distance_mi", "temperature_f", "humidity_pct", "visibility_mi",
    "wind_speed_mph", "precipitation_in",
)


def exact_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (nulls equal, text exact) with ``copies``."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def row_fingerprint(df: DataFrame) -> list:
    """Two 64-bit hashes of the whole row (128 bits) with an explicit null
    marker per column, so rows that differ only in where their nulls are
    never share a fingerprint. Counting distinct fingerprints instead of
    distinct rows shuffles 16 bytes per row instead of the row itself; a
    chance collision among 10^11 rows has probability below 10^-16."""
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return [
        F.xxhash64(*parts).alias("_h1"),
        F.xxhash64(F.lit("roadrisk-row"), *parts).alias("_h2"),
    ]


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Non-null ids delivered in more than one row: rows, distinct versions,
    first and last arrival. Versions are told apart by row fingerprint, so
    only ids, fingerprints and arrival times are shuffled."""
    keyed = raw.where(F.col("id").isNotNull())
    versions = keyed.select("id", "ingested_at", *row_fingerprint(keyed)).groupBy(
        "id", "_h1", "_h2"
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("first_at").alias("first_ingested_at"),
            F.max("last_at").alias("last_ingested_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def latest_versions(clean: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One clean row per non-null id: the one with the greatest ingested_at.
    ``carry`` names further columns to keep.

    Each partition keeps its latest row per id before the shuffle, so an id with
    very many rows does not land in one task. Equal arrivals are resolved by the
    remaining columns, deterministically.
    """
    others = [c for c in (*CLEAN_COLUMNS, *carry) if c not in ("id", "ingested_at")]
    best = (
        clean.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("ingested_at", *others)).alias("_v"))
    )
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in others], F.col("_v.ingested_at").alias("ingested_at")).select(
        *CLEAN_COLUMNS, *carry
    )


def merge_latest(current: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Merge a batch of clean rows into a current table (one row per id): the
    latest arrival per id wins. Re-merging the same batch changes nothing."""
    return latest_versions(current.select(*CLEAN_COLUMNS).unionByName(batch_clean.select(*CLEAN_COLUMNS)))


def measure_quality(raw: DataFrame) -> DataFrame:
    """Missing, unparseable and parsed counts and the parsed range per measure,
    computed in one pass and then unpivoted."""
    aggs = []
    for m in QUALITY_MEASURES:
        missing = is_missing_text(m)
        parsed = parse_number(m)
        aggs += [
            F.count_if(missing).alias(f"{m}__missing"),
            F.count_if(~missing & parsed.isNull()).alias(f"{m}__unparseable"),
            F.count(parsed).alias(f"{m}__parsed"),
            F.min(parsed).alias(f"{m}__min"),
            F.max(parsed).alias(f"{m}__max"),
        ]
    one = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__missing").alias("missing"),
                F.col(f"{m}__unparseable").alias("unparseable"),
                F.col(f"{m}__parsed").alias("parsed"),
                F.col(f"{m}__min").alias("min_value"),
                F.col(f"{m}__max").alias("max_value"),
            )
            for m in QUALITY_MEASURES
        ]
    )
    return one.select(F.inline(rows))


def source_profile(raw: DataFrame) -> DataFrame:
    """Per feed: raw, clean, rejected and repeated rows and rows without id.

    Each row is reduced on the map side to its feed, its fingerprint and two
    flags; copies are counted per fingerprint, then per feed."""
    per_row = raw.select(
        "source",
        *row_fingerprint(raw),
        reject_reason(raw).isNull().alias("_valid"),
        F.col("id").isNull().alias("_no_id"),
    )
    distinct = per_row.groupBy("source", "_h1", "_h2", "_valid", "_no_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    copies = F.col("copies")
    return distinct.groupBy("source").agg(
        F.sum(copies).alias("raw_rows"),
        F.sum(F.when(F.col("_valid"), copies).otherwise(0)).alias("clean_rows"),
        F.sum(F.when(~F.col("_valid"), copies).otherwise(0)).alias("rejected_rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeat_rows"),
        F.sum(F.when(F.col("_no_id"), copies).otherwise(0)).alias("null_ids"),
    )


def reject_summary(raw: DataFrame) -> DataFrame:
    reason = reject_reason(raw)
    return (
        raw.select("source", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_ingest_counts(raw: DataFrame) -> DataFrame:
    """Per arrival day: received, kept, rejected and late clean rows, in one
    pass over the raw rows."""
    kept = reject_reason(raw).isNull()
    late = kept & (hours_between(parse_timestamp("start_time"), "ingested_at") > LATE_AFTER_HOURS)
    return raw.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(kept).alias("clean"),
        F.count_if(~kept).alias("rejected"),
        F.count_if(late).alias("late"),
    )
