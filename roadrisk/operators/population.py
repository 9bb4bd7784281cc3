"""Adult population from age-band workbooks delivered as a cell grid.

The grid has one row per sheet row: ``(file, row_idx, cells)``. Header rows are
read per file into a small position table (one row per workbook), which is
joined back to the data rows on ``file`` (broadcast by adaptive execution once
its size is measured); everything after that is column
arithmetic and one aggregation by (state, county). Workbooks can arrive in any
number and any band order: positions are looked up, never assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.states import expand_state_code
from roadrisk.functions.text import parse_number, ustrip

# Age bands summed into the adult population, matched exactly against the
# labels in sheet row 0 (the label sits above the band's count column).
ADULT_BANDS = (
    "18 to 24 years",
    "25 to 34 years",
    "35 to 44 years",
    "45 to 64 years",
    "65 to 84 years",
    "85 to 99 years",
    "100 years and over",
)

BAND_ROW = 0
KEY_ROW = 1
FIRST_DATA_ROW = 3
STATE_LABEL = "State"
COUNTY_LABEL = "County"


def _pos_col(label: str) -> str:
    return "pos_" + "".join(ch if ch.isalnum() else "_" for ch in label)


def header_positions(cells: DataFrame, bands: Sequence[str] = ADULT_BANDS) -> DataFrame:
    """One row per file: 1-based position of State, County and each band
    (0 when the label is absent)."""
    # One pass over the grid: header cells are found by position in rows 0
    # and 1 of each file; every other row contributes nothing but its file.
    def found(row: int, label: str):
        return F.max(
            F.when(F.col("row_idx") == row, F.array_position("cells", F.lit(label)))
        )

    out = cells.groupBy("file").agg(
        found(KEY_ROW, STATE_LABEL).alias("pos_state"),
        found(KEY_ROW, COUNTY_LABEL).alias("pos_county"),
        *[found(BAND_ROW, b).alias(_pos_col(b)) for b in bands],
    )
    return out.fillna(0, subset=["pos_state", "pos_county", *[_pos_col(b) for b in bands]])


def header_map(cells: DataFrame, bands: Sequence[str] = ADULT_BANDS) -> DataFrame:
    """Long form of the header positions: (file, label, 0-based column_index)
    for every label found."""
    pos = header_positions(cells, bands)
    labels = [(STATE_LABEL, "pos_state"), (COUNTY_LABEL, "pos_county")] + [
        (b, _pos_col(b)) for b in bands
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(label).alias("label"), F.col(col).alias("pos"))
            for label, col in labels
        ]
    )
    return (
        pos.select("file", F.inline(pairs))
        .where(F.col("pos") > 0)
        .select("file", "label", (F.col("pos") - 1).cast("int").alias("column_index"))
    )


def check_key_columns(cells: DataFrame) -> None:
    """Fail with a clear error naming the files whose key row lacks State or
    County. Only the per-file header table reaches the driver."""
    pos = header_positions(cells, ())
    bad = (
        pos.where((F.col("pos_state") == 0) | (F.col("pos_county") == 0))
        .select("file")
        .orderBy("file")
        .collect()
    )
    if bad:
        names = ", ".join(r["file"] for r in bad)
        raise ValueError(
            f"population workbook without 'State' or 'County' in header row {KEY_ROW}: {names}"
        )


def _cell(pos_col: str):
    return F.try_element_at("cells", F.nullif(F.col(pos_col), F.lit(0)).cast("int"))


def population_rows(cells: DataFrame, bands: Sequence[str] = ADULT_BANDS) -> DataFrame:
    """Adult population of every data row, before grouping and validation.

    state and county are the raw key cells; band cells that do not parse as
    finite numbers count 0. The header table has one row per workbook;
    adaptive execution broadcasts it once its measured size is small.
    """
    pos = header_positions(cells, bands)
    data = cells.where(F.col("row_idx") >= FIRST_DATA_ROW).join(pos, "file")
    total = F.lit(0.0)
    for b in bands:
        total = total + F.coalesce(parse_number(_cell(_pos_col(b))), F.lit(0.0))
    return data.select(
        "file",
        "row_idx",
        _cell("pos_state").alias("state"),
        _cell("pos_county").alias("county"),
        total.alias("adult_population"),
    )


def population_cell_issues(cells: DataFrame, bands: Sequence[str] = ADULT_BANDS) -> DataFrame:
    """Band cells of data rows that are present but not a finite number, and
    therefore count as zero."""
    pos = header_positions(cells, bands)
    data = cells.where(F.col("row_idx") >= FIRST_DATA_ROW).join(pos, "file")
    entries = F.array(
        *[F.struct(F.lit(b).alias("band"), _cell(_pos_col(b)).alias("cell")) for b in bands]
    )
    return (
        data.select("file", "row_idx", F.inline(entries))
        .where(F.col("cell").isNotNull() & parse_number("cell").isNull())
        .select("file", "row_idx", "band", "cell")
    )


def population_by_county(rows: DataFrame) -> DataFrame:
    """Sum rows per exact (state, county) text over all files, then keep
    positive sums, trim keys, drop '' and 'nan' keys and expand postal codes.

    One row per distinct untrimmed pair: trimmed pairs may repeat.
    """
    grouped = (
        rows.where(F.col("state").isNotNull() & F.col("county").isNotNull())
        .groupBy("state", "county")
        .agg(F.sum("adult_population").alias("adult_population"))
        .where(F.col("adult_population") > 0)
    )
    trimmed = grouped.select(
        ustrip("state").alias("state"),
        ustrip("county").alias("county"),
        "adult_population",
    ).where(~F.col("state").isin("", "nan") & ~F.col("county").isin("", "nan"))
    return trimmed.select(
        expand_state_code("state").alias("state"), "county", "adult_population"
    )


def population_ingest(cells: DataFrame, bands: Sequence[str] = ADULT_BANDS) -> DataFrame:
    """Cell grid to adult population per (state, county), checking headers."""
    check_key_columns(cells)
    return population_by_county(population_rows(cells, bands))


def describe_population(pop: DataFrame, col: str = "adult_population") -> DataFrame:
    """count, mean, sample standard deviation, min, linear quartiles, max.

    The population table is bounded by the number of counties (a few
    thousand rows), so the exact ``percentile`` aggregate is cheap here.
    """
    c = F.col(col)
    return pop.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.percentile(c, 0.25).alias("p25"),
        F.percentile(c, 0.5).alias("p50"),
        F.percentile(c, 0.75).alias("p75"),
        F.max(c).alias("max"),
    )
