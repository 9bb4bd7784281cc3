"""Delivered accident CSV files.

Files have a header line; text fields may hold quoted commas, doubled quotes
and line breaks. Columns are bound by header name (never by position) and cast
to the declared schema; columns not declared are ignored.

``multiLine`` parsing is required for quoted line breaks and makes each file
one input split, so parallelism comes from the number of delivered files. One
job over all files first finds how many columns the widest header has, since each
column that is parsed in vain costs as much as a real one. Then a task meets the header
of a file first and orders the columns of the rows that follow. However many files
there are, the driver opens none of them.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.sources.tables import ACCIDENT_SCHEMA

# Python workers get these functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns that are parsed at least where a header goes on after its first line.
MOST_COLUMNS = 200


def _typed(field: T.StructField):
    text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
    return text.alias(field.name) if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType).alias(field.name)


def _by_header(batches: Iterator[pa.RecordBatch], names: Sequence[str], required: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rows of (file, values in file order) with the named columns in order. The
    rows of a file follow each other, its header first."""
    file, places = None, {}
    for batch in batches:
        files = batch.column(0).dictionary_encode()
        numbers = files.indices.to_pylist()
        starts = [i for i in range(len(numbers)) if i == 0 or numbers[i] != numbers[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(numbers)], strict=True):
            rows = batch.slice(start, end - start)
            if rows.column(0)[0].as_py() != file:
                file = rows.column(0)[0].as_py()
                places = {column[0].as_py(): i for i, column in reversed(list(enumerate(rows.columns[1:], 1)))}
                missing = [name for name in required if name not in places]
                if missing:
                    raise ValueError(f"{file} has no column {', '.join(missing)}")
                rows = rows.slice(1)
            columns = [rows.column(places[name]) if name in places else pa.nulls(len(rows), pa.string()) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names=list(names))


def _widest(spark: SparkSession, path: str, names: Sequence[str]) -> int:
    """Columns of the widest header with any of the names, or more: names may hold
    commas, and a row may have a name among its values."""
    listed = "|".join(re.escape(name) for name in names)
    lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0).where(F.col("value").rlike(f'(^|,)"?({listed})"?(,|$)'))
    count = lambda mark: F.length("value") - F.length(F.replace("value", F.lit(mark)))
    # An odd number of quotes leaves a name open that has a line break.
    width = count(",") + F.when(count('"') % 2 == 1, MOST_COLUMNS).otherwise(1)
    return max((row["width"] for row in lines.select(width.alias("width")).collect()), default=1)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """Read CSV files under ``path`` and bind columns to ``schema`` by each
    file's own header. Empty fields read as null, and so does a column that a file
    lacks; if it is a ``required`` one, the read fails and names the file."""
    wide = ", ".join(f"_c{i} string" for i in range(_widest(spark, path, schema.fieldNames())))
    rows = (
        spark.read.schema(wide)
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    names, required = schema.fieldNames(), list(required)
    texts = ", ".join(f"`{name}` string" for name in names)
    bound = rows.select("_metadata.file_path", "*").mapInArrow(lambda batches: _by_header(batches, names, required), texts)
    return bound.select(*map(_typed, schema.fields))


def read_accident_csv(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Raw accident records from delivered CSV files."""
    return read_csv_by_header(spark, path, ACCIDENT_SCHEMA, required)
