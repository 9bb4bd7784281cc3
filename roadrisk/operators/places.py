"""One key per real county, however records, workbooks and shapes spell its name."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.states import expand_state_code
from roadrisk.functions.text import as_col, ustrip
from roadrisk.operators.features import county_features
from roadrisk.operators.rates import RATE_COLUMNS, rate_per_1000

#: Endings that name the kind of place; at most one is removed.
PLACE_SUFFIXES = (" COUNTY", " PARISH", " BOROUGH")


def place_state(state: Column | str) -> Column:
    """Upper-case state name; postal codes in either case are expanded."""
    return F.upper(expand_state_code(F.upper(ustrip(state))))


def place_county(county: Column | str, suffixes: Sequence[str] = PLACE_SUFFIXES) -> Column:
    """Upper-case county name without its suffix."""
    name = F.upper(ustrip(as_col(county)))
    endings = "|".join(map(re.escape, suffixes))
    return ustrip(F.regexp_replace(name, rf"(?:{endings})\z", "")) if suffixes else name


def population_by_place(pop: DataFrame, suffixes: Sequence[str] = PLACE_SUFFIXES) -> DataFrame:
    """Adult population per place key. Several rows of a place list it again, so the greatest counts."""
    return pop.groupBy(place_state("state").alias("state"), place_county("county", suffixes).alias("county")).agg(
        F.max("adult_population").alias("adult_population")
    )


def rates_by_place(clean: DataFrame, pop: DataFrame, suffixes: Sequence[str] = PLACE_SUFFIXES) -> DataFrame:
    """County rates with one row per place that has both accidents and a population."""
    keyed = clean.withColumns({"state": place_state("state"), "county": place_county("county", suffixes)})
    joined = county_features(keyed).join(population_by_place(pop, suffixes), ["state", "county"])
    return joined.withColumn("accidents_per_1000", rate_per_1000("total_accidents", "adult_population")).select(*RATE_COLUMNS)
