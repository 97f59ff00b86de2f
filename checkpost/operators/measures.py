"""The counts every grouped report is made of, and the dimensions it groups by.

A report groups the ledger by a few dimensions and reads some of these
counts. Computing them through :func:`aggregate` costs nothing extra for a
single report: Catalyst drops the counts a report does not read, and the scan
reads only the columns the remaining ones need. The dashboard refresh computes
all of them once for many dimension sets with one grouping-sets aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkpost.functions import (
    age_band_five,
    age_band_seven,
    contains_ignoring_case,
    duration_tenths,
    equals_ignoring_case,
    history_gender_key,
    hour_of_day,
    time_period,
)

# Drivers younger than this count as young.
YOUNG_AGE = 25

# Grouping dimensions by name: ledger columns and values derived from them.
DIMENSIONS: dict[str, Callable[[], Column]] = {
    "country_name": lambda: F.col("country_name"),
    "violation": lambda: F.col("violation"),
    "driver_gender": lambda: F.col("driver_gender"),
    "driver_race": lambda: F.col("driver_race"),
    "stop_duration": lambda: F.col("stop_duration"),
    "vehicle_number": lambda: F.col("vehicle_number"),
    "age_group_seven": lambda: age_band_seven("driver_age"),
    "age_group_five": lambda: age_band_five("driver_age"),
    "hour_of_day": lambda: hour_of_day("stop_time"),
    "time_period": lambda: time_period(hour_of_day("stop_time")),
    "stop_year": lambda: F.year("stop_date"),
    "month_name": lambda: F.date_format("stop_date", "MMMM"),
    "month_number": lambda: F.month("stop_date"),
    "stop_outcome": lambda: F.col("stop_outcome"),
    "driver_age": lambda: F.col("driver_age"),
    "gender_key": lambda: history_gender_key("driver_gender"),
    "search_flag": lambda: F.col("search_conducted").cast("int"),
    "drug_flag": lambda: F.col("drugs_related_stop").cast("int"),
}


def measure_inputs() -> dict[str, Column]:
    """Per-row flags and numbers the counts are taken over, each computed once per row."""
    vehicle_search = equals_ignoring_case("search_type", "vehicle search")
    return {
        "_flag_arrest": F.col("is_arrested"),
        "_flag_search": F.col("search_conducted"),
        "_drug": F.col("drugs_related_stop"),
        "_outcome_arrest": contains_ignoring_case("stop_outcome", "arrest"),
        "_outcome_warning": contains_ignoring_case("stop_outcome", "warning"),
        "_search_or_arrest_outcome": vehicle_search | equals_ignoring_case("stop_outcome", "arrest"),
        "_search_or_arrest_flag": vehicle_search | F.col("is_arrested"),
        "_vehicle_or_frisk": F.lower(F.col("search_type")).isin("vehicle search", "frisk"),
        "_arrested_int": F.col("is_arrested").cast("int"),
        "_has_violation": F.col("violation").isNotNull(),
        "_young": F.col("driver_age") < YOUNG_AGE,
        "_tenths": duration_tenths("stop_duration"),
    }


def measure_columns() -> list[Column]:
    """All per-group counts, under their shared names, over the columns of :func:`measure_inputs`."""
    return [
        F.count("*").alias("stops"),
        F.count_if(F.col("_flag_arrest")).alias("flag_arrests"),
        F.count_if(F.col("_flag_search")).alias("flag_searches"),
        F.count_if(F.col("_drug")).alias("drug_stops"),
        F.count_if(F.col("_outcome_arrest")).alias("outcome_arrests"),
        F.count_if(F.col("_outcome_warning")).alias("outcome_warnings"),
        F.count_if(F.col("_search_or_arrest_outcome")).alias("search_or_arrest_outcome"),
        F.count_if(F.col("_search_or_arrest_flag")).alias("search_or_arrest_flag"),
        F.count_if(F.col("_vehicle_or_frisk")).alias("vehicle_or_frisk"),
        F.sum("_arrested_int").cast("bigint").alias("arrested_sum"),
        F.count_if(F.col("_has_violation")).alias("recorded_violations"),
        F.count_if(F.col("_young")).alias("young_stops"),
        F.sum("_tenths").cast("bigint").alias("duration_tenths"),
        F.count("_tenths").alias("timed_stops"),
    ]


def _keyed(stops: DataFrame, dims: list[str]) -> DataFrame:
    """The grouping dimensions and measure inputs of every row, computed once."""
    inputs = [expr.alias(name) for name, expr in measure_inputs().items()]
    return stops.select(*[DIMENSIONS[d]().alias(d) for d in dims], *inputs)


MEASURE_NAMES = [
    "stops",
    "flag_arrests",
    "flag_searches",
    "drug_stops",
    "outcome_arrests",
    "outcome_warnings",
    "search_or_arrest_outcome",
    "search_or_arrest_flag",
    "vehicle_or_frisk",
    "arrested_sum",
    "recorded_violations",
    "young_stops",
    "duration_tenths",
    "timed_stops",
]


def aggregate(stops: DataFrame, dims: list[str]) -> DataFrame:
    """Group the ledger by the named dimensions and compute every count."""
    return _keyed(stops, dims).groupBy(*dims).agg(*measure_columns())


def grouping_sets(stops: DataFrame, sets: list[list[str]]) -> tuple[DataFrame, list[str]]:
    """Every count for several dimension sets in one aggregation over one scan.

    Every row is expanded once per set before the partial aggregation, so the
    per-row work grows with the number of sets.

    Returns the result, with a ``grouping_id`` column telling the sets apart,
    and the order of dimensions that :func:`grouping_id_of` uses.
    """
    dims = list(dict.fromkeys(d for s in sets for d in s))
    keyed = _keyed(stops, dims)
    cube = keyed.groupingSets([[F.col(d) for d in s] for s in sets], *dims).agg(
        *measure_columns(), F.grouping_id().alias("grouping_id")
    )
    return cube, dims


def grouping_id_of(all_dims: list[str], dims: list[str]) -> int:
    """The grouping id of one set: a bit per dimension, set when it is not grouped on."""
    width = len(all_dims)
    return sum(1 << (width - 1 - i) for i, d in enumerate(all_dims) if d not in dims)


def cube_slice(cube: DataFrame, all_dims: list[str], dims: list[str]) -> DataFrame:
    """The rows of one dimension set, as :func:`aggregate` would give them."""
    gid = grouping_id_of(all_dims, dims)
    return cube.filter(F.col("grouping_id") == gid).select(*dims, *MEASURE_NAMES)


def add_up(counts: DataFrame, dims: list[str]) -> DataFrame:
    """One dimension set's counts over several groups of stops, as :func:`aggregate` over all of them would give."""
    may_be_null = ("arrested_sum", "duration_tenths")
    total = lambda name: F.sum(name) if name in may_be_null else F.coalesce(F.sum(name), F.lit(0).cast("long"))
    return counts.groupBy(*dims).agg(*[total(name).alias(name) for name in MEASURE_NAMES])
