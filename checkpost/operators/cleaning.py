"""Cleaning the raw stop log into the typed ledger, and quarantining unreadable rows.

Raw values are text. A value is missing when it is NULL or one of
:data:`checkpost.functions.MISSING_TOKENS`; missing values become NULL. Columns
are bound by header name, so the order of columns in a file does not matter.
The whole cleaning is one projection: no shuffle, no Python, one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.functions import (
    MISSING_TOKENS,
    arrest_flag,
    history_gender_key,
    is_missing,
    is_whole_number,
    missing_to_null,
    parse_age,
    parse_ymd_date,
    strict_flag,
)
from checkpost.schema import LEDGER_SCHEMA, RAW_ONLY_COLUMNS

STRICT_FLAG_COLUMNS = ["search_conducted", "drugs_related_stop"]
FLAG_COLUMNS = ["is_arrested", *STRICT_FLAG_COLUMNS]


def drop_empty_columns(raw: DataFrame) -> DataFrame:
    """For every raw column, how many rows hold a value, and whether the column is kept.

    One aggregation over all columns; a column with any value is kept, however sparse.
    """
    counts = raw.agg(*[F.count_if(~is_missing(c)).alias(c) for c in raw.columns])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("present_count"),
            (F.col(c) > 0).alias("kept"),
        )
        for c in raw.columns
    ]
    return counts.select(F.inline(F.array(*entries)))


def _missing_list_sql() -> str:
    return ", ".join("'" + token + "'" for token in MISSING_TOKENS)


# Columns of the exported log, in export order, as named by its header.
EXPORTED_LOG_COLUMNS = [
    "stop_date",
    "stop_time",
    "county_name",
    "country_name",
    "driver_gender",
    "driver_age_raw",
    "driver_age",
    "driver_race",
    "violation_raw",
    "violation",
    "search_conducted",
    "search_type",
    "stop_outcome",
    "is_arrested",
    "stop_duration",
    "drugs_related_stop",
    "vehicle_number",
]


def drop_empty_columns_sql(columns: list[str]) -> str:
    """DuckDB form of :func:`drop_empty_columns` for a log with the given columns."""
    missing = _missing_list_sql()
    parts = [
        f"SELECT {i} AS pos, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({missing})) AS present_count "
        f"FROM stop_log_csv"
        for i, c in enumerate(columns)
    ]
    union = "\n  UNION ALL ".join(parts)
    return (
        "SELECT column_name, present_count, present_count > 0 AS kept FROM (\n  "
        + union
        + "\n) ORDER BY pos\n"
    )


DROP_EMPTY_COLUMNS_SQL = drop_empty_columns_sql(EXPORTED_LOG_COLUMNS)


def bind_ledger_columns(raw: DataFrame) -> DataFrame:
    """The 14 ledger columns of a raw log, by header name, as text.

    Extra columns (``driver_age_raw``, ``violation_raw``, wholly empty ones)
    are dropped; a ledger column the file lacks is added as NULL text.
    """
    return raw.select(
        *[
            (F.col(name) if name in raw.columns else F.lit(None)).cast("string").alias(name)
            for name in LEDGER_SCHEMA.fieldNames()
        ]
    )


def drop_raw_columns(df: DataFrame) -> DataFrame:
    """Drop the two columns that exist only in the raw export."""
    return df.drop(*RAW_ONLY_COLUMNS)


def missing_values_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens with NULL in the given (default: all) text columns."""
    names = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({name: missing_to_null(name) for name in names})


def parse_stop_date(df: DataFrame) -> DataFrame:
    """stop_date text -> DATE; only real year-month-day dates survive."""
    return df.withColumn("stop_date", parse_ymd_date("stop_date"))


def parse_driver_age(df: DataFrame) -> DataFrame:
    """driver_age text -> INT; whole numbers only (27, 27.0, padded)."""
    return df.withColumn("driver_age", parse_age("driver_age"))


def normalize_arrest_flag(df: DataFrame) -> DataFrame:
    """is_arrested text -> BOOLEAN: true for true/1/1.0, otherwise false, never NULL."""
    return df.withColumn("is_arrested", arrest_flag("is_arrested"))


def parse_search_and_drug_flags(df: DataFrame) -> DataFrame:
    """search_conducted and drugs_related_stop text -> BOOLEAN, NULL when unreadable."""
    return df.withColumns({name: strict_flag(name) for name in STRICT_FLAG_COLUMNS})


def fill_search_type(df: DataFrame) -> DataFrame:
    """A missing search type becomes the text None."""
    return df.withColumn("search_type", F.coalesce(F.col("search_type"), F.lit("None")))


def normalize_gender(df: DataFrame) -> DataFrame:
    """driver_gender trimmed (tabs included) and upper-cased."""
    return df.withColumn("driver_gender", history_gender_key("driver_gender"))


def cast_features(df: DataFrame) -> DataFrame:
    """Age, search flag and drug flag as integers (flags 1/0), as the cohort lookups use them."""
    return df.withColumns(
        {
            "driver_age": F.col("driver_age").cast("int"),
            "search_conducted": F.col("search_conducted").cast("int"),
            "drugs_related_stop": F.col("drugs_related_stop").cast("int"),
        }
    )


def clean_stop_log(raw: DataFrame) -> DataFrame:
    """Type and clean a raw log into exactly the 14 ledger columns, one row per input row.

    * stop_date: a real calendar date written year-month-day, else NULL;
    * driver_age: a whole number (27, 27.0, padded), else NULL;
    * is_arrested: true for true/1/1.0 (trimmed, any case), otherwise false, never NULL;
    * search_conducted, drugs_related_stop: true/1/1.0 or false/0/0.0, else NULL;
    * search_type: a missing value becomes the text ``None``;
    * every other column keeps its text, missing values as NULL.

    ``driver_age_raw``, ``violation_raw`` and any other extra column are dropped;
    a ledger column absent from the file is kept as NULLs. The steps compose
    into a single projection.
    """
    cleaned = (
        raw.transform(bind_ledger_columns)
        .transform(missing_values_to_null)
        .transform(parse_stop_date)
        .transform(parse_driver_age)
        .transform(normalize_arrest_flag)
        .transform(parse_search_and_drug_flags)
        .transform(fill_search_type)
    )
    return cleaned.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def load_stop_log(raw: DataFrame, ledger_path: str) -> DataFrame:
    """Clean a raw log, store it as the ledger table at ``ledger_path`` and read it back.

    Reading the stored table back cuts the lineage: later reports scan compact
    typed Parquet instead of re-parsing text.
    """
    clean_stop_log(raw).write.mode("errorifexists").parquet(ledger_path)
    return raw.sparkSession.read.parquet(ledger_path)


LOAD_STOP_LOG_SQL = f"""
SELECT
  CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS stop_date,
  stop_time, country_name, driver_gender,
  CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(regexp_extract(a, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS driver_age,
  driver_race, violation,
  CASE WHEN lower(trim(search_conducted, ' \t\n\r\f\v')) IN ('true', '1', '1.0') THEN true
       WHEN lower(trim(search_conducted, ' \t\n\r\f\v')) IN ('false', '0', '0.0') THEN false END AS search_conducted,
  coalesce(search_type, 'None') AS search_type,
  stop_outcome,
  coalesce(lower(trim(is_arrested, ' \t\n\r\f\v')) IN ('true', '1', '1.0'), false) AS is_arrested,
  stop_duration,
  CASE WHEN lower(trim(drugs_related_stop, ' \t\n\r\f\v')) IN ('true', '1', '1.0') THEN true
       WHEN lower(trim(drugs_related_stop, ' \t\n\r\f\v')) IN ('false', '0', '0.0') THEN false END AS drugs_related_stop,
  vehicle_number
FROM (
  SELECT
    CASE WHEN stop_date IN ({_missing_list_sql()}) THEN NULL ELSE stop_date END AS d,
    CASE WHEN stop_time IN ({_missing_list_sql()}) THEN NULL ELSE stop_time END AS stop_time,
    CASE WHEN country_name IN ({_missing_list_sql()}) THEN NULL ELSE country_name END AS country_name,
    CASE WHEN driver_gender IN ({_missing_list_sql()}) THEN NULL ELSE driver_gender END AS driver_gender,
    trim(CASE WHEN driver_age IN ({_missing_list_sql()}) THEN NULL ELSE driver_age END, ' \t\n\r\f\v') AS a,
    CASE WHEN driver_race IN ({_missing_list_sql()}) THEN NULL ELSE driver_race END AS driver_race,
    CASE WHEN violation IN ({_missing_list_sql()}) THEN NULL ELSE violation END AS violation,
    CASE WHEN search_conducted IN ({_missing_list_sql()}) THEN NULL ELSE search_conducted END AS search_conducted,
    CASE WHEN search_type IN ({_missing_list_sql()}) THEN NULL ELSE search_type END AS search_type,
    CASE WHEN stop_outcome IN ({_missing_list_sql()}) THEN NULL ELSE stop_outcome END AS stop_outcome,
    CASE WHEN is_arrested IN ({_missing_list_sql()}) THEN NULL ELSE is_arrested END AS is_arrested,
    CASE WHEN stop_duration IN ({_missing_list_sql()}) THEN NULL ELSE stop_duration END AS stop_duration,
    CASE WHEN drugs_related_stop IN ({_missing_list_sql()}) THEN NULL ELSE drugs_related_stop END AS drugs_related_stop,
    CASE WHEN vehicle_number IN ({_missing_list_sql()}) THEN NULL ELSE vehicle_number END AS vehicle_number
  FROM stop_log_csv)
"""


def validate_stop_log(raw: DataFrame) -> DataFrame:
    """One row per (raw row, column that cannot be read): the raw row plus ``failed_column``.

    Missing values are never failures. A date fails when it is not a real
    year-month-day date, an age when it is not a whole number (its range is not
    checked), a flag when it is
    not true/false/1/0/1.0/0.0 (trimmed, any case). Rows without failures give
    nothing; repeated rows give repeated output.
    """
    failures = []
    if "stop_date" in raw.columns:
        failures.append(
            F.when(~is_missing("stop_date") & parse_ymd_date("stop_date").isNull(), F.lit("stop_date"))
        )
    if "driver_age" in raw.columns:
        failures.append(
            F.when(~is_missing("driver_age") & ~is_whole_number("driver_age"), F.lit("driver_age"))
        )
    for name in FLAG_COLUMNS:
        if name in raw.columns:
            failures.append(
                F.when(~is_missing(name) & strict_flag(name).isNull(), F.lit(name))
            )
    failed = F.filter(F.array(*failures), lambda c: c.isNotNull())
    return raw.select(*raw.columns, F.explode(failed).alias("failed_column"))


def quarantine_stop_log(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the failing rows of :func:`validate_stop_log` to a quarantine table and read it back.

    The ledger load itself keeps every row; quarantine is a report beside it.
    """
    validate_stop_log(raw).write.mode("errorifexists").parquet(quarantine_path)
    return raw.sparkSession.read.parquet(quarantine_path)


VALIDATE_STOP_LOG_SQL = f"""
WITH v AS (
  SELECT *,
    CASE WHEN stop_date IS NULL OR stop_date IN ({_missing_list_sql()}) THEN false
         ELSE NOT coalesce(regexp_full_match(stop_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                           AND try_strptime(stop_date, '%Y-%m-%d') IS NOT NULL, false) END AS bad_date,
    CASE WHEN driver_age IS NULL OR driver_age IN ({_missing_list_sql()}) THEN false
         ELSE NOT coalesce(regexp_full_match(trim(driver_age, ' \t\n\r\f\v'), '[+-]?[0-9]+(\\.0*)?'), false) END AS bad_age,
    CASE WHEN is_arrested IS NULL OR is_arrested IN ({_missing_list_sql()}) THEN false
         ELSE lower(trim(is_arrested, ' \t\n\r\f\v')) NOT IN ('true', 'false', '1', '0', '1.0', '0.0') END AS bad_arrest,
    CASE WHEN search_conducted IS NULL OR search_conducted IN ({_missing_list_sql()}) THEN false
         ELSE lower(trim(search_conducted, ' \t\n\r\f\v')) NOT IN ('true', 'false', '1', '0', '1.0', '0.0') END AS bad_search,
    CASE WHEN drugs_related_stop IS NULL OR drugs_related_stop IN ({_missing_list_sql()}) THEN false
         ELSE lower(trim(drugs_related_stop, ' \t\n\r\f\v')) NOT IN ('true', 'false', '1', '0', '1.0', '0.0') END AS bad_drugs
  FROM stop_log_csv)
SELECT stop_date, stop_time, county_name, country_name, driver_gender, driver_age_raw, driver_age,
       driver_race, violation_raw, violation, search_conducted, search_type, stop_outcome, is_arrested,
       stop_duration, drugs_related_stop, vehicle_number, failed_column
FROM (SELECT *, 'stop_date' AS failed_column FROM v WHERE bad_date
      UNION ALL SELECT *, 'driver_age' FROM v WHERE bad_age
      UNION ALL SELECT *, 'is_arrested' FROM v WHERE bad_arrest
      UNION ALL SELECT *, 'search_conducted' FROM v WHERE bad_search
      UNION ALL SELECT *, 'drugs_related_stop' FROM v WHERE bad_drugs)
"""

__all__ = [
    "EXPORTED_LOG_COLUMNS",
    "RAW_ONLY_COLUMNS",
    "bind_ledger_columns",
    "cast_features",
    "clean_stop_log",
    "drop_raw_columns",
    "fill_search_type",
    "missing_values_to_null",
    "normalize_arrest_flag",
    "normalize_gender",
    "parse_driver_age",
    "parse_search_and_drug_flags",
    "parse_stop_date",
    "drop_empty_columns",
    "drop_empty_columns_sql",
    "load_stop_log",
    "quarantine_stop_log",
    "validate_stop_log",
]
