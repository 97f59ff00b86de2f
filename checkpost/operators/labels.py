"""One spelling for each label of the ledger, since reports compare labels exactly."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from checkpost.operators.joins import join_lookup
from checkpost.session import new_table_path

LABEL_COLUMNS = ["country_name", "driver_gender", "driver_race", "violation", "search_type", "stop_outcome", "stop_duration"]


def bare_label(text: str) -> str:
    """What variants of a label share: its text without accents, letter case and white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return "".join(letters.lower().split())


@F.arrow_udf(StringType())
def _bare(labels: pa.Array) -> pa.Array:
    return pa.array([bare_label(label) for label in labels.to_pylist()], pa.string())


def respelled_labels(stops: DataFrame) -> DataFrame:
    """Values to replace, as column name, value and label: the most frequent of the value's variants.

    Of equally frequent ones the smallest counts. Only distinct values leave the JVM.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in LABEL_COLUMNS]))
    counts = stops.select(values.alias("v")).filter("v.value is not null").groupBy("v.name", "v.value").agg(F.count("*").alias("stops"))
    variants = W.partitionBy("name", _bare("value"))
    label = F.min_by("value", F.struct(-F.col("stops"), F.col("value"))).over(variants)
    return counts.select("name", "value", label.alias("label")).filter("value != label")


def unify_labels(stops: DataFrame) -> DataFrame:
    """``stops`` with one spelling per label; repeated rows stay, and NULL stays NULL."""
    path = new_table_path(stops.sparkSession, "respelled_labels")
    found = respelled_labels(stops)
    found.write.parquet(path)
    stored, unified = stops.sparkSession.read.schema(found.schema).parquet(path), stops
    for row in stored.select("name").distinct().collect():
        lookup = stored.filter(F.col("name") == row.name).select(F.col("value").alias(row.name), "label")
        unified = join_lookup(unified, lookup, row.name).withColumn(row.name, F.coalesce("label", row.name)).drop("label")
    return unified.select(*stops.columns)


def _spelling_sql(column: str) -> str:
    bare = f"regexp_replace(lower(strip_accents({column})), '\\s+', '', 'g')"
    return f"""{column}_labels AS (
  SELECT bare, arg_min(value, (-stops, value)) AS label
  FROM (SELECT {bare} AS bare, {column} AS value, count(*) AS stops FROM traffic_stops WHERE {column} IS NOT NULL GROUP BY ALL) GROUP BY bare)"""


UNIFIED_LEDGER_SQL = f"""
WITH {", ".join(map(_spelling_sql, LABEL_COLUMNS))}
SELECT * REPLACE ({", ".join(
    f"(SELECT label FROM {c}_labels WHERE bare = regexp_replace(lower(strip_accents({c})), '\\s+', '', 'g')) AS {c}" for c in LABEL_COLUMNS)})
FROM traffic_stops
"""
