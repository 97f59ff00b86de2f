"""Importing exported CSV files of stops into a stored ledger, each file once.

A ledger folder holds ``rows``, stored by import and year, and ``files``, the log of imported files.
An import writes its rows first and then, in a single file, the log entries that name it. Only rows
of logged imports belong to the ledger, so an import that breaks off leaves nothing behind that
counts, and the next run takes the same files again. Imports into one ledger must not run at the
same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.functions import strip_whitespace
from checkpost.operators.cleaning import LOAD_STOP_LOG_SQL, clean_stop_log
from checkpost.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

_ROWS = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LEDGER_SCHEMA.fields)}, import_id string, stop_year int"
_FILES = "path string, import_id string"


def scan_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of exported files with the ledger's columns as text, each file bound by its own header line.

    Values keep all characters; quotes in them are doubled, and quoted values may hold line breaks,
    so one task reads a whole file. Where records end in carriage return and line feed, such breaks
    inside values become line feeds. A column that a file lacks is NULL. A file with rows but without a
    header line is an error.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    # Header lines are found in the plain text, which can be split and takes no CSV parser. Names hold no commas.
    lines = spark.read.text(paths, lineSep="\n").filter(F.col("value").contains("stop_date")).select(F.col("_metadata.file_path").alias("file"), "value")
    names = F.transform(F.split("value", ","), lambda name: strip_whitespace(F.regexp_replace(name, '["\ufeff]', "")))
    known = F.size(F.array_intersect(names, F.array(*map(F.lit, LEDGER_COLUMNS))))
    headers = lines.select("file", names.alias("header"), known.alias("known"), F.col("value").endswith("\r").alias("returns"))
    headers = headers.groupBy("file").agg(
        F.max_by("header", F.when(F.array_contains("header", "stop_date"), F.col("known"))).alias("header"), F.max("returns").alias("returns"))
    places = headers.select("file", "returns", F.transform(F.array(*map(F.lit, LEDGER_COLUMNS)), lambda name: F.array_position("header", name).cast("int") - 1).alias("places"))

    # With \r\n between records the reader also turns it into \n inside values; else it is told to leave them alone.
    found = places.agg(F.max("returns").alias("returns"), F.max(F.array_max("places")).alias("last")).first()
    if not found.returns:
        options["lineSep"] = "\n"
    # Cells behind the last one needed are not read. The spare column makes the reader pick cells by their
    # place, which is much faster than finding out for each row which ones it lacks.
    cells = [f"c{i}" for i in range((found.last or 0) + 1)]
    schema = ", ".join(f"{c} string" for c in [*cells, "spare"])
    rows = spark.read.schema(schema).options(**options, multiLine="true").csv(paths)
    rows = rows.select(F.col("_metadata.file_path").alias("file"), F.array(*cells).alias("cells"))
    bound = rows.join(F.broadcast(places.filter("places[0] is not null")), "file", "left")  # a row per file
    place = F.coalesce("places", F.raise_error(F.concat(F.lit("no header line in "), "file")).cast("array<int>"))
    named = bound.select("cells", place.alias("places"))
    date = strip_whitespace(F.regexp_replace(F.get("cells", F.get("places", F.lit(0))), "^\ufeff", ""))
    return named.filter(~date.eqNullSafe(F.lit("stop_date"))).select(
        *[F.get("cells", F.get("places", F.lit(i))).alias(name) for i, name in enumerate(LEDGER_COLUMNS)])


def _table(spark: SparkSession, path: str, schema: str, *partitions: str) -> DataFrame:
    """A stored table, made empty if it isn't there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_imported_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """All stops of finished imports: the ledger's columns and ``stop_year``, by which the table is stored."""
    imports = [row.import_id for row in _table(spark, f"{ledger_path}/files", _FILES).select("import_id").distinct().collect()]
    rows = _table(spark, f"{ledger_path}/rows", _ROWS, "import_id", "stop_year")
    return rows.filter(F.col("import_id").isin(imports)).select(*LEDGER_COLUMNS, "stop_year")


def import_stop_files(spark: SparkSession, path: str, ledger_path: str) -> DataFrame:
    """Clean the files at ``path`` (a CSV file or a folder of them) into the ledger and return the whole ledger.

    Files are known by their path: those imported before are passed over. Every row counts, repeated
    ones too. An empty folder adds nothing.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    new = [row.path for row in found.join(_table(spark, f"{ledger_path}/files", _FILES), "path", "left_anti").orderBy("path").collect()]
    if new:
        import_id = uuid.uuid4().hex
        stops = clean_stop_log(scan_exports(spark, new)).withColumns({"import_id": F.lit(import_id), "stop_year": F.year("stop_date")})
        stops.write.mode("append").partitionBy("import_id", "stop_year").parquet(f"{ledger_path}/rows")
        log = spark.createDataFrame([(name, import_id) for name in new], _FILES)
        log.coalesce(1).write.mode("append").parquet(f"{ledger_path}/files")  # one file: all entries appear at once
    return read_imported_ledger(spark, ledger_path)


IMPORTED_LEDGER_SQL = f"SELECT *, CAST(year(stop_date) AS INTEGER) AS stop_year FROM ({LOAD_STOP_LOG_SQL})"
