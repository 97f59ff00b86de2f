"""Removal of boilerplate lines: lines that stand on many different sites.

A distinct-count sketch of sites is kept per line and merged by aggregation, so a line that is on a
third of all documents costs no more than one sketch per task. Only lines whose estimate lies near
the threshold are counted exactly.

A document in which every line is widespread is itself a copy. It is left whole, for document
deduplication to find; cutting it would only hide that. All others lose their widespread lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.operators.joins import join_lookup
from checkpost.session import new_table_path
from checkpost.sources import scan_table

MIN_SITES = 10

SKETCH_BITS = 10
MARGIN = 0.15  # over four standard errors of a sketch of this size


def _filled(line: Column) -> Column:
    return line.rlike(r"[^ \t-\r]")


def _lines(documents: DataFrame, text: str, *more: Column) -> DataFrame:
    """Non-blank lines with their place in the text; ``more`` is computed once per document, not per line."""
    texts = documents.select(*more, F.split(F.col(f"`{text}`"), "\n").alias("lines"))
    lines = texts.select(*texts.columns[:-1], F.posexplode("lines").alias("place", "line"))
    return lines.filter(_filled(F.col("line")))


def widespread_lines(documents: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` sites; a NULL site counts as none."""
    spark = documents.sparkSession
    line = F.xxhash64("line").alias("line_hash")
    pairs = _lines(documents, text, F.col(f"`{site}`").cast("string").alias("site")).filter("site is not null").select(line, "site")
    path = new_table_path(spark, "line_spread")
    spread = pairs.groupBy("line_hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    spread.filter(F.col("sites") >= min_sites * (1 - MARGIN)).write.parquet(path)
    spread = spark.read.schema("line_hash long, sites long").parquet(path)
    near = spread.filter(F.col("sites") <= min_sites * (1 + MARGIN)).select("line_hash", F.lit(True).alias("near"))
    exact = join_lookup(pairs, near, "line_hash", "inner").distinct().groupBy("line_hash").count()
    sure = spread.filter(F.col("sites") > min_sites * (1 + MARGIN))
    return sure.select("line_hash").union(exact.filter(F.col("count") >= min_sites).select("line_hash"))


def drop_widespread_lines(documents: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without boilerplate lines, and ``n_lines_cut`` with the number cut from each.

    Documents that have no other lines keep their text, as do those without such lines. NULL and empty texts stay as they are; no row is dropped. An input column
    named ``n_lines_cut`` is replaced.
    """
    spark = documents.sparkSession
    found, cuts = new_table_path(spark, "widespread_lines"), new_table_path(spark, "line_cuts")
    widespread_lines(documents, text, site, min_sites).withColumn("cut", F.lit(True)).write.parquet(found)
    # Equal texts lose equal lines, so the cuts are gathered once per text, however many copies there are.
    keys = [F.xxhash64(F.col(f"`{text}`")).alias("_key"), F.length(F.col(f"`{text}`")).alias("_size")]
    filled = F.size(F.filter(F.split(F.col(f"`{text}`"), "\n"), _filled)).alias("filled")
    lines = _lines(documents, text, *keys, filled).withColumn("line_hash", F.xxhash64("line"))
    hits = join_lookup(lines.drop("line"), spark.read.schema("line_hash long, cut boolean").parquet(found),
                       "line_hash", "inner")
    per_text = hits.groupBy("_key", "_size", "filled").agg(F.collect_set("place").alias("_cut"))
    per_text.filter(F.size("_cut") < F.col("filled")).select("_key", "_size", "_cut").write.parquet(cuts)
    keyed = documents.withColumns({"_key": keys[0], "_size": keys[1]})
    joined = join_lookup(keyed, spark.read.schema("_key long, _size int, _cut array<int>").parquet(cuts), ["_key", "_size"])
    kept = F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda line, place: ~F.array_contains("_cut", place))
    cut = F.col("_cut").isNotNull()
    columns = [F.when(cut, F.array_join(kept, "\n")).otherwise(F.col(f"`{c}`")).alias(c) if c == text else F.col(f"`{c}`")
               for c in documents.columns if c != "n_lines_cut"]
    return joined.select(*columns, F.when(cut, F.size("_cut")).otherwise(0).cast("long").alias("n_lines_cut"))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand on many sources."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_widespread_lines(documents)
