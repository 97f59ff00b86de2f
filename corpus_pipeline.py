"""A training corpus from raw documents, in stages that are each written and read again.

Quality rules reject junk, boilerplate lines are cut, one document of each group of near copies
stays, benchmark passages are cut, and the sources are mixed to target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checkpost.llm import decontamination, line_dedup, ngram_join, quality_rules, source_mix
from checkpost.session import new_table_path
from checkpost.sources import scan_table


def reject_junk(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules for prose."""
    return quality_rules.keep_good_documents(documents)


def cut_boilerplate(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand on many sources."""
    return line_dedup.drop_widespread_lines(documents).select(*documents.columns)


def drop_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_near_duplicates(documents)


def cut_benchmarks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    found = decontamination.find_leaks(documents, scan_table(spark, tables_dir, "benchmark"))
    return decontamination.cut_leaks(found).select(*documents.columns)


def mix(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as text blocks with their slot in the training order."""
    return source_mix.mixed_texts(source_mix.mix_sources(documents, source_mix.three_one_two))


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", cut_boilerplate),
    ("n-gram Jaccard join", drop_copies),
    ("benchmark decontamination", cut_benchmarks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    documents = scan_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "_"))
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
