"""Loading sets of CSV files into typed tables.

Files have a header line. Text may hold commas, doubled quotes, backslashes
and line breaks within quotes, so a file is read as a whole by one task: a
large set should be many files. A record whose values don't fit the column
types, or that has too few or too many fields, is kept as text with its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtvalue.sources.tables import SALARIES_SCHEMA, STATS_SCHEMA

CSV_FORMAT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def load_csv_set(spark: SparkSession, files: str, schema: T.StructType, table: str) -> DataFrame:
    """Read the CSV ``files`` once and write them as Parquet under the new folder ``table``; returns all records.

    Besides the columns of ``schema``, rows have ``rejected`` (0 or 1), ``file`` and, if rejected, the record's
    text in ``record``. Typed rows lie in ``<table>/rejected=0``, the others in ``<table>/rejected=1``.
    """
    parsed = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("record", T.StringType())]))
        .options(header=True, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="record", **CSV_FORMAT)
        .csv(files)
        .withColumn("file", F.input_file_name())
    )
    parsed.withColumn("rejected", F.col("record").isNotNull().cast("int")).write.partitionBy("rejected").parquet(table)
    return spark.read.parquet(table)


def csv_ingest(spark: SparkSession, stats_files: str, salary_files: str, root: str) -> DataFrame:
    """Load the statistics and salary file sets under ``root``; returns one row per record with its main typed values."""
    stats = load_csv_set(spark, stats_files, STATS_SCHEMA, f"{root}/player_merged_stats")
    salaries = load_csv_set(spark, salary_files, SALARIES_SCHEMA, f"{root}/player_salaries")

    def typed(name: str, kind: str):
        return F.when(F.col("rejected") == 0, F.col(name)).cast(kind).alias(name)

    def summary(rows: DataFrame, source: str, record_id: str) -> DataFrame:
        values = [("player_name", "string"), ("season", "string"), ("games_played", "int"), ("salary", "long")]
        return rows.select(
            F.lit(source).alias("source"),
            F.col(record_id).alias("record_id"),
            "rejected",
            *[typed(c, kind) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in values],
        )

    return summary(stats, "stats", "stat_id").unionByName(summary(salaries, "salaries", "salary_id"))
