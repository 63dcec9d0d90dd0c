"""Ingest raw log text into a typed access-log table with a quarantine for bad lines.

The lines are parsed once.  The typed table is written with the raw text kept
only on corrupt lines, and the quarantine is then cut from the written table,
so the source is read a single time however large it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.schema import LOG_COLUMNS
from sessionlens.sources.logtext import parse_fields

# Columns of an ingested row: where it came from, its fields, and the flag.
INGESTED_COLUMNS = ["file_name", "line_no", *LOG_COLUMNS, "corrupt"]

QUARANTINE_COLUMNS = ["file_name", "line_no", "line"]


@dataclass(frozen=True)
class IngestResult:
    """Where an ingestion wrote its tables, and how many lines went where."""

    table_path: str
    quarantine_path: str
    rows_read: int
    rows_quarantined: int


def parse_numbered_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of ``(file_name, line_no, line)`` records with ``corrupt``; raw text kept on corrupt rows."""
    parsed = parse_fields(lines, "line", keep=("file_name", "line_no"))
    raw = F.when(F.col("corrupt"), F.col("line")).alias("raw_line")
    return parsed.select(*INGESTED_COLUMNS, raw)


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """The malformed non-blank lines, unchanged, with their file and line number."""
    return parse_fields(lines, "line", keep=("file_name", "line_no")).where("corrupt").select(*QUARANTINE_COLUMNS)


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    overwrite: bool = False,
) -> IngestResult:
    """Write the typed table and the quarantine; count what was read and set aside."""
    mode = "overwrite" if overwrite else "errorifexists"
    parse_numbered_lines(lines).write.mode(mode).parquet(table_path)
    written = spark.read.parquet(table_path)
    quarantined = written.where("corrupt").select("file_name", "line_no", F.col("raw_line").alias("line"))
    quarantined.write.mode(mode).parquet(quarantine_path)
    counts = written.agg(F.count(F.lit(1)).alias("n"), F.count_if("corrupt").alias("bad")).first()
    return IngestResult(table_path, quarantine_path, int(counts["n"]), int(counts["bad"]))


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested rows in their published column order."""
    return spark.read.parquet(table_path).select(*INGESTED_COLUMNS)
