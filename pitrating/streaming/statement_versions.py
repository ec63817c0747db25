"""The current version of every statement row, kept up to date from a stream.

Statement versions arrive in any order and grouping. Per ``pkid_`` the row loaded
last counts (NULL load times are earliest), ties by larger version, then larger
figures and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitrating.sources.warehouse import TABLE_SCHEMAS
from pitrating.streaming.keyed_results import KeyedResult, finish, stream_files, table_stream_path

SCHEMA = TABLE_SCHEMAS["statement_current"]
# Rows compare by these columns in turn; NULL is smallest.
VERSION_ORDER = (
    "sourcepopulateddate_", "versionid_", "salesrevenues", "totalassets",
    "entityid", "financialid", "statementid", "statementyear",
)


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per pkid_: its current version."""
    current = rows.groupBy("pkid_").agg(F.max(F.struct(*VERSION_ORDER)).alias("current"))
    return current.select("pkid_", "current.*").select(*SCHEMA.fieldNames())


def run_statement_version_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Consume every statement file available under ``source`` and return the current versions.

    ``source`` is a folder or glob of Parquet files with the statement_current
    schema. The stream's checkpoint lives in ``out_dir`` unless ``checkpoint`` names
    another folder, so a rerun resumes after the last committed batch.
    """
    folder = f"{out_dir.rstrip('/')}/statement_versions"
    versions = KeyedResult(folder, ["pkid_"], F.max(F.struct(*VERSION_ORDER)).alias("current"))
    finish(versions.start(stream_files(spark, source, SCHEMA, max_files_per_trigger), checkpoint))
    return current_versions(spark.read.parquet(folder).select("pkid_", "current.*"))


def statement_version_stream(spark: SparkSession, warehouse_dir: str, out_dir: str) -> DataFrame:
    """Run the stream over a warehouse's statement_current table."""
    return run_statement_version_stream(spark, table_stream_path(warehouse_dir, "statement_current"), out_dir)
