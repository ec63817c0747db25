"""Copying the warehouse tables to a folder of the same layout, safely re-runnable.

Each table is written with its declared schema as ``<lake_dir>/<name>.parquet``
(see ``sources.published``), so the landed folder is itself a warehouse that
every job can read. A table is copied again only when its source files have
changed since; a rerun after a stop finishes the tables that are missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pitrating.sources.published import is_current, made_from, publish
from pitrating.sources.warehouse import TABLE_SCHEMAS, WAREHOUSE_TABLES, Warehouse, scan_counts, table_path


def land_tables(spark: SparkSession, warehouse_dir: str, lake_dir: str) -> DataFrame:
    """Land every table whose copy is missing or out of date; one row per table with both counts."""
    warehouse = Warehouse(spark, warehouse_dir)

    def land(name: str) -> None:
        source = made_from(spark, [table_path(warehouse_dir, name)], TABLE_SCHEMAS[name].json())
        if not is_current(spark, table_path(lake_dir, name), source):
            publish(spark, table_path(lake_dir, name), warehouse.table(name).write.parquet, source)

    # Tables are independent: they are landed as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
        list(pool.map(land, WAREHOUSE_TABLES))
    written = scan_counts(Warehouse(spark, lake_dir)).withColumnRenamed("rows_read", "rows_written")
    return scan_counts(warehouse).join(written, "table_name").select("table_name", "rows_read", "rows_written")
