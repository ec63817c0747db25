"""Reading the warehouse tables straight from the operational database over JDBC.

Each table is read by Spark's JDBC source, split into parallel range reads on
a numeric column, with timestamps read without a time zone.
The columns are checked against the declared schema and cast to the declared
types; only the declared columns are selected, and Spark pushes that column
list into the query it sends.

Parallel reads run as separate database queries and do not share a
transaction snapshot: run against a quiesced warehouse or a replica, or land
the tables first (``sources.landing``) and report from the lake copy.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitrating.sources.warehouse import TABLE_SCHEMAS, WAREHOUSE_TABLES, SchemaMismatch, Warehouse

# Tables that do not grow, so one task may read them whole.
FIXED_TABLES = {"rating_scale"}


@dataclass(frozen=True)
class RangeSplit:
    """Split a table read into ``partitions`` range queries on a numeric column."""

    column: str
    lower: int
    upper: int
    partitions: int


def reader_options(url: str, table: str, properties: Mapping[str, str], split: RangeSplit | None) -> dict[str, str]:
    """Options of Spark's JDBC reader for one table.

    ``properties`` carries the driver class and credentials (taken from the
    caller's secret store, never from code).
    """
    options = {**properties, "url": url, "dbtable": table, "preferTimestampNTZ": "true"}
    if split is None:
        return options
    return options | {
        "partitionColumn": split.column,
        "lowerBound": str(split.lower),
        "upperBound": str(split.upper),
        "numPartitions": str(split.partitions),
    }


def check_plan(tables: Mapping[str, str], splits: Mapping[str, RangeSplit]) -> None:
    """Raise a ValueError unless every table is named and every growing one is split."""
    unnamed = [name for name in WAREHOUSE_TABLES if name not in tables]
    whole = [name for name in WAREHOUSE_TABLES if name not in splits and name not in FIXED_TABLES]
    if unnamed or whole:
        raise ValueError(f"tables without a database name: {unnamed}; tables that one task would read whole: {whole}")


def declared_columns(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` with the declared columns of table ``name`` and their types."""
    declared = TABLE_SCHEMAS[name]
    missing = [f.name for f in declared.fields if f.name not in frame.columns]
    if missing:
        raise SchemaMismatch(f"table {name}: missing columns {', '.join(missing)}")
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def jdbc_warehouse(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    properties: Mapping[str, str],
    splits: Mapping[str, RangeSplit],
) -> Warehouse:
    """The nine tables read over JDBC, as a warehouse the report plans can run on.

    ``tables`` names each warehouse table in the database. ``splits`` says how to
    read it in parallel; only tables of fixed size may go without.
    """
    check_plan(tables, splits)
    options = {name: reader_options(url, tables[name], properties, splits.get(name)) for name in WAREHOUSE_TABLES}
    frames = {name: declared_columns(spark.read.format("jdbc").options(**o).load(), name) for name, o in options.items()}
    return Warehouse.from_frames(spark, **frames)
