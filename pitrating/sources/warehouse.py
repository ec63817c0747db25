"""The nine warehouse tables: declared schemas and validated, pruned reads.

Every table is read with its declared schema, never an inferred one. Before a
table is used its stored schema is compared with the declaration, so a missing
table, a missing or undeclared column or a changed type stops the job instead of
silently producing NULLs. ``check_files`` does the same for every single file.
"""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
TEXT = T.StringType()
AMOUNT = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    # Rating scenarios, current generation; ids and flags held as text.
    "scenario": _schema(
        ("entityid", TEXT),
        ("approveid", T.LongType()),
        ("financialcontext", TEXT),
        ("approveddate", TS),
        ("sourcepopulateddate_", TS),
        ("nextreviewdate", TS),
        ("modelid", TEXT),
        ("approvalstatus", TEXT),
        ("isdeleted_", TEXT),
        ("islatestapprovedscenario", TEXT),
        ("isprimary", TEXT),
    ),
    # The same scenarios in the legacy generation, with native types.
    "scenario_legacy": _schema(
        ("entityid", T.LongType()),
        ("financialcontext", TEXT),
        ("approveddate", TS),
        ("nextreviewdate", TS),
        ("modelid", TEXT),
        ("approvalstatus", TEXT),
        ("isdeleted_", T.BooleanType()),
        ("islatestapprovedscenario", T.BooleanType()),
        ("isprimary", T.BooleanType()),
    ),
    "rating": _schema(("approveid", T.LongType()), ("finalgrade", TEXT)),
    "rating_scale": _schema(("ratingscalekey_", TEXT), ("ratingscalevalue", TEXT)),
    "entity_legacy": _schema(
        ("entityid", T.LongType()),
        ("versionid_", T.IntegerType()),
        ("sourcepopulateddate_", TS),
        ("cdicode", TEXT),
        ("gc18", TEXT),
    ),
    "entity_current": _schema(
        ("entityid", TEXT),
        ("versionid_", T.IntegerType()),
        ("cdicode", TEXT),
        ("gc18", TEXT),
    ),
    "statement_legacy": _schema(
        ("pkid_", TEXT),
        ("versionid_", T.IntegerType()),
        ("entityid", TEXT),
        ("financialid", T.IntegerType()),
        ("statementid", T.IntegerType()),
        ("statementdatekey_", T.IntegerType()),
        ("statementyear", T.IntegerType()),
        ("sourcepopulateddate_", TS),
    ),
    "amounts_legacy": _schema(
        ("pkid_", TEXT),
        ("versionid_", T.IntegerType()),
        ("salesrevenues", AMOUNT),
        ("totalassets", AMOUNT),
    ),
    "statement_current": _schema(
        ("pkid_", TEXT),
        ("versionid_", T.IntegerType()),
        ("entityid", TEXT),
        ("financialid", T.IntegerType()),
        ("statementid", T.IntegerType()),
        ("statementyear", T.IntegerType()),
        ("salesrevenues", AMOUNT),
        ("totalassets", AMOUNT),
        ("sourcepopulateddate_", TS),
    ),
}

WAREHOUSE_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Tables outside the report: the order of the grades, and events for the generic operators.
SHARED_SCHEMAS: dict[str, T.StructType] = {
    "grade_rank": _schema(("ratingscalekey_", TEXT), ("rank", T.IntegerType())),
    "events": _schema(
        ("event_id", T.LongType()),
        ("ts", TS),
        ("user_id", T.LongType()),
        ("event_type", TEXT),
        ("value", T.DoubleType()),
        ("props", TEXT),
    ),
}

# Columns the report reads from each table. Every declared column is used by
# some step of the report, so this equals the declaration; jobs that need less
# select less and Spark prunes the Parquet read accordingly.
REPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(schema.fieldNames()) for name, schema in TABLE_SCHEMAS.items()
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(warehouse_dir: str, name: str) -> str:
    """Location of table ``name``: ``<warehouse_dir>/<name>.parquet``."""
    return f"{warehouse_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless exactly the declared columns are stored, each with its type."""
    found = {f.name: f.dataType.simpleString() for f in stored.fields}
    wanted = {f.name: f.dataType.simpleString() for f in declared.fields}
    problems = [f"missing column {column}" for column in wanted.keys() - found.keys()]
    problems += [f"undeclared column {column}" for column in found.keys() - wanted.keys()]
    problems += [
        f"column {column} is {found[column]}, declared {wanted[column]}"
        for column in wanted.keys() & found.keys()
        if found[column] != wanted[column]
    ]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(sorted(problems)))


def check_files(spark: SparkSession, warehouse_dir: str) -> None:
    """Raise ``SchemaMismatch`` if any file of any table departs from the declared schema.

    Spark merges the schemas of all files in a distributed job, which shows
    undeclared columns and changed types. A column that one file lacks reads as
    NULL there, so files without a single value in some column are looked at one
    by one.
    """
    for name in WAREHOUSE_TABLES:
        declared, path = TABLE_SCHEMAS[name], table_path(warehouse_dir, name)
        try:
            merged = spark.read.option("mergeSchema", "true").parquet(path).schema
        except AnalysisException:
            raise
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaMismatch(f"table {name}: its files disagree on the type of a column") from error
        check_schema(name, merged, declared)
        rows = spark.read.schema(declared).parquet(path)
        values = [F.count(column).alias(column) for column in declared.fieldNames()]
        files = rows.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*values)
        bare = files.filter(F.least(*declared.fieldNames()) == 0).select("_file")
        for row in bare.toLocalIterator():
            check_schema(f"{name}, file {row['_file']}", spark.read.parquet(row["_file"]).schema, declared)


def read_table(
    spark: SparkSession,
    warehouse_dir: str,
    name: str,
    columns: tuple[str, ...] | list[str] | None = None,
) -> DataFrame:
    """Read one warehouse table with its declared schema, keeping ``columns``.

    The stored schema is read from the Parquet footers (no job) and checked
    first. A missing table raises Spark's ``AnalysisException``.
    """
    declared = TABLE_SCHEMAS.get(name) or SHARED_SCHEMAS[name]
    path = table_path(warehouse_dir, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    frame = spark.read.schema(declared).parquet(path)
    return frame.select(*(columns or declared.fieldNames()))


class Warehouse:
    """Lazy, validated access to the nine tables of one warehouse folder.

    Each table is read (and its schema checked) on first use only, so a job
    touching three tables never opens the other six.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.warehouse_dir = warehouse_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Warehouse":
        """A warehouse over DataFrames already in memory (tables must match their schemas)."""
        for name, frame in frames.items():
            check_schema(name, frame.schema, TABLE_SCHEMAS[name])
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.warehouse_dir is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.warehouse_dir, name)
        return self._frames[name]

    @property
    def scenario(self) -> DataFrame:
        return self.table("scenario")

    @property
    def scenario_legacy(self) -> DataFrame:
        return self.table("scenario_legacy")

    @property
    def rating(self) -> DataFrame:
        return self.table("rating")

    @property
    def rating_scale(self) -> DataFrame:
        return self.table("rating_scale")

    @property
    def entity_legacy(self) -> DataFrame:
        return self.table("entity_legacy")

    @property
    def entity_current(self) -> DataFrame:
        return self.table("entity_current")

    @property
    def statement_legacy(self) -> DataFrame:
        return self.table("statement_legacy")

    @property
    def amounts_legacy(self) -> DataFrame:
        return self.table("amounts_legacy")

    @property
    def statement_current(self) -> DataFrame:
        return self.table("statement_current")


def scan_counts(warehouse: Warehouse) -> DataFrame:
    """One row per table with the number of rows read (repeats included).

    All nine counts run as one plan: each branch reads only Parquet row-group
    metadata, and the union is collected by the caller.
    """
    parts = [
        warehouse.table(name)
        .select(*REPORT_COLUMNS[name])
        .agg(F.count(F.lit(1)).alias("rows_read"))
        .select(F.lit(name).alias("table_name"), "rows_read")
        for name in WAREHOUSE_TABLES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
