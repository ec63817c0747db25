"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from pitrating.sources.warehouse import SHARED_SCHEMAS, TABLE_SCHEMAS


def duck_connection(warehouse_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every table registered as a view."""
    con = duckdb.connect()
    for name in (*TABLE_SCHEMAS, *SHARED_SCHEMAS):
        path = Path(warehouse_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return repr(round(value, 9))
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(value, "item"):
        return _canon(value.item())
    return str(value)


def canonical_rows(rows, columns, digits: int | None = None) -> collections.Counter:
    """Rows as comparable text; ``digits`` limits the significant digits of floating-point values."""

    def text(value):
        return _canon(float(f"{value:.{digits}g}") if digits and isinstance(value, float) else value)

    return collections.Counter(tuple(text(row[c]) for c in columns) for row in rows)


def spark_rows(df):
    return [row.asDict() for row in df.collect()]


def duck_rows(con, sql):
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return [dict(zip(names, values)) for values in cursor.fetchall()], names


def diff(spark_df, con, sql, limit: int = 5, digits: int | None = None) -> str | None:
    """None when both sides hold the same rows; otherwise a short description."""
    expected, names = duck_rows(con, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} reference {names}"
    got = canonical_rows(spark_rows(spark_df), names, digits)
    want = canonical_rows(expected, names, digits)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"rows differ: spark {sum(got.values())} reference {sum(want.values())}; "
        f"only in spark {extra}; only in reference {missing}"
    )
