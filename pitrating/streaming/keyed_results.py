"""Results per key that streams keep up to date, held in Spark's streaming state.

A streaming aggregation keeps the best row of every key under the stream's
checkpoint. Each batch reads and changes the state of its own keys only, and the rows
that got better are appended to a plain Parquet folder. "Better" is always a largest or
smallest value, so the best appended row of a key is its result, whatever the
order of arrival. Repeats, late rows, a batch that runs again after a stop and a
new stream over the same folder change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


@dataclass
class KeyedResult:
    """``best`` (an aggregate such as a largest struct) of a stream's rows per ``keys``, kept in ``folder``."""

    folder: str
    keys: list[str]
    best: Column

    def start(self, rows: DataFrame, checkpoint: str | None = None) -> StreamingQuery:
        """Take in all rows that the stream ``rows`` has by now. A later start goes on where this one ends."""
        results = rows.groupBy(*self.keys).agg(self.best)

        def append(changed: DataFrame, _: int) -> None:
            changed.write.mode("append").parquet(self.folder)

        # The folder exists from the start, so that it can be read before the first batch.
        rows.sparkSession.createDataFrame([], results.schema).write.mode("ignore").parquet(self.folder)
        writer = results.writeStream.outputMode("update").foreachBatch(append)
        checkpoint = checkpoint or f"{self.folder.rstrip('/')}_checkpoint"
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for streams that run side by side."""
    for query in queries:
        query.awaitTermination()


def stream_files(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of a folder or glob as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def table_stream_path(warehouse_dir: str, name: str) -> str:
    """A streaming source path for table ``name`` that matches only that table.

    The brace glob matches ``<name>.parquet`` whether it is one file or a
    folder of files, and never a table whose name merely starts with ``name``.
    """
    return f"{warehouse_dir.rstrip('/')}/{{{name}}}.parquet"
