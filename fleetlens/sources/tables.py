"""Stored tables: Parquet folders under one job folder.

Batch writes replace a table (rerunning never appends).  Streaming writes
append through Spark's file sink with one checkpoint per table, and a later
stage reads a stored table as a stream, so it sees each new row exactly once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources.paths import remove_own


@dataclass(frozen=True)
class TableStore:
    """Tables and their checkpoints under ``root``: ``root/tables/<name>``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to table ``name``."""
        df.write.mode("append").parquet(self.path(name))

    def rewrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df``, which may be computed from that table.

        The new rows are complete in a draft folder before the table is touched;
        the draft goes once the table has them.
        """
        draft = f"{self.root}/drafts/{uuid.uuid4().hex}"
        df.write.parquet(draft)
        table = self.write(self.spark.read.parquet(draft), name)
        remove_own(self.spark, draft)
        return table

    def read(self, name: str, schema=None) -> DataFrame:
        """Table ``name``; with a ``schema``, one that holds no data yet reads as empty."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def read_stream(self, name: str, schema, **options: str) -> DataFrame:
        """Table ``name`` as a stream of its appended rows; ``options`` go to the file source."""
        return self.spark.readStream.schema(schema).options(**options).parquet(self.path(name))

    def append_stream(self, df: DataFrame, name: str, trigger: dict | None = None) -> StreamingQuery:
        """Start an append-only stream into table ``name`` with its own checkpoint."""
        trigger = trigger or {"availableNow": True}
        return (df.writeStream
                .format("parquet")
                .outputMode("append")
                .option("checkpointLocation", self.checkpoint(name))
                .queryName(name)
                .trigger(**trigger)
                .start(self.path(name)))
