"""A Spark sink that delivers rows in groups of a fixed size.

``deliver_groups`` writes through a data source of its own, so Spark runs, retries
and commits the tasks. Each task buffers its rows until a group is full, and
delivers the remainder at its end. A task that fails starts again from its input,
so no buffered row is lost; what its failed attempt had written is never read,
because only the files named by a run's commit count. That commit is one small
file written after all tasks, so readers see a run whole or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "row_groups"


@dataclass
class DeliveredFile(WriterCommitMessage):
    name: str | None  # None: the task had no rows


def grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Array]:
    """Lists of ``size`` rows each, the last one shorter; at most one group waits between batches."""
    waiting = None
    for batch in batches:
        rows = batch.to_struct_array()
        rows = rows if waiting is None else pa.concat_arrays([waiting, rows])
        full = len(rows) // size * size
        if full:
            yield pa.ListArray.from_arrays(pa.array(range(0, full + 1, size), pa.int32()), rows[:full])
        waiting = rows[full:]
    if waiting is not None and len(waiting):
        yield pa.ListArray.from_arrays(pa.array([0, len(waiting)], pa.int32()), waiting)


class GroupWriter(DataSourceArrowWriter):
    def __init__(self, path: str, size: int):
        self.path, self.size, self.run = path.rstrip("/"), size, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> DeliveredFile:
        context = TaskContext.get()
        task, number, writer = context.partitionId() if context else 0, 0, None
        name = f"{self.run}-{task}-{uuid.uuid4().hex}.parquet"
        store, folder = fs.FileSystem.from_uri(self.path)
        try:
            for groups in grouped(iterator, self.size):
                table = pa.table({"task": pa.array([task] * len(groups), pa.int32()),
                                  "group_no": pa.array(range(number, number + len(groups)), pa.int64()), "rows": groups})
                if writer is None:
                    store.create_dir(f"{folder}/groups", recursive=True)
                    writer = pq.ParquetWriter(f"{folder}/groups/{name}", table.schema, filesystem=store)
                writer.write_table(table)
                number += len(groups)
        finally:
            if writer is not None:
                writer.close()
        return DeliveredFile(name if number else None)

    def commit(self, messages: list[DeliveredFile | None]) -> None:
        names = [m.name for m in messages if m and m.name]
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/commits", recursive=True)
        with store.open_output_stream(f"{folder}/commits/{self.run}") as out:
            out.write("".join(f"{name}\n" for name in names).encode())

    def abort(self, messages: list[DeliveredFile | None]) -> None:
        """Remove the files of this run's finished tasks."""
        store, folder = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.name:
                store.delete_file(f"{folder}/groups/{message.name}")


class GroupSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> GroupWriter:
        if overwrite:
            raise ValueError("groups are only ever added; use mode('append')")
        return GroupWriter(self.options["path"], int(self.options.get("size", 10)))


def deliver_groups(rows: DataFrame, path: str, size: int = 10) -> None:
    """Append ``rows`` to the shared folder ``path`` in groups of ``size``."""
    if size < 1:
        raise ValueError("a group needs at least one row")
    rows.sparkSession.dataSource.register(GroupSink)
    rows.write.format(FORMAT).mode("append").option("size", size).save(path)


def read_groups(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The groups of all committed runs: task, group_no in that task, and rows (of ``schema``).

    The driver holds one file name per task, as it does for any table it lists. Files
    without a commit may be torn, so they are not opened.
    """
    whole = f"task INT, group_no BIGINT, rows ARRAY<STRUCT<{schema}>>"
    names = [row["value"] for row in spark.read.text(f"{path}/commits").collect()]
    if not names:
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(*(f"{path}/groups/{name}" for name in names))
