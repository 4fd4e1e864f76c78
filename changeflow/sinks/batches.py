"""A Spark data source that writes changes in batches of one table, visible only once the job has committed.

Register it with ``spark.dataSource.register(ChangeBatches)`` and write with
``changes.write.format("change_batches").mode("append").options(path=..., table="table").save()``.
Every task writes files under names of its own. The job's commit lists those of the tasks that
count, so files of failed or repeated tasks are never read, and a failed job leaves no list.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

COMMITTED = "committed"


@dataclass
class Written(WriterCommitMessage):
    """The files of one task."""

    files: list[str]


def _store(path: str, text: str) -> None:
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(name) as out:
        out.write(text.encode())


class BatchWriter(DataSourceWriter):
    """Writes each batch as a file of JSON lines; rows must come sorted by table."""

    def __init__(self, path: str, table: str, batch_size: int) -> None:
        self.path, self.table, self.batch_size = path.rstrip("/"), table, batch_size

    def write(self, iterator: Iterator[Row]) -> Written:
        files = []
        for _, rows in groupby(iterator, key=lambda row: row[self.table]):
            while batch := list(islice(rows, self.batch_size)):
                name = f"batch-{uuid.uuid4().hex}.json"
                _store(f"{self.path}/{name}", "".join(
                    json.dumps(row.asDict(recursive=True) | {"batch": name}, default=str) + "\n" for row in batch))
                files.append(name)
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        names = [name for message in messages if message for name in message.files]
        _store(f"{self.path}/{COMMITTED}/{uuid.uuid4().hex}.txt", "".join(f"{name}\n" for name in names))

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to take back: without a list, the files are never read."""


class ChangeBatches(DataSource):
    """Options: ``path``, ``table`` (the column that names a row's table) and ``batch_size`` (1000)."""

    @classmethod
    def name(cls) -> str:
        return "change_batches"

    def writer(self, schema: StructType, overwrite: bool) -> BatchWriter:
        if overwrite:
            raise ValueError("change_batches only appends")
        return BatchWriter(self.options["path"], self.options["table"], int(self.options.get("batch_size", 1000)))


def committed_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all committed jobs, with the name of their ``batch``; none if no job has committed."""
    store, root = fs.FileSystem.from_uri(f"{path.rstrip('/')}/{COMMITTED}")
    if store.get_file_info(root).type == fs.FileType.NotFound:
        return spark.createDataFrame([], f"{schema}, batch STRING")
    names = spark.read.text(f"{path.rstrip('/')}/{COMMITTED}").withColumnRenamed("value", "batch")
    rows = spark.read.schema(f"{schema}, batch STRING").option("pathGlobFilter", "batch-*.json").json(path)
    return rows.join(names, "batch", "left_semi")
