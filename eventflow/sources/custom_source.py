"""A user-written source: Parquet files read in parallel by byte ranges, batch or stream.

Written with the Python Data Source API.  The driver only lists files; each
input partition is a byte range of one file, whose row groups an executor reads
with pyarrow and hands to Spark as Arrow record batches.  The path may be local
or a URI of any store that pyarrow reaches (``hdfs://``, ``s3://``).

As a stream, files are taken in the order in which they were last modified, and
the offset names the last one read.  A new file is therefore read once, whatever
its name; files must appear complete, as by a rename or an upload.

Register once per session with :func:`register`, then read with
``spark.read.format(SOURCE_NAME).option("path", ...).load()``.
"""

from __future__ import annotations

import os
import sys

from pyspark import cloudpickle
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

# Ship these classes to executors by value, so workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "eventflow_rowgroups"
SPLIT_BYTES = 128 << 20


def _store(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


def _files(path: str) -> list[tuple[int, str, int]]:
    """Modification time, path and size of each Parquet file, oldest first."""
    from pyarrow import fs
    store, root = _store(path)
    info = store.get_file_info(root)
    found = [info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted((f.mtime_ns or 0, f.path, f.size) for f in found
                  if f.type == fs.FileType.File and f.path.endswith(".parquet"))


class FileRange(InputPartition):
    """The row groups of ``file`` that start at a byte from ``start`` up to before ``end``."""

    def __init__(self, file: str, start: int, end: int):
        super().__init__((file, start, end))
        self.file, self.start, self.end = file, start, end


def _ranges(files: list[tuple[int, str, int]]) -> list[FileRange]:
    return [FileRange(file, start, start + SPLIT_BYTES)
            for _, file, size in files for start in range(0, size, SPLIT_BYTES)]


def _read_range(path: str, part: FileRange, batch_rows: int):
    import pyarrow.parquet as pq
    with _store(path)[0].open_input_file(part.file) as source:
        table = pq.ParquetFile(source)
        groups = [i for i in range(table.num_row_groups)
                  if part.start <= table.metadata.row_group(i).column(0).data_page_offset < part.end]
        if groups:
            yield from table.iter_batches(batch_size=batch_rows, row_groups=groups)


class RowGroupReader(DataSourceReader):
    def __init__(self, path: str, batch_rows: int):
        self.path = path
        self.batch_rows = batch_rows

    def partitions(self):
        return _ranges(_files(self.path))

    def read(self, partition):
        yield from _read_range(self.path, partition, self.batch_rows)


class RowGroupStreamReader(DataSourceStreamReader):
    """The offset is the modification time and path of the last file read."""

    def __init__(self, path: str, batch_rows: int):
        self.path = path
        self.batch_rows = batch_rows

    def initialOffset(self):
        return {"modified_ns": -1, "file": ""}

    def latestOffset(self):
        files = _files(self.path)
        return {"modified_ns": files[-1][0], "file": files[-1][1]} if files else self.initialOffset()

    def partitions(self, start, end):
        after, last = ((o["modified_ns"], o["file"]) for o in (start, end))
        return _ranges([f for f in _files(self.path) if after < f[:2] <= last])

    def read(self, partition):
        yield from _read_range(self.path, partition, self.batch_rows)

    def commit(self, end):
        pass

    def stop(self):
        pass


class RowGroupSource(DataSource):
    """Options: ``path`` (a Parquet file or folder), ``batchRows`` (rows per Arrow batch)."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema
        path = self.options["path"]
        with _store(path)[0].open_input_file(_files(path)[0][1]) as source:
            return from_arrow_schema(pq.read_schema(source))

    def reader(self, schema):
        return RowGroupReader(self.options["path"], int(self.options.get("batchRows", 65536)))

    def streamReader(self, schema):
        return RowGroupStreamReader(self.options["path"], int(self.options.get("batchRows", 65536)))


def register(spark) -> None:
    spark.dataSource.register(RowGroupSource)
