"""Reading SAS7BDAT files by path, with many tasks for one large file.

A file is a header and pages of equal size. Some pages describe the columns, the others hold rows of
fixed width. :class:`SasFiles` is a Spark data source: planning reads the few describing pages of each
file, and every task reads a range of pages and decodes the columns that were asked for with numpy.
"""

from __future__ import annotations

import hashlib
import json
import struct
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

# Python workers need not have this package: what runs in tasks travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Page types by their high byte, as the low one only has flags: rows only; rows after column
#: descriptions; pages without rows.
ROWS, MIXED = 1, 2
ROWLESS = (0, 4, 0x40, 0x90)
#: Signatures of the descriptions that matter here.
ROW_SIZE, TEXTS, NAMES, PLACES = b"\xf7\xf7\xf7\xf7", b"\xfd\xff\xff\xff", b"\xff\xff\xff\xff", b"\xfc\xff\xff\xff"
#: Bytes of a file that one task reads, and that it holds at once.
TASK_BYTES, READ_BYTES = 128 << 20, 4 << 20


def open_file(path: str) -> pa.NativeFile:
    """A file for reading at any position: in a folder that all tasks see, or at the address of a store that
    pyarrow knows, such as s3:// or hdfs://."""
    store, inner = locate(path)
    return store.open_input_file(inner)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@dataclass
class Layout:
    """Where a file's pages lie, how many records it states, and where the wanted columns are in a row."""

    start: int
    page_size: int
    pages: int
    records: int
    row_size: int
    columns: list[tuple[int, int]]


def _descriptions(page: bytes) -> Iterator[bytes]:
    for i in range(struct.unpack_from("<H", page, 20)[0]):
        start, size, packed = struct.unpack_from("<IIB", page, 24 + 12 * i)
        if size and packed != 1:
            yield page[start : start + size]


def read_layout(file: pa.NativeFile, schema: StructType) -> Layout:
    """The layout of an uncompressed, little-endian 32-bit file. Columns are matched by name in any case;
    raises if one is absent or of another kind."""
    head = file.read_at(208, 0)
    if head[84:92] != b"SAS FILE" or head[32:33] == b"3" or head[37] != 1:
        raise ValueError("not a little-endian 32-bit SAS7BDAT file")
    start, size, pages = struct.unpack_from("<III", head, 196)
    length, records, texts, names, places = 0, 0, [], [], []
    for number in range(pages):
        page = file.read_at(size, start + number * size)
        if page[17] == ROWS:
            break
        for part in _descriptions(page):
            kind, entries = part[:4], len(part) - 20
            if kind == ROW_SIZE:
                length, records = struct.unpack_from("<II", part, 20)
            elif kind == TEXTS:
                texts.append(part[4:])
            elif kind == NAMES:
                names += [struct.unpack_from("<HHH", part, 12 + 8 * i) for i in range(entries // 8)]
            elif kind == PLACES:
                places += [struct.unpack_from("<IIxxB", part, 12 + 12 * i) for i in range(entries // 12)]
        if page[17] == MIXED:
            break
    if any(b"SASYZCR" in t[:64] for t in texts):
        raise ValueError("compressed SAS files are not supported")
    found = {texts[t][at : at + n].decode("latin-1").strip().lower(): p for (t, at, n), p in zip(names, places)}
    for f in schema.fields:
        if f.name.lower() not in found:
            raise ValueError(f"the SAS file has no column {f.name}")
        if (found[f.name.lower()][2] == 2) != isinstance(f.dataType, StringType):
            raise ValueError(f"column {f.name} of the SAS file is not of type {f.dataType.simpleString()}")
    return Layout(start, size, pages, records, length, [found[f.name.lower()][:2] for f in schema.fields])


def page_rows(page: bytes, length: int) -> np.ndarray:
    """The rows of one page, as a matrix of bytes."""
    if page[17] in ROWLESS:
        return np.empty((0, length), np.uint8)
    if page[17] not in (ROWS, MIXED):
        raise ValueError(f"unknown page type in a SAS7BDAT file: {page[17]:02X}")
    blocks, described = struct.unpack_from("<HH", page, 18)
    n, start = blocks - described, (24 + 12 * described + 7) // 8 * 8
    return np.frombuffer(page, np.uint8, n * length, start).reshape(n, length)


def decode_rows(rows: np.ndarray, columns: list[tuple[int, int]], schema: StructType) -> list[pa.Array]:
    """The columns of ``schema``. Missing numbers and blank texts are NULL; texts lose the blanks at their
    end."""
    out = []
    for field, (at, width) in zip(schema.fields, columns):
        cells = rows[:, at : at + width]
        if isinstance(field.dataType, StringType):
            texts = np.char.rstrip(np.char.decode(np.ascontiguousarray(cells).view(f"S{width}").ravel(), "latin-1"), " ")
            out.append(pa.array(texts.astype(object), pa.string(), mask=texts == ""))
        else:  # shorter numbers lack their last bytes, which come first
            whole = np.zeros((len(rows), 8), np.uint8)
            whole[:, 8 - width :] = cells
            values = whole.view("<f8").ravel()
            out.append(pa.array(values, mask=np.isnan(values)))
    return out


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``end`` of one file."""

    path: str
    layout: Layout
    first: int
    end: int


class SasFiles(DataSource):
    """Options: ``files``, a JSON list of paths; ``pathColumn``, the column of the schema that gets the path of
    each record's file; ``taskBytes``, how much of a file a task reads."""

    @classmethod
    def name(cls) -> str:
        return "sas7bdat"

    def reader(self, schema: StructType) -> SasReader:
        return SasReader(self.options, schema)


class SasReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.files, self.path_column = json.loads(options["files"]), options.get("pathColumn")
        self.task_bytes, self.names = int(options.get("taskBytes", TASK_BYTES)), schema.names
        self.stored = StructType([f for f in schema.fields if f.name != self.path_column])

    def partitions(self) -> list[PageRange]:
        out = []
        for path in self.files:
            with open_file(path) as file:
                layout = read_layout(file, self.stored)
            step = max(1, self.task_bytes // layout.page_size)
            out += [PageRange(path, layout, i, min(i + step, layout.pages)) for i in range(0, layout.pages, step)]
        return out

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        layout, size = partition.layout, partition.layout.page_size
        step = max(1, READ_BYTES // size)
        with open_file(partition.path) as file:
            for first in range(partition.first, partition.end, step):
                block = file.read_at(size * (min(first + step, partition.end) - first), layout.start + first * size)
                rows = np.concatenate([page_rows(block[i : i + size], layout.row_size) for i in range(0, len(block), size)])
                columns = dict(zip(self.stored.names, decode_rows(rows, layout.columns, self.stored)))
                if self.path_column:
                    columns[self.path_column] = pa.array([partition.path] * len(rows), pa.string())
                yield pa.RecordBatch.from_arrays([columns[n] for n in self.names], self.names)


def read_sas(
    spark: SparkSession, paths: Sequence[str], schema: StructType, path_column: str | None = None, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """The records of all files under ``schema``, which may hold doubles and text; other columns of the files
    aren't decoded. Dates stay the numbers that the files store. ``path_column`` adds the path of each
    record's file."""
    if path_column:
        schema = StructType([*schema.fields, StructField(path_column, StringType())])
    if not paths:
        return spark.createDataFrame([], schema)
    spark.dataSource.register(SasFiles)
    options = {"files": json.dumps(list(paths)), "taskBytes": str(task_bytes)} | ({"pathColumn": path_column} if path_column else {})
    return spark.read.format(SasFiles.name()).schema(schema).options(**options).load()


def describe_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(path, records, sha256) of each file: how many records it states to hold, and a digest of its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                digest = hashlib.sha256()
                with open_file(path) as file:
                    records = read_layout(file, StructType([])).records
                    file.seek(0)
                    while block := file.read(READ_BYTES):
                        digest.update(block)
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [records], "sha256": [digest.hexdigest()]})

    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(len(paths), 1))
    return listed.mapInArrow(run, "path string, records long, sha256 string")
