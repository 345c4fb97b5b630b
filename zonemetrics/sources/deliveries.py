"""Raw source files as delivered: base64 text in a table, packed in several ways.

A delivery is one file. Packed files can't be split, so one task unpacks each file, one
after the other, and hands its lines on in parts. A damaged file fails alone.
"""

from __future__ import annotations

import base64
import csv
import gzip
import hashlib
import io
import itertools
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from zonemetrics.operators.tables import resolve_columns
from zonemetrics.sources import snapshots
from zonemetrics.sources.files import sniff_separator

# File extension by kind of delivery; any other kind is 'bin'.
EXTENSIONS = {"gzip_csv": "csv", "zip_extract": "csv", "csv": "csv", "json": "json", "geojson": "geojson"}
MANIFEST_COLUMNS = ["delivery_id", "source", "status", "file_name", "bytes", "stored_bytes", "sha256", "error"]
LANDED_SCHEMA = ("delivery_id long, status string, file_name string, bytes long, stored_bytes long, sha256 string, "
                 "error string, content binary, source string")
# Lines that a task holds at once.
PART_LINES = 10_000


class DamagedDelivery(Exception):
    """A delivered file that can't be unpacked."""


def unpack(kind: str, member: str | None, content: str | None) -> tuple[int, bytes]:
    """Size as delivered, and the bytes of the file inside."""
    if content is None:
        raise DamagedDelivery("nothing was delivered")
    try:
        raw = base64.b64decode(content, validate=True)
        if kind == "gzip_csv":
            if not raw:
                raise EOFError("empty gzip file")
            return len(raw), gzip.decompress(raw)
        if kind == "zip_extract":
            with zipfile.ZipFile(io.BytesIO(raw)) as archive:
                return len(raw), archive.read(member)
    # an archive may also ask for a password or an unknown compression method
    except (ValueError, OSError, EOFError, KeyError, RuntimeError, zlib.error, zipfile.BadZipFile) as error:
        raise DamagedDelivery(f"{type(error).__name__}: {error}") from error
    return len(raw), raw


def land_deliveries(deliveries: DataFrame, table: str, sid: str) -> DataFrame:
    """Store every delivered file, unpacked, in snapshot ``sid`` of ``table``; returns the manifest.

    The snapshot is partitioned by source. A file that can't be unpacked gets the status
    'failed' and a reason.
    """
    schema = deliveries.sparkSession.createDataFrame([], LANDED_SCHEMA).schema
    arrow = to_arrow_schema(schema)

    def outcome(row: dict) -> dict:
        found = {"delivery_id": row["delivery_id"], "source": row["source"]}
        try:
            size, stored = unpack(row["kind"], row["member"], row["content"])
        except DamagedDelivery as error:
            return found | {"status": "failed", "error": str(error)}
        return found | {"status": "success", "file_name": f"{row['source']}.{EXTENSIONS.get(row['kind'], 'bin')}",
                        "bytes": size, "stored_bytes": len(stored), "sha256": hashlib.sha256(stored).hexdigest(),
                        "content": stored}

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pylist([outcome(row)], schema=arrow)

    landed = _files(deliveries).mapInArrow(land, schema)
    snapshots.write_snapshot(landed, table, sid, partition_by=["source"])
    return read_landed(deliveries.sparkSession, table, sid).select(*MANIFEST_COLUMNS)


def read_landed(spark: SparkSession, table: str, sid: str) -> DataFrame:
    """The landed files of a snapshot with their bytes; filter on source and delivery_id to read only some."""
    return spark.read.schema(LANDED_SCHEMA).parquet(snapshots.snapshot_path(table, sid))


def read_delivered_lines(deliveries: DataFrame, rules: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Lines of delivered CSV files as text, with one column per field of ``rules``.

    ``rules`` find each field's column by its header (see ``resolve_columns``). Line 0 holds
    these headers, and data lines count from 1. ``present`` lists the fields that the file
    has, and ``record`` is a digest of all its fields, named or not. Empty fields are null,
    short lines are padded, and blank lines, lines with too many fields and damaged files
    are skipped.
    """
    text = [StructField(name, StringType()) for name in ("source", "record", *rules)]
    schema = StructType([StructField("delivery_id", LongType()), StructField("line", LongType()),
                         StructField("present", ArrayType(StringType())), *text])
    arrow = to_arrow_schema(schema)

    def lines(row: dict) -> Iterator[dict]:
        try:
            records = csv_records(unpack(row["kind"], row["member"], row["content"])[1])
        except DamagedDelivery:
            return
        header = next(records, [])
        names = [name.strip().lower() for name in header]
        columns = {field: names.index(name) for field, name in resolve_columns(header, rules).items()
                   if name is not None}
        file = {"delivery_id": row["delivery_id"], "source": row["source"], "present": list(columns)}
        yield file | {"line": 0} | {field: names[at] for field, at in columns.items()}
        for n, values in enumerate(records, start=1):
            if len(values) <= len(header):
                values = [value or None for value in values] + [None] * (len(header) - len(values))
                yield (file | {"line": n, "record": hashlib.sha256(repr(values).encode()).hexdigest()}
                       | {field: values[at] for field, at in columns.items()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = lines(row)
            while part := list(itertools.islice(found, PART_LINES)):
                yield pa.RecordBatch.from_pylist(part, schema=arrow)

    return _files(deliveries).mapInArrow(read, schema)


def csv_records(content: bytes) -> Iterator[list[str]]:
    """Records of a CSV file without its blank lines; the first line tells the separator."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline="")
    separator = sniff_separator(text.readline())
    text.seek(0)
    return (record for record in csv.reader(text, delimiter=separator)
            if len(record) > 1 or (record and record[0].strip()))


def _files(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(F.col("delivery_id").cast("long"), "source", "kind", "member", "content")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, so that only one file is unpacked at once."""
    for batch in batches:
        for n in range(batch.num_rows):
            yield batch.slice(n, 1).to_pylist()[0]
