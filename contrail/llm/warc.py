"""Deterministic sharded WARC archives.

Records are range-sorted by page id, so every task writes one stretch of the
order.  A task starts a new file once the compressed size passes a limit.
Headers and digests are regenerated from the payload.  A payload seen on an
earlier page becomes a revisit record that points at it.  Files are written
under a temporary name, moved to their own when complete, and count only once
the manifest names them, so a task that fails or runs twice leaves no trace in
the archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import new_run_folder

ROLL_BYTES = 256 << 20
REVISIT_BYTES = 100
WARC_DATE = "2000-01-01T00:00:00Z"
COMPRESSION = 5
BOUND_CANDIDATES = 20
_URI_SAFE = "!#$%&'()*+,/:;=?@[]~"
_RECORD_URN = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(key) -> str:
    return f"<{_RECORD_URN}{'' if key is None else quote(str(key), safe='')}>"


def _key(urn: str | None) -> str | None:
    return unquote(urn[len(_RECORD_URN) + 1:-1]) or None if urn else None


def format_record(key, url: str | None, payload: bytes, refers_to: str | None, date: str = WARC_DATE) -> bytes:
    """One WARC record; a revisit (``refers_to`` set) keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(key)}",
        f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    if url:
        headers.insert(3, f"WARC-Target-URI: {quote(url, safe=_URI_SAFE)}")
    if refers_to is not None:
        headers[3:3] = [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Shard:
    """The archive files of one task; ``done`` holds a manifest row for each finished file."""

    def __init__(self, folder: str, roll_bytes: int):
        self.files, self.root = FileSystem.from_uri(folder)
        context = TaskContext.get()
        self.stem, self.attempt = f"part-{context.partitionId():06d}", context.taskAttemptId()
        self.roll_bytes, self.stream, self.done = roll_bytes, None, []

    def write(self, record: bytes) -> None:
        if self.stream is None:
            self.name, self.size, self.records = f"{self.stem}-{len(self.done):04d}.warc.gz", 0, 0
            self.temporary = f"{self.root}/_{self.name}.{self.attempt}.tmp"
            self.stream = self.files.open_output_stream(self.temporary, compression=None)
        packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.stream.write(data)
        self.size += len(data)
        self.records += 1
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            # A repeated attempt writes the same bytes, so it may replace the file of a lost one.
            self.files.move(self.temporary, f"{self.root}/{self.name}")
            self.done.append((self.name, self.records, self.size))
            self.stream = None


def find_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(_key, _digest, _refers) of pages whose payload an earlier page already has."""
    slim = pages.where(F.octet_length("_html") >= least_bytes).select("_key", F.sha2("_html", 256).alias("_digest"))
    first = slim.groupBy("_digest").agg(F.min("_key").alias("_refers"), F.count("*").alias("_n")).where("_n > 1")
    return slim.join(first.drop("_n"), "_digest").where("_key != _refers").select("_key", "_digest", "_refers")


def _key_ranges(pages: DataFrame) -> tuple[int, Column]:
    """How many ranges of keys to write, and each row's range.

    The bounds are those keys whose hash is among the smallest, so they depend on
    the keys alone and not on a sample that changes from run to run.
    """
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = pages.select("_key").where("_key is not null").distinct().orderBy(F.xxhash64("_key"), "_key").limit(
        BOUND_CANDIDATES * ranges).toPandas()["_key"].sort_values().tolist()
    bounds = drawn[BOUND_CANDIDATES::BOUND_CANDIDATES]
    return len(bounds) + 1, F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("_key"))) if bounds else F.lit(0)


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Writes one WARC record per row of ``pages`` under ``folder`` and returns the manifest.

    The manifest (``file``, ``records``, ``bytes``) is saved as Parquet in the
    folder.  ``folder`` must be storage that every executor reaches.  A null
    payload is empty; payloads under ``REVISIT_BYTES`` are always written in
    full; repeated rows are written each time.  An empty table gives an empty
    manifest.  The same rows give the same files, byte for byte, in any run with
    the same number of shuffle partitions.
    """
    pages = pages.select(F.col(id_column).alias("_key"), F.col(url_column).cast("string").alias("_url"),
                         F.coalesce(F.col(html_column), F.lit("")).alias("_html"))
    marks = find_revisits(pages).dropDuplicates(["_key", "_digest"])
    rows = pages.withColumns({"_digest": F.lit(None).cast("string"), "_refers": F.lit(None).cast("string")}).unionByName(
        marks.withColumn("_refers", F.col("_refers").cast("string")), allowMissingColumns=True)
    ordered = rows.repartitionById(*_key_ranges(pages)).sortWithinPartitions(
        "_key", F.col("_digest").desc_nulls_last(), "_url", "_html")
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current, earlier = None, None, {}
        for batch in batches:
            columns = [batch.column(c) for c in ("_key", "_url", "_html", "_digest", "_refers")]
            for row in range(batch.num_rows):
                key, url, html, digest, refers = (column[row].as_py() for column in columns)
                if key != current:
                    current, earlier = key, {}
                if digest is not None:
                    earlier[digest] = refers
                    continue
                shard = shard or _Shard(folder, roll_bytes)
                payload = html.encode()
                known = earlier.get(hashlib.sha256(payload).hexdigest()) if earlier else None
                shard.write(format_record(key, url, payload, known))
        if shard is not None:
            shard.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*shard.done), (pa.string(), pa.int64(), pa.int64()))],
                names=["file", "records", "bytes"])

    manifest = f"{folder}/manifest.parquet"
    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def _records(stream) -> Iterator[bytes]:
    """The records of a gzip file that holds one member per record."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> tuple:
    """(key, url, type, payload or None for a revisit, payload bytes, payload digest, refers_to) of a record."""
    head, block = record.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its headers")
    url = headers.get("WARC-Target-URI")
    return (_key(headers["WARC-Record-ID"]), url, kind, payload if kind == "response" else None, length, digest,
            _key(headers.get("WARC-Refers-To")))


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of an archive: ``record``, ``url``, ``record_type``, ``payload``, sizes, digests, ``refers_to``.

    Only files named by the manifest are read; each response's payload is
    checked against its headers.  ``payload`` is null for revisits, and
    throughout without ``with_payload``.
    """
    schema = ("record string, url string, record_type string, payload binary, payload_bytes long, "
              "payload_digest string, refers_to string")
    kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
    names = [field.split()[0] for field in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _records(stream):
                        row = parse_record(record)
                        rows.append(row if with_payload else (*row[:3], None, *row[4:]))
                        size += len(record) if with_payload else 500
                        if size > 8 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    names_ = spark.read.parquet(f"{folder}/manifest.parquet").select("file")
    # One file a task: Spark would merge the partitions of so small a table.
    numbered = names_.withColumn("place", F.row_number().over(Window.orderBy("file")) - 1)
    return numbered.repartitionById(max(1, names_.count()), "place").select("file").mapInArrow(read, schema)


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the folder's ``pages`` and lists the records read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = new_run_folder(spark, f"warc-{uuid.uuid4().hex[:8]}")
    write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, archive, with_payload=False).select(
        F.col("record").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
