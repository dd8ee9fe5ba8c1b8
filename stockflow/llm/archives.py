"""Legacy ARC web archives rewritten as WARC files.

An ARC file starts with a version block that tells which fields its header lines have.
Each capture follows as a header line and as many bytes as the line declares. The
converter turns them into WARC records with identifiers, times, types and digests
that follow from the capture, so a repeated conversion gives the same records. A payload
that an earlier capture has already is not stored again: a revisit record refers to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import stored, write_file

#: Fields of a capture's header line in either version, as the version block names them.
FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location",
          "Offset", "Filename", "Archive-length"],
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are stored every time.
LEAST_REVISIT_BYTES = 100
FILE_BYTES = 32 << 20


class BadArchive(ValueError):
    """The bytes do not follow the archive format."""


@dataclass
class Capture:
    """One record of an ARC file: its header line by field, and the declared bytes."""

    fields: dict[str, str]
    content: bytes
    payload_at: int = field(init=False)

    def __post_init__(self) -> None:
        self.payload_at = 0
        if self.is_http:
            ends = [(self.content.find(mark), len(mark)) for mark in (b"\r\n\r\n", b"\n\n")]
            self.payload_at = min((at + size for at, size in ends if at >= 0), default=len(self.content))

    @property
    def is_http(self) -> bool:
        return self.content.startswith(b"HTTP/")

    @property
    def payload(self) -> bytes:
        return self.content[self.payload_at:]

    @property
    def date(self) -> str:
        """The archive date, of which old files may give only the first digits, in ISO form."""
        digits = self.fields["Archive-date"]
        d = digits + "00000101000000"[len(digits):]
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def read_arc(data: bytes) -> Iterator[Capture]:
    """The captures of an ARC file, after its version block."""
    at, names = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while at < len(data):
        end = data.find(b"\n", at)
        if end == at:
            at += 1
            continue
        # A URL may hold spaces, so the fields are counted from the right.
        values = data[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1)
        if end < 0 or len(values) != len(names) or not values[-1].isdigit():
            raise BadArchive(f"no header line at byte {at}")
        size = int(values[-1])
        content = data[end + 1:end + 1 + size]
        if len(content) < size:
            raise BadArchive(f"record at byte {at} is cut short")
        at = end + 1 + size
        if values[0].startswith("filedesc:"):
            version = content.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in FIELDS:
                raise BadArchive(f"unknown version {version!r}")
            names = FIELDS[version]
        else:
            yield Capture(dict(zip(names, values)), content)


def record_id(archive_id: int | None, number: int) -> str:
    """A UUID that holds the archive's id and the number of the capture in it."""
    value = (0 if archive_id is None else (1 << 64) | (archive_id % (1 << 64))) << 57 | number
    bits = (value >> 74) << 80 | 8 << 76 | ((value >> 62) & 0xFFF) << 64 | 2 << 62 | value & ((1 << 62) - 1)
    return f"<urn:uuid:{uuid.UUID(int=bits)}>"


def place_of(record: str) -> tuple[int | None, int]:
    """The archive id and number in a :func:`record_id`."""
    bits = uuid.UUID(record.strip("<>")).int
    value = (bits >> 80) << 74 | ((bits >> 64) & 0xFFF) << 62 | bits & ((1 << 62) - 1)
    archive = value >> 57
    low = archive % (1 << 64)
    return (low - (1 << 64 if low >> 63 else 0) if archive >> 64 else None), value % (1 << 57)


def warc_record(capture: Capture, record: str, digest: str, refers_to: str | None) -> bytes:
    """One gzip member with the capture as a response, resource or revisit record."""
    kind = "revisit" if refers_to else "response" if capture.is_http else "resource"
    block = capture.content[:capture.payload_at] if refers_to else capture.content
    mime = "application/http;msgtype=response" if capture.is_http else capture.fields["Content-type"]
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record), ("WARC-Target-URI", capture.fields["URL"]),
             ("WARC-Date", capture.date), ("WARC-IP-Address", capture.fields["IP-address"]),
             ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", mime), ("Content-Length", str(len(block)))]
    if refers_to:
        lines += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", refers_to)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a gzipped WARC file."""
    with gzip.open(io.BytesIO(data)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise BadArchive("a WARC record starts with its version")
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(": ")
                fields[name] = value
            block = file.read(int(fields["Content-Length"]))
            if file.read(4) != b"\r\n\r\n":
                raise BadArchive("a WARC record ends with two line ends")
            yield fields, block


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(archive_id, number, hashlib.sha256(c.payload).hexdigest(), len(c.payload))
                for archive_id, data in zip(batch["archive_id"].to_pylist(), batch["content"])
                for number, c in enumerate(read_arc(data.as_py() or b""))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4,
                                            (pa.int64(), pa.int64(), pa.string(), pa.int64()))],
            names=["archive_id", "number", "digest", "payload_bytes"])


def convert_archives(archives: DataFrame, folder: str) -> None:
    """Write the captures of ARC files as ``.warc.gz`` files into ``folder``.

    ``archives`` has ``archive_id`` and ``content``, the bytes of one ARC file. Of captures with
    equal payloads of at least 100 bytes, the first (by ``archive_id``, then place in the
    file; a missing id sorts first) keeps its payload, and the others refer to it.

    Null and empty contents hold no captures; bytes that aren't an ARC file raise
    :class:`BadArchive`. Rows that repeat an id are taken for copies of one file. Other columns
    are not read.
    """
    place = F.struct("archive_id", "number")
    archives = archives.select(F.col("archive_id").cast("long"), "content")
    found = stored(archives.mapInArrow(_digests, "archive_id long, number long, digest string, payload_bytes long"),
                   "payload-digests").where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    firsts = found.groupBy("digest").agg(F.min(place).alias("first"))
    again = (found.join(firsts, "digest").where(place != F.col("first"))
             .select("archive_id", F.struct("number", "first").alias("revisit")).distinct()
             .groupBy("archive_id").agg(F.collect_list("revisit").alias("revisits"))
             .withColumnRenamed("archive_id", "of"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, part = [], 0, 0
        for batch in batches:
            for archive_id, data, revisits in zip(batch["archive_id"].to_pylist(), batch["content"], batch["revisits"]):
                firsts = {r["number"]: r["first"] for r in revisits.as_py() or []}
                for number, capture in enumerate(read_arc(data.as_py() or b"")):
                    first = firsts.get(number)
                    out.append(warc_record(capture, record_id(archive_id, number),
                                           hashlib.sha256(capture.payload).hexdigest(),
                                           first and record_id(first["archive_id"], first["number"])))
                    size += len(out[-1])
                    if size >= FILE_BYTES:
                        write_file(folder, f"{TaskContext.get().partitionId():06d}-{part:06d}.warc.gz", b"".join(out))
                        out, size, part = [], 0, part + 1
        if out:
            write_file(folder, f"{TaskContext.get().partitionId():06d}-{part:06d}.warc.gz", b"".join(out))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32())], names=["part"])

    write_file(folder, "_started", b"")
    (archives.join(again, F.col("archive_id").eqNullSafe(F.col("of")), "left")
     .select("archive_id", "content", "revisits")
     .mapInArrow(write, "part int").write.format("noop").mode("overwrite").save())


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder that :func:`convert_archives` wrote.

    Returns ``archive_id, number, url, record_type, payload_bytes, payload_digest, refers_to``.
    The digest and size are those of the whole payload, which for a revisit are taken
    from the record it refers to; ``refers_to`` is that record's ``archive_id``.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch.content:
                rows = []
                for fields, block in read_warc(data):
                    payload = Capture({}, block).payload
                    first = fields.get("WARC-Refers-To")
                    rows.append((*place_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                                 len(payload), hashlib.sha256(payload).hexdigest(),
                                 fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 *(place_of(first) if first else (None, None))))
                frame = pd.DataFrame(rows, columns=names)
                yield frame.astype({c: "Int64" for c in ("archive_id", "first_archive", "first_number")})

    names = ["archive_id", "number", "url", "record_type", "payload_bytes", "payload_digest", "stated_digest",
             "first_archive", "first_number"]
    records = stored(spark.read.format("binaryFile").load(folder).select("content").mapInPandas(
        read, "archive_id long, number long, url string, record_type string, payload_bytes long, "
              "payload_digest string, stated_digest string, first_archive long, first_number long"), "warc-records")
    firsts = (records.where("record_type <> 'revisit'")
              .groupBy(F.col("archive_id").alias("a"), F.col("number").alias("n"), F.col("payload_digest").alias("d"))
              .agg(F.first("payload_bytes").alias("whole_bytes")))
    own = F.col("record_type") != "revisit"
    return (records.join(firsts, F.col("first_archive").eqNullSafe(F.col("a")) & (F.col("first_number") == F.col("n"))
                         & (F.col("stated_digest") == F.col("d")), "left")
            .select("archive_id", "number", "url", "record_type",
                    F.when(own, F.col("payload_bytes")).otherwise(F.col("whole_bytes")).alias("payload_bytes"),
                    F.when(own, F.col("payload_digest")).otherwise(F.col("d")).alias("payload_digest"),
                    F.when(~own, F.col("first_archive")).alias("refers_to")))
