"""WARC archives as a Spark data source.

Reading plans one partition per group of ``.warc`` and ``.warc.gz`` files, in
subfolders too. Headers are parsed first, and a payload is only decoded if its
record passes the pushed-down conditions on its headers and the reader asks
for payloads or checks them. Archives written here name each record's
compressed length, so the reader jumps over other payloads; in archives by
others only those of plain files can be jumped over. Files are reached through
Arrow's file systems, so local, HDFS, S3 and GCS addresses all work.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

#: Columns of a record. ``headers`` has all named fields in lower case.
RECORD = ("record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, "
          "payload_bytes long, headers map<string,string>, payload binary")
#: Column and header pairs that a condition ``column = value`` is checked against before decoding.
PUSHED = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
READ_BYTES = 1 << 20
PIECE_BYTES = 1 << 14
BLANK_LINE = b"\r\n\r\n"
#: Name and size of the extra gzip header field that holds a member's compressed and plain length.
LENGTHS = b"wl\x08\0"
#: Smaller payloads are never replaced by a reference to an equal one.
MIN_REVISIT_BYTES = 1000


def _fields(block: bytes) -> dict[str, str]:
    """Named fields of a header block, after its first line."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _spellings(digest) -> tuple[str, str]:
    """A SHA-1 as archives write it: in hexadecimal or in base 32."""
    return f"sha1:{digest.hexdigest()}", f"sha1:{base64.b32encode(digest.digest()).decode()}"


def _member_lengths(head: bytes) -> tuple[int, int]:
    """Compressed and plain length of a gzip member whose header names them (see ``_gzip_member``), else -1 twice."""
    return struct.unpack("<II", head[16:24]) if len(head) == 24 and head[3] & 4 and head[12:16] == LENGTHS else (-1, -1)


def _gzip_member(plain: bytes) -> bytes:
    """``plain`` as a gzip member that names both its lengths in an extra header field, so that readers can pass over it."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(plain) + deflate.flush()
    size, end = 24 + len(body) + 8, struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)
    if max(size, len(plain)) >= 1 << 32:
        return b"\x1f\x8b\x08\0\0\0\0\0\0\xff" + body + end
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0" + LENGTHS + struct.pack("<II", size, len(plain)) + body + end


class _Records:
    """The records of an archive one after the other, read piece by piece.

    An archive is plain text or a row of gzip members with one or more
    records each. ``left`` counts the bytes of the current record's content
    that are still to come.
    """

    def __init__(self, file):
        self.file, self.block, self.at = file, b"", 0
        self.plain, self.left = bytearray(), 0
        self.zipped, self.member = self._ahead(2) == b"\x1f\x8b", None
        self.member_rest = self.member_plain = -1

    def _ahead(self, n: int) -> bytes:
        """The next ``n`` stored bytes, fewer at the end of the file. They aren't used up."""
        if len(self.block) - self.at < n:
            self.block, self.at = self.block[self.at:] + self.file.read(READ_BYTES), 0
        return self.block[self.at:self.at + n]

    def _pass_over(self, n: int) -> None:
        """Go on by ``n`` stored bytes without reading them."""
        beyond = n - (len(self.block) - self.at)
        self.at = min(self.at + n, len(self.block))
        if beyond > 0:
            if self.file.tell() + beyond > self.file.size():
                raise ValueError("archive ends inside a record")
            self.file.seek(beyond, 1)

    def _more(self) -> bool:
        """Decode another piece; false at the end of the file."""
        piece = self._ahead(PIECE_BYTES)
        if not self.zipped:
            self.plain += piece
            self.at += len(piece)
            return bool(piece)
        if self.member is None or self.member.eof:
            if not piece:
                return False
            self.member = zlib.decompressobj(31)
            self.member_rest, self.member_plain = _member_lengths(piece[:24])
        elif not piece:
            raise ValueError("archive ends inside a record")
        decoded = self.member.decompress(piece)
        used = len(piece) - len(self.member.unused_data)
        self.plain += decoded
        self.at += used
        self.member_rest -= used
        self.member_plain -= len(decoded)
        return True

    def _skip(self) -> None:
        """Pass over the rest of the current record, undecoded if it is the last of a member with known length."""
        if self.left and len(self.plain) + self.member_plain == self.left + len(BLANK_LINE):
            self._pass_over(self.member_rest)
            self.plain, self.left, self.member = bytearray(), 0, None
        elif self.left > len(self.plain) and not self.zipped:
            self._pass_over(self.left - len(self.plain))
            self.plain, self.left = bytearray(), 0
        for _ in self.content():
            pass

    def next_record(self) -> dict[str, str] | None:
        """Headers of the next record, or None at the end of the file."""
        self._skip()
        while not self.plain or self.plain[0] in BLANK_LINE:
            if self.plain:
                del self.plain[0]
            elif not self._more():
                return None
        searched = 0
        while (end := self.plain.find(BLANK_LINE, max(searched - 3, 0))) < 0:
            searched = len(self.plain)
            if not self._more():
                raise ValueError("archive ends inside a header")
        head = _fields(bytes(self.plain[:end]))
        del self.plain[:end + 4]
        self.left = int(head["content-length"])
        return head

    def http_fields(self) -> dict[str, str]:
        """Fields of the HTTP header that the content starts with; content without a blank line has none."""
        searched = 0
        while (end := self.plain.find(BLANK_LINE, max(searched - 3, 0), self.left)) < 0:
            searched = len(self.plain)
            if searched >= self.left:
                return {}
            if not self._more():
                raise ValueError("archive ends inside a record")
        head = _fields(bytes(self.plain[:end]))
        del self.plain[:end + 4]
        self.left -= end + 4
        return head

    def content(self) -> Iterator[bytes]:
        """The rest of the current record's content in pieces."""
        while self.left:
            if not self.plain and not self._more():
                raise ValueError("archive ends inside a record")
            part = bytes(self.plain[:self.left])
            del self.plain[:len(part)]
            self.left -= len(part)
            yield part


class Archive(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.verify = options.get("verify", "false").lower() == "true"
        self.partition_bytes = int(options.get("partitionbytes", 64 << 20))
        self.wanted: dict[str, str] = {}

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute[0] in PUSHED and PUSHED[f.attribute[0]] not in self.wanted:
                self.wanted[PUSHED[f.attribute[0]]] = f.value
            else:
                yield f

    def partitions(self) -> list[Archive]:
        system, root = pafs.FileSystem.from_uri(self.path)
        info = system.get_file_info(root)
        below = [info] if info.is_file else system.get_file_info(pafs.FileSelector(root, recursive=True))
        files = sorted((f for f in below if f.is_file and (f is info or f.base_name.endswith((".warc", ".warc.gz")))), key=lambda f: f.path)
        groups: list[list[str]] = []
        room = 0
        for f in files:
            if f.size > room or not groups:
                groups.append([])
                room = self.partition_bytes
            groups[-1].append(f.path)
            room -= f.size
        return [Archive(g) for g in groups] or [Archive([])]

    def read(self, partition: Archive) -> Iterator[tuple]:
        system, _ = pafs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                records = _Records(file)
                while (head := records.next_record()) is not None:
                    if all(head.get(k) == v for k, v in self.wanted.items()):
                        yield self._row(records, head)

    def _row(self, records: _Records, head: dict[str, str]) -> tuple:
        payload, revisit = None, head.get("warc-type") == "revisit"
        if "http" in head.get("content-type", ""):
            http = records.http_fields()
            head = {**http, **head, "content-length": http.get("content-length", "") if revisit else str(records.left)}
        size, digest = head["content-length"], head.get("warc-payload-digest", "")
        if not revisit and (self.payload or self.verify):
            kept, found = [], hashlib.sha1()
            for part in records.content():
                found.update(part)
                if self.payload:
                    kept.append(part)
            payload = b"".join(kept)
            if self.verify and digest.startswith("sha1:") and digest not in _spellings(found):
                raise ValueError(f"payload of {head.get('warc-record-id')} doesn't match its digest")
        return (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-date"), digest or None,
                head.get("warc-refers-to"), int(size) if size.isdecimal() else None, head, payload if self.payload else None)


class Written(WriterCommitMessage):
    def __init__(self, paths: list[str]):
        self.paths = paths


class ArchiveWriter(DataSourceWriter):
    """Writes each task's records to files of its own; they get their final names when the whole job is done."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("filebytes", 256 << 20))
        self.run = uuid.uuid4().hex

    def write(self, rows: Iterator) -> Written:
        system, root = pafs.FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        paths, file = [], None
        try:
            for row in rows:
                if file is None or file.tell() >= self.file_bytes:
                    if file:
                        file.close()
                    paths.append(f"{root}/_{self.run}-{uuid.uuid4().hex}")
                    file = system.open_output_stream(paths[-1], compression=None)
                file.write(self._record(row.asDict()))
        finally:
            if file:
                file.close()
        return Written(paths)

    @staticmethod
    def _record(row: dict) -> bytes:
        payload = bytes(row["payload"] or b"")
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
        fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"], "WARC-Target-URI": row["target_uri"],
                  "WARC-Payload-Digest": row["payload_digest"], "WARC-Refers-To": row["refers_to"],
                  "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["record_type"] == "revisit" else None,
                  "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload)}
        head = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
        return _gzip_member(head.encode() + http + payload + BLANK_LINE)

    def commit(self, messages: list) -> None:
        system, root = pafs.FileSystem.from_uri(self.path)
        for i, path in enumerate(p for m in messages if m for p in m.paths):
            system.move(path, f"{root}/{self.run}-{i:05d}.warc.gz")

    def abort(self, messages: list) -> None:
        system, _ = pafs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            system.delete_file(path)


class WarcSource(DataSource):
    """``spark.read.format("warc")``; options ``payload``, ``verify``, ``partitionBytes``. Writing takes ``fileBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader({k.lower(): v for k, v in self.options.items()})

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to, never overwritten")
        return ArchiveWriter({k.lower(): v for k, v in self.options.items()})


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let it receive conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "payload") -> DataFrame:
    """Turn ``id, uri, payload`` rows into records, storing equal payloads once.

    Among equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the one with the
    largest id is the response and the others refer to it. A common payload
    is looked up under 64 salts, so that no task gets all its pages.
    """
    salts = 64
    rows = pages.withColumn("payload_digest", F.sha1(payload_col)).withColumn("payload_bytes", F.octet_length(payload_col).cast("long"))
    repeated = (rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(F.max(id_col).alias("_first"), F.count("*").alias("_n"))
                .where("_n > 1").select("payload_digest", "_first", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int")).join(repeated, ["payload_digest", "_salt"], "left")
    revisit = F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col(id_col))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return rows.select(
        F.coalesce(name(F.col(id_col)), F.lit("<urn:page:>")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("uri").alias("target_uri"), F.lit("1970-01-01T00:00:00Z").alias("date"), F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
        F.when(revisit, name(F.col("_first"))).alias("refers_to"), "payload_bytes", F.lit(None).cast("map<string,string>").alias("headers"),
        F.when(~revisit, F.col(payload_col)).alias("payload"))
