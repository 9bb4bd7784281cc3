"""Web archives: WARC files compressed with Zstandard.

A file may begin with a skippable frame that holds a dictionary; then each
record is a frame of its own. The writer makes one file per task and returns a
manifest; only files that it lists count, so a task that runs twice leaves no
record twice. Files are written and read in streams through pyarrow's file
systems, so archives may lie in any store that these open."""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import new_folder, stored

DICTIONARY_MAGIC = 0x184D2A5D
_ZSTD_DICTIONARY, _ZSTD_FRAME = b"\x37\xa4\x30\xec", b"\x28\xb5\x2f\xfd"
#: Records at the head of a file from which its dictionary is trained, and the dictionary's size.
TRAINING_RECORDS, DICTIONARY_BYTES = 200, 32_768
#: Payloads below this size are always stored in full.
LEAST_REVISIT_BYTES = 1000

RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
_NAMES = [part.split()[0] for part in RECORD.split(", ")]


class InvalidRecord(ValueError):
    """A record whose frame, headers, lengths or digest do not agree."""


def _header_value(text: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def encode_record(record: dict) -> bytes:
    """One WARC/1.1 record. The block is an HTTP response; a revisit has its
    headers only, whose Content-Length gives the size of the payload."""
    revisit = record["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + record["payload"]
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": record["target_uri"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Refers-To": f"<{record['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {_header_value(v)}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not gap or not lines[0].startswith(first):
        raise InvalidRecord(f"no {first.decode()} headers")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines[1:])}, rest


def decode_record(data: bytes) -> dict:
    """The record in a frame; InvalidRecord if its parts do not agree."""
    fields, rest = _headers(data, b"WARC/1.")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise InvalidRecord(f"missing headers: {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise InvalidRecord(f"{fields['warc-record-id']}: the block is not of {length} bytes")
    http, payload = _headers(rest[:-4], b"HTTP/")
    size, digest = int(http["content-length"]), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise InvalidRecord(f"{fields['warc-record-id']}: the payload does not match its length and digest")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": bare("warc-record-id"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
        "refers_to": bare("warc-refers-to"), "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload,
    }


def write_archive(out: io.IOBase, records: Iterator[bytes]) -> int:
    """Writes a dictionary frame, where the first records suffice to train one,
    and a frame for each record; returns the number of records."""
    first = [r for _, r in zip(range(TRAINING_RECORDS), records)]
    dictionary = None
    if len(first) == TRAINING_RECORDS:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:8192] for r in first])
        except zstandard.ZstdError:  # the samples have too little in common
            dictionary = None
    if dictionary is not None:
        body = zstandard.compress(dictionary.as_bytes())
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(body)) + body)
    packer = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for part in (first, records):
        for record in part:
            out.write(packer.compress(record))
            count += 1
    return count


def read_archive(source: io.IOBase) -> Iterator[dict]:
    """The records of an archive, one frame at a time."""
    data = source.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        body = source.read(struct.unpack("<I", data[4:])[0])
        if body[:4] == _ZSTD_FRAME:
            body = zstandard.decompress(body)
        if body[:4] != _ZSTD_DICTIONARY:
            raise InvalidRecord("the leading frame holds no dictionary")
        dictionary, data = zstandard.ZstdCompressionDict(body), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := source.read(1 << 20)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(1 << 20)):
                raise InvalidRecord("the archive ends within a frame")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield decode_record(b"".join(parts))


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """The records to write for pages. Of pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES``, that with the largest id is stored in full and the
    others as revisits of it; pages that share the largest id, or groups in
    which no page has an id, are all stored in full. A null payload is empty."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    own = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    large = own.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    kept = stored(large.groupBy("payload_digest").agg(F.max("page").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none")))
    revisit = (F.col("payload_bytes") >= LEAST_REVISIT_BYTES) & F.col("kept").isNotNull() & ~F.col("page").eqNullSafe(F.col("kept"))
    return own.join(kept, "payload_digest", "left").select(
        name(F.col("page")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, name(F.col("kept"))).alias("refers_to"), "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _open_store(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes the records (columns of ``RECORD``) as archives, one per task, to a
    folder that all executors share; returns the manifest: ``path``, ``records``."""
    folder = folder or new_folder(records.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (encode_record(dict(zip(_NAMES, row, strict=True))) for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        first = next(rows, None)
        if first is not None:
            store, root = _open_store(folder)
            store.create_dir(root)
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path, compression=None) as out:
                count = write_archive(out, (r for part in ([first], rows) for r in part))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    return stored(records.select(*_NAMES).mapInArrow(write, "path string, records bigint")).withColumn("folder", F.lit(folder))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records (columns of ``RECORD``) of the archives that a manifest lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, folder in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, _ = _open_store(folder)
                with store.open_input_stream(path, compression=None) as source:
                    rows, size = [], 0
                    for record in read_archive(source):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size > 1 << 24 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    files = archives.select("path", "folder")
    return files.repartition(max(1, archives.count()), "path").mapInArrow(read, RECORD)


_SCHEMA = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in _NAMES])


def page_of(record_id: Column) -> Column:
    """The page's id in the id of its record; null if the page had none."""
    return F.replace(record_id, F.lit("urn:page:"), F.lit("")).try_cast("bigint")
