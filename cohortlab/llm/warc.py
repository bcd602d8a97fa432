"""Web archives: writing gzip-per-record WARC files and reading them back in parallel splits.

Files are opened through ``pyarrow.fs``, so the folder may be a local or mounted path or any store that pyarrow knows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.batches import text_slices

SPLIT_BYTES = 32 * 1024 * 1024
MAX_READ_TASKS = 100_000  # beyond this many ranges, a task reads several
READ_BYTES = 4 * 1024 * 1024
FEED_BYTES = 64 * 1024
GZIP_MAGIC = b"\x1f\x8b\x08"
HEAD_BYTES = 4096  # how much of a candidate member is read to see whether a record starts there
BATCH_BYTES = 8_000_000

RECORD_COLUMNS = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
_RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it for a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, id_column: str, payload_column: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the row that keeps the payload a row repeats, null where the row keeps its own.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id keeps it. Only ids and
    digests are grouped, so a payload that a third of all rows share is no more than a count to merge.
    """
    payload = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8")
    keyed = pages.withColumn("_digest", F.unhex(F.sha1(payload)))
    keepers = (
        keyed.where(F.length(payload) >= least_bytes)
        .groupBy("_digest")
        .agg(F.max(id_column).alias("_keeper"), F.count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )
    joined = keyed.join(keepers, "_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col(id_column) != F.col("_keeper"), F.col("_keeper"))).drop("_digest", "_keeper")


def _record(record_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC/1.1 record as a gzip member. A revisit carries no payload, but the full payload's digest and length."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:row:{record_id}>",
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        **({"WARC-Refers-To": f"<urn:row:{refers_to}>"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(body)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + http + body + b"\r\n\r\n") + squeeze.flush()


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record per row and return the manifest: file and bytes, one row per archive file.

    Payloads are UTF-8; null ones are empty. A null id becomes an empty record id. ``refers_to``, where the rows have
    it, makes a row a revisit. Each attempt of a task writes a file of its own, so a lost or repeated task leaves files
    that no manifest names. The manifest is lazy: save it once, then read the files it lists.
    """
    refers = F.col("refers_to") if "refers_to" in pages.columns else F.lit(None)
    rows = pages.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"),
        F.coalesce(F.col(url_column), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
        refers.cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = filesystem(folder)
        path, size, out = f"{top}/{uuid.uuid4().hex}.warc.gz", 0, None
        for part in text_slices(batches, "payload"):
            if out is None:
                store.create_dir(top, recursive=True)
                out = store.open_output_stream(path, compression=None)
            for row in part.to_pylist():
                size += out.write(_record(row["id"], row["url"], row["payload"].encode(), row["refers_to"]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path.rpartition("/")[2]], "bytes": [size]})

    return rows.mapInArrow(write, "file string, bytes long")


class _Blocks:
    """A file's bytes at any place, read in large blocks."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.size, self.start, self.block = source, source.size(), 0, b""

    def at(self, place: int, size: int) -> bytes:
        size = min(size, self.size - place)
        if place < self.start or place + size > self.start + len(self.block):
            self.source.seek(place)
            self.start, self.block = place, self.source.read(max(size, READ_BYTES))
        return self.block[place - self.start : place - self.start + size]


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member that decodes to a WARC header begins here."""
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/")
    except zlib.error:
        return False


def read_members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded records whose gzip member starts in [start, end); the last may run past the end."""
    blocks, place = _Blocks(source), start
    while place < min(end, blocks.size):
        head = blocks.at(place, HEAD_BYTES)
        if not _starts_record(head):
            found = head.find(GZIP_MAGIC, 1)
            # the last bytes may be the beginning of a magic number
            place += found if found > 0 else max(1, len(head) - len(GZIP_MAGIC) + 1)
            continue
        member, pieces, after = zlib.decompressobj(31), [], place
        while not member.eof:
            fed = blocks.at(after, FEED_BYTES)
            if not fed:
                raise EOFError(f"the record that starts at byte {place} is cut off")
            pieces.append(member.decompress(fed))
            after += len(fed)
        place = after - len(member.unused_data)
        yield b"".join(pieces)


def parse_record(data: bytes) -> dict:
    """Fields of one record. A response's digest and length are taken from the payload that was read."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    bare = lambda name: fields[name].removeprefix("<urn:row:").removesuffix(">") if name in fields else None
    return {
        "record_id": bare("WARC-Record-ID") or None,
        "record_type": fields["WARC-Type"],
        "target_uri": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
        "refers_to": bare("WARC-Refers-To"),
        "payload_bytes": length if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_warc(manifest: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """Read the archive files of a manifest, one row per record.

    Files are cut into byte ranges that are read in parallel, so one huge archive is many tasks. A range scans for gzip
    members, accepts those that decode to a record header, and owns the records that start inside it.
    """
    cuts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))
    ranges = manifest.where("bytes > 0").select("file", F.explode(cuts).alias("start"))
    ranges = ranges.repartition(min(max(1, ranges.count()), MAX_READ_TASKS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = filesystem(folder)
        rows, held = [], 0
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(f"{top}/{part['file']}") as source:
                    for data in read_members(source, part["start"], part["start"] + split_bytes):
                        rows.append(parse_record(data))
                        held += len(data)
                        if not with_payload:
                            rows[-1]["payload"] = None
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return ranges.mapInArrow(read, RECORD_COLUMNS)
