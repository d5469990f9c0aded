"""Web archives as seekable Zstandard bundles.

Records are WARC 1.1.  A file groups them into frames that can be decompressed
by themselves and ends in a seek table (a skippable frame, so ordinary tools
read the file too).  An index table maps each record to its file, frame and
offset within the decompressed frame.  A page whose payload was already
archived becomes a revisit record that refers to the one full copy.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator
from struct import Struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.files import create_file, locate

FRAME_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable Zstandard format
_TABLE_HEAD, _TABLE_FOOT = Struct("<2I"), Struct("<IBI")


class BundleWriter:
    """Writes records into independently compressed frames, and a seek table at the end."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.frame, self.frames = bytearray(), []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Appends a record; returns its frame and its offset in that frame."""
        if self.frame and len(self.frame) + len(record) > self.frame_bytes:
            self._flush()
        place = len(self.frames), len(self.frame)
        self.frame += record
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.frames.append((len(packed), len(self.frame)))
        self.out.write(packed)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self._flush()
        table = np.array(self.frames, dtype="<u4").tobytes()
        self.out.write(_TABLE_HEAD.pack(_SKIPPABLE, len(table) + _TABLE_FOOT.size))
        self.out.write(table + _TABLE_FOOT.pack(len(self.frames), 0, _SEEKABLE))
        self.out.close()


def read_frame(source, frame: int) -> bytes:
    """Decompresses one frame of an open bundle, found through its seek table."""
    size = source.size()
    source.seek(size - _TABLE_FOOT.size)
    count, _, magic = _TABLE_FOOT.unpack(source.read(_TABLE_FOOT.size))
    if magic != _SEEKABLE:
        raise ValueError("no seek table")
    source.seek(size - _TABLE_FOOT.size - 8 * count)
    sizes = np.frombuffer(source.read(8 * count), dtype="<u4").reshape(-1, 2)[:, 0].astype(np.int64)
    source.seek(int(sizes[:frame].sum()))
    return zstandard.ZstdDecompressor().decompress(source.read(int(sizes[frame])))


def _name(record_id: int) -> str:
    return f"<urn:page:{record_id}>"


def warc_record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, first: int, date: str) -> bytes:
    """A response record, or a revisit of record ``first`` when ``payload`` is None."""
    # The captured HTTP head is part of both kinds and tells the payload's full size.
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = [("WARC-Type", "response")]
    if payload is None:
        kind = [("WARC-Type", "revisit"), ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _name(first))]
    fields = [
        *kind,
        ("WARC-Record-ID", _name(page_id)),
        ("WARC-Date", date),
        *([("WARC-Target-URI", "".join(url.split()))] if url else []),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block) + len(payload or b""))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + (payload or b"") + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], int, bytes]:
    """Header fields, payload size as captured, and payload of the record at ``at``."""
    body = data.index(b"\r\n\r\n", at) + 4
    lines = data[at : body - 4].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    block = data[body : body + int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    return fields, size, payload


def archive_pages(
    df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Writes a record per row and returns the index: ``id``, ``file``, ``frame`` and ``at``.

    Of rows with equal payloads the one with the largest id is stored in full,
    the others revisit it.  A null payload counts as empty.  Ids are whole
    numbers and unique.  The index is stored under ``folder``; only files that it
    names belong to the archive.  An empty table gives an empty index, and other
    columns are ignored.
    """
    spark = df.sparkSession
    payload = F.encode(F.coalesce(df[payload_col], F.lit("")), "UTF-8")
    rows = df.select(df[id_col].cast("long").alias("id"), df[url_col].alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    firsts = rows.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    placed = rows.join(firsts.drop("copies"), "digest", "left").select(
        "id", "url", F.when(F.col("id") < F.col("first"), None).otherwise(F.col("payload")).alias("payload"), "size", "digest", "first"
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512).to_pylist()
                if writer is None:
                    file, out = create_file(f"{folder}/archive", ".warc.zst")
                    writer = BundleWriter(out)
                places = []
                for r in rows:
                    digest = base64.b32encode(bytes.fromhex(r["digest"])).decode()
                    record = warc_record(r["id"], r["url"], r["payload"], r["size"], digest, r["first"], date)
                    frame, at = writer.add(record)
                    places.append({"id": r["id"], "file": file, "frame": frame, "at": at})
                yield pa.RecordBatch.from_pylist(places)
        if writer:
            writer.close()

    placed.mapInArrow(write, "id long, file string, frame long, at long").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records that ``index`` lists (all of an archive's, or any selection).

    Returns ``id``, ``record_type``, ``payload_bytes``, ``payload_digest`` (of a
    response: computed from the bytes read), ``refers_to`` and ``payload``; a
    revisit has no payload of its own.
    """

    def read(rows: pa.Table) -> pa.Table:
        fs, inner = locate(rows["file"][0].as_py())
        with fs.open_input_file(inner) as source:
            data = read_frame(source, rows["frame"][0].as_py())
        found = []
        for page_id, at in zip(rows["id"].to_pylist(), rows["at"].to_pylist()):
            fields, size, payload = parse_record(data, at)
            revisit = fields["WARC-Type"] == "revisit"
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            first = fields.get("WARC-Refers-To", "").strip("<>").rpartition(":")[2]
            found.append((
                page_id, fields["WARC-Type"], size if revisit else len(payload),
                fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest,
                int(first) if revisit else None, None if revisit else payload,
            ))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    names = ["id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    # A group is one frame.  The rows are small but what they name is not, so the number of tasks follows the frames.
    frames = index.select("file", "frame").distinct().count()
    spread = index.repartition(frames // 16 + 1, "file", "frame")
    return spread.groupBy("file", "frame").applyInArrow(
        read,
        "id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )
