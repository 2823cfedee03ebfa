"""Web archives packed in ZIP files, read by ranges without unpacking them.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, in which every
WARC record is a gzip member of its own, and ``indexes/index.cdxj``, with one line per record
that tells its place.  The reader finds the directory at the end of the package, follows its
ZIP64 form where sizes need it, and reads only the index and then runs of records.

Files are reached through Arrow file systems, so packages can lie in any store with a URI.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.session import checkpointed, ship_package

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
#: Records are read in runs of about this many bytes.
RUN_BYTES = 4 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _header(text: str) -> str:
    return text.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _unheader(text: str) -> str:
    return text.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip-compressed WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}"]
    if page_id is not None:
        lines.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if revisit:
        lines.append(f"WARC-Profile: {_PROFILE}")
        if refers_to is not None:
            lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines += [
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The fields of ``_RECORDS`` from one uncompressed WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
    ids = [fields.get(name) for name in ("WARC-Record-ID", "WARC-Refers-To")]
    own, other = (None if x is None else int(x.removeprefix("<urn:page:").rstrip(">")) for x in ids)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind, url = fields["WARC-Type"], fields.get("WARC-Target-URI")
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in the record of page {own}")
    return own, None if url is None else _unheader(url), kind, other, size, digest, payload if kind == "response" else None


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of every stored member, from the central directory at the end of the file."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    entries, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        file.seek(struct.unpack("<8xQ4x", locator)[0])
        entries, length, start = struct.unpack("<32xQQQ", file.read(56))
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(entries):
        method, packed, full, name_length, extra_length, comment_length, offset = struct.unpack(
            "<10xH8xIIHHH8xI", directory[at : at + 46]
        )
        name = directory[at + 46 : at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:  # ZIP64: only the values that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + n :]
        at += 46 + name_length + extra_length + comment_length
        if method == 0:
            file.seek(offset)
            names = struct.unpack("<26xHH", file.read(30))  # the local header has extra fields of its own
            members[name] = (offset + 30 + sum(names), full)
    return members


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one package per partition of ``page_id, url, payload, refers_to, revisit`` into the folder.

    Returns the ``path`` of each.  A repeated task writes a file of its own, and only the
    paths of finished tasks are returned.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path = None
        for batch in batches:
            if batch.num_rows and path is None:
                store.create_dir(base, recursive=True)
                path, index, offset = f"{base}/{uuid.uuid4().hex}.wacz", io.StringIO(), 0
                sink = store.open_output_stream(path)
                package = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
                data = package.open(DATA_MEMBER, "w", force_zip64=True)
            for i in range(batch.num_rows):
                record = warc_record(*(column[i].as_py() for column in batch.columns))
                data.write(record)
                index.write(json.dumps({"offset": offset, "length": len(record)}) + "\n")
                offset += len(record)
        if path is not None:
            data.close()
            package.writestr(INDEX_MEMBER, index.getvalue())
            package.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    ship_package(pages.sparkSession)
    return checkpointed(pages.select("page_id", "url", "payload", "refers_to", "revisit").mapInArrow(run, "path string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the packages at ``path``: ids, url, type, size and digest of the payload, and its bytes.

    Indexes are read first; runs of records are then dealt over all tasks.
    """

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_file(path) as file:
                    members = zip_members(file)
                    start, size = members[INDEX_MEMBER]
                    file.seek(start)
                    places = [json.loads(line) for line in file.read(size).splitlines()]
                base, runs = members[DATA_MEMBER][0], []
                for place in places:
                    if not runs or runs[-1][1] >= RUN_BYTES:
                        runs.append([base + place["offset"], 0])
                    runs[-1][1] += place["length"]
                yield pa.RecordBatch.from_pydict(
                    {"path": [path] * len(runs), "start": [r[0] for r in runs], "size": [r[1] for r in runs]}
                )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with store.open_input_file(path) as file:
                    file.seek(start)
                    data = file.read(size)
                rows = []
                while data:
                    member = zlib.decompressobj(31)
                    rows.append(parse_record(member.decompress(data) + member.flush()))
                    data = member.unused_data
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=f.type) for values, f in zip(zip(*rows, strict=True), _RECORDS, strict=True)],
                    schema=_RECORDS,
                )

    ship_package(archives.sparkSession)
    runs = checkpointed(archives.mapInArrow(locate, "path string, start long, size long"))
    # The rows are tiny but stand for much reading, so the number of tasks follows their count.
    count, cores = runs.count(), archives.sparkSession.sparkContext.defaultParallelism
    return runs.repartition(max(1, min(count, 4 * cores), count // 16), "path", "start").mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Prepares ``page_id, url, html`` for writing: of equal payloads the largest ``page_id`` is kept, others refer to it.

    Null html counts as empty; payloads under ``least_bytes`` are always kept.  A null id
    refers to the others' largest.  Rows that repeat the kept id are kept too.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    repeated = (
        full.where(F.octet_length("payload") >= least_bytes)
        .groupBy("same")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("same", "kept")
    )
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    return full.join(repeated, "same", "left").select(
        "page_id", "url", "payload", F.when(revisit, F.col("kept")).alias("refers_to"), revisit.alias("revisit")
    )
