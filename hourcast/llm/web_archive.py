"""Web pages in WARC files, with an index that is read first.

Writing: pages with equal payloads are found by digest. The one with the largest id is stored
whole, as a response; the others are revisits that refer to it and hold no payload. Each task
appends records, each compressed by itself, to files of its own. It reports where they begin
only once a file is closed, and the index is written from these reports. So a task that runs
again leaves a file that the index doesn't know, and never a wrong entry.

Reading starts from rows of the index, for instance those of one host. They are dealt out by
stretches of the files and sorted by offset, and neighbouring records are fetched by one read.

The files stand in a folder that all executors share and that pyarrow's file systems reach.

Odd input: a null html counts as an empty payload, which is a payload like any other. A null
url gives a record without a target. Pages that are equal in id and payload get a record each,
of the same type. Null ids come before all others; if all pages of a payload lack an id, they
are responses. An empty table gives an empty index. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import textbytes

FILE_BYTES = 1 << 30
#: A read fetches records up to this size together, and skips at most this much between them.
READ_BYTES = 4 << 20
SKIP_BYTES = 64 << 10
TASK_BYTES = 128 << 20
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
INDEX_SCHEMA = f"{_RECORD}, file string, offset long, length long"
_INDEX = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (field.split() for field in INDEX_SCHEMA.split(", "))])
_ID = "<urn:hourcast:page:{}>"  # in record ids, with the page's id
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _member(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None), f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _http_headers(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def _headers(kind: str, page_id: int | None, url: str | None, digest: str, date: str) -> dict[str, str | None]:
    return {
        "WARC-Type": kind,
        "WARC-Record-ID": _ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }


def _pack(date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every page as a compressed response: if pages must travel, they travel small."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in textbytes.slices(whole["html"]):
                batch = whole.slice(start, stop - start)
                sizes, digests, members = [], [], []
                for page_id, url, sha1, page in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    sizes.append(len(page))
                    digests.append(digest)
                    members.append(_member(_headers("response", page_id, url, digest, date), _http_headers(len(page)) + page))
                columns = [*batch.columns[:3], pa.array(digests, pa.string()), pa.array(sizes, pa.int64()), pa.array(members, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "sha1", "payload_digest", "payload_bytes", "member"])

    return pack


def _append(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the records of a task to files of its own and yields their index rows once a file is closed."""

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, name, at, rows = None, "", 0, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if out is None:
                name, at, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            member = row.pop("member")
            if row["record_type"] == "revisit":
                headers = _headers("revisit", row["page_id"], row["url"], row["payload_digest"], date)
                headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                headers["WARC-Refers-To"] = _ID.format(row["refers_to"])
                member = _member(headers, _http_headers(row["payload_bytes"]))
            out.write(member)
            rows.append(row | {"file": name, "offset": at, "length": len(member)})
            at += len(member)
            if at >= FILE_BYTES:
                out.close()
                out = None
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)

    return append


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``page_id``, ``url`` and ``html`` to ``archives`` and their index to ``index``, both under the new folder ``path``."""
    spark, date = pages.sparkSession, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = fs.FileSystem.from_uri(path)
    store.create_dir(f"{root}/archives")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.sha1(html).alias("sha1"), html.alias("html"))

    digests = pages.select("page_id", "sha1")
    repeated = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated.where("n > 1 and refers_to is not null").drop("n").write.parquet(f"{path}/repeated")
    revisits = digests.join(spark.read.parquet(f"{path}/repeated"), "sha1").where("not page_id <=> refers_to").distinct()
    revisits.select(F.col("page_id").alias("id"), F.col("sha1").alias("digest"), "refers_to").write.parquet(f"{path}/revisits")

    packed = pages.mapInArrow(_pack(date), "page_id long, url string, sha1 string, payload_digest string, payload_bytes long, member binary")
    revisits = spark.read.parquet(f"{path}/revisits")
    placed = packed.join(revisits, packed["page_id"].eqNullSafe(revisits["id"]) & (packed["sha1"] == revisits["digest"]), "left")
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    placed = placed.select("page_id", "url", kind.alias("record_type"), "refers_to", "payload_digest", "payload_bytes", "member")
    placed.mapInArrow(_append(f"{path}/archives", date), INDEX_SCHEMA).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record: what its headers say, and the file, offset and length to read it from."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int]]:
    """File, start, end and number of records of each read; places come sorted by file and offset."""
    at = 0
    while at < len(places):
        name, start, length = places[at]
        end, stop = start + length, at + 1
        while stop < len(places) and places[stop][0] == name and places[stop][1] - end <= SKIP_BYTES and sum(places[stop][1:]) - start <= READ_BYTES:
            end, stop = max(end, sum(places[stop][1:])), stop + 1
        yield name, start, end, stop - at
        at = stop


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix(_ID[:-3]).removesuffix(">")
    return int(number) if number else None


def parse_record(member: bytes) -> dict:
    """Headers and payload of one compressed record; a damaged payload raises an error."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    found = {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }
    if found["payload"] is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != found["payload_digest"]:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return found


def _fetch(folder: str, payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([*list(_INDEX)[:6], *([("payload", pa.binary())] if payloads else [])])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places, at = list(zip(*(column.to_pylist() for column in batch.columns), strict=True)), 0
            for name, start, end, count in read_ranges(places):
                with store.open_input_file(f"{root}/{name}") as file:
                    data = file.read_at(end - start, start)
                records = [parse_record(data[offset - start : offset - start + length]) for _, offset, length in places[at : at + count]]
                at += count
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    return fetch


def read_records(path: str, selected: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the ``selected`` rows of the index point to, read from the archives.

    Revisits have no payload; theirs is that of the page they refer to. Without ``payloads`` the
    column is left out, but the payloads are read and compared with their digests all the same.
    """
    spark = selected.sparkSession
    size = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    stretch = F.floor(F.col("offset") / F.lit(8 * READ_BYTES))
    places = selected.select("file", "offset", "length").repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
    return places.mapInArrow(_fetch(f"{path}/archives", payloads), _RECORD + (", payload binary" if payloads else ""))
