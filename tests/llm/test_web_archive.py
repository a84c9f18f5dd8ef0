"""Pages written to WARC files and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import defaultdict

from hourcast.llm import web_archive

SCHEMA = "page_id long, url string, html string, file string"


def expected_records(rows):
    pages = defaultdict(list)
    for page_id, _, html, *_ in rows:
        pages[html or ""].append(page_id)
    out = []
    for html, ids in pages.items():
        data = html.encode()
        first = max((i for i in ids if i is not None), default=None)
        for i in ids:
            again = first is not None and i != first
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            out.append((i, len(data), digest, "revisit" if again else "response", first if again else None, None if again else data))
    return sorted(out, key=str)


def written(spark, rows, folder):
    path = os.path.join(folder, "pages")
    web_archive.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    return path


def as_rows(records):
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    return sorted((tuple(bytes(row[n]) if n == "payload" and row[n] is not None else row[n] for n in names) for row in records.collect()), key=str)


def test_pages_come_back_whole(spark, scratch_dir):
    rows = [(k, f"http://host/{k}", f"<p>page {k % 40}</p>\r\n\r\n" * (k % 7), "x") for k in range(200)]
    rows += [(500, None, None, "x"), (501, "http://a b/\r\nHost: c", "ünï\x00", "x"), (502, "", "<p>" * 3_000_000, "x")]
    rows += [(7, "http://again", rows[7][2], "x"), (None, "u", "only here", "x"), (None, "u", rows[3][2], "x")]
    path = written(spark, rows, scratch_dir)
    index = web_archive.read_index(spark, path)
    assert as_rows(web_archive.read_records(path, index)) == expected_records(rows)
    chosen = index.where("page_id % 20 = 3")
    found = web_archive.read_records(path, chosen, payloads=False)
    assert "payload" not in found.columns
    assert sorted(row["page_id"] for row in found.collect()) == list(range(3, 200, 20))


def test_archives_are_plain_warc_files(spark, scratch_dir):
    rows = [(k, f"http://host/{k}", f"page {k % 3}", None) for k in range(9)]
    path = written(spark, rows, scratch_dir)
    data = b"".join(gzip.open(os.path.join(path, "archives", name)).read() for name in os.listdir(os.path.join(path, "archives")))
    assert data.count(b"WARC/1.1\r\n") == 9 and data.count(b"WARC-Type: revisit\r\n") == 6
    assert data.endswith(b"\r\n\r\n")


def test_neighbouring_records_share_a_read():
    gap, size = web_archive.SKIP_BYTES, web_archive.READ_BYTES
    places = [("a", 0, 10), ("a", 10, 10), ("a", 20 + gap, 10), ("a", 31 + 2 * gap, 10), ("b", 0, size + 5), ("b", size + 5, 1)]
    assert list(web_archive.read_ranges(places)) == [("a", 0, 30 + gap, 3), ("a", 31 + 2 * gap, 41 + 2 * gap, 1), ("b", 0, size + 5, 1), ("b", size + 5, size + 6, 1)]


def test_no_pages(spark, scratch_dir):
    path = written(spark, [], scratch_dir)
    assert web_archive.read_records(path, web_archive.read_index(spark, path)).count() == 0
