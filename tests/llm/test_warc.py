import hashlib
import random

import zstandard

from pricetrail.llm.warc import DICTIONARY_FRAME, archive_pages, write_archives
from pricetrail.sources import workspace


def check(pages):
    rows = pages.select("page_id", "html").collect()
    least = {}
    for r in rows:
        if len((r["html"] or "").encode()) >= 100 and r["page_id"] is not None:
            least[r["html"]] = min(r["page_id"], least.get(r["html"], r["page_id"]))
    expected = []
    for r in rows:
        data, first = (r["html"] or "").encode(), least.get(r["html"])
        revisit = first is not None and first != r["page_id"]
        expected.append((r["page_id"], len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None, None if revisit else data))
    found = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]) or (b"" if r["payload"] is not None else None))
             for r in archive_pages(pages).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_odd_pages(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    check(spark.createDataFrame([
        (1, None, None), (2, "http://a/\r\nWARC-Type: revisit", ""), (3, "http://b/ c", page), (9, "http://b/d", page), (9, "http://b/d", page), (None, "x", page), (None, None, "other" * 30),
        (4, "u", "short"), (5, "u", "short"), (6, "u", "long " * 500_000),
    ], "page_id long, url string, html string"))
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_start_with_their_dictionary(spark):
    pick = random.Random(1)
    words = [f"word{i}" for i in range(2000)]
    rows = [(i, f"http://a/{i}", " ".join(pick.choices(words, k=300))) for i in range(1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    check(pages)
    folder = workspace.new_lake(spark, "warc")
    for r in write_archives(pages, folder).collect():
        data = open(r["path"].removeprefix("file:"), "rb").read()
        assert int.from_bytes(data[:4], "little") == DICTIONARY_FRAME
        size = int.from_bytes(data[4:8], "little")
        shared = zstandard.ZstdCompressionDict(data[8:8 + size])
        first = zstandard.ZstdDecompressor(dict_data=shared).decompressobj().decompress(data[8 + size:])
        assert first.startswith(b"WARC/1.1\r\n") and first.endswith(b"\r\n\r\n")
