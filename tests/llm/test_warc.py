"""Archives: round trip, revisits, and frames that stand on their own."""

from __future__ import annotations

import hashlib
import struct

import zstandard

from tidemark.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_with_odd_pages(spark, tmp_path):
    big = "<p>same page</p>\r\n\r\n" * 20
    pages = [(5, "http://a/%41 b\r\nX: y", big, "own"), (3, "http://b/", big, None), (9, None, big, ""),
             (1, "http://c/", "short", ""), (2, "", "short", ""), (4, "http://d/", None, ""), (6, "http://e/", "", ""),
             (None, "http://f/", "é" * 300_000, ""), (3, "http://b/", big, None)]
    write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "w"))
    rows = read_archives(spark, str(tmp_path / "w"), with_payload=True).collect()
    expected = []
    for page_id, url, html, _ in pages:
        payload = (html or "").encode()
        refers_to = 3 if html == big and page_id > 3 else None
        expected.append((page_id, url or None, "revisit" if refers_to else "response", refers_to, len(payload),
                         hashlib.sha256(payload).hexdigest(), None if refers_to else payload))
    order = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(map(tuple, rows), key=order) == sorted(expected, key=order)


def test_file_is_a_dictionary_and_single_records(spark, tmp_path):
    pages = spark.range(300).selectExpr("id page_id", "'http://a/' url", "repeat(concat('<p>page ', id, '</p>'), 50) html", "'' digest")
    write_archives(pages.coalesce(1), str(tmp_path / "w"))
    for file in (tmp_path / "w").glob("part-*"):
        data = file.read_bytes()
        magic, length = struct.unpack_from("<II", data)
        assert magic == DICTIONARY_MAGIC
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + length]))
        first = reader.decompressobj().decompress(data[8 + length + 8:])  # after the dictionary's empty frame
        assert first.startswith(b"WARC/1.1\r\n") and first.count(b"WARC/1.1") == 1


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).collect() == []
