"""Archives: round trip, members that can be read alone, and broken files."""

from __future__ import annotations

import gzip
import json

import pytest

from scadalake import storage
from scadalake.llm import warc
from scadalake.llm.files import open_folder

SCHEMA = "page_id long, url string, html string, key string"
ROWS = [
    (1, "http://a.example/ü?q=1 2", "<p>é</p>", "x"),
    (2, None, None, "x"),
    (3, "http://a.example/\r\nWARC-Type: x", "", "x"),
    (4, "http://a.example/4", "<p>é</p>", "x"),
    (5, "http://a.example/5", "\r\n\r\nWARC/1.1\r\n\r\n" * 3, "x"),
    (6, "http://a.example/6", "long " * 700_000, "x"),
    (7, "http://a.example/7", "<p>é</p>", "x"),
]


def test_round_trip_with_revisits(spark):
    pages = warc.mark_revisits(spark.createDataFrame(ROWS, SCHEMA))
    with storage.scratch(spark) as scratch:
        streams = scratch.table(warc.write_archives(pages, scratch.location("streams")), "streams")
        index = scratch.table(warc.normalise(streams, scratch.location("records")), "index")
        rows = {row.key: row for row in warc.read_records(index).collect()}
        place = index.orderBy("archive", "offset").collect()[-1]
        files, path = open_folder(place.archive)
        with files.open_input_file(path) as archive:
            assert gzip.decompress(archive.read_at(place.length, place.offset)).startswith(b"WARC/1.1\r\n")
        with files.open_input_stream(f"{path}.index.jsonl") as sidecar:
            assert json.loads(sidecar.read().splitlines()[-1])["offset"] == place.offset
    assert {key: row.refers_to for key, row in rows.items()} == {1: 7, 2: 3, 3: None, 4: 7, 5: None, 6: None, 7: None}
    for key, _, html, _ in ROWS:
        payload = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert rows[key].record_type == ("response" if rows[key].refers_to is None else "revisit")


def test_small_payloads_can_be_stored_each_time(spark):
    rows = warc.mark_revisits(spark.createDataFrame(ROWS, SCHEMA), least_bytes=1).collect()
    assert {row.page_id for row in rows if row.refers_to is not None} == {1, 4}


def test_broken_archive_is_an_error(spark, tmp_path):
    whole = gzip.compress(warc._record(1, None, b"x" * 50_000, None, "2024-01-01T00:00:00Z"), 0)
    (tmp_path / "cut.warc.gz").write_bytes(whole[:20_000])
    archives = spark.createDataFrame([(f"{tmp_path}/cut.warc.gz",)], "archive string")
    with pytest.raises(Exception, match="cut.warc.gz: the archive ends within"):
        warc.normalise(archives, f"{tmp_path}/new").collect()


def test_empty_table(spark):
    pages = warc.mark_revisits(spark.createDataFrame([], SCHEMA))
    with storage.scratch(spark) as scratch:
        streams = scratch.table(warc.write_archives(pages, scratch.location("streams")), "streams")
        assert warc.read_records(warc.normalise(streams, scratch.location("records"))).collect() == []


def test_pages_without_a_key_and_repeated_rows(spark):
    rows = [(None, None, "same", "x"), (None, "http://a.example/", "same", "x"), (1, None, "same", "x"), (2, None, "same", "x"), (2, None, "same", "x")]
    pages = warc.mark_revisits(spark.createDataFrame(rows, SCHEMA))
    with storage.scratch(spark) as scratch:
        streams = scratch.table(warc.write_archives(pages, scratch.location("streams")), "streams")
        found = warc.read_records(warc.normalise(streams, scratch.location("records"))).collect()
    assert sorted(((row.key, row.refers_to) for row in found), key=str) == [(1, 2), (2, None), (2, None), (None, None), (None, None)]
