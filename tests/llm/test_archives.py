"""WARC archives give every page back: size, digest and the page whose payload it repeats."""

from __future__ import annotations

import base64
import glob
import hashlib
import os

import pytest

from pocketyield.llm import warc
from pocketyield.plans.storage import write_table

DATE = "2024-01-01T00:00:00Z"


# Made-up pages: empty, long, repeated, with text that reads like an archive or ends in line breaks.
LONG = "é WARC/1.1 日本\r\n\r\n" * 5000
PAGES = [
    (1, "http://a.example/", "same"), (2, None, "same"), (9, "http://WARC/1.1\r\n/x", "same"), (3, "u", ""), (4, "u", None),
    (5, "u", LONG), (6, "u", LONG), (7, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n"), (8, "u", "x\r\n\r\n\r\n"),
    (10, "u", "twice"), (10, "u", "twice"), (None, "u", "same"), (None, "u", "nobody else"), (11, "u", "WARC/1.1" * 3),
]


def archive(spark, folder, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    chunks = write_table(warc.page_chunks(pages, chunk_bytes=1000), os.path.join(folder, "chunks"))
    warc.write_archive(chunks, os.path.join(folder, "warc"), DATE, **options)
    return warc.read_payloads(spark, os.path.join(folder, "warc"))


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back_whole(spark, tmp_path, least):
    found = sorted(map(repr, map(tuple, archive(spark, tmp_path, PAGES, least_bytes=least).collect())))
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        holder = max((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        refers_to = holder if len(data) >= least and page != holder else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, len(data), digest, "response" if refers_to is None else "revisit", refers_to))
    assert found == sorted(map(repr, expected))


def test_records_follow_the_format(spark, tmp_path):
    archive(spark, tmp_path, PAGES, compression="none")
    held = 0
    for path in glob.glob(os.path.join(tmp_path, "warc", "part-*")):
        with open(path, "rb") as file:
            # Read by the lengths that the headers give, without looking for the next version.
            while line := file.readline():
                assert line == b"WARC/1.1\r\n"
                fields = dict(f.rstrip(b"\r\n").split(b": ", 1) for f in iter(file.readline, b"\r\n"))
                block = file.read(int(fields[b"Content-Length"]))
                assert file.read(4) == b"\r\n\r\n" and fields[b"WARC-Date"] == DATE.encode()
                held += len(block.split(b"\r\n\r\n", 1)[1] if fields[b"WARC-Type"] == b"response" else block)
    assert held == sum({h: len((h or "").encode()) * (2 if h == "twice" else 1) for _, _, h in PAGES}.values())


def test_damage_is_noticed_and_empty_tables_give_no_rows(spark, tmp_path):
    archive(spark, tmp_path, [(1, "u", "some text")], compression="none")
    damaged = spark.read.text(os.path.join(tmp_path, "warc"), wholetext=True).first()[0].replace("some text", "same text")
    spark.createDataFrame([(damaged,)], "value string").write.option("lineSep", "\r\n").text(os.path.join(tmp_path, "damaged"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_payloads(spark, os.path.join(tmp_path, "damaged")).collect()
    assert archive(spark, os.path.join(tmp_path, "none"), []).isEmpty()
