"""Archives: an exact round trip, shared payloads, and odd pages."""

import hashlib

from gaugeflow.llm.shared import run_folder
from gaugeflow.llm.warc import parsed, read_archive, read_pages, write_pages


def test_round_trip(spark):
    big = "<p>é shared</p>" * 100
    pages = [(1, "http://a/ b\r\nx", big), (2, None, big), (3, "http://c", big + "!"), (4, "u", None),
             (5, "u", ""), (6, "u", "small"), (7, "u", "small"), (None, "u", big), (8, "u", big),
             (8, "u", big), (9, "u", "y" * 3_000_000), (-10, "u", "\r\n\r\n" * 300)]
    pages += [(i, f"http://site/{i}", f"<html><body>{'text ' * (i % 50)}{i}</body></html>")
              for i in range(100, 2000)]
    table = spark.createDataFrame([(*p, "clash") for p in pages],
                                  "page_id long, url string, html string, digest string")
    folder = run_folder(spark, "warc")
    names = write_pages(table, folder)
    got = sorted(map(tuple, read_pages(spark, folder, names).collect()), key=str)
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        shared = page_id in (1, 2)
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(),
                     "revisit" if shared else "response", 8 if shared else None))
    assert got == sorted(want, key=str)
    stored = [parsed(r)["payload"].decode() for n in names for r in read_archive(f"{folder}/{n}")]
    assert sorted(x for x in stored if x) == sorted(
        h for i, _, h in pages if h and i not in (1, 2))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    folder = run_folder(spark, "warc")
    assert read_pages(spark, folder, write_pages(empty, folder)).count() == 0
