import random

from lakeforge.llm import warc
from lakeforge.llm.warc import digest, read_archives, write_archives

PAGES = "page_id long, url string, html string, size string"


def test_round_trip_with_marks_inside_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    rng = random.Random(4)
    inner = warc.record(99, "http://inner/", "2020-01-01T00:00:00Z", b"a whole record as text", None).decode()
    rows = [(i, f"http://host/{i}?q=é \r\n", rng.choice([f"<p>{i}</p>" * rng.randrange(60), inner * 2, "WARC/1.0\r\n" * 3, "same"]), "x")
            for i in range(300)]
    rows += [(1000, None, None, "x"), (1001, "u", "", "x"), (1002, "u", "é" * 3000, "x")]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    for least in (0, 10):
        folder = f"{tmp_path}/{least}"
        found = read_archives(write_archives(pages, folder, "2020-01-01T00:00:00Z", least), folder).collect()
        last = {}
        for page_id, _, html, _ in rows:
            last[html or ""] = max(page_id, last.get(html or "", -1))
        expected = []
        for page_id, _, html, _ in rows:
            payload = (html or "").encode()
            first = last[html or ""] if len(payload) >= least else page_id
            expected.append((page_id, len(payload), digest(payload), "response" if first == page_id else "revisit",
                             None if first == page_id else first))
        assert sorted(map(tuple, found)) == sorted(expected)


def test_no_pages_and_pages_without_id(spark, tmp_path):
    none = write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/none", "2020-01-01T00:00:00Z")
    assert read_archives(none, f"{tmp_path}/none").count() == 0
    unnamed = write_archives(spark.createDataFrame([(None, None, "a", "x")], PAGES), f"{tmp_path}/one", "2020-01-01T00:00:00Z")
    assert [tuple(r) for r in read_archives(unnamed, f"{tmp_path}/one").collect()] == [(None, 1, digest(b"a"), "response", None)]
