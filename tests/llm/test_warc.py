import gzip

import pytest

from eventkit.llm import warc

LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20_000
PAGES = [
    (5, "http://a.example/x y\r\nInjected: 1", "same"),
    (3, None, "same"),
    (3, "http://a.example/again", "other"),
    (9, "http://b.example/ü", "same"),
    (1, "", None),
    (2, "http://c.example", ""),
    (None, "http://d.example", "same"),
    (10**12, "http://e.example", LONG),
    (-4, "http://f.example", "x"),
]


def written(spark, folder, rows, **options):
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, shard string")
    warc.write_archives(pages, f"file://{folder}", **{"shards": 4} | options)
    return warc.read_archives(spark, f"file://{folder}").collect()


def test_pages_come_back(spark, tmp_path):
    found = written(spark, tmp_path / "a", PAGES)
    assert len(found) == len(PAGES)
    payload = {(page_id, warc.payload_digest((html or "").encode())): html or "" for page_id, _, html in PAGES}
    for r in found:
        html = payload[r.page_id, r.payload_digest]
        assert r.payload_bytes == len(html.encode()) and r.payload == (html if r.record_type == "response" else None)
    assert sorted((r.page_id, r.refers_to) for r in found if r.record_type == "revisit") == [(2, 1), (5, 3), (9, 3)]
    assert {r.url for r in found if r.page_id == 5} == {"http://a.example/x%20y%0D%0AInjected:%201"}


def test_small_payloads_are_not_revisited(spark, tmp_path):
    found = written(spark, tmp_path / "a", PAGES, least_revisit_bytes=1)
    assert sorted(r.page_id for r in found if r.record_type == "revisit") == [5, 9]


def test_files_are_the_same_each_time_and_roll_by_size(spark, tmp_path):
    rows = [(k, f"http://a.example/{k}", f"page {k % 40} " * 50) for k in range(200)]
    written(spark, tmp_path / "a", rows, file_bytes=2000)
    written(spark, tmp_path / "b", rows[::-1], file_bytes=2000)
    one, other = ({p.name: p.read_bytes() for p in (tmp_path / x).glob("*.warc.gz")} for x in "ab")
    assert one == other and len(one) > 8
    assert all(len(data) < 3000 for data in one.values())
    ids = [r["warc-record-id"] for name in sorted(one) for r, _ in warc.records(gzip.open(tmp_path / "a" / name))]
    assert ids == [f"<urn:page:{k}>" for k in range(200)]


def test_damage_is_noticed(spark, tmp_path):
    written(spark, tmp_path / "a", PAGES[:1])
    (file,) = (tmp_path / "a").glob("*.warc.gz")
    file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"same", b"sane")))
    with pytest.raises(Exception, match="damaged"):
        warc.read_archives(spark, f"file://{tmp_path / 'a'}").collect()


def test_no_pages(spark, tmp_path):
    assert written(spark, tmp_path / "a", []) == []


def test_ids_far_apart_and_one_far_outlier(spark, tmp_path):
    ids = [-(2**63), *range(2000), 2**63 - 1]
    found = written(spark, tmp_path / "a", [(k, None, f"page {k}") for k in ids])
    assert sorted(r.page_id for r in found) == ids
    sizes = [r.records for r in spark.read.json(f"file://{tmp_path}/a/manifest").collect()]
    assert len(sizes) == 4 and max(sizes) < 700
