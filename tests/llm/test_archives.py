"""Archives of web pages: an exact round trip, the same files each time; the pages are made up for the tests."""

import gzip
import io
import os

import pytest

from ledgerflow.llm import archives

PAGE = "page_id long, url string, html string, shard long, digest string, is_page int"


def pages(spark, rows, tasks=3):
    return spark.createDataFrame([(*row, 5, "x", 9) for row in rows], PAGE).repartition(tasks)


SHARED = "<p>Same on many pages</p>"
ODD = [
    (1, "http://a.example/1", SHARED), (2, None, SHARED), (3, "http://a.example/x y\r\nz", None), (4, "", ""),
    (5, "http://a.example/é", "漢字 \U0001f600 é\r\n\r\nWARC/1.1"), (6, "u", "x" * 300_000), (9, "http://a.example/9", SHARED),
    (None, "http://a.example/n", SHARED), (None, "v", "only here"), (7, "w", "twice"), (7, "w", "twice"),
]


def test_pages_come_back_whole(spark, scratch):
    folder = f"{scratch}/archive"
    archives.write_archives(pages(spark, ODD), folder)
    rows = archives.read_archives(spark, folder).collect()
    types = sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in rows), key=str)
    expected = [(1, "revisit", 9), (2, "revisit", 9), (3, "revisit", 4), (4, "response", None), (5, "response", None)]
    expected += [(6, "response", None), (9, "response", None), (7, "response", None), (7, "response", None)]
    expected += [(None, "revisit", 9), (None, "response", None)]
    assert types == sorted(expected, key=str)
    payloads = {r["page_id"]: bytes(r["payload"]).decode() for r in rows if r["payload"] is not None}
    assert payloads == {4: "", 5: ODD[4][2], 6: ODD[5][2], 9: SHARED, 7: "twice", None: "only here"}
    sizes = {r["page_id"]: r["payload_bytes"] for r in rows}
    assert sizes[1] == len(SHARED) and sizes[3] == 0
    assert {r["url"] for r in rows if r["page_id"] in (2, 3)} == {None, "http://a.example/x%20y%0D%0Az"}


def test_the_same_pages_give_the_same_files(spark, scratch):
    rows = [(n, f"http://b.example/{n}", os.urandom(300).hex()) for n in range(200)]
    contents = []
    for run, tasks in enumerate((1, 7)):
        folder = f"{scratch}/run{run}"
        archives.write_archives(pages(spark, rows, tasks), folder, shard_bytes=40_000, roll_bytes=8_000)
        names = sorted(n for n in os.listdir(folder) if n.endswith(".warc.gz"))
        assert names == [r["name"] for r in archives.read_manifest(spark, folder).orderBy("name").collect()]
        contents.append({name: open(f"{folder}/{name}", "rb").read() for name in names})
    assert contents[0] == contents[1]
    assert len({name.split("-")[1] for name in contents[0]}) == 3
    assert all(len(data) < 9_000 for data in contents[0].values())
    first = [r["page_id"] for name in sorted(contents[0]) for r in archives.records_of(io.BytesIO(gzip.decompress(contents[0][name])))]
    assert first == list(range(200))


def test_small_payloads_may_be_written_each_time(spark, scratch):
    archives.write_archives(pages(spark, ODD), f"{scratch}/each", revisit_from=100)
    assert {r["record_type"] for r in archives.read_archives(spark, f"{scratch}/each", payloads=False).collect()} == {"response"}


def test_a_folder_is_never_written_twice_and_damage_is_found(spark, scratch):
    folder = f"{scratch}/once"
    archives.write_archives(pages(spark, []), folder)
    assert archives.read_archives(spark, folder).count() == 0
    with pytest.raises(FileExistsError):
        archives.write_archives(pages(spark, ODD), folder)
    # A record corrupted on purpose, with the lengths kept.
    record = gzip.decompress(archives.page_record(1, "u", "good text")).replace(b"good", b"evil")
    with pytest.raises(ValueError, match="damaged record"):
        list(archives.records_of(io.BytesIO(record)))
