import gzip
import hashlib
import os
import zlib
from base64 import b32encode

from revlake.llm import warc


def test_archives_round_trip(spark, scratch):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(3, "http://a/ b\n", html), (1, None, html), (2, "u", None), (5, "u", ""), (7, "v", "x" * 300_000), (7, "v", "x" * 300_000)]
    rows += [(None, "w", "once"), (None, "w", html)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, value string")
    warc.write_archives(pages, f"{scratch}/w")
    got = warc.read_archives(spark, f"{scratch}/w").collect()
    first = {html: 1, "": 2}
    expected = []
    for page, url, text in rows:
        payload = (text or "").encode()
        refers = first.get(text or "") if first.get(text or "") != page else None
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "revisit" if refers else "response", refers))
    assert sorted(map(str, expected)) == sorted(
        str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got
    )
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {html, "", "x" * 300_000, "once"}
    for entry in spark.read.parquet(f"{scratch}/w/index").collect():
        with open(entry.file.removeprefix("file:"), "rb") as f:
            f.seek(entry.offset)
            record = gzip.decompress(f.read(entry.length))
        assert record.startswith(b"WARC/1.1\r\n") and entry.record_id.encode() in record
    for name in os.listdir(f"{scratch}/w/archive"):
        if name.startswith("part-"):
            with gzip.open(f"{scratch}/w/archive/{name}") as f:
                assert not (content := f.read()) or content.endswith(b"\r\n\r\n")


def test_member_of_a_large_record_still_ends_with_zero():
    content = warc.record(1, "u", b"a" * (17 << 20), None, "2024-01-01T00:00:00Z")
    packed = warc.member(content)
    assert packed[-1] == 0 and gzip.decompress(packed) == content
    assert [(o, n) for o, n, _ in warc.members(packed + packed)] == [(0, len(packed)), (len(packed), len(packed))]


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert warc.read_archives(spark, f"{scratch}/w").count() == 0


def test_raw_files_are_packed_lightly_and_archives_tightly(spark, scratch):
    html = " ".join(f"<p>{i * i % 977} {i % 61}</p>" for i in range(20_000))
    warc.write_archives(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string"), f"{scratch}/w")

    def size(folder: str) -> int:
        return sum(f.stat().st_size for f in os.scandir(f"{scratch}/w/{folder}") if f.name.startswith("part-"))

    light, tight = (len(zlib.compress(html.encode(), level)) for level in (1, 6))
    assert abs(size("archive") - tight) < abs(size("archive") - light)
    assert abs(size("raw") - light) < abs(size("raw") - tight)
