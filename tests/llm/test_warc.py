"""Archives: exact round trips, stored copies, and recovery from damage made for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from roastline.llm.warc import archive_report, read_archives, salvage, write_archives


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_of_odd_pages(spark, tmp_path):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [(5, "http://a/ b\r\nX: y", page), (3, None, page), (7, "u", None), (8, "u", ""), (9, "u", "x" * 3_000_000), (9, "u", "x" * 3_000_000), (None, "u", page)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "out"))
    found = read_archives(spark, str(tmp_path / "out")).collect()
    assert all(r["reason"] is None for r in found)
    got = sorted((str(r["record_id"])[:12], r["type"], r["refers_to"], r["payload_bytes"], r["digest"]) for r in found if "uuid" not in r["record_id"])
    size = len(page.encode())
    assert got == [
        ("<urn:page:3>", "response", None, size, digest(page)), ("<urn:page:5>", "revisit", "<urn:page:3>", size, digest(page)),
        ("<urn:page:7>", "response", None, 0, digest("")), ("<urn:page:8>", "revisit", "<urn:page:7>", 0, digest("")),
        *[("<urn:page:9>", "response", None, 3_000_000, digest("x" * 3_000_000))] * 2,
    ]
    assert [bytes(r["payload"]).decode() for r in found if "uuid" in r["record_id"]] == [page]
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def record(body: bytes) -> bytes:
    """A made-up record."""
    sha = base64.b32encode(hashlib.sha1(body).digest())
    return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (sha, len(body), body)


def test_salvage_plain_records():
    whole = [record(b"one"), record(b"two " * 50), record(b"three"), record(b"four")]
    damaged = [whole[0], whole[1].replace(b"two", b"TWO", 1), whole[2][:-9], whole[3], b"\0\0tail"]
    found = list(salvage(b"".join(damaged)))
    assert [body for _, _, reason, _, body in found if reason is None] == [b"one", b"four"]
    starts = [len(b"".join(damaged[:k])) for k in range(6)]
    assert [(a, b, why) for a, b, why, *_ in found if why] == [(starts[1], starts[3], "payload does not match its digest"), (starts[4], starts[5], "no version line")]


def test_salvage_compressed_members():
    members = [gzip.compress(record(bytes([65 + k]) * 500)) for k in range(4)]
    members[1] = members[1][:30] + b"\xff\xff\xff" + members[1][33:]
    found = list(salvage(b"junk" + b"".join(members)))
    assert [body[:1] for _, _, reason, _, body in found if reason is None] == [b"A", b"C", b"D"]
    assert [why for *_, why, _, _ in found if why][0] == "no version line"


def test_good_records_of_a_damaged_member_come_back():
    """Several records in one member: one with a wrong digest, a member cut off, one with damaged bytes."""
    bodies = [bytes(random.Random(k).choices(range(65, 91), k=40_000)) for k in range(3)]
    records = [record(b) for b in bodies]
    wrong = gzip.compress(records[0] + records[1].replace(bodies[1][:9], b"#" * 9) + records[2])
    whole = gzip.compress(b"".join(records))
    broken = whole[: len(whole) // 2] + b"\xff" * 40 + whole[len(whole) // 2 + 40 :]
    names = {b: k for k, b in enumerate(bodies)}
    for member, good in ((wrong, [0, 2]), (whole[: len(whole) * 3 // 4], [0, 1]), (broken, [0]), (whole, [0, 1, 2])):
        data = member + gzip.compress(records[2])
        found = list(salvage(data))
        assert [names[body] for _, _, reason, _, body in found if reason is None] == [*good, 2]
        gaps = [(a, b) for a, b, reason, *_ in found if reason]
        assert gaps[:1] == ([] if member is whole else [(0, len(member))])


def test_report(spark, sf001):
    pages = [(r["page_id"], r["html"]) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    first: dict[str, int] = {}
    for key, html in sorted(pages):
        first.setdefault(html or "", key)
    expected = [(k, len((h or "").encode()), digest(h), "response" if first[h or ""] == k else "revisit", None if first[h or ""] == k else first[h or ""]) for k, h in pages]
    assert sorted(map(tuple, archive_report(spark, sf001).collect())) == sorted(expected)
