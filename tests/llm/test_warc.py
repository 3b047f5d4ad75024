"""Archives: round trips, and files as other tools write them."""

import gzip
import hashlib
import io
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.datasource import EqualTo

from fleetloom.llm import warc
from fleetloom.llm.warc import page_archive, page_record, page_records, read_archive, read_records, write_archive

SCHEMA = "page_id long, url string, html string, payload string, h int"


def pages():
    rng = random.Random(1)
    long = ["".join(rng.choices("abc é\r\n", k=1200)) for _ in range(4)]
    # Short copies, null and empty pages, a page that looks like a record, a row that is there twice, no id, and a large page.
    texts = [rng.choice([*long, "short", None, "", "x" * 999, "y" * 1000, f"own {i} " * 200]) for i in range(120)]
    rows = [(i * 3 % 121, f"http://x/{i}\r\nA: b" if i % 9 else None, t) for i, t in enumerate(texts)]
    return rows + [(500, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40), rows[0], (None, "u", long[0]), (None, "u", "only " * 300), (501, "u", "".join(rng.choices("abcdef", k=3_000_000)))]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(3)


def test_pages_come_back(spark, tmp_path):
    rows = pages()
    largest = defaultdict(list)
    for i, _, html in rows:
        largest[html or ""].append(i)
    expected = Counter()
    for i, _, html in rows:
        raw = (html or "").encode()
        first = max((x for x in largest[html or ""] if x is not None), default=None) if len(raw) >= 1000 else None
        revisit = first is not None and first != i
        expected[i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", first if revisit else None] += 1
    frame(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert Counter(map(tuple, page_archive(spark, str(tmp_path)).collect())) == expected


def test_archives_are_added_and_filtered(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    write_archive(page_records(frame(spark, pages()[:50])), folder)
    write_archive(page_records(frame(spark, [(1000, "http://new/", "new")])), folder)
    assert not [p for p in (tmp_path / "archive").iterdir() if p.name.startswith("_")]
    found = read_archive(spark, folder)
    assert found.count() == 51 + found.where("record_type = 'warcinfo'").count()
    new = found.where("target_uri LIKE 'http://new%' AND record_type IN ('response', 'revisit')")
    # The source has taken both filters, so Spark has none left to apply.
    assert "Filter (" not in new._jdf.queryExecution().executedPlan().toString() and [bytes(r.payload) for r in new.collect()] == [b"new"]
    assert new.first().headers["content-type"].startswith("application/http")
    with pytest.raises(Exception, match="only added to"):
        page_records(frame(spark, [])).write.format("warc").mode("overwrite").save(folder)


def test_empty_table(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert not page_archive(spark, str(tmp_path)).collect()


def test_files_of_other_tools():
    plain = b"".join(
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{n}>\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
        for n, (kind, body) in enumerate([("warcinfo", b""), ("resource", b"a\r\n\r\nb" * 30_000), ("metadata", b"c"), ("resource", b"d")])
    )
    records = plain.split(b"WARC/1.0")[1:]
    members = b"".join(gzip.compress(b"WARC/1.0" + r) for r in records)
    for data, packed in ((plain, False), (members, True), (gzip.compress(plain), True)):
        found = list(read_records(io.BytesIO(data), packed))
        assert [(r["record_type"], r["record_id"][-1], r["payload_bytes"]) for r in found] == [("warcinfo", "0", 0), ("resource", "1", 180_000), ("metadata", "2", 1), ("resource", "3", 1)]
        assert found[1]["payload"] == b"a\r\n\r\nb" * 30_000
        only = list(read_records(io.BytesIO(data), packed, [EqualTo(("record_type",), "resource")], payloads=False))
        assert [r["record_id"][-1] for r in only] == ["1", "3"] and only[0]["payload"] is None


def test_unwanted_payloads_are_not_read():
    rng = random.Random(3)
    rows = [{"record_type": "response", "record_id": f"urn:page:{n}", "payload": rng.randbytes(3_000_000)} for n in range(5)]
    data = b"".join(page_record(r, "2025-01-01T00:00:00Z") for r in rows)

    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            got = super().read(size)
            Counted.taken += len(got)
            return got

    found = list(read_records(Counted(data), True, payloads=False))
    assert [r["payload_bytes"] for r in found] == [3_000_000] * 5 and Counted.taken < len(data) / 10
    assert gzip.decompress(data).count(b"WARC/1.1") == 5 and warc.LEAST_REVISIT_BYTES == 1000
