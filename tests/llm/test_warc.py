import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from curato.llm import warc
from curato.session import scratch_path


def packed(spark, folder, pages):
    """Archives as a careless tool packs them: one gzip stream for a whole file."""
    frame = spark.createDataFrame([(i, f"http://a/{i}", h, "x", 0) for i, h in pages],
                                  "page_id long, url string, html string, first string, n int").repartition(3)
    warc.archive_records(frame).write.option("lineSep", warc.BREAK).option("compression", "gzip").text(folder)


def test_round_trip(spark):
    rng = random.Random(9)
    odd = ["", None, warc.BREAK, "\r\n", "a\r\n\r\n\r\nb\r\r\n\r\n", "WARC/1.1\r\nContent-Length: 3" + warc.BREAK, "é\n", "x" * 3_000_000]
    pages = list(enumerate(odd + odd + ["".join(rng.choices("\r\nab", k=60)) for _ in range(200)]))
    folder = scratch_path(spark, "warc-test")
    packed(spark, f"{folder}/whole", pages)
    done = warc.normalise_archives(spark, f"{folder}/whole", f"{folder}/single").collect()
    assert sum(r["records"] for r in done) == len(pages)
    rows = {int(r["record_id"].removeprefix("urn:page:")): r for r in warc.read_archives(spark, f"{folder}/single").collect()}
    first = {}
    for page, html in pages:
        payload = (html or "").encode()
        row, stored = rows[page], first.setdefault(payload, page)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["record_type"] == ("response" if stored == page else "revisit")
        assert row["refers_to"] == (None if stored == page else f"urn:page:{stored}")
        assert bytes(row["payload"]) == (payload if stored == page else b"")
        assert row["target_uri"] == f"http://a/{page}"
    # Each index entry is a gzip member of its own, and all of them make up the file.
    for name in {r["archive"] for r in rows.values()}:
        data = open(f"{folder}/single/{name}", "rb").read()
        parts = sorted((r["offset"], r["length"]) for r in rows.values() if r["archive"] == name)
        assert b"".join(data[a:a + n] for a, n in parts) == data
        assert gzip.open(io.BytesIO(data)).read().count(b"WARC-Record-ID") == len(parts)


def test_captures_of_one_page_are_told_apart(spark):
    folder = scratch_path(spark, "warc-test")
    packed(spark, f"{folder}/whole", [(1, "a"), (2, "b"), (3, "a"), (3, "only here"), (4, "a"), (4, "b")])
    assert [r["records"] for r in warc.normalise_archives(spark, f"{folder}/whole", f"{folder}/single").collect()]
    rows = sorted((r["record_id"][9:], r["refers_to"] or "", bytes(r["payload"]))
                  for r in warc.read_archives(spark, f"{folder}/single").collect())
    assert rows == [("1", "", b"a"), ("2", "", b"b"), ("3", "", b"only here"), ("3", "urn:page:1", b""),
                    ("4", "urn:page:1", b""), ("4", "urn:page:2", b"")]


def test_only_possible_revisits_are_shuffled(spark):
    pages = spark.range(3000).select(
        F.col("id").alias("page_id"), F.lit("http://a/").alias("url"),
        F.when(F.col("id") % 50 == 0, "same").when(F.col("id") % 50 > 1, F.concat(F.lit("page "), "id")).alias("html"))
    records = [sorted(r["record"] for r in warc.archive_records(pages, broadcast_rows=n).collect()) for n in (0, 500)]
    assert records[0] == records[1] and sum("WARC-Type: revisit" in r for r in records[0]) == 118

    rows = pages.select(F.col("page_id").alias("page"), F.sha1("html").alias("sha1"), "html")
    revisits = rows.where("page % 50 = 0 AND page > 0").select("page", "sha1", F.lit(0).alias("first"))
    responses, possible = warc.sifted(rows, revisits, 59)
    found = {r["page"] for r in possible.collect()}
    assert set(range(50, 3000, 50)) <= found and len(found) < 200
    assert sorted(r["page"] for r in responses.collect()) == sorted(set(range(3000)) - found)


def test_records_are_split_by_length_and_broken_archives_refused():
    record = b"WARC/1.0\r\nContent-Length: 6\r\n\r\n\r\n\r\nab\r\n\r\n"
    assert list(warc.split_records((record * 2).split(b"\r\n\r\n")[:-1])) == [record, record]
    with pytest.raises(ValueError, match="within a record"):
        list(warc.split_records([b"WARC/1.0\r\nContent-Length: 60", b"ab"]))
    with pytest.raises(ValueError, match="no WARC record"):
        list(warc.split_records([b"GIF89a", b"ab"]))


def test_no_pages(spark):
    folder = scratch_path(spark, "warc-test")
    packed(spark, f"{folder}/whole", [])
    assert warc.normalise_archives(spark, f"{folder}/whole", f"{folder}/single").collect() == []
    assert warc.read_archives(spark, f"{folder}/single").collect() == []
