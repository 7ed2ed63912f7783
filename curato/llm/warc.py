"""WARC archives: records of pages, a normaliser for badly packed files, and indexed reads.

Some tools gzip a whole archive as one stream, in which no record can be reached
without inflating all before it.  ``normalise_archives`` inflates each such
stream once, rewrites every record as a gzip member of its own, and writes a
sidecar index of offsets; ``read_archives`` seeks by that index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm import bloom
from curato.llm.storage import stored
from curato.operators.joins import BROADCAST_MAX_ROWS

# Levels above this take much longer to save one per cent of a page.
COMPRESSION_LEVEL = 4
# Ends the header of a record, and the record.
BREAK = "\r\n\r\n"
_BREAK = BREAK.encode()

INDEX = ("archive string, offset long, length long, record_id string, record_type string, refers_to string,"
         " target_uri string, payload_digest string, payload_bytes long")


def _base32(sha1: str) -> str:
    """SQL for a hexadecimal SHA-1 in base32: 32 digits, eight for each 40 bits."""
    digits = "".join(f", lpad(conv(substring({sha1}, {at}, 10), 16, 32), 8, '0')" for at in (1, 11, 21, 31))
    return f"translate(concat(''{digits}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def sifted(rows: DataFrame, revisits: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that are surely no revisits, and the others, told apart by a Bloom filter without a shuffle."""
    key = F.xxhash64("page", "sha1")
    blocks = bloom.block_count(count)
    sieve = bloom.filter_blocks(revisits.select(key.alias("key")), "key", blocks)
    probed = rows.withColumn("key", key).withColumn("block", bloom.block_of(F.col("key"), blocks)) \
        .join(F.broadcast(sieve), "block", "left")
    possible = F.coalesce(bloom.may_contain("key"), F.lit(False))
    return probed.where(~possible).select(rows.columns), probed.where(possible).select(rows.columns)


def _with_first(rows: DataFrame, revisits: DataFrame, broadcast_rows: int) -> DataFrame:
    """``rows`` with the page that each revisit refers to (``first``); of many revisits, only theirs are shuffled."""
    count = revisits.count()
    if count <= broadcast_rows:
        return rows.join(F.broadcast(revisits), ["page", "sha1"], "left")
    responses, possible = sifted(rows, revisits, count)
    return possible.join(revisits, ["page", "sha1"], "left").unionByName(responses, allowMissingColumns=True)


def archive_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                    html_column: str = "html", captured_at: str = "1970-01-01T00:00:00Z",
                    least_revisit_bytes: int = 0, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The WARC record (``record``) of every page, without the break that ends it.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one
    with the smallest id is stored and the others become ``revisit`` records
    that refer to it.  Null html is an empty payload, a null URL an empty one;
    white space in URLs is escaped.  Ids become ``urn:page:<id>``; pages that
    share the smallest id are all stored.  When captures of a page differ, the
    digest tells which of them a revisit means.  Other columns are ignored.
    Up to ``broadcast_rows`` revisits are sent to all tasks; of more, the pages
    are read twice, but only those that may be revisits are shuffled.
    """
    rows = pages.select(F.col(id_column).alias("page"), F.coalesce(url_column, F.lit("")).alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("payload")) \
        .withColumn("sha1", F.sha1("payload"))
    digests = rows.where(F.octet_length("payload") >= least_revisit_bytes).select("page", "sha1")
    firsts = digests.groupBy("sha1").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = stored(digests.join(firsts, "sha1").where("page > first").select("page", "sha1", "first").distinct(),
                      "revisits")
    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BREAK))
    joined = _with_first(rows, revisits, broadcast_rows).select(
        "page", "url", "first", "sha1", http.alias("http"),
        F.when(again, "").otherwise(F.col("payload")).alias("body"))
    return joined.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.expr(_base32("sha1")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length("http") + F.octet_length("body")).cast("string"), F.lit(BREAK), "http", "body").alias("record"))


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Whole records, with the break that ends them, from an archive cut at every break."""
    held, needed = bytearray(), 0
    for piece in pieces:
        held += piece
        held += _BREAK
        while len(held) >= needed:
            if needed:
                yield bytes(held[:needed])
                del held[:needed]
                needed = 0
            head = held.find(_BREAK)
            if head < 0 or not held.strip():
                break
            if not held.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {bytes(held[:40])!r}")
            needed = head + 2 * len(_BREAK) + int(_fields(held[:head])["content-length"])
    if held.strip():
        raise ValueError("the archive ends within a record")


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _describe(record: bytes) -> tuple[dict, bytes]:
    """The index entry of a record, without its place, and its payload."""
    head, _, rest = record.partition(_BREAK)
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_BREAK)
        size = len(payload)
    kind = fields.get("warc-type", "")
    if kind == "revisit":  # only the response's headers were kept
        digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(
            _fields(http).get("content-length", 0))
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": fields.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size}, payload


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite gzipped archives so that each record can be read on its own.

    ``source`` is a folder or pattern of ``.gz`` files that Spark can read, each
    one stream or several.  For each, ``target`` gets ``<name>.warc.gz`` and
    ``<name>.warc.gz.index``, a JSON line for each record.  ``target`` must be
    storage that all executors share.  A file appears there under its name only
    when complete, so a repeated task replaces it by the same content.  A task
    holds one record at a time.  Returns ``archive`` and ``records``.
    """
    fs.FileSystem.from_uri(target)[0].create_dir(fs.FileSystem.from_uri(target)[1], recursive=True)

    def rewrite(archive: str, pieces: Iterator[bytes]) -> int:
        store, folder = fs.FileSystem.from_uri(target)
        name = archive.rstrip("/").rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".txt").removesuffix(".warc")
        final = f"{folder}/{name}.warc.gz"
        partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
        count = offset = 0
        with store.open_output_stream(partial) as out, store.open_output_stream(f"{partial}.index") as index:
            for record in split_records(pieces):
                member = gzip.compress(record, compresslevel=COMPRESSION_LEVEL, mtime=0)
                out.write(member)
                entry = {"archive": f"{name}.warc.gz", "offset": offset, "length": len(member), **_describe(record)[0]}
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
                count += 1
        store.move(partial, final)
        store.move(f"{partial}.index", f"{final}.index")
        return count

    def each_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path.as_py(), piece.as_py()) for batch in batches for path, piece in zip(batch[0], batch[1]))
        row = next(rows, None)
        while row:
            archive = row[0]

            def pieces() -> Iterator[bytes]:
                nonlocal row
                while row and row[0] == archive:
                    yield row[1]
                    row = next(rows, None)
            count = rewrite(archive, pieces())
            yield pa.RecordBatch.from_pylist([{"archive": archive, "records": count}])

    return spark.read.option("lineSep", BREAK).text(source) \
        .select("_metadata.file_path", F.col("value").cast("binary")) \
        .mapInArrow(each_file, "archive string, records long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of normalised archives, each read at its own offset.

    Returns the index's columns and ``payload``, which is empty for revisits;
    their ``payload_digest`` and ``payload_bytes`` are those of the payload
    they refer to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = file = None
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows = batch.slice(start, 100).to_pylist()
                for row in rows:
                    if row["archive"] != name:
                        if file:
                            file.close()
                        name, file = row["archive"], store.open_input_file(f"{root}/{row['archive']}")
                    found, payload = _describe(gzip.decompress(file.read_at(row["length"], row["offset"])))
                    row.update(found, payload=payload)
                yield pa.RecordBatch.from_pylist(rows, schema=batch.schema.append(pa.field("payload", pa.binary())))

    return spark.read.schema(INDEX).option("pathGlobFilter", "*.index").json(folder).mapInArrow(read, f"{INDEX}, payload binary")
