"""Web archives (WARC 1.1) from a table of pages, and back.

The pages are cut into shards by ranges of ``page_id``. Each shard is sorted and
written as gzip-compressed files that are closed once they reach a given size. A
file gets its final name only when it is whole, and counts only once the manifest
names it. The same pages, shards and size give the same files, so a repeated task
replaces a file by an equal one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.session import checkpoint_dir, shuffle_partitions

# A file is closed after the record that takes it to this many compressed bytes.
FILE_BYTES = 256 << 20
# Pages don't say when they were fetched.
UNDATED = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Ranges of page_id with equally many pages, about, that are weighed to cut one shard.
_BINS = 64


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name != _name(None) else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, date: str = UNDATED) -> bytes:
    """One record with its headers. A revisit states the payload's length and
    digest but leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = payload_digest(payload)
    if refers_to is None:
        block += payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}"]
    if url:
        # Blanks and control characters would end the header.
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    headers += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{payload_digest(block)}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed
    archive; an error if a block doesn't match its digest."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            headers[name.lower()] = value
        block = stream.read(int(headers["content-length"]))
        if headers["warc-block-digest"] != f"sha1:{payload_digest(block)}":
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        stream.read(4)
        yield headers, block


def _writer(folder: str, file_bytes: int):
    """Writes rows sorted by shard and page; returns a manifest row for each file.
    A page's row may follow rows that say which page has the same payload."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        attempt = uuid.uuid4().hex
        out, shard, part, count, written, same = None, None, 0, 0, 0, {}

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{part:05d}.warc.gz"
            system.move(f"{path}/.{attempt}", f"{path}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64()), pa.array([written], pa.int64())], ["file", "records", "bytes"])

        for batch in batches:
            for at in range(batch.num_rows):
                of, page_id, refers_to, digest, url, html = (batch.column(k)[at].as_py() for k in range(6))
                if refers_to is not None:
                    same[page_id, digest] = refers_to
                    continue
                if out and (of != shard or written >= file_bytes):
                    yield close()
                    out, part = None, part + 1 if of == shard else 0
                if not out:
                    out, count, written = system.open_output_stream(f"{path}/.{attempt}", compression=None), 0, 0
                shard = of
                payload = html.encode()
                original = same.get((page_id, hashlib.sha1(payload).hexdigest())) if same else None
                member = gzip.compress(record(page_id, url, payload, original), 6, mtime=0)
                out.write(member)
                count, written = count + 1, written + len(member)
                same = {key: value for key, value in same.items() if key[0] == page_id}
        if out:
            yield close()

    return write


def write_archives(pages: DataFrame, folder: str, shards: int, least_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) to ``folder``, which must be
    new and visible to all executors.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it. A null html is an
    empty payload; a page without an id is a response, in the first shard. Rows that
    repeat an id each have a record.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    facts = pages.select("page_id", size.alias("size"), digest.alias("digest")).checkpoint()

    bins = shards * _BINS
    cuts = np.unique(facts.agg(F.percentile_approx("page_id", [k / bins for k in range(1, bins)], 10 * bins)).first()[0] or []).astype(np.int64)

    @F.arrow_udf("long")
    def bin_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(cuts, ids.fill_null(0).to_numpy(), "left")
        return pa.array(np.where(ids.is_valid().to_numpy(zero_copy_only=False), found, 0))

    # At most shards x _BINS rows, however many pages there are.
    weights = facts.groupBy(bin_of("page_id").alias("bin")).agg(F.sum(F.col("size") + 500).alias("bytes")).orderBy("bin").collect()
    total, before, places = sum(row.bytes for row in weights), 0, []
    for row in weights:
        places.append((row.bin, before * shards // total))
        before += row.bytes
    shard_of = F.broadcast(spark.createDataFrame(places, "bin long, shard int"))

    shared = facts.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("_last")).where("first < _last").checkpoint()
    revisits = facts.join(shared, "digest").where("page_id > first and page_id is not null").select("page_id", F.col("first").alias("refers_to"), "digest", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = pages.select("page_id", F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("digest"), "url", "html")
    # Pages are moved once: what they revisit comes to them as rows of their own.
    (
        rows.union(revisits)
        .withColumn("bin", bin_of("page_id"))
        .join(shard_of, "bin")
        .select("shard", "page_id", "refers_to", "digest", "url", "html")
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").desc_nulls_last(), "url", "html")
        .mapInArrow(_writer(folder, file_bytes), "file string, records long, bytes long")
        .write.json(f"{folder}/manifest")
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the files that the manifest names: ``page_id``,
    ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    and ``payload`` (null for a revisit, or if ``payloads`` is off). An error if a
    record is damaged or a file has fewer records than it should."""

    def rows(file: str, expected: int) -> Iterator[tuple]:
        system, path = _open(folder)
        count = 0
        with system.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.open(raw) as stream:
            for count, (headers, block) in enumerate(records(stream), 1):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                yield (
                    *(_page(headers["warc-record-id"]), headers.get("warc-target-uri"), size, digest, kind, _page(headers.get("warc-refers-to"))),
                    payload.decode() if payloads and kind == "response" else None,
                )
        if count != expected:
            raise ValueError(f"{file} has {count} records, not {expected}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, expected in zip(batch.column("file").to_pylist(), batch.column("records").to_pylist()):
                found = rows(file, expected)
                while part := list(islice(found, 100)):
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*part), types)], names)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]
    files = spark.read.schema("file string, records long, bytes long").json(f"{folder}/manifest")
    return files.repartition(shuffle_partitions(spark), "file").mapInArrow(read, schema)
