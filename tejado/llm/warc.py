"""Write pages as WARC archives in a fixed order, and read them back.

The same pages always give the same files: shards are cut by page id, records
are sorted, record ids and digests follow from the content, and files roll over
at a compressed size. Pages that repeat the payload of an earlier page become
revisit records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.sources.tables import read_table

from .shared import run_folder, saved
from .stores import open_store

# Compressed bytes after which a file ends, and payload bytes of a shard about.
FILE_BYTES = 8 << 20
SHARD_BYTES = 32 << 20
# Shards at most, about; above this their size grows, and with it the time of a task, but not
# the table of ranges that the driver holds.
SHARDS = 20_000
# Parts into which a range of page ids is split if it holds more than a shard.
PARTS = 64
# Smallest payload that may be replaced by a reference.
MIN_REPEATED = 100
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "name string, records long, bytes long"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _name(page_id: int | None, digest) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest.hexdigest()}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One WARC record with its headers and digests; ``first`` makes it a revisit of that page."""
    digest = hashlib.sha256(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if first is not None else head + payload
    kind = "response" if first is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_name(page_id, digest)}", f"WARC-Date: {DATE}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    lines.append(f"WARC-Payload-Digest: sha256:{digest.hexdigest()}")
    lines.append(f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}")
    if first is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_name(first, digest)}", f"X-Refers-To-Page: {first}"]
    if page_id is not None:
        lines.append(f"X-Page: {page_id}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def range_cuts(sizes: DataFrame, size: int = SHARD_BYTES) -> tuple[int, int, list[tuple[int, list[tuple[int, int]]]]]:
    """Cut ``sizes(page_id, bytes)`` into shards by page id, from the ids and sizes alone.

    Ids are grouped into equal ranges, at least 4096 and four for each shard. A
    range of more than ``size`` bytes is split again, down to single ids, and a
    new shard starts after every ``size`` bytes, or after more where that would give
    over ``SHARDS`` shards. Returns the lowest id, the width
    of a range, and for each range that has pages its shards, each with its first
    place above the lowest id.
    """
    low, high, total = sizes.agg(F.min("page_id"), F.max("page_id"), F.sum("bytes")).first()
    if low is None:
        return 0, 1, [(0, [(0, 0)])]
    size = max(size, total // SHARDS)
    width = max(1, -(-(high - low + 1) // max(4096, 4 * total // size)))
    rows = sizes.select(_place(low).alias("place"), "bytes").withColumn("start", F.expr(f"place div {width} * {width}"))
    sums, step = dict(map(tuple, rows.groupBy("start").agg(F.sum("bytes")).collect())), width
    while step > 1 and (large := [start for start, held in sums.items() if held > size]):
        step = -(-step // PARTS)
        wanted = F.broadcast(sizes.sparkSession.createDataFrame([(start,) for start in large], "start long"))
        rows = rows.join(wanted, "start").withColumn("start", F.expr(f"start + (place - start) div {step} * {step}"))
        for start in large:
            del sums[start]
        sums |= dict(map(tuple, rows.groupBy("start").agg(F.sum("bytes")).collect()))
    before, cuts, shard = 0, {}, 0
    for start, held in sorted(sums.items()):
        if before >= size:
            before, shard = 0, shard + 1
        shards = cuts.setdefault(start // width, [])
        if not shards or shards[-1][1] != shard:
            shards.append((start, shard))
        before += held
    return low, width, list(cuts.items())


def _place(low: int) -> Column:
    return F.coalesce(F.expr(f"page_id - {low}"), F.lit(0)).cast("long")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files; returns their manifest.

    Payloads are the UTF-8 html, empty for a null. Of equal payloads of at least
    ``MIN_REPEATED`` bytes, the pages with the smallest id are responses and the
    others revisits. Notes on revisits travel with the pages through one range
    sort, so no payload is shuffled twice. Pages without an id come first.

    A file is written under a temporary name, moved to its final name when
    complete, and counts only if the manifest names it. A repeated task writes
    the same bytes to the same names.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    sizes = saved(rows.select("page_id", "digest", F.octet_length("payload").cast("long").alias("bytes")), "page-sizes")
    low, width, cuts = range_cuts(sizes)
    repeated = sizes.where(F.col("bytes") >= MIN_REPEATED)
    firsts = saved(
        repeated.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-pages"
    )
    notes = repeated.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("first"))).select("page_id", "digest", "first").distinct()
    both = rows.unionByName(notes, allowMissingColumns=True).withColumn("_place", _place(low))
    both = both.withColumn("_range", F.expr(f"_place div {width}"))
    shards = pages.sparkSession.createDataFrame(cuts, "_range long, _shards array<struct<start: long, shard: int>>")
    shard = F.array_max(F.filter("_shards", lambda x: x["start"] <= F.col("_place")))["shard"]
    dealt = (
        both.join(F.broadcast(shards), "_range").withColumn("shard", shard).repartitionById(cuts[-1][1][-1][1] + 1, F.col("shard"))
        .sortWithinPartitions("page_id", "digest", F.col("first").desc_nulls_last(), "url")
        .select("page_id", "url", "payload", "digest", "first", "shard")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        done, part, file, note = [], 0, None, None

        def close() -> None:
            file.close()
            store.move(temporary, f"{root}/{name}")
            done.append((name, records, size))

        for batch in batches:
            for page_id, url, payload, digest, first, shard in zip(*(column.to_pylist() for column in batch.columns)):
                if first is not None:
                    note = page_id, digest, first
                    continue
                if file is None:
                    name, temporary = f"{shard:06}-{part:05}.warc.gz", f"{root}/writing-{uuid.uuid4().hex}"
                    file, records, size = store.open_output_stream(temporary, compression=None), 0, 0
                target = note[2] if note and note[:2] == (page_id, digest) else None
                packed = gzip.compress(record(page_id, url, payload, target), 6, mtime=0)
                file.write(packed)
                records, size = records + 1, size + len(packed)
                if size >= file_bytes:
                    close()
                    file, part = None, part + 1
        if file is not None:
            close()
        yield pa.RecordBatch.from_pydict(dict(zip(("name", "records", "bytes"), map(list, zip(*done)))) if done else {"name": pa.array([], pa.string()), "records": pa.array([], pa.int64()), "bytes": pa.array([], pa.int64())})

    return saved(dealt.mapInArrow(write, _MANIFEST), "archive-manifest")


def records_of(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a gzipped archive."""
    with gzip.GzipFile(fileobj=file) as lines:
        while line := lines.readline():
            headers = {}
            while (line := lines.readline().decode().rstrip("\r\n")):
                key, _, value = line.partition(": ")
                headers[key] = value
            yield headers, lines.read(int(headers["Content-Length"]))
            lines.read(4)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row for each record of the files in the manifest.

    Size and digest of a response are those of the payload as read; a revisit
    has none, so its headers give them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                    for headers, block in records_of(file):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        if headers["WARC-Type"] == "revisit":
                            size = int(head.rpartition(b"Content-Length: ")[2])
                            digest = headers["WARC-Payload-Digest"].partition(":")[2]
                        page, first = (int(headers[k]) if k in headers else None for k in ("X-Page", "X-Refers-To-Page"))
                        found.append((page, size, digest, headers["WARC-Type"], first))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    names = manifest.select("name")
    return names.repartition(max(1, manifest.count()), "name").mapInArrow(read, _RECORDS)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives; per page, what its record says when read back."""
    folder = run_folder(spark, "archives")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
