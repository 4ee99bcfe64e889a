"""Web captures in WARC archives, with one index over all of them.

Tasks write archives side by side, one gzip member per record, and each
archive's index entries as a run sorted by URL key and time. The runs are dealt
over key ranges, and each range merges the pieces it gets with a loser tree, so
the index as a whole is in order and lists every URL's captures through time.
Archives are read back through that index.

Archives and index lie in a folder that all machines share, reached by
``pyarrow.fs`` (local and mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1 << 30  # an archive is closed once it has grown to this
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ORDER = ["url_key", "captured_at", "capture_id"]
ENTRY = "url_key string, captured_at string, capture_id long, archive string, offset long, length long"
RECORD = "capture_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Host labels from the top domain down, then the rest: ``com,example)/path``.

    Lower-cased; '' for NULL. A URL without ``://`` is all host up to its first ``/``.
    """
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"(?s)^.*?://", "")
    host = F.regexp_extract(bare, r"^[^/?#]*", 0)
    labels = F.array_join(F.reverse(F.split(host, r"\.", -1)), ",")
    return F.when(bare == "", "").otherwise(F.concat(labels, F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare))))


def write_record(
    capture_id: int | None, url: str | None, captured_at: str, payload: bytes | None, size: int, digest: str, refers_to: int | None
) -> bytes:
    """One record, uncompressed. ``payload`` None makes a revisit of ``refers_to``."""
    name = lambda i: f"<urn:capture:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    c = captured_at
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: {name(capture_id)}",
        f"WARC-Date: {c[:4]}-{c[4:6]}-{c[6:8]}T{c[8:10]}:{c[10:12]}:{c[12:14]}Z",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=chr(37) + ':/?#[]@!$&()*+,;=~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if payload is None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {name(refers_to)}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Fields of RECORD from one uncompressed record.

    A response's size and digest come from its payload, which must have the
    digest that its header states. A revisit has no payload of its own, so its
    headers give them.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda key: int(text) if (text := fields.get(key, "")[len("<urn:capture:") : -1]) else None
    kind, stated = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "revisit":
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
    else:
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != stated:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} has digest {found}, its header says {stated}")
    return number("WARC-Record-ID"), size, stated, kind, number("WARC-Refers-To")


def write_archives(captures: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``captures`` (capture_id, url, captured_at, payload) below ``folder``
    and return the merged index (ENTRY), itself stored there.

    Of captures with equal payloads of at least ``least_bytes``, the one with
    the largest id holds the payload and the others revisit it. Rows that repeat
    its id hold it too; a NULL id is smaller than any other. A NULL payload is
    empty. ``captured_at`` has 14 digits, year to second.
    """
    spark = captures.sparkSession
    payload = F.coalesce("payload", F.lit(b""))
    digested = captures.select(
        "capture_id", "url", url_key(F.col("url")).alias("url_key"), "captured_at", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    holders = digested.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("capture_id").alias("holder"))
    revisit = F.col("holder").isNotNull() & ~F.col("capture_id").eqNullSafe(F.col("holder"))
    rows = digested.join(holders, "digest", "left").select(
        *ORDER,
        "url",
        "digest",
        F.length("payload").cast("long").alias("size"),
        F.when(~revisit, F.col("payload")).alias("payload"),
        F.when(revisit, F.col("holder")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives")
        out, entries = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    # A new name for each attempt: only finished tasks' entries count.
                    archive = f"archives/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{archive}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                record = write_record(
                    row["capture_id"], row["url"], row["captured_at"], row["payload"], row["size"], digest, row["refers_to"]
                )
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(record) + packer.flush()
                entries.append((row["url_key"], row["captured_at"], row["capture_id"], archive, out.tell(), len(member)))
                out.write(member)
                if out.tell() >= archive_bytes:
                    out.close()
                    yield _run(entries)
                    out, entries = None, []
        if out is not None:
            out.close()
            yield _run(entries)

    rows.mapInArrow(write, ENTRY).write.parquet(f"{folder}/runs")
    merge_runs(spark.read.parquet(f"{folder}/runs")).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _run(entries: list[tuple]) -> pa.RecordBatch:
    """An archive's index entries in order; NULL ids first."""
    entries.sort(key=lambda e: (e[0], e[1], e[2] is not None, e[2]))
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in ENTRY.split(", ")]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*entries), kinds)], names)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Index entries in one global order of URL key, time and id.

    Ranges are cut by all three, so that not even one URL with a third of all
    captures fills a task. Shuffling keeps the sorted stretches of a run, and
    each range merges the stretches it receives.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        entries = pa.Table.from_batches(received)
        ids = pc.fill_null(entries["capture_id"], -(2**63))  # kept whole: floats would round large ids
        columns = [c.to_pylist() for c in (entries["url_key"], entries["captured_at"], ids)]
        keys = list(zip(*columns, range(entries.num_rows)))
        starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
        merged = merge_sorted([keys[a:b] for a, b in zip(starts, starts[1:])])
        yield from entries.take(np.fromiter((k[3] for k in merged), dtype=np.int64, count=len(keys))).to_batches()

    return runs.repartitionByRange(*ORDER).mapInArrow(merge, ENTRY)


def merge_sorted(runs: list[list]) -> Iterator:
    """Merge sorted lists with a loser tree: one path of comparisons per item.

    Each inner node keeps the list that lost there; the overall winner moves up
    again from its leaf after giving its head.
    """
    k, end = len(runs), (1,)
    rest = [iter(run) for run in runs]
    heads = [next(((0, item) for item in r), end) for r in rest]
    losers = [0] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (b, a) if heads[b] < heads[a] else (a, b)
        return winner

    winner = play(1) if k else 0
    while k and heads[winner] is not end:
        yield heads[winner][1]
        heads[winner] = next(((0, item) for item in rest[winner]), end)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """(url_key, captured_at) and the RECORD fields of every indexed capture.

    Each archive is read by one task, from front to back.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for archive, offset, length in zip(batch["archive"], batch["offset"], batch["length"]):
                if archive != name:
                    name, source = archive, store.open_input_file(f"{root}/{archive}")
                found.append(read_record(zlib.decompress(source.read_at(length, offset), wbits=31)))
            record = pd.DataFrame(found, columns=[f.split()[0] for f in RECORD.split(", ")], dtype=object)
            yield pd.concat([batch[["url_key", "captured_at"]].reset_index(drop=True), record], axis=1)

    ordered = index.repartition("archive").sortWithinPartitions("archive", "offset")
    return ordered.mapInPandas(read, f"url_key string, captured_at string, {RECORD}")
