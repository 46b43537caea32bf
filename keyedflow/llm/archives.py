"""Web pages as WARC archives, and the history of captures of every address.

Archives are plain WARC 1.1 files that Spark writes, so a lost executor leaves
no half-written record behind. Each file is sorted by address and time: a
capture run. The runs are read back, checked, and merged into one index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.staging import staged

# Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1000
# Payloads in one archive file; it is read back whole by one task.
ARCHIVE_BYTES = 32 << 20
# Index entries that one merging task holds.
ENTRIES_PER_RANGE = 50_000
BATCH = 1 << 14

END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = pa.schema([
    ("url_key", pa.string()), ("captured", pa.timestamp("us", "UTC")), ("record_id", pa.string()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("archive", pa.string()), ("offset", pa.int64()),
])
ENTRY_DDL = ("url_key string, captured timestamp, record_id string, url string, record_type string, refers_to string, "
             "payload_bytes bigint, payload_digest string, archive string, offset bigint")


def url_key(url: Column) -> Column:
    """Sort key of an address: the host's parts from the last to the first, then path and query, all in lower case.

    Scheme, user, port, a leading ``www`` and what follows ``#`` don't count. Null gives an empty key.
    """
    parts = r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*).*$"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www[0-9]*\.", "")
    rest = F.lower(F.regexp_extract(url, parts, 2))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


@F.arrow_udf(T.LongType())
def _archive_number(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number a task's archives: each takes the next records up to ARCHIVE_BYTES."""
    before = 0
    for batch in sizes:
        upto = np.cumsum(batch.to_numpy()) + before
        before = int(upto[-1]) if len(upto) else before
        yield pa.array(upto // ARCHIVE_BYTES, pa.int64())


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add ``original``: the greatest id of the pages with the same large payload, null for that page and small ones."""
    known = staged(pages.select("page_id", "digest", "bytes"), "payloads")
    shared = known.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("least")).where("least < original")
    # Written, so that its size is known before the pages would be shuffled for it.
    copies = staged(known.join(shared.drop("least"), "digest").where("page_id < original")
                    .select("page_id", "digest", "original").distinct(), "copies")
    return pages.join(copies, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record for each page to archive files in the new folder ``folder``.

    Takes ``page_id, url, html, captured``; the payload is the HTML in UTF-8,
    and a null one is empty. Of the pages that share a payload of 1,000 bytes
    or more, the one with the greatest ``page_id`` is stored as a response, the
    others as revisits that refer to it. Repeated ids give a record each; a
    page with a null id is stored, but never shares its payload. Each archive
    is sorted by address, time and id. Pages are archived where they are read,
    unless the list of copies is too large to send there.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "captured", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                         F.octet_length(html).cast("bigint").alias("bytes"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    revisit = F.col("original").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    # Line breaks would end a header early.
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), "original", F.lit(">")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http;msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    # Each record ends with two line breaks, which the text writer puts after every row.
    numbered = _with_originals(sized).withColumn("number", _archive_number.asNondeterministic()("bytes"))
    numbered.sortWithinPartitions("number", url_key(F.col("url")), "captured", F.col("page_id").cast("string")) \
        .select("number", F.concat(headers, F.lit(END), block).alias("value")) \
        .write.partitionBy("number").option("lineSep", END).text(folder)


def read_records(content: bytes) -> Iterator[tuple[int, dict[bytes, bytes], memoryview, memoryview]]:
    """Offset, headers, HTTP header and payload of every record of an archive."""
    view, at = memoryview(content), 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        version, *lines = content[at:body - 4].split(b"\r\n")
        if version != b"WARC/1.1":
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(b": ", 1) for line in lines)
        end = body + int(headers[b"Content-Length"])
        payload = content.index(b"\r\n\r\n", body, end) + 4
        yield at, headers, view[body:payload], view[payload:end]
        at = end + 4


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives of ``folder`` and return one index entry per record, in the order of each archive.

    A response whose payload doesn't have the digest of its header stops the job.
    """
    def entries(content: bytes, archive: str) -> Iterator[tuple]:
        for offset, headers, http, payload in read_records(content):
            head = {name.decode(): value.decode() for name, value in headers.items()}
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
            size = int(bytes(http).split(b"Content-Length: ", 1)[1].split(b"\r\n", 1)[0])
            if head["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
                raise ValueError(f"damaged payload in {archive} at byte {offset}")
            captured = head.get("WARC-Date")
            yield (datetime.strptime(captured, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc) if captured else None,
                   *(value and value.removeprefix("<urn:page:").removesuffix(">") for value in
                     (head["WARC-Record-ID"], head.get("WARC-Refers-To"))),
                   head.get("WARC-Target-URI"), head["WARC-Type"], size, digest, archive, offset)

    names = ["captured", "record_id", "refers_to", "url", "record_type", "payload_bytes", "payload_digest", "archive", "offset"]
    schema = pa.schema([ENTRY.field(name) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                columns = list(zip(*entries(content.as_py(), archive))) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    ddl = ", ".join(column for name in names for column in ENTRY_DDL.split(", ") if column.split(" ")[0] == name)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(run, ddl).withColumn("url_key", url_key(F.col("url"))).select(*ENTRY.names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists with a loser tree: each step replays only the matches on the winner's way up."""
    heads = [iter(run) for run in runs]
    # None marks a run that has ended and loses every match.
    items = [next(head, None) for head in heads]
    size = 1 << max(0, len(runs) - 1).bit_length()
    items += [None] * (size - len(items))

    def wins(a: int, b: int) -> bool:
        return items[b] is None or (items[a] is not None and (items[a], a) < (items[b], b))

    losers = [0] * size
    winners = list(range(size))
    for level in range(size.bit_length() - 1, 0, -1):
        first = 1 << (level - 1)
        pairs = list(zip(winners[::2], winners[1::2]))
        winners = [a if wins(a, b) else b for a, b in pairs]
        losers[first:2 * first] = [b if won == a else a for (a, b), won in zip(pairs, winners)]
    winner = winners[0]
    while items[winner] is not None:
        yield items[winner]
        items[winner] = next(heads[winner], None)
        node = (winner + size) >> 1
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node >>= 1


def capture_histories(entries: DataFrame) -> DataFrame:
    """Merge the archives' sorted index entries into one index, ordered by address, time and record.

    Returns the entries with ``span``, the number of their range; the index
    is in order of ``span`` and, within it, as the rows come. So the captures
    of an address follow each other by time.

    Ranges are cut by address, time, record and place, so many captures of one
    address spread over several. A task takes its range's part of every run
    and merges the parts.
    """
    order = ("url_key", "captured", "record_id", "archive", "offset")
    columns = [*order, *(name for name in ENTRY.names if name not in order)]
    index = staged(entries.select(*columns), "captures")
    schema = pa.schema([ENTRY.field(name) for name in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        last = None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                # Nulls come first.
                key = tuple((value is not None, value) if value is not None else (False, 0) for value in row[:len(order)])
                if last is None or key < last:
                    runs.append([])
                runs[-1].append((key, row[len(order):]))
                last = key
        part = []
        for key, rest in merge_runs(runs):
            part.append((*(value if known else None for known, value in key), *rest))
            if len(part) == BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
                part = []
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    ddl = {column.split(" ")[0]: column for column in ENTRY_DDL.split(", ")}
    ranges = 1 + index.count() // ENTRIES_PER_RANGE
    return index.repartitionByRange(ranges, *order).mapInArrow(run, ", ".join(ddl[name] for name in columns)) \
        .withColumn("span", F.spark_partition_id()).select("span", *ENTRY.names)
