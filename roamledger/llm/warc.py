"""Read and write web pages as Zstandard-compressed WARC archives.

Tasks stream archives through `pyarrow.fs`, so a folder can be any path or URI that both Spark and
`pyarrow.fs` can access from every executor.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lag,
    lit,
    md5,
    sequence,
    sha2,
    when,
)

from roamledger.functions.text import named
from roamledger.llm.batches import Batches, Columns, rebatch_by_text_size, map_batches
from roamledger.llm.columns import text_or_empty
from roamledger.llm.warc_format import (
    MAX_RECORD_BYTES,
    Record,
    WarcError,
    format_record,
    read_archive,
    find_frame_boundaries,
    write_archive,
)
from roamledger.operators.combine import skew_join
from roamledger.operators.tasks import task_count
from roamledger.sources.folders import Folder
from roamledger.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 128 << 20

_SUFFIX = ".warc.zst"
_SPLIT_COLUMNS = ["uri", "start", "end"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 512
_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    level: int = 3,
) -> DataFrame:
    """Write one record per page into an empty or new folder, and return each archive's `name` and `n_records`.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest integer id is
    a `response`, and the others are `revisit` records that refer to it. Each task writes one archive, so
    payloads are shuffled at most once. Archives are written to a temporary path and renamed on completion,
    so task retries are idempotent. A `_SUCCESS` marker is written when the folder is complete.

    Null HTML becomes an empty payload, and HTML is never truncated. A null or empty URL becomes `about:blank`.
    Pages with a null id are responses that no revisit refers to. Duplicate rows each get a record.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} isn't empty")
    hashed_pages = pages.select(
        named(id_column).cast("long").alias("page_id"),
        named(url).alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": F.length("payload")})
    by_digest = hashed_pages.filter(col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("n_pages")
    ).filter("n_pages > 1")
    duplicates = materialize(duplicates.drop("n_pages"), "repeated_payloads")
    is_revisit = coalesce(col("page_id") > col("first_id"), lit(False))
    records = skew_join(hashed_pages, duplicates, ["digest"], "left").withColumns(
        {
            "record_id": _record_id(col("page_id")),
            "refers_to": when(is_revisit, _record_id(col("first_id"))),
            "payload": when(~is_revisit, col("payload")),
        }
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_partition, folder=target.uri(), date=date, level=level)
    manifest = materialize(
        map_batches(records, write, "name string, n_records long"), "archives"
    )
    target.touch("_SUCCESS")
    return manifest


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the `.warc.zst` files under `path`, one row per record. The result is empty if there are no archives.

    Each row has the `archive`, the `offset` and `frame_bytes` of the record's frame, its `headers` keyed by
    lowercase name, and its `payload` without HTTP headers. Frame checksums, mandatory fields, lengths and
    digests are validated. A corrupt record, or one larger than `max_record_bytes`, fails the job; with
    `strict=False` it becomes a row with an `error`, and reading resumes at the next frame.

    Archives larger than `split_bytes` are split across tasks, with the same result as a sequential read.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    archives = reader.load(path).select(
        col("_metadata.file_path").alias("uri"), "length"
    )
    splits = _plan_splits(archives, split_bytes, max_record_bytes)
    schema = "archive string, offset long, frame_bytes long, headers map<string,string>, payload binary, error string"
    return map_batches(
        splits,
        partial(_read_splits, strict=strict, max_record_bytes=max_record_bytes),
        schema,
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit written by `write_warc`, resolving each revisit to its response.

    Each row has `page_id`, `url`, `record_type`, `archive` and `offset`; the `payload_bytes` and hexadecimal
    SHA-256 `payload_digest` of the payload as read back; and for a revisit, the original page id in `refers_to`.
    The last three are null for a revisit whose response is missing from `records`.
    """
    headers = col("headers")
    entries = records.filter(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        "archive",
        "offset",
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    entries = materialize(entries, "archive_index")
    responses = entries.filter(col("record_type") == "response")
    originals = responses.select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = entries.filter(col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = skew_join(revisits, originals.distinct(), ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _record_id(page_id: Column) -> Column:
    """Return a deterministic 32-digit hex record id from the page id (or URL if null) and the row's payload digest."""
    return md5(concat_ws(" ", coalesce(page_id.cast("string"), "url"), "digest"))


def _percent_encode_uri(uri: str) -> str:
    return quote(uri, safe="!#$%&'()*+,/:;=?@[]")


def _write_partition(
    batches: Batches, folder: str, date: str, level: int
) -> Iterator[Columns]:
    pages = (
        page
        for batch in rebatch_by_text_size(batches, "payload", _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    records = (_format_page_record(page, date) for page in pages)
    samples, sampled_bytes = [], 0
    while sampled_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        sampled_bytes += len(record)
    if not samples:
        return
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    name = f"pages-{TaskContext.get().partitionId():08d}{_SUFFIX}"
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as sink:
        n_records = write_archive(sink, samples, chain(samples, records), level)
    filesystem.move(temp_path, f"{path}/{name}")
    yield {"name": [name], "n_records": [n_records]}


def _format_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['record_id'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode_uri(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if page["refers_to"]:
        headers["WARC-Refers-To"] = f"<{uuid.UUID(page['refers_to'], version=3).urn}>"
        headers["WARC-Profile"] = _REVISIT_PROFILE
    return format_record(
        headers, _HTTP_HEADER_TEMPLATE % page["size"] + (page["payload"] or b"")
    )


def _plan_splits(
    archives: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split the archives into byte ranges, each starting at an offset that a sequential read would reach.

    Each range of a large archive is scanned from its first byte, locating frames by their magic number.
    The magic number can also occur inside a frame, so a scan is accepted only if it aligns with the
    previous scan's stop offset. Misaligned ranges are rescanned from that offset.
    """
    length = col("length")
    whole_file_splits = (
        archives.filter(length <= split_bytes)
        .select("uri", lit(0), length)
        .toDF(*_SPLIT_COLUMNS)
    )
    split_starts = explode(sequence(lit(0), length - 1, lit(split_bytes))).alias(
        "start"
    )
    ranges = (
        archives.filter(length > split_bytes)
        .select("uri", split_starts)
        .withColumn("end", col("start") + split_bytes)
    )
    n_partitions = min(ranges.count(), 4 * task_count(archives.sparkSession))
    if not n_partitions:
        return whole_file_splits

    def scan_boundaries(splits: DataFrame) -> DataFrame:
        scan = partial(_scan_split_boundaries, max_record_bytes=max_record_bytes)
        return map_batches(
            splits.repartition(n_partitions),
            scan,
            "uri string, end long, entries array<long>, stop long",
        )

    previous_stop = lag("stop", 1, 0).over(Window.partitionBy("uri").orderBy("end"))
    is_aligned = array_contains("entries", col("start"))
    scans = scan_boundaries(ranges)
    while True:
        candidate_splits = materialize(scans, "archive_walks").withColumn(
            "start", previous_stop
        )
        if candidate_splits.filter(~is_aligned).isEmpty():
            return whole_file_splits.union(
                candidate_splits.select(*_SPLIT_COLUMNS).repartition(n_partitions)
            )
        scans = (
            candidate_splits.filter(is_aligned)
            .drop("start")
            .union(scan_boundaries(candidate_splits.filter(~is_aligned)))
        )


def _opened(splits: Batches) -> Iterator[tuple[str, BinaryIO, int, int]]:
    for split in (split for batch in splits for split in batch.to_pylist()):
        filesystem, path = fs.FileSystem.from_uri(_percent_encode_uri(split["uri"]))
        with io.BufferedReader(
            filesystem.open_input_file(path), _BATCH_BYTES
        ) as source:
            yield split["uri"], source, split["start"], split["end"]


def _scan_split_boundaries(splits: Batches, max_record_bytes: int) -> Iterator[Columns]:
    for uri, source, start, end in _opened(splits):
        first_offset, stop_offset = find_frame_boundaries(
            source, max_record_bytes, start, end
        )
        yield {
            "uri": [uri],
            "end": [end],
            "entries": [[start, first_offset]],
            "stop": [stop_offset],
        }


def _read_splits(
    splits: Batches, strict: bool, max_record_bytes: int
) -> Iterator[Columns]:
    def to_columns(uri: str, records: list[Record]) -> Columns:
        return {
            "archive": pa.repeat(uri, len(records)),
            **dict(zip(Record._fields, zip(*records))),
        }

    for uri, source, start, end in _opened(splits):
        buffer, buffered_bytes = [], 0
        for record in read_archive(source, max_record_bytes, start, end):
            if strict and record.error:
                raise WarcError(f"{uri} at byte {record.offset}: {record.error}")
            buffer.append(record)
            buffered_bytes += _HEADER_BYTES + len(record.payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield to_columns(uri, buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield to_columns(uri, buffer)
