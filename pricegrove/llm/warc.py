"""Write, index and read WARC 1.1 archives.

A folder contains ``archives/<name>.warc.gz``, in which each record is a separate gzip member, and the Parquet
table ``index`` with the archive, offset, length, URL and payload digest of each record. Readers filter the index
and fetch only the selected records, coalescing nearby ones into a single range request. External archives are
indexed in place, so their folder contains only the index.
"""

import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricegrove.llm import task_files
from pricegrove.llm.arrays import iter_text_blocks
from pricegrove.llm.corpus import broadcast_if_small, documents
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.staging import checkpoint
from pricegrove.session import get_shuffle_partitions
from pricegrove.sources.files import glob_paths, qualify_path, write_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_READ_BYTES = 4 << 20
_INFLATE_BYTES = 32 << 10
_ENTRIES_PER_BATCH = 4096
_BLANK_LINE = re.compile(rb"\n\r?\n")
_DECLARED_LENGTH = re.compile(
    rb"\ncontent-length:\s*(\d+).*?\n\r?\n", re.IGNORECASE | re.DOTALL
)
_HEX_SHA256 = re.compile("sha256:([0-9a-f]{64})")
_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})


def write_archives(
    df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 1,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new folder and return the index.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the smallest id is written as a ``response``, and the others as ``revisit`` records that refer to
    it and have no payload. Duplicate detection shuffles digests rather than payloads.

    Null HTML becomes an empty payload. A null or empty URL is written as ``urn:page:<id>``, and characters that are
    invalid in a URI are percent-encoded; the index keeps the original URL. Rows with a null id are dropped, and
    rows that share an id are deduplicated by keeping the maximum HTML text.
    """
    folder = task_files.create_output_folder(df.sparkSession, folder)
    pages = documents(df, id_column, html_column, url=url_column)
    large_pages = pages.where(F.octet_length("text") >= min_revisit_bytes)
    digests = checkpoint(
        large_pages.select(
            "doc_id", "url", F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min("doc_id").alias("refers_to"),
            F.min_by("url", "doc_id").alias("first_url"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    revisits = skew_aware_join(digests, originals, ["digest"], "inner").where(
        "doc_id != refers_to"
    )
    flagged_pages = pages.join(
        broadcast_if_small(revisits.select("doc_id", "refers_to", "first_url")),
        "doc_id",
        "left",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index = flagged_pages.mapInArrow(
        partial(_write_archive, folder, date, compression_level),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    return write_table(index, f"{folder}/index")


def index_archives(spark: SparkSession, pattern: str, folder: str) -> DataFrame:
    """Index the responses and revisits of existing ``.warc.gz`` files into a new folder, one archive per task.

    ``pattern`` is a path or glob; if nothing matches, the index is empty. A record without a page id is assigned a
    hash of its record id. Payloads are used as stored, without HTTP decoding. A revisit's size, digest and response
    reference come from its headers and are null if absent. An archive that is truncated, corrupt or not compressed
    per record raises an error.
    """
    folder = task_files.create_output_folder(spark, folder)
    paths = pa.array(glob_paths(spark, pattern), pa.string())
    archives = spark.createDataFrame(pa.table({"archive": paths})).repartition(
        max(len(paths), 1)
    )
    return write_table(
        archives.mapInArrow(_scan_archives, from_arrow_schema(_INDEX_SCHEMA)),
        f"{folder}/index",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive folder's index. Filter it and pass the rows to :func:`read_records` or :func:`read_pages`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 64 << 10
) -> DataFrame:
    """Fetch and parse the records in ``index_df``; records at most ``max_gap`` bytes apart share a request.

    Every column comes from the archives: ``page_id``, ``url``, ``record_type``, ``refers_to``, the size and SHA-256
    of the full payload, and ``payload``, which is null for a revisit. A corrupt record raises an error.
    """
    spark = index_df.sparkSession
    # Set the partition count explicitly: index rows are far smaller than the records they point to.
    num_partitions = get_shuffle_partitions(spark)
    return (
        index_df.select("archive", "offset", "length")
        .repartitionByRange(num_partitions, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_read_ranges, qualify_path(spark, folder), max_gap),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the rows in ``index_df``, fetching each response only once.

    A revisit whose response is not in the index has null ``html``.
    """
    requested_pages = checkpoint(
        index_df.select(
            "page_id", "url", F.coalesce("refers_to", "page_id").alias("holder")
        )
    )
    response_ids = requested_pages.select(F.col("holder").alias("page_id")).distinct()
    entries = (
        read_index(index_df.sparkSession, folder)
        .join(response_ids, "page_id", "semi")
        .dropDuplicates(["page_id"])
    )
    responses = read_records(entries, folder)
    payloads = responses.select(
        F.col("page_id").alias("holder"), F.col("payload").cast("string").alias("html")
    )
    return skew_aware_join(requested_pages, payloads, ["holder"]).drop("holder")


def coalesce_ranges(
    extents: Iterable[tuple[int, int]], max_gap: int, max_bytes: int = _MAX_READ_BYTES
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` extents so that each group can be read with one range request."""
    group: list[tuple[int, int]] = []
    for offset, length in extents:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_bytes
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _write_archive(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"{task_files.task_attempt_file_name()}.warc.gz"
    headers = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    with task_files.create(f"{folder}/archives/{name}") as sink:
        warcinfo = _serialize_record(
            "warcinfo",
            name,
            date,
            headers,
            b"software: pricegrove\r\nformat: WARC File Format 1.1\r\n",
        )
        offset = sink.write(zlib.compress(warcinfo, level, _GZIP_WBITS))
        for block in iter_text_blocks(chain([first_batch], batches), _MAX_READ_BYTES):
            entries = []
            for page, payload in zip(
                block.drop_columns("text").to_pylist(),
                block["text"].cast("binary").to_pylist(),
            ):
                entry, record = _build_page_record(page, payload, date)
                length = sink.write(zlib.compress(record, level, _GZIP_WBITS))
                entries.append(
                    entry | {"archive": name, "offset": offset, "length": length}
                )
                offset += length
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _build_page_record(page: dict, payload: bytes, date: str) -> tuple[dict, bytes]:
    """Return a page's index metadata and its serialized WARC record."""
    page_id = page["doc_id"]
    original_id = page["refers_to"]
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Target-URI": _target_uri(page["url"], page_id),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    record_type, content = (
        ("response", http_headers + payload)
        if original_id is None
        else ("revisit", http_headers)
    )
    if original_id is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(f"{original_id}:{digest}", date),
            "WARC-Refers-To-Target-URI": _target_uri(page["first_url"], original_id),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    metadata = dict(
        zip(
            _METADATA_FIELDS,
            (page_id, page["url"], record_type, original_id, len(payload), digest),
        )
    )
    return metadata, _serialize_record(
        record_type, f"{page_id}:{digest}", date, headers, content
    )


def _serialize_record(
    record_type: str, record_key: str, date: str, headers: dict, content: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_key, date),
        "WARC-Date": date,
    }
    header_text = "".join(
        f"{key}: {value}\r\n"
        for key, value in (
            required_headers | headers | {"Content-Length": len(content)}
        ).items()
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_text.encode(), content)


def _record_id(record_key: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference its response without coordination between tasks."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}:{record_key}')}>"


def _target_uri(url: str | None, page_id: int) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _read_ranges(
    folder: str, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    records, buffered_bytes = [], 0
    for archive, entries in groupby(rows, itemgetter(0)):
        # Archives inside the folder are indexed by file name so the folder can be moved; external ones by full URI.
        uri = archive if "/" in archive else f"{folder}/archives/{archive}"
        for member in _fetch_extents(uri, map(itemgetter(1, 2), entries), max_gap):
            record = zlib.decompress(member, _GZIP_WBITS)
            records.append(_parse_record(record))
            if (buffered_bytes := buffered_bytes + len(record)) >= _MAX_READ_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _fetch_extents(
    uri: str, extents: Iterable[tuple[int, int]], max_gap: int
) -> Iterator[bytes]:
    with task_files.open_random_access(uri) as source:
        for group in coalesce_ranges(extents, max_gap):
            start = group[0][0]
            data = source.read_at(sum(group[-1]) - start, start)
            yield from (
                data[offset - start : offset - start + length]
                for offset, length in group
            )


def _scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uris = chain.from_iterable(batch["archive"].to_pylist() for batch in batches)
    for entries in batched(
        chain.from_iterable(map(_iter_index_entries, uris)), _ENTRIES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(entries), _INDEX_SCHEMA)


def _iter_index_entries(uri: str) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(uri):
        if entry := _parse_record(record):
            del entry["payload"]
            yield entry | {"archive": uri, "offset": offset, "length": length}


def _iter_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, keeping one record in memory at a time."""
    with pa.BufferedInputStream(
        task_files.open_random_access(uri), _MAX_READ_BYTES
    ) as source:
        offset, buffer = 0, b""
        while buffer := buffer or source.read(_INFLATE_BYTES):
            decompressor, record, length = (
                zlib.decompressobj(_GZIP_WBITS),
                bytearray(),
                0,
            )
            while not decompressor.eof:
                if not (buffer := buffer or source.read(_INFLATE_BYTES)):
                    raise ValueError(f"{uri} ends inside the record at byte {offset}.")
                record += decompressor.decompress(buffer)
                length, buffer = (
                    length + len(buffer) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
                if (length_match := _DECLARED_LENGTH.search(record)) and record[
                    length_match.end() + int(length_match[1]) :
                ].strip():
                    raise ValueError(
                        f"{uri} is not compressed record by record, so it cannot be read by ranges."
                    )
            yield offset, length, bytes(record)
            offset += length


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record into a row. Return ``None`` for other record types."""
    headers, body = _split_headers(record)
    if (record_type := headers["warc-type"]) not in ("response", "revisit"):
        return None
    block = body[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    digest_match = _HEX_SHA256.fullmatch(headers.get("warc-payload-digest", "").lower())
    row = {
        "page_id": _resolve_page_id(headers.get("page-id"), headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "record_type": record_type,
    }
    if record_type == "revisit":
        content_length = http_headers.get("content-length", "")
        return row | {
            "refers_to": _resolve_page_id(
                headers.get("refers-to-page-id"), headers.get("warc-refers-to")
            ),
            "payload_bytes": (
                int(content_length)
                if content_length.isdecimal() and len(content_length) < 19
                else None
            ),
            "payload_digest": digest_match and digest_match[1],
            "payload": None,
        }
    digest = hashlib.sha256(payload).hexdigest()
    if digest_match and digest_match[1] != digest:
        raise ValueError(
            f"The payload of record {headers['warc-record-id']} does not match its digest."
        )
    return row | {
        "refers_to": None,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _resolve_page_id(declared_id: str | None, record_id: str | None) -> int | None:
    """Return the declared page id, falling back to a 64-bit hash of the record id for external archives."""
    if declared_id is not None:
        return int(declared_id)
    return (
        int.from_bytes(hashlib.sha256(record_id.encode()).digest()[:8], signed=True)
        if record_id
        else None
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the body. Accepts the bare LF line endings some servers send."""
    header_bytes, *body = _BLANK_LINE.split(message, maxsplit=1)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(body)
