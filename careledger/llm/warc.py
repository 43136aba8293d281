"""Read and write web archives in the ``.warc.zst`` format."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from careledger.functions.columns import alias_columns
from careledger.llm.storage import open_input_file, require_empty_folder, writing
from careledger.llm.texts import text_chunk_slices, sanitize_text
from careledger.llm.warc_format import (
    ArchiveError,
    encode_base32,
    build_dictionary_frame,
    format_record,
    read_archive,
)
from careledger.operators.joins import skew_join
from careledger.sources.scratch import staged

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

# Spark loads archives up to this size in full, from any file system it supports. Larger ones are streamed by Arrow.
FETCHED_BYTES = 32 << 20
# The compression dictionary is trained on the prefixes of this many pages. This affects file size, not record content.
DICTIONARY_SAMPLE_PAGES = 1000
DICTIONARY_BYTES = 64 << 10
_PAGE_PREFIX_BYTES = 4 << 10
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 2000

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# Header fields that are also exposed as top-level columns.
_HEADERS_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    fetched_bytes: int = FETCHED_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` in parallel, one frame at a time, and return one row per record.

    Each row has the ``file``, ``offset`` and ``length`` of the record's frame; ``record_type``, ``record_id``, ``url``,
    ``payload_digest`` and ``refers_to``; all ``headers`` keyed by lowercase name; ``http_headers`` and ``payload``.

    Frame checksums, mandatory fields, lengths and digests are validated. In ``strict`` mode, a corrupt record fails the
    job with its file and offset; otherwise it becomes a row with ``error`` set. An empty file or folder yields no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    small_files = files.where(F.col("length") <= fetched_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > fetched_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    records = small_files.union(large_files).mapInArrow(
        partial(_read_files, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {
            name: F.try_element_at("headers", F.lit(field))
            for name, field in _HEADERS_BY_COLUMN.items()
        }
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in chain.from_iterable(zip(*batch.columns) for batch in batches):
        file = path.as_py()
        with (
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else open_input_file(file)
        ) as stream:
            for record in read_archive(stream):
                if strict and "error" in record:
                    raise ArchiveError(
                        f"{file}, offset {record['offset']}: {record['error']}"
                    )
                rows.append({"file": file, **record})
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to stored records: ``columns`` of the response a revisit refers to, otherwise null."""
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = responses.agg(F.min(F.struct(*columns)).alias("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    base_records = records.drop("original")
    resolved = skew_join(
        base_records.where(is_revisit),
        originals,
        ["refers_to"],
        "left",
        spread_by=["record_id"],
    )
    return base_records.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty ``folder``, one file per partition.

    The payload is the UTF-8 encoded HTML, and the ``Page-ID`` header holds the ID. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes the response and the others become
    revisit records with no body. Duplicates are found by shuffling digests, not payloads. An ``_index`` table listing
    the files is written last.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. A page with a null ID is always a response and has no ``Page-ID``. Duplicate rows produce duplicate
    records, extra columns are ignored, and empty input produces no archive. ``captured_at`` defaults to now.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce(F.nullif(sanitize_text("url"), F.lit("")), F.lit(UNKNOWN_URL))
    captures = pages.select(
        *alias_columns(page_id=F.col("page_id").cast("long"), url=url, payload=payload)
    )
    captures = captures.withColumn("digest", F.unhex(F.sha1("payload")))
    dictionary = _train_dictionary(captures)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in text_chunk_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        index_entry = {
            "file": f"part-{TaskContext.get().partitionId():08d}.warc.zst",
            "records": 0,
        }
        with writing(f"{folder}/{index_entry['file']}") as sink:
            if dictionary:
                sink.write(build_dictionary_frame(dictionary))
            for row in chain([first_row], rows):
                sink.write(compressor.compress(_build_record(date=date, **row)))
                index_entry["records"] += 1
        yield pa.RecordBatch.from_pylist([index_entry])

    records = captures.join(
        _find_revisits(captures, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    records.mapInArrow(write_partition, "file string, records long").write.parquet(
        f"{folder}/_index"
    )


def _train_dictionary(captures: DataFrame) -> bytes | None:
    """Train a Zstandard dictionary, or return None if there is too little data. The format does not require one."""
    prefixes = captures.select(F.substring("payload", 1, _PAGE_PREFIX_BYTES)).take(
        DICTIONARY_SAMPLE_PAGES
    )
    samples = [
        _build_record(0, UNKNOWN_URL, bytes(prefix), bytes(20), None, "")
        for (prefix,) in prefixes
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` and ``digest`` of each revisit, with the ID and URL of its ``original``."""
    eligible = captures.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = staged(eligible.drop("payload"))
    canonical_page = F.max(F.struct("page_id", "url"))
    originals = (
        digests.groupBy("digest")
        .agg(*alias_columns(original=canonical_page, pages=F.count("*")))
        .where("pages > 1")
    )
    duplicates = skew_join(
        digests.drop("url"),
        originals.drop("pages"),
        ["digest"],
        "inner",
        spread_by=["page_id"],
    )
    return staged(duplicates.where("page_id < original.page_id").distinct())


def _build_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    def make_record_id(page_id: int | None, url: str) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{url} {date} {page_id} {digest.hex()}')}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{encode_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(**original)
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(fields, http_headers.encode() + (b"" if original else payload))


def _encode_uri(url: str) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")
