"""Test WARC round trips and the reader's handling of corrupt files. All pages and corruption are synthetic."""

import io
import random
from collections import Counter

import duckdb
import pytest
import zstandard

from careledger.llm import queries
from careledger.llm.warc import read_warc, resolve_revisits, write_warc
from careledger.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    build_dictionary_frame,
    format_record,
    read_archive,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.tables import make_df, values

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-06-03T10:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
RECORD = format_record(WARC_HEADERS, b"hello")


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows).repartition(3)
    )


def compress_record(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def read_payloads_or_errors(*frames: bytes) -> list:
    return [
        record.get("error") or record["payload"]
        for record in read_archive(io.BytesIO(b"".join(frames)))
    ]


@pytest.mark.parametrize("fetched_bytes", [0, 1 << 30], ids=["streamed", "fetched"])
def test_pages_round_trip(cluster_like, tmp_path, fetched_bytes):
    rng = random.Random(0)
    output_dir = tmp_path / "with space"
    bodies = [
        *EDGE_CASE_TEXTS,
        RECORD.decode(),
        "\r\n\r\n",
        "x" * 3_000_000,
        *(generate_text(rng, 200) for _ in range(200)),
    ]
    rows = [(n, f"http://example.org/{n}", body) for n, body in enumerate(bodies)]
    rows += [
        rows[20],
        (20, None, "another page under that id"),
        (None, "", "One"),
        (900, "a b\r\nForged: é", "One"),
    ]
    write_warc(pages(cluster_like, rows), str(output_dir))
    assert all(
        file.read_bytes().startswith(DICTIONARY_FRAME_MAGIC)
        for file in output_dir.glob("*.warc.zst")
    )
    records_df = resolve_revisits(
        read_warc(cluster_like, str(output_dir), fetched_bytes=fetched_bytes), "payload"
    )
    actual_df = records_df.selectExpr(
        "bigint(headers['page-id'])",
        "string(coalesce(original.payload, payload))",
        "url",
    )
    page_ids, payloads, urls = zip(*actual_df.collect())
    assert Counter(zip(page_ids, payloads)) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    assert {"about:blank", "a%20b%0D%0AForged:%20%C3%A9"} < set(urls)


def test_duplicate_payloads_meeting_min_size_become_revisits_of_last_page(
    spark, tmp_path
):
    rows = [
        (n, "http://example.org/", html)
        for n, html in enumerate(["long", "no", "long", "no", "long", "other"])
    ]
    write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "*", "int(headers['page-id']) AS page_id"
    )
    resolved_df = resolve_revisits(records_df, "page_id").orderBy("page_id")
    actual = values(resolved_df, "record_type", "original.page_id", "payload")
    revisit = ("revisit", 4, b"")
    short_response = ("response", None, b"no")
    assert actual == [
        revisit,
        short_response,
        revisit,
        short_response,
        ("response", None, b"long"),
        ("response", None, b"other"),
    ]


def test_reads_raw_or_compressed_dictionary_and_skips_extension_frames():
    samples = [
        format_record(WARC_HEADERS, generate_text(random.Random(n), 50).encode())
        for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(4000, samples)
    dict_bytes = dictionary.as_bytes()
    record = compress_record(RECORD, dict_data=dictionary, write_content_size=False)
    extension_frame = b"\x50\x2a\x4d\x18\x03\x00\x00\x00abc"
    for dict_frame in (
        build_dictionary_frame(dict_bytes),
        DICTIONARY_FRAME_MAGIC + len(dict_bytes).to_bytes(4, "little") + dict_bytes,
    ):
        assert (
            read_payloads_or_errors(dict_frame, record, extension_frame, record)
            == [b"hello"] * 2
        )
    assert "ictionary" in read_payloads_or_errors(record)[0]


def test_parses_case_insensitive_and_folded_headers():
    folded_record = RECORD.replace(
        b"WARC-Type", b"Note: a\r\n\tb\r\nNOTE: c\r\nwarc-type"
    )
    (record,) = read_archive(io.BytesIO(compress_record(folded_record)))
    assert (record["headers"]["note"], record["headers"]["warc-type"]) == (
        "a b, c",
        "resource",
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (compress_record(RECORD.replace(b"WARC/1.1", b"WARC/9")), "WARC header"),
        (
            compress_record(RECORD.replace(b"WARC-Record-ID", b"Other")),
            "no WARC-Record-ID",
        ),
        (compress_record(RECORD.replace(b"resource", b"revisit")), "no WARC-Profile"),
        (compress_record(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "not a field"),
        (compress_record(RECORD.replace(b"00:00Z", b"00 am")), "WARC-Date"),
        (compress_record(RECORD.replace(b"Length: 5", b"Length: 4")), "Content-Length"),
        (
            compress_record(RECORD.replace(b"Length: 5", b"Length: -4")),
            "Content-Length",
        ),
        (compress_record(RECORD + RECORD), "Content-Length"),
        (compress_record(RECORD.replace(b"hello", b"jello")), "WARC-Block-Digest"),
        (compress_record(RECORD)[:-4] + b"\0\0\0\0", "checksum"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    before, error, after = read_payloads_or_errors(
        compress_record(RECORD), damaged, compress_record(RECORD)
    )
    assert complaint in error
    assert before == after == b"hello"


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    frame = compress_record(RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:-9])
    (tmp_path / "empty.warc.zst").touch()
    with pytest.raises(
        Exception,
        match=f"cut.warc.zst, offset {len(frame)}: the file ends inside a frame",
    ):
        read_warc(spark, str(tmp_path)).collect()
    permissive_df = read_warc(spark, str(tmp_path), strict=False).selectExpr(
        "offset", "length", "error IS NULL AS good"
    )
    assert values(permissive_df) == [(0, len(frame), True), (len(frame), None, False)]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_sample_dataset_pages_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(values(queries.archived_pages(spark, medium_dir))) == sorted(expected)
