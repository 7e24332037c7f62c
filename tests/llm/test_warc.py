"""WARC archives round-trip arbitrary payloads. The URLs and corrupt files are synthetic test data."""

import gzip
from datetime import UTC, datetime

import pytest

from tests.helpers import assert_matches_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from ticketloom.llm.queries import ARCHIVED_PAGES_SQL, archive_pages
from ticketloom.llm.warc import read_warc, resolve_revisits, write_warc
from ticketloom.llm.warc_records import format_record
from ticketloom.scratch import create_literal_table

CAPTURED_AT = datetime(2026, 9, 1, tzinfo=UTC)


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "page_id long, url string, html string")
    ).coalesce(2)


def make_record(page_id, payload):
    page = {
        "page_id": page_id,
        "url": "https://pages.example/",
        "payload": payload,
        "is_revisit": False,
    }
    return format_record(page, "2026-09-01T00:00:00Z", compress=False)


def test_sample_records_match_reference_sql(spark, sample_dir):
    assert_matches_sql(archive_pages(spark, sample_dir), sample_dir, ARCHIVED_PAGES_SQL)


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_payloads_and_urls_round_trip(spark, tmp_path, compress):
    rows = [
        (n, "https://pages.example/é a\r\nContent-Length: 1", text)
        for n, text in enumerate(EDGE_CASE_TEXTS[1:])
    ]
    write_warc(
        pages(spark, rows),
        str(tmp_path / "a crawl"),
        CAPTURED_AT,
        compress=compress,
        file_bytes=1000,
    )
    records_df = read_warc(
        spark, str(tmp_path / "a crawl"), split_bytes=1 << 20
    ).select("page_id", "url", "payload")
    escaped_url = "https://pages.example/é%20a%0D%0AContent-Length:%201"
    assert to_sorted_tuples(records_df) == [
        (n, escaped_url, text.encode()) for n, _, text in rows
    ]
    assert len(list((tmp_path / "a crawl").glob("*.warc*"))) > 2


def test_duplicate_payloads_use_largest_page_id_as_response(spark, tmp_path):
    rows = [
        (1, None, "copy"),
        (3, "", "copy"),
        (3, "", "copy"),
        (None, "u", "copy"),
        (4, "u", None),
        (5, "u", ""),
    ]
    for min_bytes, expected_page_4 in [
        (0, (4, "revisit", 0, 5)),
        (1, (4, "response", 0, None)),
    ]:
        write_warc(
            pages(spark, rows),
            str(tmp_path / str(min_bytes)),
            CAPTURED_AT,
            min_revisit_bytes=min_bytes,
        )
        records_df = resolve_revisits(read_warc(spark, str(tmp_path / str(min_bytes))))
        assert to_sorted_tuples(
            records_df.select("page_id", "record_type", "payload_bytes", "refers_to")
        ) == [
            (None, "revisit", 4, 3),
            (1, "revisit", 4, 3),
            *[(3, "response", 4, None)] * 2,
            expected_page_4,
            (5, "response", 0, None),
        ]


def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path):
    def gzip_without_compression(content):
        return gzip.compress(content, compresslevel=0)

    embedded = make_record(-1, b"quoted")
    # The third payload's embedded record ends exactly where the enclosing record does, so a real record follows it.
    payloads = [
        embedded * 12,
        b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n",
        embedded[:-4],
        gzip_without_compression(embedded) * 3,
        b"",
    ] * 3
    records = [make_record(n, payload) for n, payload in enumerate(payloads)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip_without_compression, records))
    )
    (tmp_path / "empty.warc").touch()
    for split_bytes in (777, 1 << 20):
        records_df = read_warc(spark, str(tmp_path), split_bytes).select(
            "page_id", "payload"
        )
        assert to_sorted_tuples(records_df) == sorted(list(enumerate(payloads)) * 2)


@pytest.mark.parametrize(
    "content",
    [
        make_record(1, b"whole") + make_record(2, b"cut off")[:-6],
        b"junk" + make_record(1, b""),
    ],
)
def test_truncated_or_corrupt_archive_raises(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(ValueError, match="damaged.warc has no whole record"):
        read_warc(spark, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "crawl"), CAPTURED_AT)
    assert resolve_revisits(read_warc(spark, str(tmp_path / "crawl"))).isEmpty()
