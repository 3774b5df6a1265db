"""Tests for writing, reading and deduplicating WARC archives."""

import gzip
import random
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest

from hiremarts.llm import warc_records
from hiremarts.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from hiremarts.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, add_dirty_data

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, some of which deliberately mimic WARC syntax.
PAGES = [
    (7, "https://example.com/b", "<p>é</p>"),
    (3, "https://example.com/a", "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (
        1,
        "https://example.com/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (5, "", None),
    (6, "https://example.com/empty", ""),
]


def round_trip(pages, output_dir, **options) -> dict:
    write_archives(pages, output_dir, **options)
    return collect_by_id(
        resolve_revisits(read_archives(pages.sparkSession, output_dir))
    )


def test_round_trip_preserves_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path
):
    actual = round_trip(
        add_dirty_data(
            create_small_dataframe(spark, PAGES, PAGE_SCHEMA), "page_id", "html"
        ),
        tmp_path / "out",
    )
    assert {key: row.refers_to for key, row in actual.items()} == {
        1: None,
        3: None,
        5: None,
        6: 5,
        7: 3,
        9: 3,
    }
    for key, _, html in PAGES:
        payload, row = (html or "").encode(), actual[key]
        assert (row.payload, row.payload_bytes) == (payload, len(payload))
        assert row.payload_digest == b32encode(sha1(payload).digest()).decode()
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    assert (actual[7].url, actual[9].url) == ("https://example.com/b", "urn:page:9")
    assert actual[7].refers_to_record == actual[3].record_id

    members = []
    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")
    )
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(members) == len(PAGES) and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    assert b"".join(members).count("<p>é</p>".encode()) == 1


def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path):
    actual = round_trip(
        create_small_dataframe(spark, PAGES, PAGE_SCHEMA), tmp_path / "out", min_bytes=1
    )
    assert [key for key in sorted(actual) if actual[key].record_type == "revisit"] == [
        7,
        9,
    ]


def test_handles_large_page_and_skewed_payloads(unfriendly_session, tmp_path):
    html = "CASE WHEN id = 1 THEN repeat('long ', 4000000) WHEN id % 3 = 0 THEN 'copy' ELSE string(id) END AS html"
    pages = unfriendly_session.range(3000).selectExpr(
        "id AS page_id", "'u' AS url", html
    )
    actual = round_trip(pages, tmp_path / "out", file_bytes=1)
    assert len(actual) == 3000 and actual[1].payload_bytes == 20_000_000
    assert {key for key, row in actual.items() if row.refers_to == 0} == set(
        range(3, 3000, 3)
    )


def test_handles_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    assert (
        round_trip(create_small_dataframe(spark, [], PAGE_SCHEMA), tmp_path / "out")
        == {}
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_archives(
            create_small_dataframe(spark, PAGES, PAGE_SCHEMA), tmp_path / "out"
        )


def test_third_party_revisits_resolve_only_when_digest_matches(spark, tmp_path):
    def build_record(record_type, record_id, digest, payload=b""):
        fields = {
            "warc-type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Payload-Digest": f"sha1:{digest}",
        }
        return warc_records.build_http_record(fields, len(payload), payload)

    records = [
        ("warcinfo", "i", "X"),
        ("response", "a", "AA", b"body"),
        ("revisit", "b", "aa"),
        ("revisit", "c", "BB"),
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(build_record(*fields) for fields in records)
    )
    resolved = resolve_revisits(read_archives(spark, tmp_path))
    assert dict(resolved.select("record_id", "payload").collect()) == {
        "a": b"body",
        "b": b"body",
        "c": None,
    }


def test_merges_third_party_crawls_and_deduplicates_payloads(spark, tmp_path):
    # The crawl data is synthetic.
    http_200 = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"
    http_404 = b"HTTP/1.0 404 Not Found\r\n\r\n"
    body = b"\x89PNG\xff"
    digest = warc_records.base32_sha1(b"\x89PNG\xff")

    def build_record(
        record_type, record_id, seconds, http_header, payload=b"", **extra_fields
    ):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Target-URI": record_id,
        }
        fields |= {"WARC-Date": f"2024-01-01T00:00:{seconds}Z"} if seconds else {}
        fields |= {
            f"WARC-{field.replace('_', '-')}": value
            for field, value in extra_fields.items()
        }
        return warc_records.build_http_record(
            fields, len(payload), payload, http_header
        )

    late_record = build_record("response", "late", "01.5", http_200, body)
    first_crawl = [
        late_record,
        build_record(
            "revisit", "again", "09", http_404, payload_digest=f"sha1:{digest}"
        ),
    ]
    second_crawl = [
        late_record,
        build_record("request", "asked", "01", b"GET / HTTP/1.1\r\n\r\n"),
        build_record("response", "early", "01", http_200, body),
        build_record("response", "dns", None, b"", b"a\n\nb"),
        build_record(
            "revisit",
            "lost",
            "02",
            http_404,
            payload_digest="sha1:BB",
            refers_to="elsewhere",
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.warc").write_bytes(b"".join(first_crawl))
    (tmp_path / "in" / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_crawl))
    )
    deduplicate_archives(spark, tmp_path / "in", tmp_path / "out")

    stored = read_archives(spark, tmp_path / "out")
    actual = collect_by_id(stored.select("url", *stored.drop("url").columns))
    assert {
        url: (row.record_type, row.http_header, row.payload)
        for url, row in actual.items()
    } == {
        "early": ("response", http_200, body),
        "late": ("revisit", http_200, b""),
        "again": ("revisit", http_404, b""),
        "dns": ("response", b"", b"a\n\nb"),
        "lost": ("revisit", http_404, b""),
    }
    assert (
        actual["late"].refers_to_record
        == actual["again"].refers_to_record
        == actual["early"].record_id
    )
    assert (actual["lost"].payload_digest, actual["lost"].refers_to_record) == (
        "BB",
        "elsewhere",
    )
    assert actual["late"].date == "2024-01-01T00:00:01.5Z" and actual["dns"].date


def test_deduplicating_empty_directory_produces_no_records(spark, tmp_path):
    deduplicate_archives(spark, tmp_path, tmp_path / "out")
    assert read_archives(spark, tmp_path / "out").isEmpty()


def test_round_trip_preserves_arbitrary_binary_payloads(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        b"WARC/1.",
        b"WARC/1",
        b"WARC",
        b"W",
        b"\r\n",
        b"\xff",
        b"\0",
        b"\xef\xbb\xbf",
    ]
    pages = [
        (key, "u", b"".join(rng.choices(fragments, k=key**3))) for key in range(50)
    ]
    actual = round_trip(
        create_small_dataframe(spark, pages, "page_id long, url string, html binary"),
        tmp_path / "out",
    )
    assert [(key, row.url, row.payload) for key, row in sorted(actual.items())] == pages


def test_parser_consumes_input_lazily():
    chunks = iter(
        [warc_records.build_http_record({"WARC-Type": "response"}, 4, b"body")]
        * 100_000
    )
    assert next(warc_records.parse(chunks))[2] == b"body" and len(list(chunks)) > 99_000


def test_truncated_gzip_file_raises(spark, tmp_path):
    member = gzip.compress(
        warc_records.build_http_record({"WARC-Type": "response"}, 4, b"body")
    )
    # Deliberately truncate the second gzip member.
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:40])
    with pytest.raises(Exception, match="FAILED_READ_FILE|ValueError"):
        read_archives(spark, tmp_path).collect()


def test_corrupt_archive_raises():
    valid_record = warc_records.build_http_record({"WARC-Type": "response"}, 4, b"body")
    # Each variant is deliberately corrupted.
    for corrupt_record in (
        valid_record[:-6],
        valid_record.replace(b"body", b"b0dy"),
        b"junk" + valid_record,
    ):
        with pytest.raises(ValueError):
            list(warc_records.parse(gzip.compress(corrupt_record)))
