import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    canonical_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts, physical_plan
from ticketloom.llm.warc import (
    deduplicate_records,
    build_response_records,
    resolve_revisits,
    warc_revisits,
)
from ticketloom.llm.warc_files import read_archives, write_archives

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)

# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (1, "same"),
    (7, "same"),
    (3, "same"),
    (4, FAKE_WARC_HEADER),
    (5, FAKE_WARC_HEADER),
    (None, "same"),
    *edge_case_documents(),
]


def pages(spark, rows):
    url_expr = r"IF(page_id = 3, NULL, 'https://example.org/\r\nX: ' || page_id) AS url"
    return with_clashing_columns(
        documents(spark, rows, "page_id", "html").selectExpr(
            "*", url_expr, "1 AS payload"
        )
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_highest_page_id_stays_response_and_duplicates_become_revisits(spark, tmp_path):
    pages(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, html in PAGES:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, other_html in PAGES
            if (other_html or "") == (html or "") and (other_id, other_html) != PAGES[5]
        )
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    assert canonical_rows(warc_revisits(spark, str(tmp_path))) == canonical_rows(
        expected
    )


def test_resolve_revisits_restores_all_payloads_from_archives(
    spark, tmp_path, spread_out
):
    rows = PAGES + [(page_id, "hot") for page_id in range(10, 200)]
    assert write_archives(
        deduplicate_records(build_response_records(pages(spark, rows), CAPTURED_AT)),
        str(tmp_path),
    ) == len(rows)
    restored_df = resolve_revisits(read_archives(spark, str(tmp_path))).select(
        "page_id", "original.payload"
    )
    assert canonical_rows(restored_df) == canonical_rows(
        (page_id, (html or "").encode()) for page_id, html in rows
    )


def test_each_record_is_a_gzip_member_with_regenerated_headers(spark, tmp_path):
    output_dir = tmp_path / "with space"
    write_archives(
        deduplicate_records(
            build_response_records(pages(spark, PAGES[:2]), CAPTURED_AT)
        ).coalesce(1),
        str(output_dir),
    )
    remaining = next(output_dir.glob("*.warc.gz")).read_bytes()
    headers_by_type = {}
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (version, block[int(fields["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(b'same')}"
        assert "X" not in fields
        assert (b"same" in block) == (fields["WARC-Type"] == "response")
        headers_by_type[fields["WARC-Type"]] = fields
    revisit = headers_by_type["revisit"]
    response = headers_by_type["response"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert revisit["WARC-Refers-To-Date"] == "2025-01-02T03:04:05Z"


def test_payloads_are_not_shuffled_or_copied_when_half_are_duplicates(
    spark, tmp_path, spread_out
):
    pages(
        spark, [(page_id, f"page {page_id % 100}") for page_id in range(200)]
    ).write.parquet(str(tmp_path / "pages"))
    pages_df = spark.read.parquet(str(tmp_path / "pages"))
    records_df = deduplicate_records(build_response_records(pages_df, CAPTURED_AT))
    assert canonical_rows(records_df, "page_id", "record_type") == canonical_rows(
        (page_id, "revisit" if page_id < 100 else "response") for page_id in range(200)
    )
    assert "Exchange" not in physical_plan(records_df)
    assert set(records_df.inputFiles()) == set(pages_df.inputFiles())


def test_payloads_below_min_size_are_not_deduplicated(spark):
    records_df = deduplicate_records(
        build_response_records(pages(spark, PAGES[:5]), CAPTURED_AT),
        min_payload_bytes=5,
    )
    assert canonical_rows(records_df.filter("record_type = 'revisit'"), "page_id") == [
        (4,)
    ]


def test_existing_revisits_resolve_to_newer_original(spark):
    existing_df = deduplicate_records(
        build_response_records(pages(spark, PAGES[:3]), CAPTURED_AT)
    )
    merged_df = deduplicate_records(
        existing_df.union(
            build_response_records(pages(spark, [(8, "same")]), CAPTURED_AT)
        )
    )
    assert (
        canonical_rows(resolve_revisits(merged_df).select("original.page_id"))
        == [(8,)] * 4
    )


def test_external_archives_preserve_fields_and_resolve_by_digest(spark, tmp_path):
    # Synthetic records covering a folded header and revisits without WARC-Refers-To.
    records = [
        "WARC-Type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 2\r\n\r\nhi",
        "warc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha1:A\r\nContent-Length: 1\r\n\r\nx",
        "WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:A\r\nContent-Length: 0\r\n\r\n",
        "WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:B\r\nContent-Length: 0\r\n\r\n",
    ]
    (tmp_path / "crawl.warc").write_bytes(
        "".join(f"WARC/1.0\r\n{record}\r\n\r\n" for record in records).encode()
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    resolved_df = resolved_df.select("record_type", "other_fields", "original.payload")
    revisits = [("revisit", "", b"x"), ("revisit", "", None)]
    expected = [
        ("warcinfo", "X-Note: one two", None),
        ("response", "", b"x"),
        *revisits,
    ]
    assert canonical_rows(resolved_df) == canonical_rows(expected)


def test_truncated_archive_error_names_file_and_non_empty_output_dir_is_rejected(
    spark, tmp_path
):
    # The record is intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    )
    with pytest.raises(Exception, match="cut.warc.gz: the last record is cut off"):
        collect_dicts(read_archives(spark, str(tmp_path)))
    with pytest.raises(FileExistsError):
        write_archives(
            build_response_records(pages(spark, PAGES[:1]), CAPTURED_AT), str(tmp_path)
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_revisits(spark, str(tmp_path)).count() == 0
