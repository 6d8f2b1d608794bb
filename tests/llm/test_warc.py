"""Tests for reading and writing WARC files. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import random
import tracemalloc

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm.warc import read_archives, resolve_revisits, write_archives
from tripflow.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    extract_http_payload,
    iter_records,
)

SCHEMA = "page_id long, url string, html string"


def record(block: bytes, **fields) -> bytes:
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def make_segmented_records(
    record_id: str, block: bytes, total: int | None = None
) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(block[:95], Type="response", Record_ID=record_id, Segment_Number=1),
        *(
            record(block[93 + n : 94 + n], **continuation_fields, Segment_Number=n)
            for n in range(2, 11)
        ),
        record(
            block[104:],
            **continuation_fields,
            Segment_Number=11,
            Segment_Total_Length=total or len(block),
        ),
    ]


def test_edge_case_pages_round_trip_with_segments_chunks_and_revisits(spark, tmp_path):
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    large_html = "é" * 500
    htmls = [
        *EDGE_CASE_TEXTS,
        warc_like_html,
        large_html,
        large_html,
        large_html,
        large_html[1:] + "x",
        large_html[1:] + "x",
        "long " * 60_000,
    ]
    rows = [
        (page_id, "http://h/é \r\nWARC-Type: x" if page_id else None, html)
        for page_id, html in enumerate(htmls)
    ]
    output_dir = f"{tmp_path}/crawl [1]"
    write_archives(
        create_documents_df(
            spark, [*rows, rows[3], (3, None, ""), (None, None, large_html)], SCHEMA
        ),
        output_dir,
        segment_bytes=150,
        chunk_bytes=7,
    )

    records_df = resolve_revisits(read_archives(spark, output_dir))
    expected = [
        (
            page_id,
            (html or "").encode(),
            "ok",
            *(("revisit", 11) if page_id in (9, 10) else ("response", None)),
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(
        records_df.select("page_id", "payload", "status", "record_type", "refers_to"),
        expected,
    )
    assert {url for (url,) in collect_rows(records_df.select("url"))} == {
        "urn:page:0",
        "http://h/%C3%A9%20%0D%0AWARC-Type:%20x",
    }
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "crawl [1]").glob("*.warc.gz")
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n")
        and b"WARC-Segment-Total-Length" in warc_bytes
    )


def test_reassembles_unordered_segments_across_files_and_reports_error_statuses(
    spark, tmp_path
):
    block = (
        HTTP_RESPONSE_HEADER
        + b"1A;note=1\r\nabcdefghijklmnopqrstuvwxyz\r\n0\r\nTrailer: x\r\n\r\n"
    )
    records = (
        make_segmented_records("whole", block) * 2
        + make_segmented_records("short", block, total=5)
        + make_segmented_records("no end", block)[:-1]
    )
    records += (
        make_segmented_records("no start", block)[1:]
        + make_segmented_records("two ways", block)
        + make_segmented_records("two ways", block.upper())
    )
    records += [
        record(block[:-30], Record_ID="cut chunk"),
        record(block, Record_ID="altered", Payload_Digest="sha1:AAAA"),
    ]
    records += [
        record(b"HTTP/1.0 200 OK\r\n\r\nplain", Record_ID="plain"),
        record(b"", Type="revisit", Record_ID="orphan", Refers_To="gone"),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "sub").mkdir()
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + record(block, Record_ID="cut file")[:-20]
    )
    (tmp_path / "sub" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    status_by_id = {
        "short": "wrong_length",
        "no end": "missing_segments",
        "no start": "missing_segments",
        "two ways": "conflicting_segments",
    }
    status_by_id |= {
        "cut chunk": "bad_chunks",
        "altered": "wrong_digest",
        "cut file": "damaged",
        "orphan": "ok",
    }
    expected = [
        ("whole", "ok", b"abcdefghijklmnopqrstuvwxyz"),
        ("plain", "ok", b"plain"),
        *((*id_and_status, None) for id_and_status in status_by_id.items()),
    ]
    assert_same_rows(
        resolve_revisits(read_archives(spark, str(tmp_path))).select(
            "record_id", "status", "payload"
        ),
        expected,
    )


def test_resumes_after_malformed_data_and_reports_truncated_gzip():
    valid_record = record(b"x", Record_ID="a")
    assert [
        block
        for _, block in iter_records(
            valid_record + b"junk\r\nmore junk\r\n" + valid_record
        )
    ] == [b"x", None, b"x"]
    assert list(iter_records(gzip.compress(valid_record * 3)[:-12]))[-1][1] is None
    assert (
        extract_http_payload(HTTP_RESPONSE_HEADER + b"ffffffffffffffffff\r\nx") is None
    )


def test_corrupt_gzip_member_is_isolated_and_never_yields_corrupt_data():
    blocks = [
        random.Random(seed).randbytes(size) for seed, size in enumerate([50, 9000, 70])
    ]
    first, middle, last = (gzip.compress(record(block)) for block in blocks)
    for offset in [*range(10, len(middle), 61), *range(len(middle) - 30, len(middle))]:
        for corrupted in (
            middle[:offset],
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :],
        ):
            actual = [
                block for _, block in iter_records(first + corrupted + last + b"\0\0")
            ]
            assert actual in ([blocks[0], None, blocks[2]], blocks)


@pytest.mark.parametrize("size", [1, 2, 7, 4096])
def test_records_are_independent_of_read_chunk_size(size):
    uncompressed = [
        record(random.Random(seed).randbytes(seed * 3000)) for seed in range(4)
    ]
    first, second, third, last = map(gzip.compress, uncompressed)
    for archive in (
        b"".join(uncompressed)[:-9],
        first + bytes(5000) + second[:2000] + third + last,
    ):
        chunks = (
            archive[offset : offset + size] for offset in range(0, len(archive), size)
        )
        actual = list(iter_records(chunks))
        assert (
            actual == list(iter_records(archive))
            and sum(block is not None for _, block in actual) == 3
        )


def test_memory_stays_bounded_for_large_archive():
    member = gzip.compress(record(random.Random(1).randbytes(1 << 20)), 0)
    tracemalloc.start()
    try:
        chunks = (member[:9000] if i == 150 else member for i in range(200))
        n_valid = sum(block is not None for _, block in iter_records(chunks))
        assert n_valid == 199 and tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_reads_files_larger_than_partition_and_arrow_batch_in_order(
    spark, tmp_path, settings
):
    settings(files_maxPartitionBytes=10_000, execution_arrow_maxRecordsPerBatch=7)
    bodies = [random.Random(seed).randbytes(5000) + b"\n\n\r" for seed in range(20)]
    records = [record(b"HTTP/1.0 200 OK\r\n\r\n" + body) for body in bodies]
    files = {
        "100% plain.warc": b"".join(records)[:-4],
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "one member.warc.gz": gzip.compress(b"".join(records)),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(spark, str(tmp_path), {"hex": lower(F.hex("payload"))})
    assert "payload" not in records_df.columns
    expected = [
        (f"file:{tmp_path}/{name}", body.hex()) for name in files for body in bodies
    ]
    assert_same_rows(records_df.select("archive", "hex"), expected)


def test_files_roll_over_near_target_size(spark, tmp_path):
    pages_df = create_documents_df(
        spark,
        [
            (page_id, None, f"{page_id} " * (page_id % 500))
            for page_id in range(1000, 4000)
        ],
        SCHEMA,
    )
    write_archives(pages_df.coalesce(1), f"{tmp_path}/crawl", file_bytes=1 << 20)
    _, *sizes = sorted(
        len(gzip.decompress(file.read_bytes()))
        for file in tmp_path.glob("crawl/*.warc.gz")
    )
    assert len(sizes) >= 3 and all(0.7 < size / (1 << 20) < 1.3 for size in sizes)


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    write_archives(create_documents_df(spark, [], SCHEMA), f"{tmp_path}/crawl")
    assert (
        collect_rows(resolve_revisits(read_archives(spark, f"{tmp_path}/crawl"))) == []
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_archives(create_documents_df(spark, [], SCHEMA), f"{tmp_path}/crawl")
