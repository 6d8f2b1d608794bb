"""Write web pages to WARC archives and read them back, reassembling segmented records.

A long record is stored as a first segment plus continuation records, which may be in other files. The reader groups
them by origin id, sorts them by segment number and validates the total length. Only then does it decode the chunked
transfer encoding, since a chunk may span segments. Each file is streamed through its task once, and only segments are
shuffled.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from math import ceil
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tripflow.llm.arrays import CHUNK_BYTES, iter_chunks
from tripflow.llm.frames import column, join_lookup, deduplicate_by_id, materialize
from tripflow.llm.raw_files import read_raw_lines, iter_file_streams
from tripflow.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    encode_chunked,
    compress_record,
    extract_http_payload,
    iter_records,
    parse_non_negative_int,
)
from tripflow.sources import storage

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MAX_SEGMENT_BYTES, _HEADER_BYTES = 8 << 20, 400
_MAX_CONCURRENT_RENAMES = 32

_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = f"""{" string, ".join(_HEADER_BY_COLUMN)} string, archive string, status string, page_id long, n_segments long,
              payload binary"""
_RECORD_OR_SEGMENT_SCHEMA = (
    f"origin string, number long, fields map<string, string>, {_RECORD_SCHEMA}"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 32 << 10,
    chunk_bytes: int = 8 << 10,
    captured_at: datetime | None = None,
    file_bytes: int = 256 << 20,
) -> None:
    """Write one record per page to `.warc.gz` files in `folder`, which must not already exist.

    The payload is the UTF-8 HTML, or empty if null. Among identical payloads of at least `min_revisit_bytes`, the page
    with the largest id is written as a response and the rest as revisits. Responses use chunked transfer encoding and
    are segmented if longer than `segment_bytes`. The id is stored in the Page-ID field, and a missing URL defaults to
    `urn:page:<id>`. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest HTML.
    A task rolls over to a new file after about `file_bytes` uncompressed, estimated from the mean record size.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES or chunk_bytes < 1:
        raise ValueError(
            f"Segments take 1 to {_MAX_SEGMENT_BYTES} bytes, and chunks at least 1"
        )
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(column(html_column).cast("string"), lit("")).cast("binary")
    df = pages.select(
        column(id_column).cast("long"),
        payload,
        column(url_column).cast("string").cast("binary"),
    )
    df = deduplicate_by_id(df.toDF("page_id", "payload", "url"), "page_id")
    digest = when(length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256)))
    payload_stats = materialize(
        df.select("page_id", length("payload").alias("size"), digest.alias("digest")),
        "payloads",
    )
    avg_record_bytes = (
        payload_stats.selectExpr(
            f"try_divide(sum(size), sum(size div {segment_bytes} + 1))"
        ).first()[0]
        or 0
    )
    df = df.join(_find_revisits(payload_stats), "page_id", "left")
    members = df.mapInArrow(
        partial(
            _encode_gzip_members, f"{folder} {date}", date, segment_bytes, chunk_bytes
        ),
        "member binary",
    )
    # Use Spark's text writer for its task commits and file system support. A gzip member ends with the high byte of its
    # uncompressed length, which is zero below 16 MiB, so that byte is stripped and written back as the line separator.
    writer = members.select(col("member").cast("string")).write
    writer = writer.option(
        "maxRecordsPerFile", ceil(file_bytes / (avg_record_bytes + _HEADER_BYTES))
    )
    writer.text(folder, compression="none", lineSep="\0")
    _rename_to_warc_gz(spark, folder)


def read_archives(
    spark: SparkSession, path: str, measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files at `path`, returning one row per reassembled record.

    The columns are record_id, record_type, url, date, refers_to_record, archive, status, page_id, n_segments and
    payload. The payload is the body for HTTP messages, null for revisits, and otherwise the record's block. `status` is
    `ok` or the reason the payload is null: `damaged`, `missing_segments`, `conflicting_segments`, `wrong_length`,
    `bad_chunks` or `wrong_digest`. Duplicate records are preserved, but duplicate segments are deduplicated.

    The files are read and decompressed once, eagerly, and each task holds only a few records in memory. The parsed
    records are staged on shared storage. `measures` are columns to derive from `payload` and return in its place,
    which avoids staging any payloads except those of segments.
    """

    def apply_measures(df: DataFrame) -> DataFrame:
        return (
            df
            if measures is None
            else df.withColumns(dict(measures)).drop(*{"payload"} - set(measures))
        )

    parsed = _map_to_rows(
        read_raw_lines(spark, path, (".warc", ".warc.gz")),
        _parse_archive_records,
        _RECORD_OR_SEGMENT_SCHEMA,
    )
    block, payload = (
        when(expr(f"origin IS {null_check}"), col("payload"))
        for null_check in ("NOT NULL", "NULL")
    )
    parsed = materialize(
        apply_measures(parsed.withColumns({"block": block, "payload": payload})),
        "archived",
    )
    segments = parsed.where("origin IS NOT NULL").select(
        "origin", "number", "archive", "fields", "block"
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "archive"
    )
    unsegmented = parsed.where("origin IS NULL").drop(
        "origin", "number", "fields", "block"
    )
    return unsegmented.unionByName(
        apply_measures(
            _map_to_rows(sorted_segments, _reassemble_records, _RECORD_SCHEMA)
        )
    )


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherited` columns from the response it references, whose page id is added as `refers_to`.

    These columns are null if the response is missing. To shuffle less data, first reduce the payload to what is needed.
    """
    records = materialize(records, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    responses = non_revisits.join(referenced_ids, "record_id", "left_semi")
    max_response = F.max(struct(col("page_id").alias("refers_to"), *inherited)).alias(
        "answer"
    )
    lookup = (
        responses.groupBy("record_id")
        .agg(max_response)
        .selectExpr("record_id AS refers_to_record", "answer.*")
    )
    resolved = join_lookup(
        revisits.drop("refers_to", *inherited), lookup, ["refers_to_record"], "left"
    )
    return non_revisits.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved
    )


def _rename_to_warc_gz(spark: SparkSession, folder: str) -> None:
    """Replace the extension that Spark's writer hardcodes. Renames run concurrently, as each is a storage round trip."""
    part_files = [
        storage.join_path(folder, name)
        for name in storage.list_folder(spark, folder)
        if name.startswith("part-")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda path: storage.rename(
                    spark, path, path.removesuffix(".txt") + ".warc.gz"
                ),
                part_files,
            )
        )


def _find_revisits(payload_stats: DataFrame) -> DataFrame:
    """Return (page_id, original) for each revisit. Payloads are compared by SHA-256, as SHA-1 has known collisions."""
    eligible = payload_stats.where("digest IS NOT NULL")
    groups = eligible.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = join_lookup(eligible, groups.where("copies > 1"), ["digest"]).where(
        "page_id != original"
    )
    return materialize(duplicates.select("page_id", "original"), "revisits")


def _encode_gzip_members(
    crawl: str, date: str, segment_bytes: int, chunk_bytes: int, batches
) -> Iterator[pa.RecordBatch]:
    def make_record_id(page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{crawl} {page_id} {segment_number}').urn}>"

    def iter_page_records(
        page_id: int, payload: bytes, url: bytes | None, original_id: int | None
    ):
        common_fields = {
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or f"urn:page:{page_id}", _URI_SAFE_CHARS),
        }
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": make_record_id(page_id),
            **common_fields,
            "Page-ID": page_id,
        }
        fields |= {
            "WARC-Payload-Digest": _format_payload_digest(payload),
            "Content-Type": "application/http;msgtype=response",
        }
        if original_id is not None:
            revisit_fields = {
                "WARC-Type": "revisit",
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": make_record_id(original_id),
            }
            yield fields | revisit_fields, HTTP_RESPONSE_HEADER
            return
        block = HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_bytes)
        yield fields | (
            {"WARC-Segment-Number": 1} if len(block) > segment_bytes else {}
        ), block[:segment_bytes]
        for segment_number, offset in enumerate(
            range(segment_bytes, len(block), segment_bytes), 2
        ):
            segment_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(page_id, segment_number),
                **common_fields,
            }
            segment_fields |= {
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
            }
            length_field = (
                {"WARC-Segment-Total-Length": len(block)}
                if offset + segment_bytes >= len(block)
                else {}
            )
            yield segment_fields | length_field, block[offset : offset + segment_bytes]

    for chunk in iter_chunks(batches, "payload"):
        pages = zip(
            *(
                chunk[name].to_pylist()
                for name in ("page_id", "payload", "url", "original")
            )
        )
        members = [
            compress_record(*record)[:-1]
            for page in pages
            for record in iter_page_records(*page)
        ]
        yield pa.record_batch([pa.array(members, pa.binary())], names=["member"])


def _format_payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_archive_records(batches) -> Iterator[tuple]:
    """Yield a complete row per unsegmented record, and the origin, number, fields and raw block per segment."""
    for path, parts in iter_file_streams(batches):
        for fields, block in iter_records(parts):
            origin = fields.get("warc-segment-origin-id") or fields.get(
                "warc-record-id"
            )
            if origin and "warc-segment-number" in fields:
                segment_number = parse_non_negative_int(fields["warc-segment-number"])
                yield origin, segment_number, list(fields.items()), *[None] * len(
                    _HEADER_BY_COLUMN
                ), path, None, None, None, block
            else:
                yield None, None, None, *_build_record_row(path, fields, block, 1)


def _reassemble_records(batches) -> Iterator[tuple]:
    segments = (
        segment
        for chunk in iter_chunks(batches, "block")
        for segment in chunk.to_pylist()
    )
    return (
        _merge_segments(*group)
        for group in groupby(segments, lambda segment: segment["origin"])
    )


def _merge_segments(origin: str, segments: Iterable[dict]) -> tuple:
    """Merge segments into one record row. They must be sorted by segment number."""
    fields = {"warc-record-id": origin}
    blocks = {}
    archive = None
    total_length = None
    error = None
    for segment in segments:
        segment_number = segment["number"]
        archive = archive or segment["archive"]
        if segment["block"] is None:
            continue
        if blocks.setdefault(segment_number, segment["block"]) != segment["block"]:
            error = "conflicting_segments"
        fields = dict(segment["fields"]) if segment_number == 1 else fields
        total_length = dict(segment["fields"]).get(
            "warc-segment-total-length", total_length
        )
    block = b"".join(blocks.values())
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        error = "missing_segments"
    elif parse_non_negative_int(total_length) != len(block):
        error = error or "wrong_length"
    return _build_record_row(archive, fields, block, len(blocks), error)


def _build_record_row(
    archive: str,
    fields: dict[str, str],
    block: bytes | None,
    n_segments: int,
    error: str | None = None,
) -> tuple:
    error = error or ("damaged" if block is None else None)
    payload = None
    if not error and fields.get("warc-type") != "revisit":
        payload = (
            extract_http_payload(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )
        if payload is None:
            error = "bad_chunks"
        elif not _digest_matches(fields.get("warc-payload-digest", ""), payload, block):
            error, payload = "wrong_digest", None
    page_id = fields.get("page-id", "")
    page_id = (
        int(page_id)
        if re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
        else None
    )
    return (
        *map(fields.get, _HEADER_BY_COLUMN.values()),
        archive,
        error or "ok",
        page_id,
        n_segments,
        payload,
    )


def _digest_matches(expected_digest: str, payload: bytes, block: bytes) -> bool:
    """Verify a base32 or hex SHA-1 digest; other algorithms are not checked.

    Some crawlers hash the body before decoding its chunked encoding, so that form is also accepted.
    """
    if not expected_digest.lower().startswith(
        "sha1:"
    ) or expected_digest == _format_payload_digest(payload):
        return True
    digests = [
        hashlib.sha1(body).digest()
        for body in (payload, block.partition(b"\r\n\r\n")[2])
    ]
    return expected_digest[5:].upper().encode() in [
        encode(digest)
        for digest in digests
        for encode in (base64.b32encode, base64.b16encode)
    ]


def _map_to_rows(
    df: DataFrame, make_rows: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _batch_rows(make_rows(batches), arrow_schema), schema
    )


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about CHUNK_BYTES, estimating each row's size from its last column."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row[-1] or b"")
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
