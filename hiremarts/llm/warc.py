"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records that reference the original."""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.llm import warc_records
from hiremarts.llm.tables import column, deduplicate_by_id, written
from hiremarts.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    map_partitions,
)
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.key_sets import KeySet
from hiremarts.storage import StoragePath

_RECORD_SCHEMA = (
    "page_id long, record_id string, record_type string, url string, date string, payload_digest string, "
    "refers_to_record string, http_header binary, payload binary"
)
_GZIP_WBITS = 31
_RECORD_START = "WARC/1."


def find_revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Find captures (page_id, url, date, http_header, payload) that duplicate an earlier capture's payload.

    Timestamp ties are broken by the smallest page id. Payloads smaller than ``min_bytes`` are ignored.

    Only headers are shuffled. They are aggregated map-side to one original per digest, and heavily duplicated
    payloads use a salted join to avoid skew. A second hash guards against crafted SHA-1 collisions.
    """
    candidates = captures.filter(F.length("payload") >= min_bytes).withColumn(
        "check", F.xxhash64("payload")
    )
    schema = "page_id long, url string, date string, http_header binary, check long, payload_bytes long, payload_digest string"
    headers = written(
        map_batches(candidates, _digest_payloads, schema, sized_by="payload")
    )
    hash_cols = ["payload_digest", "check"]
    earliest = F.min(
        F.struct(F.col("date").try_cast("timestamp"), "page_id", "url", "date")
    )
    duplicate_groups = (
        headers.groupBy(*hash_cols)
        .agg(earliest.alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    originals = duplicate_groups.select(
        *hash_cols, "first.page_id", "first.url", "first.date"
    )
    references = originals.toDF(
        *hash_cols, "refers_to", "refers_to_url", "refers_to_date"
    )
    return (
        join_dimension(headers, references, hash_cols, spread_by="page_id")
        .filter("page_id != refers_to")
        .drop("check")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = 128 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per page, with generated headers, to ``.warc.gz`` files in a new ``output_dir``.

    Identical payloads of at least ``min_bytes`` are deduplicated: the page with the smallest id becomes the response
    and the rest become revisits. The payload column may be string or binary. Each record is a separate gzip member
    and stores the id as ``WARC-Page-ID``. Files are capped at roughly ``file_bytes`` of payload. Spark's writer
    commits the files, so task retries do not create duplicates.

    Null payloads are written as empty, large payloads are not truncated, and null URLs become ``urn:page:<id>``.
    Rows are deduplicated by id, null ids are dropped, and other columns are ignored. Empty input produces no records.
    """
    selected = pages.select(
        column(id_col).cast("long").alias("page_id"),
        column(url_col).cast("string").alias("url"),
        F.coalesce(column(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    header_defaults = {
        "date": _format_warc_date(date),
        "http_header": F.lit(None).cast("binary"),
    }
    captures = deduplicate_by_id(selected, "page_id", "payload").withColumns(
        header_defaults
    )
    _write_records(_deduplicate_captures(captures, min_bytes), output_dir, file_bytes)


def deduplicate_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    min_bytes: int = 0,
    file_bytes: int = 128 << 20,
) -> None:
    """Deduplicate WARC archives from any tool by payload, writing responses and revisits to a new ``output_dir``.

    Existing revisits are resolved first. The earliest capture of each payload across all files then becomes the
    response. Every capture keeps its URL, date and HTTP header, and gets new WARC headers and a new page id.

    A revisit whose original is not in ``input_dir`` remains a revisit and keeps its reference. Duplicate records are
    written once, missing dates default to the current time, and other record types, such as requests, are dropped.
    """
    resolved = written(resolve_revisits(read_archives(spark, input_dir)))
    with_ids = written(
        resolved.withColumns(
            {
                "page_id": F.monotonically_increasing_id(),
                "date": F.coalesce("date", _format_warc_date(None)),
            }
        )
    )
    distinct = KeySet(written(_find_duplicate_records(with_ids))).exclude(
        with_ids, "page_id"
    )
    metadata_cols = "page_id", "url", "date", "http_header"
    deduplicated = _deduplicate_captures(
        distinct.filter("payload IS NOT NULL").select(*metadata_cols, "payload"),
        min_bytes,
    )
    reference_cols = "payload_digest", "refers_to_record", F.lit(b"").alias("payload")
    unresolved = distinct.filter("payload IS NULL").select(
        *metadata_cols, *reference_cols
    )
    _write_records(
        deduplicated.unionByName(unresolved, allowMissingColumns=True),
        output_dir,
        file_bytes,
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw records from the ``.warc`` and ``.warc.gz`` files in ``input_dir``. Fails on corrupt files.

    Gzipped files are streamed and can be any size; uncompressed files must fit in task memory. ``page_id`` is null
    for archives written by other tools. The payload digest is computed for responses that lack one.
    """
    uncompressed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc")
        .load(str(input_dir))
    )
    # Gzip is not splittable, so a file's "lines" arrive in order in a single task, where they are reassembled.
    gzipped = spark.read.text(
        str(input_dir), lineSep=_RECORD_START, pathGlobFilter="*.warc.gz"
    )
    chunks = uncompressed.select("path", "content").union(
        gzipped.select("_metadata.file_path", F.col("value").cast("binary"))
    )
    return map_partitions(chunks, _parse_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Return responses and revisits with ``payload`` and ``payload_bytes`` populated.

    Each revisit is joined to the response it references, falling back to the earliest response with the same digest.
    ``refers_to`` is that response's page id. All three columns are null for unmatched revisits. If ``with_payload``
    is false, payloads are dropped and only WARC headers are shuffled.
    """
    captures = records.filter(F.col("record_type").isin("response", "revisit"))
    captures = captures.withColumn("payload_bytes", F.length("payload").cast("long"))
    materialized = written(
        captures if with_payload else captures.drop("http_header", "payload")
    )
    payload_cols = ["payload_bytes", "payload"] if with_payload else ["payload_bytes"]
    responses, revisits = (
        materialized.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )

    response_ids = responses.select(
        F.col("record_id").alias("refers_to_record"), F.col("record_id").alias("named")
    ).distinct()
    earliest = responses.groupBy("payload_digest").agg(
        F.min(F.struct("date", "record_id")).record_id.alias("earliest")
    )
    references = revisits.drop(*payload_cols)
    for join_key, originals in (
        ("refers_to_record", response_ids),
        ("payload_digest", earliest),
    ):
        references = join_dimension(
            references,
            originals,
            join_key,
            spread_by="record_id",
            how="left",
            keys_like=revisits,
        )
    references = written(
        references.withColumn("original", F.coalesce("named", "earliest")).drop(
            "named", "earliest"
        )
    )

    payloads = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    resolved = join_dimension(
        references,
        payloads.dropDuplicates(["original"]),
        "original",
        spread_by="record_id",
        how="left",
    )
    return responses.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _format_warc_date(date: datetime | None) -> Column:
    return F.lit(
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return the page ids of all but one copy of each record. Duplicates can come from merging overlapping crawls."""
    dedup_key = F.to_json(F.struct("record_id", "url", "date", "payload_digest"))
    keyed = records.filter("record_id IS NOT NULL").select(
        "page_id", dedup_key.alias("capture")
    )
    duplicate_groups = (
        keyed.groupBy("capture")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        join_dimension(keyed, duplicate_groups, "capture", spread_by="page_id")
        .filter("page_id != first")
        .select("page_id")
    )


def _deduplicate_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Convert captures to response and revisit rows. Only rows flagged ``is_response`` keep their payload."""
    revisits = written(find_revisits(captures, min_bytes))
    responses = (
        KeySet(revisits.select("page_id"))
        .exclude(captures, "page_id")
        .withColumn("is_response", F.lit(True))
    )
    return responses.unionByName(
        revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
    )


def _write_records(records: DataFrame, output_dir: str, file_bytes: int) -> None:
    members = map_batches(
        records, _encode_gzip_members, "value binary", sized_by="payload"
    )
    writer = members.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, file_bytes // BATCH_BYTES)).text(
        str(output_dir), "none", lineSep="\0"
    )
    target = StoragePath(records.sparkSession, output_dir)
    for name in target.child_names():
        if name.endswith(".txt"):
            (target / name).move_to(target / f"{name.removesuffix('.txt')}.warc.gz")


def _digest_payloads(batch: pa.RecordBatch) -> Columns:
    payloads = batch["payload"].to_pylist()
    digests = [warc_records.base32_sha1(payload) for payload in payloads]
    passthrough_cols = (
        batch[name] for name in ("page_id", "url", "date", "http_header", "check")
    )
    return *passthrough_cols, [len(payload) for payload in payloads], digests


def _serialize_record(row: dict) -> bytes:
    digest = (
        warc_records.base32_sha1(row["payload"])
        if row["is_response"]
        else row["payload_digest"]
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_records.record_id(row["page_id"], digest, row["date"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": warc_records.target_uri(row["page_id"], row["url"]),
        "WARC-Page-ID": row["page_id"],
    }
    if digest:
        fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if not row["is_response"]:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": warc_records.REVISIT_PROFILE}
    if row.get("refers_to_record"):
        fields["WARC-Refers-To"] = row["refers_to_record"]
    if row["refers_to"] is not None:
        fields |= {
            "WARC-Refers-To": warc_records.record_id(
                row["refers_to"], digest, row["refers_to_date"]
            ),
            "WARC-Refers-To-Target-URI": warc_records.target_uri(
                row["refers_to"], row["refers_to_url"]
            ),
            "WARC-Refers-To-Date": row["refers_to_date"],
        }
    payload_bytes = row["payload_bytes"] or len(row["payload"])
    return warc_records.build_http_record(
        fields, payload_bytes, row["payload"], row["http_header"]
    )


def _encode_gzip_members(batch: pa.RecordBatch) -> Columns:
    """Encode a batch as one "line" of gzip members, omitting the final zero byte, which the line separator restores.

    That byte is the most significant byte of the last member's uncompressed size. If the last record is 16 MB or
    larger, the byte is nonzero, so an empty member is appended.
    """
    members = [
        zlib.compress(_serialize_record(row), 4, _GZIP_WBITS)
        for row in batch.to_pylist()
    ]
    if members[-1][-1]:
        members.append(gzip.compress(b"", mtime=0))
    return ([b"".join(members)[:-1]],)


def _restore_record_prefixes(lines: Iterable[bytes]) -> Iterator[bytes]:
    for index, line in enumerate(lines):
        yield _RECORD_START.encode() + line if index else line


def _parse_records(batches: Batches) -> Iterator[Columns]:
    buffered_rows, buffered_bytes = [], 0
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["path"].to_pylist(), batch["content"])
    )
    for _, file_chunks in groupby(chunks, itemgetter(0)):
        for fields, http_header, payload in warc_records.parse(
            _restore_record_prefixes(content.as_py() for _, content in file_chunks)
        ):
            page_id = (
                int(fields["warc-page-id"]) if fields.get("warc-page-id") else None
            )
            metadata = (
                fields.get(f"warc-{name}")
                for name in ("record-id", "type", "target-uri", "date")
            )
            digest = (
                fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
            )
            if not digest and fields.get("warc-type") == "response":
                digest = warc_records.base32_sha1(payload)
            buffered_rows.append(
                (
                    page_id,
                    *metadata,
                    digest,
                    fields.get("warc-refers-to"),
                    http_header,
                    payload,
                )
            )
            buffered_bytes += (
                len(http_header) + len(payload) + sum(map(len, fields.values()))
            )
            if buffered_bytes >= BATCH_BYTES:
                yield list(zip(*buffered_rows))
                buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield list(zip(*buffered_rows))
