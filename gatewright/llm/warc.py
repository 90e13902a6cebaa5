"""Read and write WARC archives with payload deduplication.

The writer shuffles headers by payload digest to choose which capture becomes the response record. Two size-bounded
Bloom filters separate responses from duplicates map-side, so a payload is shuffled only if it matches both filters.
The duplicates' headers are then joined to the written responses and saved as revisit records in separate files. On
read, revisits are resolved by joining them back to those responses.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gatewright.llm import warc_records
from gatewright.llm.frames import (
    limit_arrow_batch_size,
    bloom_semi_join,
    bloom_anti_join,
)
from gatewright.llm.task_files import (
    create_whole,
    prepare_output_dir,
    open_file,
    partition_file_name,
)
from gatewright.plans.joins import lookup
from gatewright.plans.staging import materialize
from gatewright.sources.files import scratch_scope

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Schema of the ``_index`` tables stored alongside the archives, with one row per written record.
INDEX_SCHEMA = "page_id long, url string, date string, digest string, record_id string, file string"
CAPTURE_KEY = ["page_id", "digest"]
READ_BATCH_BYTES = 4 << 20
READ_BATCH_RECORDS = 4096


def write_pages(
    pages: DataFrame,
    out_dir: str | None = None,
    min_bytes: int = 1000,
    captured: datetime | None = None,
) -> str:
    """Write each row's ``page_id``, ``url`` and ``html`` to WARC files and return the output directory.

    ``captured`` is the capture time and defaults to now. The payload is the UTF-8 encoded HTML, or empty if null.
    Identical payloads of at least ``min_bytes`` are deduplicated: the highest ``page_id`` becomes the response and
    the rest become revisits. Every row, including duplicate rows, gets a record with a unique ID. A row with a null
    ``page_id`` becomes a response that is never referenced, and a missing URL is written as ``about:blank``. Other
    columns are ignored.
    """
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(date).alias("date"),
        payload.alias("payload"),
    )
    return _write_captures(captures, out_dir, min_bytes)


def read_records(spark: SparkSession, *folders: str) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in ``folders``.

    The result follows ``RECORD_SCHEMA``. ``payload_digest`` is a lowercase hex SHA-1, computed from the payload for
    responses and read from the header for revisits, which have no payload. Files are streamed, and a corrupt file
    raises an error instead of silently dropping records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(list(folders))
    )
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Add ``payload_bytes`` to all records, and fill in ``refers_to`` and optionally ``payload`` for revisits.

    Each revisit is joined on digest to the response with the highest ``page_id``, which becomes ``refers_to``. These
    columns are null for unmatched revisits. Existing columns with the same names are replaced, and all others are kept.
    """
    sized_records = records.drop("refers_to").withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    staged_records = materialize(
        sized_records if with_payload else sized_records.drop("payload")
    )
    payload_columns = (
        ["payload_bytes", "payload"] if with_payload else ["payload_bytes"]
    )
    responses, revisits = (
        staged_records.where(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    original = F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_columns))
    originals = (
        lookup(
            responses,
            revisits.select("payload_digest").distinct(),
            "payload_digest",
            "record_id",
            "left_semi",
        )
        .groupBy("payload_digest")
        .agg(original.alias("original"))
        .select("payload_digest", "original.*")
    )
    resolved = lookup(
        revisits.drop(*payload_columns), originals, "payload_digest", "record_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def merge_archives(
    spark: SparkSession,
    folders: list[str],
    out_dir: str | None = None,
    min_bytes: int = 1000,
) -> str:
    """Merge archives, deduplicating payloads across all of them, and return the output directory.

    Records keep their URL and date, but their headers are regenerated. A missing page ID is replaced with a hash of
    the record ID. Raises an error if a revisit has no matching response in any of the archives.
    """
    records = resolve_revisits(read_records(spark, *folders), with_payload=True)
    missing_payload_error = F.raise_error(
        F.concat_ws(" ", F.lit("No response holds the payload of"), "record_id")
    )
    page_id = F.coalesce("page_id", F.xxhash64("record_id"))
    payload = F.coalesce("payload", missing_payload_error)
    captures = records.select(
        page_id.alias("page_id"), "url", "date", payload.alias("payload")
    )
    return _write_captures(captures, out_dir, min_bytes)


def _write_captures(captures: DataFrame, out_dir: str | None, min_bytes: int) -> str:
    spark = captures.sparkSession
    folder = prepare_output_dir(spark, out_dir)
    limit_arrow_batch_size(spark)
    captures = captures.withColumns(
        {"digest": F.sha1("payload"), "size": F.length("payload")}
    )

    def write_records(records: DataFrame, kind: str) -> DataFrame:
        return materialize(
            records.mapInArrow(partial(_write_file, folder, kind), INDEX_SCHEMA),
            f"{folder}/_index/{kind}",
        )

    with scratch_scope(spark):
        headers = materialize(
            _flag_revisits(materialize(captures.drop("payload")), min_bytes)
        )
        revisits = headers.where("is_revisit").drop("is_revisit")
        false_positives = bloom_semi_join(
            headers.where("NOT is_revisit"), revisits, "page_id"
        )
        ambiguous = bloom_semi_join(
            bloom_semi_join(captures, revisits, "page_id"), false_positives, "page_id"
        )
        responses = bloom_anti_join(captures, revisits, "page_id")
        response_index = write_records(
            responses.unionByName(ambiguous.join(revisits, CAPTURE_KEY, "left_anti")),
            "responses",
        )

        original = F.max(F.struct("page_id", "url", "date", "record_id")).alias(
            "original"
        )
        originals = (
            bloom_semi_join(response_index, revisits, "digest")
            .groupBy("digest")
            .agg(original)
        )
        write_records(
            lookup(revisits, originals, "digest", "page_id", "inner"), "revisits"
        )
    return folder


def _flag_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``is_revisit``, true if the payload is at least ``min_bytes`` and a higher ``page_id`` shares its digest."""
    duplicate_digests = (
        headers.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("lowest"), F.max("page_id").alias("highest"))
        .where("lowest < highest")
    )
    is_revisit = F.coalesce(F.col("page_id") < F.col("highest"), F.lit(False))
    return lookup(headers, duplicate_digests, "digest", "page_id").select(
        *headers.columns, is_revisit.alias("is_revisit")
    )


def _write_file(
    folder: str, kind: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's captures to a WARC file and yield their index rows.

    Record IDs depend on row content rather than row order, so a task retry produces the same IDs.
    """
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = partition_file_name(f".{kind}.warc.gz")
    occurrences = Counter()
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_records.record_id(f"{folder}/{file_name}"),
        "WARC-Date": first_batch["date"][0].as_py(),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    with create_whole(folder, file_name) as file:
        file.write(
            warc_records.pack_record(
                warcinfo_headers,
                b"software: gatewright\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for batch in chain([first_batch], batches):
            index_batch, record_ids = (
                batch.select(["page_id", "url", "date", "digest"]),
                [],
            )
            for capture in batch.to_pylist():
                row_hash = hashlib.sha1(
                    repr(
                        [capture[column] for column in index_batch.column_names]
                    ).encode()
                ).digest()
                occurrences[row_hash] += 1
                record_ids.append(
                    warc_records.record_id(
                        f"{folder}/{file_name}#{row_hash.hex()} {occurrences[row_hash]}"
                    )
                )
                file.write(_build_capture_record(record_ids[-1], capture))
            yield index_batch.append_column(
                "record_id", pa.array(record_ids)
            ).append_column("file", pa.repeat(file_name, len(record_ids)))


def _build_capture_record(record_id: str, capture: dict) -> bytes:
    """Serialize a capture as a revisit if it has an ``original``, otherwise as a response with its ``payload``."""
    original = capture.get("original")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": capture["date"],
        "WARC-Target-URI": warc_records.escape_target_uri(capture["url"]),
        "WARC-Payload-Digest": warc_records.format_digest_header(capture["digest"]),
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = warc_records.build_http_headers(capture["size"])
    if not original:
        return warc_records.pack_record(headers, http_headers + capture["payload"])
    headers |= {
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": warc_records.escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return warc_records.pack_record(headers, http_headers)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_file(path):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"")
            if buffered_bytes >= READ_BATCH_BYTES or len(rows) >= READ_BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_file(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file,
            1 << 20,
        )
        for headers, block in warc_records.parse_records(stream):
            record_type, page_id = headers.get("warc-type"), headers.get(
                "warc-page-id", ""
            )
            if record_type == "response":
                payload = warc_records.extract_payload(headers, block)
                digest = hashlib.sha1(payload).hexdigest()
            elif record_type == "revisit":
                payload, digest = None, warc_records.parse_digest_header(
                    headers.get("warc-payload-digest")
                )
            else:
                continue
            yield {
                "record_id": headers.get("warc-record-id"),
                "record_type": record_type,
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_digest": digest,
                "payload": payload,
            }
