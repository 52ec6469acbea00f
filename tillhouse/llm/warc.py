"""Write pages to byte-for-byte reproducible WARC 1.1 archives, and read them back.

Pages are range-partitioned into shards and sorted by id. Shard boundaries come from exact
cumulative sizes rather than sampling, so input partitioning and task retries do not affect the
output. Each shard writer compresses every record as a separate gzip member and rolls over to a new
file before exceeding the size limit. Record ids, lengths and digests are all computed at write time.

Each file is written under a temporary name and renamed once complete. The manifest, which lists the
files and their checksums, is committed last and is the source of truth for readers. The folder may
be on any storage accessible to both Spark and ``pyarrow.fs``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import IO, Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.support.corpus import deduplicate_by_id, ship_library
from tillhouse.llm.support.staging import Store, staging, with_prefix_sum, write_table
from tillhouse.operators.joins import lookup, union_all
from tillhouse.sources.filesystem import FileSystem

# Revisit profile URI and media types defined by the WARC 1.1 standard.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE = "application/http;msgtype=response"
_WARC_FIELDS = "application/warc-fields"

_READ_BATCH_BYTES = 4 << 20
_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file_name": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Archive layout options. Pages have no timestamp, so every record uses ``captured_at``."""

    shard_payload_bytes: int = 32 << 20
    max_file_bytes: int = 8 << 20
    min_revisit_bytes: int = 0
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)

    @property
    def date(self) -> str:
        return self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_warc(
    pages_df: DataFrame, folder: str, layout: WarcLayout | None = None
) -> DataFrame:
    """Write pages (page_id, url, html) to WARC files and return the manifest.

    ``folder`` must not already contain a manifest. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest page id gets the response record and the
    others get revisit records. A record larger than ``max_file_bytes`` is written to its own file.

    Null html becomes an empty payload. A null or empty url becomes ``urn:page:<id>``, and
    characters not allowed in a URI are percent-encoded. Rows with a null id are dropped, and the
    rest are deduplicated by id, keeping the maximum html value. Other columns are ignored. Empty
    input produces no WARC files.
    """
    spark, layout = pages_df.sparkSession, layout or WarcLayout()
    ship_library(spark)
    folder = FileSystem(spark).qualified(folder)
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    page_id = col("page_id").cast("long")
    url = coalesce(nullif("url", lit("")), concat(lit("urn:page:"), page_id))
    pages_df = deduplicate_by_id(
        pages_df.select(page_id, url.alias("url"), payload), "page_id", "payload"
    )

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("page_id")
        manifest_rows = _write_files(
            folder, key[0].as_py(), _iter_gzip_members(table, layout), layout
        )
        yield pa.RecordBatch.from_pylist(list(manifest_rows), _MANIFEST_SCHEMA)

    with staging(spark, "warc") as store:
        metadata_df = store(
            pages_df.withColumns(
                {
                    "size": octet_length("payload"),
                    "content": unhex(sha2("payload", 256)),
                }
            ).drop("payload")
        )
        # Merge revisits with their pages inside each shard to avoid shuffling the payloads twice.
        combined_df = union_all(
            [pages_df, _find_revisits(metadata_df, layout.min_revisit_bytes)]
        )
        boundaries = _compute_shard_boundaries(
            metadata_df, layout.shard_payload_bytes, store
        )
        shard_groups = _repartition_by_shard(combined_df, boundaries).groupBy("shard")
        manifest_df = shard_groups.applyInArrow(
            write_shard, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        return write_table(manifest_df, f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read page records from the files listed in the manifest. Corrupt data raises an error.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload and
    file_name. A revisit record has a null payload, but carries the length and digest of the
    payload it refers to.
    """
    ship_library(spark)
    fs = FileSystem(spark)
    if not fs.exists(f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} has no committed manifest")
    manifest_df = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(_read_files, fs.qualified(folder)), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _find_revisits(metadata_df: DataFrame, min_bytes: int) -> DataFrame:
    eligible_df = metadata_df.where(col("size") >= min_bytes)
    originals_df = (
        eligible_df.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    duplicates_df = lookup(eligible_df, originals_df, ["content"])
    return duplicates_df.where(col("page_id") != col("original.page_id")).select(
        "page_id", "original"
    )


def _compute_shard_boundaries(
    metadata_df: DataFrame, shard_bytes: int, store: Store
) -> np.ndarray:
    """Return the first page id of each shard. Only these ids are collected to the driver."""
    header_overhead_bytes = 512
    size = col("size") + header_overhead_bytes
    offsets_df = with_prefix_sum(
        metadata_df.select("page_id", "size"), ["page_id"], size, "at", store
    )
    boundaries_df = offsets_df.groupBy(floor(col("at") / shard_bytes)).agg(
        F.min("page_id").alias("id")
    )
    return np.sort(boundaries_df.toArrow()["id"])


def _repartition_by_shard(df: DataFrame, boundaries: np.ndarray) -> DataFrame:
    boundaries_bc = df.sparkSession.sparkContext.broadcast(boundaries)

    @arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries_bc.value, page_ids, "right") - 1, pa.int32()
        )

    sharded_df = df.withColumn("shard", assign_shard("page_id"))
    return sharded_df.repartitionById(max(len(boundaries), 1), "shard")


def _iter_gzip_members(
    table: pa.Table, layout: WarcLayout
) -> Iterator[tuple[int, bytes]]:
    """Yield each page's id and compressed record, merging in any revisit row with the same id."""
    rows = (row for batch in table.to_batches(256) for row in batch.to_pylist())
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        page = {
            name: value
            for row in page_rows
            for name, value in row.items()
            if value is not None
        }
        yield page_id, _build_page_record(page, layout.date)


def _build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    digest = _compute_digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE,
    }
    if not original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], date, digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": _WARC_FIELDS,
    }
    return _build_gzip_member(
        headers, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_gzip_member(headers: Mapping[str, Any], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block), wbits=31
    )


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://"), ":/@")
    )


def _write_files(
    folder: str, shard_id: int, members: Iterator[tuple[int, bytes]], layout: WarcLayout
) -> Iterator[dict[str, Any]]:
    """Write a shard's files and yield their manifest rows. Retries write identical bytes."""
    fs, root = _resolve_filesystem(folder)
    next_member, file_index = next(members, None), 0
    while next_member:
        file_name = f"pages-{shard_id:06d}-{file_index:04d}.warc.gz"
        chunks = [_build_warcinfo_record(file_name, layout.date)]
        page_ids = []
        n_bytes = len(chunks[0])
        while next_member and (
            not page_ids or n_bytes + len(next_member[1]) <= layout.max_file_bytes
        ):
            page_ids.append(next_member[0])
            chunks.append(next_member[1])
            n_bytes += len(next_member[1])
            next_member = next(members, None)

        content = b"".join(chunks)
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        fs.move(temp_path, f"{root}/{file_name}")
        file_index += 1
        yield {
            "file_name": file_name,
            "first_page_id": page_ids[0],
            "last_page_id": page_ids[-1],
            "n_records": len(page_ids),
            "n_bytes": n_bytes,
            "sha256": hashlib.sha256(content).hexdigest(),
        }


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        file_name = manifest_row["file_name"]
        with fs.open_input_stream(f"{root}/{file_name}", compression=None) as file:
            content = file.read()
        if hashlib.sha256(content).hexdigest() != manifest_row["sha256"]:
            raise ValueError(f"{file_name} differs from its manifest")
        records, n_bytes = [], 0
        for headers, block in _parse_records(gzip.open(pa.BufferReader(content))):
            if headers["WARC-Type"] != "warcinfo":
                records.append(_to_page_row(headers, block) | {"file_name": file_name})
                n_bytes += len(block)
            if n_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _parse_records(file: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := file.readline():
        headers = _parse_headers(iter(file.readline, b"\r\n"))
        block = file.read(int(headers["Content-Length"]))
        has_valid_framing = version == b"WARC/1.1\r\n" and file.read(4) == b"\r\n\r\n"
        if (
            not has_valid_framing
            or _compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)


def _to_page_row(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    digest = _compute_digest(payload) if is_response else headers["WARC-Payload-Digest"]
    return {
        "page_id": int(headers["Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
        "payload_bytes": int(
            _parse_headers(http_headers.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }
