"""Read a dataset delivered as a CSV file with a header, or as a folder of such part files.

Files are read in splits as LF-terminated lines and parsed with the grammar in ``csv_text``.
Results never depend on file size, and malformed files are rejected rather than truncated.

Opening an export scans it once, without a shuffle, to compute its fingerprint and check whether
each part has one record per line. If so, reading it takes one more such scan. Otherwise its lines
are reassembled into records, which are materialized.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import accumulate, count, groupby
from operator import itemgetter, xor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    substring_index,
    unix_millis,
    when,
    xxhash64,
)

from tillhouse.contracts import LINE_NO
from tillhouse.functions import csv_text
from tillhouse.operators.csv_records import records_from_lines
from tillhouse.operators.joins import lookup, union_all
from tillhouse.session import empty_dataframe, clone_session
from tillhouse.sources.filesystem import FileSystem

# Each line is hashed with its position in its split. Splits therefore have a fixed size and one
# task each; otherwise the fingerprint of the same content would vary with cluster size.
SPLIT_BYTES = 128 * 1024 * 1024

# Enough for over a million part file names. Larger listings are joined without a broadcast hint.
_MAX_BROADCAST_LISTING_BYTES = 256 * 1024 * 1024

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_MAX_SPLITS = 1 << 29
_FILE_METADATA_COLUMNS = ("_uri", "_size", "_modified")


class MalformedFileError(ValueError):
    """Raised when a delivery can't be read without losing or merging values."""


@dataclass(frozen=True)
class PartFile:
    """Metadata for one part file that has a header."""

    uri: str
    size: int
    digest: int
    header: tuple[str, ...]
    records: int
    defect: str | None
    # True unless the file is a header line followed by one record per line.
    is_irregular: bool
    header_line: int = 0
    records_per_line: int = 1


@dataclass(frozen=True)
class CsvExport:
    """A delivered CSV dataset, with its part files ordered by name."""

    spark: SparkSession
    path: str
    _splits: list[Row]

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, hash_content: bool = True
    ) -> CsvExport:
        """Scan the file or folder at ``path``. Raises FileNotFoundError if it doesn't exist.

        If ``hash_content`` is false, the fingerprint reflects only the part file sizes.
        """
        if not FileSystem(spark).exists(path):
            raise FileNotFoundError(f"nothing has been delivered at {path}")
        spark = _create_fixed_split_session(spark)
        return cls(
            spark, path, _summarize_splits(_read_lines(spark, [path]), hash_content)
        )

    @cached_property
    def fingerprint(self) -> str:
        """A hash of the content, including line order but excluding file names."""
        content = ",".join(f"{part.size}:{part.digest}" for part in self._scanned_parts)
        return hashlib.sha256(content.encode()).hexdigest()

    @cached_property
    def parts(self) -> tuple[PartFile, ...]:
        """The part files that have a header. Irregular files are reassembled on first access."""
        summaries = (
            {} if self._reassembled is None else _summarize_files(self._reassembled)
        )
        return tuple(
            (
                _update_part_from_summary(part, summaries[part.uri])
                if part.is_irregular
                else part
            )
            for part in self._scanned_parts
            if part.uri in summaries or not part.is_irregular
        )

    @property
    def header(self) -> set[str]:
        """The column names common to all part files."""
        headers = [set(part.header) for part in self.parts]
        return set.intersection(*headers) if headers else set()

    @property
    def records(self) -> int:
        """The number of data records."""
        return sum(part.records for part in self.parts)

    @property
    def defects(self) -> list[str]:
        """The distinct format errors in the part files; empty if the export is readable."""
        return sorted({part.defect for part in self.parts if part.defect})

    def has_changed(self) -> bool:
        """Return whether a file was added, removed or modified since the export was opened."""
        listing_df = _with_file_metadata(
            self.spark.read.load(self.path, "binaryFile")
        ).select(*_FILE_METADATA_COLUMNS)
        current = {tuple(file) for file in listing_df.collect()}
        previous = {split[: len(_FILE_METADATA_COLUMNS)] for split in self._splits}
        added = [_to_glob_escaped_path(uri) for uri, *_ in current - previous]
        # An empty compressed file appears in this listing but produced no rows in the initial scan.
        return bool(previous - current) or (
            bool(added) and not _read_lines(self.spark, added).isEmpty()
        )

    def delivered_lines(self) -> DataFrame:
        """Return each line's raw ``text``, ``file``, ``split`` and ``line``, including headers."""
        names = {
            "_uri": "file",
            "_split_start": "split",
            "_row": "line",
            "value": "text",
        }
        return (
            _read_lines(self.spark, [self.path])
            .select(*names)
            .withColumnsRenamed(names)
        )

    def read(
        self, expected: Collection[str] = (), order_column: str | None = None
    ) -> DataFrame:
        """Read all records as string columns named by the header, with their position in the export.

        Empty or missing fields are null. ``line_no`` follows file order, unless the producer
        supplies line numbers in ``order_column``. If column names differ only in case, the one in
        ``expected`` keeps its name. Raises MalformedFileError if the export has ``defects``.
        """
        if self.defects:
            raise MalformedFileError(
                f"{self.path} is malformed: {', '.join(self.defects)}"
            )
        if not self.parts:
            return empty_dataframe(self.spark, f"{LINE_NO} bigint")
        uris_by_layout = defaultdict(list)
        for part in self.parts:
            uris_by_layout[part.header, part.is_irregular].append(part.uri)
        reserved = ("_place", *(() if order_column == LINE_NO else (LINE_NO,)))
        records = union_all(
            _parse_records(
                self._placed(uris, is_irregular),
                _deduplicate_column_names(header, expected, reserved),
            )
            for (header, is_irregular), uris in uris_by_layout.items()
        )
        line_no = col("_place")
        if order_column is not None:
            error_message = (
                f"{self.path} has a line without a whole number in {order_column}"
            )
            line_no = coalesce(
                col(order_column).try_cast("bigint"), raise_error(error_message)
            )
        return records.withColumn(LINE_NO, line_no).drop("_place")

    @cached_property
    def _scanned_parts(self) -> list[PartFile]:
        splits_by_uri = groupby(self._splits, itemgetter("_uri"))
        return sorted(
            (_build_part_file(list(splits)) for _, splits in splits_by_uri),
            key=_natural_sort_key,
        )

    @cached_property
    def _reassembled(self) -> DataFrame | None:
        irregular_uris = {part.uri for part in self._scanned_parts if part.is_irregular}
        splits = [split for split in self._splits if split["_uri"] in irregular_uris]
        return _reassemble_records(self.spark, splits) if splits else None

    def _placed(self, uris: list[str], is_irregular: bool) -> DataFrame:
        """Assign positions to the data records in ``uris``, allowing gaps to avoid a shuffle.

        The export's bytes are divided into slots, each far smaller than a split. A record's position
        has its split's starting slot in the upper bits and its row in that split in the lower bits.
        """
        slot_bytes = sum(part.size for part in self.parts) // _MAX_SPLITS + 1
        if is_irregular:
            records = self._reassembled.filter(col("_uri").isin(uris))
            line_offset = col("number") - col("_header_line")
            position_in_part = line_offset * col("_records_per_line") + col("index")
        else:
            lines = _read_lines(self.spark, list(map(_to_glob_escaped_path, uris)))
            records = lines.filter(~csv_text.is_blank(lines.value)).withColumn(
                "record", _record()
            )
            slot = expr(f"_split_start div {slot_bytes}")
            position_in_part = shiftleft(slot, _ROW_BITS) + col("_row")

        slot_counts = [part.size // slot_bytes + 1 for part in self.parts]
        parts_df = _create_lookup_df(
            self.spark,
            _uri=[part.uri for part in self.parts],
            _first_slot=list(accumulate(slot_counts[:-1], initial=0)),
            _header_line=[part.header_line for part in self.parts],
            _records_per_line=[part.records_per_line for part in self.parts],
        )
        unknown_part_error = raise_error(concat(lit("not a listed part: "), "_uri"))
        position = (
            shiftleft(coalesce("_first_slot", unknown_part_error), _ROW_BITS)
            + position_in_part
        )
        data_df = lookup(records, parts_df, ["_uri"], "left").filter(
            position_in_part > 0
        )
        return data_df.select("record", position.alias("_place"))


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    settings = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES,
        "spark.sql.files.maxPartitionNum": _MAX_SPLITS,
        # A session with its own class loader would recompile all generated code.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return clone_session(spark, {key: str(value) for key, value in settings.items()})


def _create_lookup_df(spark: SparkSession, **columns: list) -> DataFrame:
    arrow_table = pa.table(columns)
    df = spark.createDataFrame(arrow_table)
    return broadcast(df) if arrow_table.nbytes <= _MAX_BROADCAST_LISTING_BYTES else df


def _with_file_metadata(df: DataFrame) -> DataFrame:
    modified_ms = unix_millis("_metadata.file_modification_time")
    metadata_cols = (
        col("_metadata.file_path"),
        col("_metadata.file_size"),
        modified_ms,
    )
    return df.withColumns(dict(zip(_FILE_METADATA_COLUMNS, metadata_cols, strict=True)))


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their file metadata, split offset and zero-based row index in the split."""
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    text_df = spark.read.text(paths, lineSep="\n").select("value", "_metadata")
    position_cols = {
        "_split_start": col("_metadata.file_block_start"),
        "_row": row_index,
    }
    return _with_file_metadata(text_df).withColumns(position_cols).drop("_metadata")


def _record() -> Column:
    """Extract the record from a single-record line, dropping any trailing carriage return."""
    line = col("value")
    return when(line.endswith("\r"), substring_index(line, "\r", 1)).otherwise(line)


def _summarize_splits(lines: DataFrame, hash_content: bool) -> list[Row]:
    """Collect per-split summaries in order. The result is comparable in size to Spark's task list."""
    line = col("value")
    split_start = col("_split_start")
    row_index = col("_row")
    is_first = split_start + row_index == 0
    is_blank = csv_text.is_blank(line)
    is_irregular = (
        csv_text.has_unclosed_quote(line)
        | csv_text.has_embedded_carriage_return(line)
        | (is_first & is_blank)
    )
    # Grouping by the header gives it a separate summary row, but keeps this a hash aggregate.
    header = when(is_first & ~is_irregular, _record()).alias("header")
    summary_df = lines.groupBy(*_FILE_METADATA_COLUMNS, split_start, header).agg(
        bit_xor(
            xxhash64(split_start, row_index, line) if hash_content else lit(0)
        ).alias("digest"),
        bool_or(is_irregular).alias("is_irregular"),
        F.count("*").alias("lines"),
        count_if(~is_blank).alias("records"),
        F.max(csv_text.field_count(line)).alias("widest"),
    )
    splits = summary_df.withColumn("header", csv_text.values(col("header"))).collect()
    return sorted(splits, key=itemgetter("_uri", "_split_start"))


def _build_part_file(splits: list[Row]) -> PartFile:
    """Build file metadata from split summaries. The result is provisional for irregular files."""
    header = tuple(name for split in splits for name in split["header"] or ())
    return PartFile(
        uri=splits[0]["_uri"],
        size=splits[0]["_size"],
        digest=reduce(xor, (split["digest"] for split in splits)),
        header=header,
        records=sum(split["records"] for split in splits) - 1,
        defect=_get_field_count_error(header, max(split["widest"] for split in splits)),
        is_irregular=any(split["is_irregular"] for split in splits),
    )


def _reassemble_records(spark: SparkSession, splits: list[Row]) -> DataFrame:
    """Rebuild each ``record``, with its starting line ``number`` and ``index`` within that line."""
    first_line_by_split, line_count = {}, 0
    for split in splits:
        first_line_by_split.setdefault(
            (split["_uri"], split["_split_start"]), line_count
        )
        line_count += split["lines"]
    first_lines_by_uri = defaultdict(list)
    for (uri, _), first_line in first_line_by_split.items():
        first_lines_by_uri[uri].append(first_line)
    file_ids = {uri: file_id for file_id, uri in enumerate(first_lines_by_uri)}
    uris, split_starts = map(list, zip(*first_line_by_split, strict=True))
    splits_df = _create_lookup_df(
        spark,
        _uri=uris,
        _split_start=split_starts,
        file=[file_ids[uri] for uri in uris],
        split=list(first_line_by_split.values()),
    )
    lines = _read_lines(spark, list(map(_to_glob_escaped_path, file_ids)))
    # Only a broadcast join preserves the order in which the lines are read.
    numbered_df = lookup(lines, broadcast(splits_df), ["_uri", "_split_start"]).select(
        "file",
        "split",
        (col("split") + col("_row")).alias("number"),
        col("value").alias("text"),
    )
    records = records_from_lines(numbered_df, list(first_lines_by_uri.values()))
    files_df = _create_lookup_df(
        spark, file=list(file_ids.values()), _uri=list(file_ids)
    )
    return lookup(records, files_df, ["file"]).drop("file")


def _summarize_files(records: DataFrame) -> dict[str, Row]:
    """Summarize reassembled records by file URI.

    Headers are joined afterwards, since aggregating strings would force a sort of all records.
    """
    record = col("record")
    file_stats_df = records.groupBy("_uri").agg(
        F.min("number").alias("header_line"),
        F.count("*").alias("records"),
        F.max(csv_text.field_count(record)).alias("widest"),
        bool_or(csv_text.has_unclosed_quote(record)).alias("is_unclosed"),
        F.max("index").alias("last_index"),
    )
    line_no = col("number").alias("header_line")
    header_candidates_df = records.filter(col("index") == 0).select(line_no, record)
    headers_df = header_candidates_df.join(broadcast(file_stats_df), "header_line")
    summary_df = headers_df.withColumn("header", csv_text.values(record)).drop("record")
    return {summary["_uri"]: summary for summary in summary_df.collect()}


def _update_part_from_summary(part: PartFile, summary: Row) -> PartFile:
    """Return an irregular file's metadata, updated from the summary of its reassembled records."""
    field_count_error = _get_field_count_error(summary["header"], summary["widest"])
    return replace(
        part,
        header=tuple(summary["header"]),
        records=summary["records"] - 1,
        defect=csv_text.UNCLOSED_QUOTE if summary["is_unclosed"] else field_count_error,
        header_line=summary["header_line"],
        records_per_line=summary["last_index"] + 1,
    )


def _get_field_count_error(header: Sequence[str], max_field_count: int) -> str | None:
    return csv_text.SURPLUS_FIELDS if max_field_count > len(header) else None


def _parse_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse records into the columns in ``names``.

    The field count is checked again, since the file may have been overwritten after the first scan.
    """
    fields = col("fields")
    field_count_error = raise_error(f"a record has {csv_text.SURPLUS_FIELDS}")
    position = when(F.size(fields) <= len(names), col("_place")).otherwise(
        field_count_error
    )
    fields_df = records.select(
        csv_text.split_fields(col("record")).alias("fields"), "_place"
    )

    def parse_field(field: Column) -> Column:
        return when(~field.isin("", '""'), csv_text.unquote(field))

    value_cols = [
        parse_field(get(fields, index)).alias(name) for index, name in enumerate(names)
    ]
    return fields_df.select(*value_cols, position.alias("_place"))


def _natural_sort_key(part: PartFile) -> tuple[str, str]:
    """Return a key that sorts part-9 before part-10."""
    return re.sub(r"[0-9]+", lambda match: match[0].zfill(20), part.uri), part.uri


def _deduplicate_column_names(
    header: Sequence[str], expected: Collection[str], reserved: Collection[str]
) -> list[str]:
    """Make column names unique by adding suffixes. The first occurrence keeps its name."""
    used_names = {name.lower() for name in reserved}
    names = list(header)
    for index in sorted(
        range(len(header)), key=lambda index: header[index] not in expected
    ):
        name = base_name = header[index] or f"column_{index + 1}"
        suffixes = count(2)
        while name.lower() in used_names:
            name = f"{base_name}_{next(suffixes)}"
        used_names.add(name.lower())
        names[index] = name
    return names


def _to_glob_escaped_path(uri: str) -> str:
    """Decode ``uri`` and escape glob characters so Spark treats it as a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))
