"""The library's shared CSV grammar, for parsing text stored in a column.

* A quote opens a quoted field only at the field's start. Text after the closing quote is appended.
* Outside quotes, a record ends in LF, CRLF or a lone CR. Lines of only spaces and tabs are blank.
* A file is malformed if it ends inside quotes, or if a record has more fields than the header.

Spark's CSV source applies one header and one line separator to all files, and silently truncates
or merges malformed records, so this module tokenizes with regular expressions instead. All
quantifiers are possessive, so matching takes linear time and constant stack at any field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

UNCLOSED_QUOTE = "unclosed_quote"
SURPLUS_FIELDS = "surplus_fields"

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_QUOTED_PREFIX = rf'(?:"{_QUOTED_BODY}"?)?+'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_FIELD_IN_RECORD = rf",({_QUOTED_PREFIX}[^,]*+)"
_CLOSED_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!"))[^,\r]*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_CLOSED_FIELD}[,\r])*+"{_QUOTED_BODY}\z'


def records(
    text: Column, lone_cr_is_text: bool = False, starts_file: bool = True
) -> Column:
    """Split CSV text into an array of records, skipping the file's BOM and any blank lines."""
    return regexp_extract_all(
        text, lit(_next_record_pattern(lone_cr_is_text, starts_file)), 1
    )


def header(text: Column, lone_cr_is_text: bool = False) -> Column:
    """Return an array of a file's column names without parsing the rest of the file."""
    return values(regexp_extract(text, _next_record_pattern(lone_cr_is_text, True), 1))


def values(record: Column) -> Column:
    """Parse a record into an array of unquoted values."""
    return transform(split_fields(record), unquote)


def split_fields(record: Column) -> Column:
    """Split a record into an array of raw fields, preserving any quotes."""
    return when(record.contains('"'), _extract_raw_fields(record)).otherwise(
        split(record, ",")
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a record."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_extract_raw_fields(record))).otherwise(
        comma_count + 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    body = regexp_extract(field, rf'^"({_QUOTED_BODY})', 1)
    suffix = substr(field, length(body) + 3)
    value = concat(replace(body, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), value).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether text ends inside quotes. It must start a record and have no unquoted LF."""
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def has_embedded_carriage_return(line: Column) -> Column:
    """Return whether a line has a non-trailing carriage return, which may terminate a record."""
    return line.contains("\r") & line.rlike(r"\r(?!\z)")


def is_blank(line: Column) -> Column:
    """Return whether a line is blank, assuming it starts outside quotes."""
    return ~line.contains(",") & line.rlike(r"\A[ \t\r]*+\z")


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_IN_RECORD), 1)


def _next_record_pattern(lone_cr_is_text: bool, starts_file: bool) -> str:
    unquoted_text = r"(?:[^,\r\n]++|\r(?!\n))" if lone_cr_is_text else r"[^,\r\n]"
    line_ending = r"\r?\n" if lone_cr_is_text else r"\r|\n"
    field = f"{_QUOTED_PREFIX}{unquoted_text}*+"
    blank_lines = rf"(?:[ \t]*+(?:{line_ending}|\z))*+"
    bom = _BYTE_ORDER_MARK if starts_file else ""
    return rf"\G{bom}{blank_lines}(?!\z)({field}(?:,{field})*+)"
