"""A chat template that prevents delimiter injection, implemented with built-in Spark expressions.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. Roles and texts are
escaped by doubling every backslash and inserting a backslash after the first character of every
control string. Any control string in the output is therefore a real delimiter, and removing the
escape backslashes restores the original content.
"""

from __future__ import annotations

import codecs
import re
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    decode,
    encode,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"

_TEXT_CONTROL_STRINGS = (TURN_START, TURN_END)
_ROLE_CONTROL_STRINGS = (*_TEXT_CONTROL_STRINGS, ROLE_END)
TURN_SUFFIX = TURN_END + "\n"


def format_turn_prefix(role: Column) -> Column:
    return concat(lit(TURN_START), _escape(role, _ROLE_CONTROL_STRINGS), lit(ROLE_END))


def format_turn_body(text: Column) -> Column:
    return _escape(text, _TEXT_CONTROL_STRINGS)


def unescape(escaped: Column) -> Column:
    return regexp_replace(escaped, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs, one per turn."""

    def parse_turn(parts: Column) -> Column:
        role = substr(parts[0], lit(len(TURN_START) + 1))
        return struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    turns = array_remove(split(formatted, re.escape(TURN_SUFFIX)), "")
    return transform(
        transform(turns, lambda turn: split(turn, ROLE_END, 2)), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask.

    Spans are sliced from fixed-width UTF-32. With UTF-8, locating each span would require a scan
    from the start of the text.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substr(utf32, 4 * span["start"] + 1, 4 * span["length"])
        # The decoder strips one leading byte-order mark, so prepend one to preserve the text's own.
        return unescape(decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32"))

    # Wrap the text in a single-element array so it is encoded once rather than once per span.
    encoded = array(encode(formatted, "UTF-32"))
    return transform(
        encoded, lambda utf32: transform(loss_spans, partial(extract_span, utf32))
    )[0]


def _escape(text: Column, control_strings: tuple[str, ...]) -> Column:
    patterns = [
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in control_strings
    ]
    return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")
