"""Column expressions for text held in fleet records.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terminal colour escapes: ESC '[' then digits or ';' then 'm'.
ANSI_ESCAPE = "\u001b\\[[0-9;]*m"


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else, false for anything else.

    The parser stops at the end of the first value, so the text is also read as a member of
    an outer object, where anything after it breaks the syntax or adds a key.
    """
    outer = F.json_object_keys(F.concat(F.lit('{"d":'), text, F.lit(',"e":0}')))
    return F.json_object_keys(text).isNotNull() & F.coalesce(outer == F.array(F.lit("d"), F.lit("e")), F.lit(False))


def strip_ansi(text: Column) -> Column:
    """Remove every terminal colour escape."""
    return F.regexp_replace(text, ANSI_ESCAPE, "")


def hardware_value(hardware: Column, key: str) -> Column:
    """Value of ``key`` in a space-separated ``key=value`` hardware string.

    Pieces are split at their first '='; pieces without '=' are ignored and a
    repeated key keeps its last value.  NULL when the key is absent.
    """
    pieces = F.split(hardware, " ")
    prefix = f"{key}="
    matches = F.filter(pieces, lambda p: p.startswith(prefix))
    last = F.try_element_at(matches, F.lit(-1))
    return F.substring(last, len(prefix) + 1, 1 << 30)


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing blanks, tabs, carriage returns and newlines."""
    return F.regexp_replace(text, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")


def missing_text(value: Column) -> Column:
    """True for NULL, the empty string and the literal text 'None'."""
    return value.isNull() | (value == "") | (value == "None")


def base64_text(text: Column) -> Column:
    """Standard padded base64 of the UTF-8 text, without line breaks."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\\r\\n]", "")


def joined_sorted(values: Column, sep: str) -> Column:
    """Sort an array of strings as text and join it with ``sep``."""
    return F.array_join(F.array_sort(values), sep)


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
