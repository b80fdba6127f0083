"""The CSV dialect shared by all readers and writers.

Fields are comma-separated and may be double-quoted; embedded quotes are escaped by doubling.
Spaces are preserved. Empty and missing fields are null. Lines end with LF or CRLF.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

QUOTING = {"escape": '"'}
WRITE_OPTIONS = {
    **QUOTING,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampNTZFormat": TIME_FORMAT,
}
# Readers add ``multiLine`` only if a field may contain an LF, because it makes files unsplittable.
READ_OPTIONS = {**QUOTING, "lineSep": "\n"}

# Readers strip a byte order mark at the start of a file unless it is quoted.
_SPECIAL_CHARS = (",", '"', "\n", "\r", "\ufeff")
# Possessive quantifiers match lines of any length without backtracking.
_FIELD_AFTER_COMMA = r',((?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,]*+)'


def build_string_schema(*names: str) -> StructType:
    """Build a schema in which every field is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Tabs do not count as blank."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes. An unclosed quote runs to the end of the line.

    Unlike Spark's CSV parser, this doesn't fail the job on a malformed line with too many commas.
    """
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Return the unquoted value of a raw field, or null if it is empty."""
    unquoted = F.from_csv(field, "value string", QUOTING)["value"]
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def quote_field(text: Column) -> Column:
    """Quote and escape text if it contains special characters."""
    quote_char = F.lit('"')
    quoted = F.concat(quote_char, F.replace(text, quote_char, F.lit('""')), quote_char)
    return F.when(reduce(or_, map(text.contains, _SPECIAL_CHARS)), quoted).otherwise(
        text
    )


def format_csv_line(*fields: Column) -> Column:
    """Join fields into a line with no terminator. Apply :func:`quote_field` to free text first."""
    string_fields = (F.coalesce(field.cast("string"), F.lit("")) for field in fields)
    return F.concat_ws(",", *string_fields)
