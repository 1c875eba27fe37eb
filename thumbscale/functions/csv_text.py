"""Column expressions for parsing and validating CSV text (RFC 4180).

A field containing a comma, quote or line break is quoted, and embedded quotes are escaped by doubling. Backslashes
are not escape characters. A line therefore ends inside a field exactly when an odd number of quotes precede its end.

Non-compliant writers produce *stray* quotes: quotes in an unquoted field, or unescaped quotes in a quoted field. The
expressions for malformed text treat a quote as stray wherever it can neither open nor close a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_csv,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from thumbscale.functions.columns import ColumnOrName, column

# Spark CSV options for reading and writing this dialect without altering field values.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on fields with millions of characters.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
_LENIENT_TEXT = r'(?:[^"]++|""|"(?!,|\r?\z))*+'
_LENIENT_FIELD = f'(?:"{_LENIENT_TEXT}"|(?!")[^,]*+)'


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def has_odd_quotes(line: ColumnOrName) -> Column:
    """Return whether the line leaves a quoted field open or closes one opened by an earlier line."""
    return _count_occurrences(column(line), '"') % 2 == 1


def strip_carriage_return(text: ColumnOrName) -> Column:
    """Remove the trailing carriage return left by CRLF line endings."""
    text = column(text)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def is_record(text: ColumnOrName, n_fields: int) -> Column:
    """Return whether the text is a complete, well-formed CSV record with exactly ``n_fields`` fields."""
    text = column(text)
    # Counting characters is enough for most lines and is much cheaper than the regex.
    return when(
        ~text.contains('"'), _count_occurrences(text, ",") == n_fields - 1
    ).otherwise(
        ~has_odd_quotes(text)
        & text.rlike(rf"^{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\r?\z")
    )


def is_repairable(text: ColumnOrName, n_fields: int) -> Column:
    """Return whether the text has exactly ``n_fields`` fields when stray quotes are treated as literals."""
    return column(text).rlike(
        rf"^{_LENIENT_FIELD}(?:,{_LENIENT_FIELD}){{{n_fields - 1}}}\z"
    )


def mended(record: ColumnOrName) -> Column:
    """Rewrite a record that passes :func:`is_repairable` as well-formed CSV, keeping stray quotes as field content."""

    def requote_field(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        escaped = replace(
            when(field.startswith('"'), unquoted).otherwise(field), lit('"'), lit('""')
        )
        return when(field.contains('"'), concat(lit('"'), escaped, lit('"'))).otherwise(
            field
        )

    fields = regexp_extract_all(
        concat(column(record), lit(",")), lit(f"({_LENIENT_FIELD}),")
    )
    return array_join(transform(fields, requote_field), ",")


def can_continue_quoted_field(line: ColumnOrName) -> Column:
    """Return whether all quotes in the line, if any, are escaped or stray."""
    line = column(line)
    return ~line.contains('"') | line.rlike(rf"^{_LENIENT_TEXT}\z")


def has_unescaped_quote(line: ColumnOrName) -> Column:
    """Return whether the line contains a quote that is not escaped by doubling."""
    return replace(column(line), lit('""')).contains('"')


def can_open_record(line: ColumnOrName) -> Column:
    """Return whether the line parses as zero or more complete fields followed by the start of a quoted field."""
    return column(line).rlike(rf'^(?:{_LENIENT_FIELD},)*+"{_LENIENT_TEXT}\z')


def can_close_record(line: ColumnOrName) -> Column:
    """Return whether the line parses as the end of a quoted field followed by zero or more complete fields."""
    return column(line).rlike(rf'^{_LENIENT_TEXT}"(?:,{_LENIENT_FIELD})*+\r?\z')


def has_parser_unsafe_chars(record: ColumnOrName) -> Column:
    """Return whether the record contains characters that ``from_csv`` parses incorrectly.

    The parser drops NUL characters inside quotes and treats U+FFFF as a line ending, which also corrupts the next
    record.
    """
    record = column(record)
    return record.contains("\x00") | record.contains("\uffff")


def split_by_parser(record: ColumnOrName, n_fields: int) -> Column:
    """Parse the first ``n_fields`` fields into a struct of ``field_0``, ``field_1``, etc. Empty fields are null."""
    return from_csv(
        column(record),
        ", ".join(f"field_{position} string" for position in range(n_fields)),
        DIALECT,
    )


def split_by_pattern(record: ColumnOrName) -> Column:
    """Split a record into an array of fields using a regex. Exact, but slow.

    Enclosing quotes are removed, but embedded quotes remain escaped.
    """
    field_pattern = f'"?+((?<="){_QUOTED_TEXT}|[^,"]*+)"?,'
    return regexp_extract_all(concat(column(record), lit(",")), lit(field_pattern))


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a complete record into raw fields without validating the field count or quoting.

    A quote only opens a quoted section at the start of a field. After it closes, the field extends to the next comma.
    """
    field_pattern = f'((?:"{_QUOTED_TEXT}")?+[^,]*+),'
    return regexp_extract_all(concat(column(record), lit(",")), lit(field_pattern))


def parse_raw_field(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_raw_fields`, returning null if it is empty."""
    pattern = f'(?s)^"({_QUOTED_TEXT})"(.*)'
    unquoted = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    value = when(
        field.startswith('"'), concat(unquoted, regexp_extract(field, pattern, 2))
    ).otherwise(field)
    return when(~field.isin("", '""'), value)
