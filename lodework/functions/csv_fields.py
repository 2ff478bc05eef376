"""Strict validation and parsing of individual CSV records.

``from_csv`` silently repairs stray quotes, which hides the malformed records that ingestion must quarantine.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

# A quoted field with inner quotes doubled, or an unquoted field with no quotes, commas or line breaks.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FIELD_CONTENT = r'\G"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'


def is_well_formed(record: Column, num_fields: int | None = None) -> Column:
    """Check that the record is correctly quoted and, if ``num_fields`` is given, has that many fields."""
    if num_fields is None:
        return _is_simple_record(record) | record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    matches = record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}+\z")
    return when(
        _is_simple_record(record), _count_char(record, ",") == num_fields - 1
    ).otherwise(matches)


def count_fields(record: Column) -> Column:
    """Return the number of fields in the record, or null if it is malformed."""
    parsed_count = when(is_well_formed(record), size(split_fields(record)))
    return when(_is_simple_record(record), _count_char(record, ",") + 1).otherwise(
        parsed_count
    )


def count_quotes(text: Column) -> Column:
    return _count_char(text, '"')


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields and strip outer quotes. Inner quotes stay doubled; see ``unescape``."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_CONTENT), 1)
    return when(_is_simple_record(record), split(record, ",")).otherwise(fields)


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def _count_char(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _is_simple_record(record: Column) -> Column:
    """Check for the fast path: most records have no quotes or line breaks and need no regex matching."""
    return ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
