"""Dialects for splitting input lines into fields: unquoted CSV, pipe-delimited and quoted CSV."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import is_blank


def _split(line: Column, delimiter: str) -> Column:
    return F.split(line, "\\" + delimiter)


def _split_without_trailing(line: Column, delimiter: str) -> Column:
    """Split on the delimiter and drop trailing empty fields. If all fields are empty, one is kept."""
    return _split(F.rtrim(line, F.lit(delimiter)), delimiter)


def _is_last_field_blank(fields: Column) -> Column:
    return is_blank(F.try_element_at(fields, F.lit(-1)))


class Dialect(ABC):
    """Base class that defines how to split a line, validate its field count and extract a field."""

    @abstractmethod
    def split(self, line: Column) -> Column:
        """Return the array of raw fields, or null if the line cannot be split."""

    def has_width(self, fields: Column, expected_count: int) -> Column:
        """Check whether the record has the expected number of fields."""
        return F.array_size(fields) == expected_count

    def field(self, fields: Column, index: int) -> Column:
        """Return the untrimmed text of the field at a zero-based index."""
        return F.get(fields, index)

    def count_fields(self, line: Column) -> Column:
        """Count the fields in a line whose schema is unknown."""
        return F.array_size(self.split(line))


class UnquotedCsvDialect(Dialect):
    """Comma-delimited fields with no quote handling. Trailing empty fields are ignored."""

    def split(self, line: Column) -> Column:
        return _split_without_trailing(line, ",")

    def count_fields(self, line: Column) -> Column:
        return F.when(line.rlike("[^,]"), super().count_fields(line)).otherwise(0)


class PipeDelimitedDialect(Dialect):
    """Pipe-delimited fields with an optional trailing pipe."""

    def split(self, line: Column) -> Column:
        return _split(line, "|")

    def has_width(self, fields: Column, expected_count: int) -> Column:
        field_count = F.array_size(fields)
        return (field_count == expected_count) | (
            (field_count == expected_count + 1) & _is_last_field_blank(fields)
        )

    def count_fields(self, line: Column) -> Column:
        """Count fields, ignoring both an empty last field and a trailing pipe, which look the same without a schema."""
        fields = _split_without_trailing(line, "|")
        return F.array_size(fields) - F.when(_is_last_field_blank(fields), 1).otherwise(
            0
        )


class QuotedCsvDialect(Dialect):
    """Comma-delimited fields that may be enclosed in double quotes, with `""` as an escaped quote.

    Spark's CSV parser is lenient about unclosed quotes and text after a closing quote. Here such a line
    splits to null, so it is rejected instead of parsed into the wrong columns.
    """

    _FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

    def split(self, line: Column) -> Column:
        terminated_line = F.concat(line, F.lit(","))
        has_valid_quoting = terminated_line.rlike(rf"\A(?:{self._FIELD},)*+\z")
        quoted_fields = F.regexp_extract_all(
            terminated_line, F.lit(f"({self._FIELD}),"), 1
        )
        return F.when(~line.contains('"'), _split(line, ",")).when(
            has_valid_quoting, quoted_fields
        )

    def field(self, fields: Column, index: int) -> Column:
        raw = F.get(fields, index)
        unquoted = F.regexp_replace(raw, r'\A"|"\z|"(")', "$1")
        return F.when(raw.startswith('"'), unquoted).otherwise(raw)
