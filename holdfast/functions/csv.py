"""Column expressions for parsing RFC 4180 fields and typed values.

Spark's CSV reader silently repairs malformed quoting and coerces slightly malformed values. Ingestion must report
why a line is invalid, so these expressions validate the input explicitly.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType

from holdfast.functions.columns import literal_array

# Strings that export tools use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD = '"(?:[^"]++|"")*+"'

# One regex per data type. The first capture group is the text to cast.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE = r"[ T](?:[01]\d|2[0-3]):[0-5]\d"
_ANY_TIME = _MINUTE + r"(?::[0-5]\d(?:\.\d{1,6})?)?"
_STRICT_FORMATS = {
    "int": r"(-?\d+)",
    "bigint": r"(-?\d+)",
    "date": f"({_DATE})",
    "timestamp_ntz": rf"({_DATE}{_MINUTE}:[0-5]\d)",
}
_LENIENT_FORMATS = {
    "int": r"(-?\d+)(?:\.0)?",
    "bigint": r"(-?\d+)(?:\.0)?",
    "date": f"({_DATE})(?:{_ANY_TIME}Z?)?",
    "timestamp_ntz": f"({_DATE}(?!Z)(?:{_ANY_TIME})?)Z?",
}


@dataclass(frozen=True)
class Dialect:
    """Parsing rules for CSV records.

    When `is_strict` is false, quotes inside unquoted fields are literal, a byte-order mark is ignored, integers may end
    in '.0', timestamps may have day to microsecond precision and end in 'Z', and dates may include a time.
    """

    is_strict: bool
    spans_lines: bool

    def split(self, record: Column) -> Column:
        """Split a record into raw fields, or return null if its quoting is malformed or unterminated."""
        unquoted_field = '[^",]*+' if self.is_strict else '(?!")[^,]*+'
        field = f"(?:{_QUOTED_FIELD}|{unquoted_field})"
        fields = regexp_extract_all(concat(lit(","), record), lit(f",({field})"))
        has_valid_quoting = record.rlike(rf"\A{field}(?:,{field})*+\z")
        return when(~record.contains('"'), F.split(record, ",")).when(
            has_valid_quoting, fields
        )

    def column_names(self, header: Column) -> Column:
        """Parse the column names from a header line, or return null if its quoting is malformed."""
        cleaned_header = (
            header if self.is_strict else regexp_replace(header, "\\A\ufeff", "")
        )
        return transform(self.split(cleaned_header), unquoted)

    def parse(self, text: Column, data_type: DataType) -> Column:
        """Cast text to the given type, or return null if the format is invalid or the value is out of range."""
        if data_type.simpleString() == "string":
            return text
        pattern = (_STRICT_FORMATS if self.is_strict else _LENIENT_FORMATS)[
            data_type.simpleString()
        ]
        return regexp_extract(text, rf"\A{pattern}\z", 1).try_cast(data_type)


# Dialects for one-record-per-line feeds, strict RFC 4180, and files exported by common tools.
LINE_FEED = Dialect(is_strict=True, spans_lines=False)
RFC_4180 = Dialect(is_strict=True, spans_lines=True)
EXPORTED = Dialect(is_strict=False, spans_lines=True)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a `Dialect.split` field and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_field(field: Column) -> Column:
    """Return the unquoted value of a `Dialect.split` field, or null for a quoted or unquoted null token."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return when(
        ~array_contains(literal_array(null_tokens, "string"), field), unquoted(field)
    )
