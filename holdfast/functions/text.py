"""Column expressions for page keys, page text and tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all, translate

from holdfast.functions.columns import fingerprint

PAGE_COLUMNS = ("title", "description")
PAGE_KEY_TYPE = "struct<high: bigint, low: bigint>"


def page_key() -> Column:
    """Return a page's hash key. It is case- and whitespace-sensitive and distinguishes null from an empty string."""
    return fingerprint(*PAGE_COLUMNS).alias("page_key")


def page_text() -> Column:
    """Build the encoder input: title and description separated by a space, with nulls treated as empty strings."""
    return expr(
        "concat(coalesce(title, ''), ' ', coalesce(description, '')) AS page_text"
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, defined as maximal runs of ASCII letters."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit("[a-z]+"), 0
    )
