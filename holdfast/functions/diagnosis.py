"""Column expressions for parsing ICD-10 diagnosis codes."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    substring,
    try_element_at,
    upper,
    when,
)

from holdfast.functions.columns import literal_array

# Severity by the code's first letter, from 3 (cancer, endocrine, circulatory) to 0 (check-ups and counselling).
SEVERITY_BY_CATEGORY = {"C": 3, "E": 3, "I": 3, "M": 2, "K": 2, "J": 1, "H": 1, "Z": 0}
DEFAULT_SEVERITY = 1
HIGHEST_SEVERITY = max(SEVERITY_BY_CATEGORY.values())

# Default category for claims without a code. Genitourinary codes also use this letter.
UNCODED_CATEGORY = "N"


def is_coded(code: Column) -> Column:
    """Return true if the diagnosis code is neither null nor empty."""
    return code.isNotNull() & (code != "")


def diagnosis_category(
    code: Column, default_category: str = UNCODED_CATEGORY
) -> Column:
    """Return the code's first character in upper case, even if it is not a letter."""
    first_char = substring(code, 1, 1)
    # The ASCII fast path avoids the Unicode case tables, which take seconds to load in each JVM.
    upper_char = (
        when(first_char < "a", first_char)
        .when(first_char <= "z", F.chr(F.ascii(first_char) - 32))
        .otherwise(upper(first_char))
    )
    return when(is_coded(code), upper_char).otherwise(default_category)


def diagnosis_severity(
    category: Column, severities: Mapping[str, int] = SEVERITY_BY_CATEGORY
) -> Column:
    """Look up a category's severity, falling back to `DEFAULT_SEVERITY`."""
    severity_map = map_from_arrays(
        literal_array(severities, "string"), literal_array(severities.values(), "int")
    )
    return coalesce(try_element_at(severity_map, category), lit(DEFAULT_SEVERITY))


def matches_code(code: Column, target_code: str) -> Column:
    """Return true if the full code equals `target_code`, ignoring case, spaces and dots: 'e119' matches ' E11.9'."""
    escaped_chars = [re.escape(char) for char in target_code if char not in " ."]
    return code.rlike("[ .]*".join([r"(?i)\A", *escaped_chars, r"\z"]))
