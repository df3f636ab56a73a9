"""Helpers for quoting column names, building arrays and hashing columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, shiftrightunsigned, xxhash64


def quoted(name: str) -> str:
    """Quote a column name for SQL. Claim flag names are derived from data and may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def double_array(col_names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles, replacing NaN with null."""
    return expr(
        "array("
        + ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in col_names)
        + ")"
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array, sent to the JVM as a single JSON literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def fingerprint(*col_names: str) -> Column:
    """Return a 128-bit hash of long text columns, so that shuffles move 16 bytes instead of the text.

    Nulls hash to the same value, which differs from that of an empty string. The collision probability for a
    trillion distinct values is about one in 10^15.
    """
    hash_args = ", ".join(f"isnull({name}), {name}" for name in map(quoted, col_names))
    return expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )


def seeded_hash(key_col: str, seed: int) -> Column:
    """Hash a key to get a pseudorandom ordering that is independent of row order and partitioning."""
    return xxhash64(lit(seed), key_col)


def seeded_uniform(key_col: str, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) for each key."""
    return shiftrightunsigned(seeded_hash(key_col, seed), 11) / float(2**53)
