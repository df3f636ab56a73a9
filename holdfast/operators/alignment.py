"""Select feature columns, fill missing values and align features with a model's training schema."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from holdfast.functions.columns import quoted

LABEL_COLUMNS = ("churn", "outreach")

# Columns that are never features, even when they are numeric.
NON_FEATURE_COLUMNS = (
    "member_id",
    "churn",
    "outreach",
    "icd_code",
    "rank",
    "url",
    "title",
)

# Default recency for members with no events. Zero would imply that they were active today.
INACTIVE_DAYS = 999


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the names of the numeric columns not in `exclude`, in schema order."""
    numeric_names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_names if name not in exclude]


def fill_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill missing feature values with 0, or with `INACTIVE_DAYS` for recency features."""
    fill_values = {
        quoted(name): INACTIVE_DAYS if name.endswith("days_since") else 0
        for name in features
    }
    return df.fillna(fill_values) if fill_values else df


def fill_labels(members: DataFrame) -> DataFrame:
    """Fill missing `churn` (as retained) and `outreach` (as not called) with 0, where those columns exist."""
    return members.fillna(
        0, [name for name in LABEL_COLUMNS if name in members.columns]
    )


def aligned_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the features into an array in training order. Missing features are 0 and extra columns are ignored."""
    existing_columns = set(df.columns)
    values = ", ".join(
        f"double({quoted(name)})" if name in existing_columns else "0D"
        for name in features
    )
    # Filling inside the array keeps the generated code small enough for the JVM to compile at any column count.
    return expr(f"transform(array({values}), value -> coalesce(nanvl(value, 0D), 0D))")
