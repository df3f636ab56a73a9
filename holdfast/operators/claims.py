"""Compute health features from diagnosis claims."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from holdfast.functions.columns import literal_array
from holdfast.functions.diagnosis import (
    HIGHEST_SEVERITY,
    SEVERITY_BY_CATEGORY,
    diagnosis_category,
    diagnosis_severity,
    is_coded,
)
from holdfast.sources.files import read_json, write_json

CLAIM_FEATURES = ("total_claims", "max_severity", "unique_conditions")
FLAG_PREFIX = "claim_cat_"


def classify_claims(
    claims: DataFrame, severities: Mapping[str, int] = SEVERITY_BY_CATEGORY
) -> DataFrame:
    """Add each claim's `category` and `severity`."""
    categorized = claims.withColumn("category", diagnosis_category(col("icd_code")))
    return categorized.withColumn(
        "severity", diagnosis_severity(col("category"), severities)
    )


def claim_features(
    claims: DataFrame,
    *extra_aggregates: Column,
    severities: Mapping[str, int] = SEVERITY_BY_CATEGORY,
) -> DataFrame:
    """Return the coded claim count, maximum severity and sorted distinct `categories` of each member with a claim.

    Duplicate claims are counted. A category is one character, so the set stays small even for members with many claims.
    """
    return (
        classify_claims(claims.filter("member_id IS NOT NULL"), severities)
        .groupBy("member_id")
        .agg(
            count_if(is_coded(col("icd_code"))).alias("total_claims"),
            F.max("severity").alias("max_severity"),
            size(collect_set("category")).cast("bigint").alias("unique_conditions"),
            sort_array(collect_set("category")).alias("categories"),
            *extra_aggregates,
        )
    )


def first_severe_claim_date() -> Column:
    """Return an aggregate for `claim_features` that gives the date of the earliest claim with `HIGHEST_SEVERITY`."""
    return F.min(
        when(col("severity") == HIGHEST_SEVERITY, col("diagnosis_date"))
    ).alias("severe_since")


def fit_categories(members: DataFrame) -> list[str]:
    """Collect the distinct values of `categories` in code point order. These determine a model's flag columns."""
    return sorted(
        row[0] for row in members.select(explode("categories")).distinct().collect()
    )


def flag_name(category: str) -> str:
    """Return the flag column name for a category.

    Column names are case-insensitive, so capitals that could collide, such as the dotted I, are escaped as code points.
    """
    is_case_safe = category.lower().upper() == category
    return FLAG_PREFIX + (category if is_case_safe else f"U+{ord(category[0]):04X}")


def reported_name(feature: str) -> str:
    """Return a feature's display name for reports, decoding any code point escaped by `flag_name`."""
    return re.sub(
        rf"^{FLAG_PREFIX}U\+([0-9A-F]{{4,}})$",
        lambda match: FLAG_PREFIX + chr(int(match[1], 16)),
        feature,
    )


def _has_category(category: Column | str) -> Column:
    return coalesce(array_contains("categories", category).cast("int"), lit(0))


def category_flags(categories: Sequence[str]) -> dict[str, Column]:
    """Multi-hot encode the `categories` column as one 0/1 column per fitted category."""
    return {flag_name(category): _has_category(category) for category in categories}


def with_categories(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Add each member's claim `categories`, or null for members with no claims."""
    return members.join(
        claim_features(claims).select("member_id", "categories"), "member_id", "left"
    )


@dataclass(frozen=True)
class ClaimCategories:
    """The claim categories fitted on the training data, persisted so that later datasets get the same flag columns."""

    categories: Sequence[str]

    def flag_rows(self, members: DataFrame) -> DataFrame:
        """Explode the output of `with_categories` to one row per member and fitted category, numbered from 1."""
        exploded = posexplode(literal_array(self.categories, "string")).alias(
            "index", "category"
        )
        position = (col("index") + 1).alias("position")
        flag = _has_category(col("category")).alias("flag")
        return members.select("member_id", "categories", exploded).select(
            "member_id", "category", position, flag
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the categories to `claim_categories.json` in `folder`."""
        write_json(spark, f"{folder}/claim_categories.json", list(self.categories))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ClaimCategories":
        """Load the categories saved in `folder`."""
        return cls(read_json(spark, f"{folder}/claim_categories.json"))
