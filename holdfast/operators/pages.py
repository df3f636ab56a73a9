"""Page catalog and visit aggregations.

Visits are the largest table and page text accounts for most of its width. The text is therefore deduplicated into a
catalog and shuffled only once per distinct page. All per-member operations use a 16-byte page key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from holdfast.functions.columns import quoted
from holdfast.functions.text import PAGE_COLUMNS, page_key, page_text
from holdfast.operators.skew import lookup_join
from holdfast.sources.workspace import materialize

MAX_BROADCAST_BYTES = 128 * 2**20

# Estimated size of a page in a broadcast lookup, excluding its scores: keys, persona and row overhead.
_BYTES_PER_PAGE = 100


def distinct_pages(visits_df: DataFrame) -> DataFrame:
    """One row per (title, description), compared exactly, with its `page_text`."""
    return visits_df.select(*PAGE_COLUMNS).distinct().select(*PAGE_COLUMNS, page_text())


def page_visit_counts(visits_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute `visit_count` per `member_id` and `page_key`, excluding visits with a null `member_id`."""
    return (
        visits_df.filter("member_id IS NOT NULL")
        .groupBy("member_id", page_key())
        .agg(F.count("*").alias("visit_count"), *extra_aggregates)
    )


@dataclass(frozen=True)
class PageCatalog:
    """Materialized distinct pages, each with its `page_key` and `page_order`.

    `page_order` is a numeric key with the same sort order as (title, description). It is null if either is null,
    since such a page cannot be a favourite.
    """

    pages: DataFrame
    lookup_bytes: int

    @classmethod
    def build(
        cls,
        visits_df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
        n_scores: int = 0,
    ) -> "PageCatalog":
        """Build the catalog from visits. `enrich` adds columns computed once per page, such as `n_scores` scores."""
        is_complete = col("title").isNotNull() & col("description").isNotNull()
        page_order = when(is_complete, monotonically_increasing_id()).alias(
            "page_order"
        )
        pages_df = (
            distinct_pages(visits_df)
            .orderBy(*PAGE_COLUMNS)
            .select("*", page_key(), page_order)
        )
        materialized_df = materialize(enrich(pages_df) if enrich else pages_df, "pages")
        return cls(
            materialized_df, materialized_df.count() * (_BYTES_PER_PAGE + 8 * n_scores)
        )

    def attach(self, rows: DataFrame, key: str, *numbers: Column | str) -> DataFrame:
        """Left-join a few numeric page columns onto `rows` by `key`. Unmatched rows get nulls.

        A small catalog is broadcast. A large one uses a join that salts hot page keys and the null key.
        """
        lookup_df = self.pages.filter(col(key).isNotNull()).select(key, *numbers)
        if self.lookup_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(lookup_df), key, "left")
        return lookup_join(
            rows, lookup_df, [key], [quoted(name) for name in rows.columns], "left"
        )


def visit_counts_by_page_text(visits_df: DataFrame) -> DataFrame:
    """Compute `visit_count` per member, title and description, excluding visits where any of them is null."""
    keys = ["member_id", *PAGE_COLUMNS]
    return (
        visits_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("visit_count"))
    )


def favorite_page_order(count: Column) -> Column:
    """Return an aggregate that selects the `page_order` with the highest positive count, or the lowest one on ties.

    The count and order are packed into one exact decimal, since comparing structs would force a sort of all rows.
    """
    ranking_key = count.cast("decimal(17, 0)") * lit(Decimal(10**19)) - col(
        "page_order"
    )
    return max_by("page_order", when(count > 0, ranking_key))


def member_favorites(visits_df: DataFrame, catalog: PageCatalog) -> DataFrame:
    """Return each member's most visited page (`page_order`, `visit_count`) and their `distinct_pages` count."""
    counts_df = catalog.attach(
        page_visit_counts(visits_df.dropna(subset=list(PAGE_COLUMNS))),
        "page_key",
        "page_order",
    )
    return counts_df.groupBy("member_id").agg(
        favorite_page_order(col("visit_count")).alias("page_order"),
        F.max("visit_count").alias("visit_count"),
        F.count("*").alias("distinct_pages"),
    )


def favorite_pages(visits_df: DataFrame) -> DataFrame:
    """Return the title and description of each member's most visited page.

    Ties go to the lowest title, then the lowest description.
    """
    catalog = PageCatalog.build(visits_df)
    joined_df = lookup_join(
        member_favorites(visits_df, catalog),
        catalog.pages,
        ["page_order"],
        ["member_id"],
        "left",
    )
    return joined_df.select("member_id", *PAGE_COLUMNS, "visit_count", "distinct_pages")


def page_reach(visits_df: DataFrame, log2_sketch_size: int = 14) -> DataFrame:
    """Compute the exact visit count and approximate distinct member count per page.

    A theta sketch is exact below its nominal size and within about 1% above it. It uses only a few bytes for a rarely
    visited page, whereas a HyperLogLog buffer would use kilobytes for every long-tail page.
    """
    approx_members = theta_sketch_estimate(
        theta_sketch_agg("member_id", log2_sketch_size)
    )
    return visits_df.groupBy(*PAGE_COLUMNS).agg(
        F.count("*").alias("visits"), approx_members.alias("reach")
    )
