"""Build the feature table: one model-ready row per member with tenure, behaviour, web content and claims features.

Each event table is aggregated to one row per member before joining, so the joins avoid skew and reuse the
partitioning of the aggregates. Claim categories and persona axes are then fitted on the joined rows, without
another pass over the events.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when

from holdfast.concurrency import run_concurrently
from holdfast.defaults import CUTOFF
from holdfast.functions.columns import quoted
from holdfast.functions.diagnosis import SEVERITY_BY_CATEGORY
from holdfast.functions.text import page_key
from holdfast.functions.times import elapsed_days, timestamp_ntz_literal
from holdfast.operators import behavior
from holdfast.operators.alignment import (
    LABEL_COLUMNS,
    fill_features,
    fill_labels,
    numeric_columns,
)
from holdfast.operators.anchors import (
    AnchorScorer,
    reading_aggregates,
    score_feature_names,
)
from holdfast.operators.behavior import (
    filter_before_cutoff,
    behavior_features,
    behavior_feature_names,
)
from holdfast.operators.claims import (
    CLAIM_FEATURES,
    category_flags,
    claim_features,
    flag_name,
    fit_categories,
)
from holdfast.operators.components import NoVectorsError, PrincipalAxes
from holdfast.operators.encoders import TextEncoder
from holdfast.operators.pages import PageCatalog
from holdfast.operators.personas import PERSONA_FEATURES, fit_personas, with_personas
from holdfast.sources.files import read_json, write_json
from holdfast.sources.schemas import EVENT_TIME_COLUMNS
from holdfast.sources.tables import MemberTables
from holdfast.sources.workspace import materialize

BEHAVIOR_PREFIXES = {"app_usage": "app_", "web_visits": "web_"}
ENGAGEMENT_FEATURES = (
    "tenure_days",
    *behavior_feature_names("app_"),
    *behavior_feature_names("web_"),
)
IDENTITY_COLUMNS = ("member_id", "split", *LABEL_COLUMNS)


def standard_features(anchors: Sequence[str], categories: Sequence[str]) -> list[str]:
    """Return the feature names for a dataset with all input tables present, in training order."""
    text_features = (
        [*score_feature_names(anchors), *PERSONA_FEATURES] if anchors else []
    )
    return [
        *ENGAGEMENT_FEATURES,
        *text_features,
        *CLAIM_FEATURES,
        *map(flag_name, categories),
    ]


def with_tenure(members: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Replace `signup_date`, if present, with `tenure_days`: whole days to the cutoff, negative for later signups."""
    if "signup_date" not in members.columns:
        return members
    return members.withColumn(
        "tenure_days", elapsed_days(col("signup_date"), timestamp_ntz_literal(cutoff))
    ).drop("signup_date")


def _try_fit_personas(
    train_df: DataFrame, catalog: PageCatalog | None
) -> PrincipalAxes | None:
    try:
        return fit_personas(train_df, catalog) if catalog else None
    except NoVectorsError:
        return None


def _aggregate_web_features(
    visits: DataFrame, scorer: AnchorScorer, catalog: PageCatalog, cutoff: datetime
) -> DataFrame:
    """Compute web behaviour and content features per member in one scan, using grouping sets by page and by period."""
    event_time = col("timestamp").cast("timestamp_ntz")
    keyed_df = visits.filter("member_id IS NOT NULL").select(
        "member_id",
        page_key(),
        when(event_time < timestamp_ntz_literal(cutoff), event_time).alias("time"),
    )
    grouped_df = (
        keyed_df.withColumn("period", behavior.day_period())
        .groupingSets(
            [["member_id", "page_key"], ["member_id", "period"]],
            "member_id",
            "page_key",
            "period",
        )
        .agg(count("*").alias("visits"), *behavior.period_aggregates())
        .withColumn("visit_count", expr("if(page_key IS NULL, NULL, visits)"))
    )
    scored_by_member = catalog.attach(
        grouped_df, "page_key", "page_order", "scores"
    ).groupBy("member_id")
    member_agg_df = scored_by_member.agg(
        *behavior.member_aggregates(among="page_key IS NULL"),
        *reading_aggregates(scorer),
    )
    behavior_cols = behavior.behavior_columns(
        timestamp_ntz_literal(cutoff), BEHAVIOR_PREFIXES["web_visits"]
    )
    return member_agg_df.select(
        "member_id",
        *behavior_cols,
        *map(quoted, score_feature_names(scorer.names)),
        "page_order",
    )


@dataclass(frozen=True)
class Activity:
    """Event aggregates with one row per member (`blocks`), and the page catalog that the web aggregate references."""

    blocks: Sequence[DataFrame]
    catalog: PageCatalog | None = None

    def joined_to(self, members: DataFrame) -> DataFrame:
        """Left join the aggregates to `members`, keeping members without events and dropping unmatched aggregates."""
        return reduce(
            lambda acc, block: acc.join(block, "member_id", "left"),
            self.blocks,
            members,
        )

    def stored(self) -> "Activity":
        """Full outer join multiple aggregates and materialize the result, for when the members are not yet known."""
        if len(self.blocks) < 2:
            return self
        joined_df = reduce(
            lambda acc, block: acc.join(block, "member_id", "full"), self.blocks
        )
        return replace(self, blocks=[materialize(joined_df, "activity")])


@dataclass(frozen=True)
class FeatureBuilder:
    """Configures feature engineering and fits a `FeatureModel`.

    Web content features require a `scorer`. Behaviour features only use events before the cutoff; web content and
    claims features also use later events unless `point_in_time` is set.
    """

    scorer: AnchorScorer | None = None
    cutoff: datetime = CUTOFF
    point_in_time: bool = False
    severities: Mapping[str, int] = field(default_factory=SEVERITY_BY_CATEGORY.copy)

    def summarize(self, tables: MemberTables) -> Activity:
        """Aggregate each available event table to one row per member."""
        events = tables.events()
        if self.point_in_time:
            events = {
                name: filter_before_cutoff(df, self.cutoff, EVENT_TIME_COLUMNS[name])
                for name, df in events.items()
            }
        blocks, catalog = [], None
        for name, prefix in BEHAVIOR_PREFIXES.items():
            if name == "web_visits" and name in events and self.scorer:
                catalog = self.scorer.catalog(events[name], keep_vectors=True)
                blocks.append(
                    _aggregate_web_features(
                        events[name], self.scorer, catalog, self.cutoff
                    )
                )
            elif name in events:
                blocks.append(
                    behavior_features(events[name], self.cutoff, prefix=prefix)
                )
        if "claims" in events:
            blocks.append(claim_features(events["claims"], severities=self.severities))
        return Activity(blocks, catalog)

    def fit_transform(
        self,
        tables: MemberTables,
        is_training: Column | None = None,
        activity: Activity | None = None,
    ) -> tuple["FeatureModel", DataFrame]:
        """Fit on the members matching `is_training` (all by default) and build features for all members.

        Pass `activity` to reuse the result of an earlier `summarize` call.
        """
        activity = activity or self.summarize(tables)
        members_df = with_tenure(tables.churn_labels, self.cutoff)
        profiles_df = materialize(activity.joined_to(members_df), "profiles")
        train_df = (
            profiles_df if is_training is None else profiles_df.filter(is_training)
        )
        categories, personas = run_concurrently(
            profiles_df.sparkSession,
            [
                lambda: (
                    fit_categories(train_df) if "categories" in train_df.columns else []
                ),
                lambda: _try_fit_personas(train_df, activity.catalog),
            ],
        )

        standard_cols = standard_features(
            self.scorer.names if activity.catalog else [], categories
        )
        missing_cols = {*ENGAGEMENT_FEATURES, *CLAIM_FEATURES} - set(
            profiles_df.columns
        )
        feature_cols = [name for name in standard_cols if name not in missing_cols]
        feature_cols += [
            name for name in numeric_columns(members_df) if name not in standard_cols
        ]
        model = FeatureModel(self, feature_cols, categories, personas)
        return model, model.complete(model.place(profiles_df, activity.catalog))


@dataclass(frozen=True)
class FeatureModel:
    """State fitted on the training set, used to build the same features for new datasets.

    `personas` is None if no training member had a favourite page; the persona features are then 0.
    """

    builder: FeatureBuilder
    features: Sequence[str]
    categories: Sequence[str]
    personas: PrincipalAxes | None = None

    def at(self, cutoff: datetime) -> "FeatureModel":
        """Return a copy of the model with a different cutoff."""
        return replace(self, builder=replace(self.builder, cutoff=cutoff))

    def transform(self, tables: MemberTables) -> DataFrame:
        """Build features for a new dataset, omitting those whose source table is missing."""
        activity = self.builder.summarize(tables.narrowed())
        return self.complete(
            self.place(activity.joined_to(tables.churn_labels), activity.catalog)
        )

    def place(self, profiles: DataFrame, catalog: PageCatalog | None) -> DataFrame:
        """Add persona features by projecting each member's favourite page onto the persona axes."""
        if catalog is None:
            return profiles
        if self.personas is None:
            return profiles.withColumns(dict.fromkeys(PERSONA_FEATURES, lit(0.0)))
        return with_personas(profiles, catalog, self.personas)

    def complete(self, profiles: DataFrame) -> DataFrame:
        """Add tenure and flags to the output of `place`, order columns and fill nulls. Stateless, so streaming-safe."""
        df = with_tenure(profiles, self.builder.cutoff)
        if "categories" in df.columns:
            df = df.withColumns(category_flags(self.categories))
        available_cols = set(df.columns)
        feature_cols = [name for name in self.features if name in available_cols]
        output_cols = [
            name for name in IDENTITY_COLUMNS if name in available_cols
        ] + feature_cols
        return fill_labels(
            fill_features(df.selectExpr(*map(quoted, output_cols)), feature_cols)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, excluding the encoder, as a single JSON file."""
        scorer = self.builder.scorer
        personas = self.personas
        document = {
            "cutoff": self.builder.cutoff.isoformat(),
            "point_in_time": self.builder.point_in_time,
            "severities": dict(self.builder.severities),
            "features": list(self.features),
            "categories": list(self.categories),
            "anchors": scorer and scorer.to_document(),
            "personas": personas and personas.to_document(),
        }
        write_json(spark, path, document)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoder: TextEncoder | None = None
    ) -> "FeatureModel":
        """Load a saved model. A model with web content features requires the encoder it was fitted with."""
        document = read_json(spark, path)
        anchors = document["anchors"]
        personas = document["personas"]
        scorer = anchors and AnchorScorer.from_document(spark, anchors, encoder)
        cutoff = datetime.fromisoformat(document["cutoff"])
        builder = FeatureBuilder(
            scorer, cutoff, document["point_in_time"], document["severities"]
        )
        axes = personas and PrincipalAxes.from_document(personas)
        return cls(builder, document["features"], document["categories"], axes)


def engagement_features(tables: MemberTables, cutoff: datetime = CUTOFF) -> DataFrame:
    """Build tenure and behaviour features, which need no fitting, for all members. Labels pass through unchanged."""
    activity = FeatureBuilder(cutoff=cutoff).summarize(replace(tables, claims=None))
    df = activity.joined_to(with_tenure(tables.churn_labels, cutoff))
    return fill_features(
        df, [name for name in ENGAGEMENT_FEATURES if name in df.columns]
    )


def with_flag_list(features: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Collapse the claim flags into a comma-separated `claim_flags` column so the schema does not depend on the data."""
    flagged_categories = [
        when(expr(f"{quoted(flag_name(category))} = 1"), category)
        for category in categories
    ]
    non_flag_cols = [
        quoted(name)
        for name in features.columns
        if name not in map(flag_name, categories)
    ]
    return features.withColumn(
        "claim_flags", concat_ws(",", *flagged_categories)
    ).selectExpr(*non_flag_cols, "claim_flags")
