"""Web content queries: page embeddings, anchor similarity scores, favourite pages and personas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.defaults import CUTOFF
from holdfast.functions.text import page_key
from holdfast.operators import anchors, pages, personas
from holdfast.operators.sentence_models import stored_sentence_encoder
from holdfast.plans.incremental import PageVectorStore
from holdfast.plans.personas import run_personas
from holdfast.queries import inputs
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import scratch_folder


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_visits")


def _encoded_sql(source_sql: str, text_col: str) -> str:
    """Build SQL that encodes `text_col`, adding `known_words` and `embedding` columns to `source_sql`."""
    return f"""
WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({source_sql})), entries AS (
    SELECT id, unnest(range(len(weights))) AS axis, unnest(weights)::DOUBLE AS weight
    FROM (SELECT id, lower(unnest(regexp_extract_all({text_col}, '[A-Za-z]+'))) AS word FROM texts)
    JOIN word_vectors USING (word)
), sums AS (
    SELECT id, max(words) AS words, list(if(norm > 0, total / norm, 0) ORDER BY axis) AS vector
    FROM (SELECT id, axis, count(*) AS words, sum(weight) AS total,
                 sqrt(sum(total * total) OVER (PARTITION BY id)) AS norm
          FROM entries GROUP BY id, axis)
    GROUP BY id
)
SELECT texts.* EXCLUDE id, coalesce(words, 0) AS known_words,
       coalesce(vector, (SELECT [0::DOUBLE FOR x IN any_value(weights)] FROM word_vectors)) AS embedding
FROM texts LEFT JOIN sums USING (id)
"""


def distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct visited pages with their encoder input text."""
    return pages.distinct_pages(_read_visits(spark, data_dir))


DISTINCT_PAGES_SQL = """
SELECT DISTINCT title, description, coalesce(title, '') || ' ' || coalesce(description, '') AS page_text FROM web_visits
"""


def page_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct visited page with the word vector encoder."""
    return inputs.word_encoder(spark, data_dir).encode(
        distinct_pages(spark, data_dir), "page_text"
    )


PAGE_EMBEDDINGS_SQL = _encoded_sql(DISTINCT_PAGES_SQL, "page_text")


def sentence_model_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence embeddings for distinct page texts and anchor phrases using the `sentence_model` table."""
    encoder = stored_sentence_encoder(read_table(spark, data_dir, "sentence_model"))
    phrases_df = read_table(spark, data_dir, "anchor_phrases")
    return anchors.encode_pages_and_anchors(
        _read_visits(spark, data_dir), phrases_df, encoder
    )


def page_vector_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into the page embedding cache, encoding only new pages, and return the cache contents."""
    store = PageVectorStore(
        spark,
        scratch_folder(spark, "page-vectors"),
        inputs.word_encoder(spark, data_dir),
    )
    return store.catch_up(
        _read_visits(spark, data_dir), history_before=CUTOFF.date()
    ).drop("page_key")


STORED_PAGE_VECTORS_SQL = f"""
SELECT v.*, embedding
FROM (SELECT title, description, min(load_date) AS first_load_date, max(load_date) AS last_load_date
      FROM web_visits GROUP BY ALL) v
JOIN ({PAGE_EMBEDDINGS_SQL}) p
ON v.title IS NOT DISTINCT FROM p.title AND v.description IS NOT DISTINCT FROM p.description
"""


def anchor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each visited page and each anchor."""
    return anchors.anchor_similarity(
        _read_visits(spark, data_dir), inputs.anchor_scorer(spark, data_dir)
    )


ANCHOR_SIMILARITY_SQL = f"""
WITH phrases AS ({_encoded_sql("FROM anchor_phrases", "phrase")}),
concepts AS (SELECT list({{anchor: anchor, vector: embedding}}) FROM phrases)
SELECT title, description, concept.anchor, list_dot_product(embedding, concept.vector) AS score
FROM (SELECT *, unnest((FROM concepts)) AS concept FROM ({PAGE_EMBEDDINGS_SQL}))
"""


def scored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its page's similarity score for each anchor."""
    visits = _read_visits(spark, data_dir)
    scorer = inputs.anchor_scorer(spark, data_dir)
    scored_df = scorer.catalog(visits).attach(
        visits.select("member_id", "timestamp", page_key()), "page_key", "scores"
    )
    score_cols = [scorer.score(name).alias(f"score_{name}") for name in scorer.names]
    return scored_df.select("member_id", "timestamp", *score_cols)


SCORED_VISITS_SQL = f"""
SELECT member_id, "timestamp", COLUMNS('^score_')
FROM web_visits v JOIN (
    SELECT title, description, max(score) FILTER (anchor = 'risk') AS score_risk,
           max(score) FILTER (anchor = 'medical') AS score_medical,
           max(score) FILTER (anchor = 'fitness') AS score_fitness,
           max(score) FILTER (anchor = 'lifestyle') AS score_lifestyle
    FROM ({ANCHOR_SIMILARITY_SQL}) GROUP BY ALL
) p ON v.title IS NOT DISTINCT FROM p.title AND v.description IS NOT DISTINCT FROM p.description
"""


def anchor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's mean and maximum similarity score per anchor."""
    visits = _read_visits(spark, data_dir)
    scorer = inputs.anchor_scorer(spark, data_dir)
    return anchors.reading_profiles(visits, scorer, scorer.catalog(visits)).drop(
        "page_order"
    )


ANCHOR_PROFILE_SQL = f"""
SELECT member_id, avg(score_risk) AS score_risk_mean, max(score_risk) AS score_risk_max,
       avg(score_medical) AS score_medical_mean, max(score_medical) AS score_medical_max,
       avg(score_fitness) AS score_fitness_mean, max(score_fitness) AS score_fitness_max,
       avg(score_lifestyle) AS score_lifestyle_mean, max(score_lifestyle) AS score_lifestyle_max
FROM ({SCORED_VISITS_SQL}) WHERE member_id IS NOT NULL GROUP BY member_id
"""


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per member and page, excluding pages with a null title or description."""
    return pages.visit_counts_by_page_text(_read_visits(spark, data_dir))


PAGE_VISIT_COUNTS_SQL = """
SELECT member_id, title, description, count(*) AS visit_count FROM web_visits
WHERE member_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL GROUP BY ALL
"""


def favorite_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's most visited page."""
    return pages.favorite_pages(_read_visits(spark, data_dir))


FAVORITE_PAGE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY member_id) AS distinct_pages FROM ({PAGE_VISIT_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY visit_count DESC, title, description) = 1
"""


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and approximate distinct members per page, so one heavy user cannot inflate its popularity."""
    return pages.page_reach(_read_visits(spark, data_dir))


def persona_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each member with a favourite page onto three principal components fitted on the training split."""
    members = inputs.labels(spark, data_dir)
    encoder = inputs.word_encoder(spark, data_dir)
    is_training = col("split") == "train"
    return run_personas(
        members,
        _read_visits(spark, data_dir),
        encoder,
        is_training,
        scratch_folder(spark, "personas"),
    )


def persona_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into four personas, returning each member's cluster centroid and distance to it."""
    return personas.cluster_personas(persona_pca(spark, data_dir))
