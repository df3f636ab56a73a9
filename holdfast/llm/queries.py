"""Queries that run the corpus operators on a warehouse directory, with reference SQL where SQL can express them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from holdfast.llm import warc
from holdfast.llm.compression_bands import with_quality_verdict
from holdfast.llm.decontamination import with_contamination
from holdfast.llm.language_model import score_texts
from holdfast.llm.packing import pack_into_batches, word_count
from holdfast.llm.simhash import find_near_duplicate_clusters
from holdfast.llm.substring_dedup import with_repeats_removed
from holdfast.llm.subword_classifier import SubwordClassifier
from holdfast.llm.token_counts import with_token_counts
from holdfast.sources.tables import table_path
from holdfast.sources.workspace import scratch_folder

CONTEXT_TOKENS = 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table from the warehouse, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using a CRC32 split that other tools can reproduce. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and compressibility metrics, and whether it passes the quality filter."""
    metrics = with_quality_verdict(_read_texts(spark, data_dir)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        *leading_cols, *[name for name in metrics.columns if name not in leading_cols]
    )


BASE_QUALITY_MEASURES_SQL = rf"""
WITH texts AS ({_WORDS_SQL}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first,
           unnest(list_transform(range(1, len(words) - 6), lambda i: words[i:i + 7])) AS run
    FROM texts),
repeated AS (SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (SELECT doc_id, count(DISTINCT first + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id),
lines AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lines LEFT JOIN repeats USING (doc_id)"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans and return each document's removed word count and a hash of the remaining text."""
    deduplicated = with_repeats_removed(_read_texts(spark, data_dir))
    normalized_text = regexp_replace(
        coalesce("kept_text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


KEPT_WORDS_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS first,
           unnest(list_transform(range(1, len(words) - 33), lambda i: array_to_string(words[i:i + 34], ' '))) AS run
    FROM texts),
repeated AS (SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1),
removed AS (SELECT DISTINCT doc_id, first + step AS place FROM repeated, range(35) AS steps(step)),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven folds."""
    return score_texts(_read_texts(spark, data_dir), held_out=_in_fold(2, 7))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = with_token_counts(_read_texts(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicate_clusters(_read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return with_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to a bucket, batch and slot, treating words as tokens."""
    return pack_into_batches(_read_texts(spark, data_dir), word_count())


def quality_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a classifier trained on two of three folds."""
    texts = _read_texts(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = SubwordClassifier.fit(
        texts, read_corpus_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    score = col("probabilities")[1]
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return model.transform(texts).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `output_dir` or a scratch folder, then read the records back via the index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = warc.read_records(
        warc.write_archives(pages, output_dir or scratch_folder(spark, "web-archive"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first,
           payload_bytes >= 100 AND page_id > first AS again
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(again, 'revisit', 'response') AS record_type,
       if(again, first, NULL) AS refers_to
FROM payloads"""
