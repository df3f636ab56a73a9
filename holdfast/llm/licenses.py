"""Detect each file's license from its own text, falling back to the nearest ancestor folder with a license file."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import repeat
from math import log, sqrt
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from holdfast.llm.batches import column, store, text_bytes, text_udf, expand_struct
from holdfast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from holdfast.llm.words import sizes_to_bounds, concat_ranges
from holdfast.operators.skew import lookup_join

# Matches names such as LICENSE, LICENCE.md, LICENSE-MIT and COPYING.LESSER, but not license_check.py.
LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][a-z0-9-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
_SENTENCE_END = re.compile(rb"[.!?;]\s|\n")
_MIN_NOTICE_WORDS = 3
_OPENING_WORDS = 2
_MAX_SEGMENT_LINES = 3
_MAX_SEGMENT_PARAGRAPHS = 5
_LONG_MATCH_WORDS = 100
_ROUNDING_DIGITS = 12


def _count_terms(words: Sequence[bytes]) -> Counter:
    """Count unigrams and bigrams. Bigrams distinguish version 2.1 from 1.2."""
    return Counter([*zip(words), *zip(words, words[1:])])


def _find_candidate_spans(text: bytes) -> np.ndarray:
    """Return start and stop word offsets of candidate notices: the whole text, a sentence, a few paragraphs or lines.

    Comment markers are stripped as punctuation, so a header matches the same way in any programming language.
    """
    offsets = sizes_to_bounds(
        [
            0,
            *(
                len(line.split())
                for line in text.translate(_NORMALIZATION_TABLE).split(b"\n")
            ),
            0,
        ]
    )
    line_bounds = np.unique(offsets)
    paragraph_bounds = np.unique(offsets[1:][np.diff(offsets) == 0])
    sentence_bounds = sizes_to_bounds(
        [
            len(sentence.translate(_NORMALIZATION_TABLE).split())
            for sentence in _SENTENCE_END.split(text)
        ]
    )
    span_specs = [
        (sentence_bounds, 1),
        *((line_bounds, n) for n in range(1, _MAX_SEGMENT_LINES + 1)),
    ]
    span_specs += [
        (paragraph_bounds, n)
        for n in (
            *range(1, _MAX_SEGMENT_PARAGRAPHS + 1),
            max(len(paragraph_bounds) - 1, 1),
        )
    ]
    spans = np.hstack([[bounds[:-n], bounds[n:]] for bounds, n in span_specs])
    return spans[:, spans[1] - spans[0] >= _MIN_NOTICE_WORDS]


class TemplateIndex:
    """Inverted index of the templates' L2-normalized TF-IDF vectors.

    Term frequencies use square-root scaling. IDF is computed over licenses rather than templates, and
    out-of-vocabulary terms get the maximum IDF.
    """

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES):
        templates = sorted(set(templates))
        self.licenses = [license_id for license_id, _ in templates]
        template_words = [
            text.encode().translate(_NORMALIZATION_TABLE).split()
            for _, text in templates
        ]
        self._openings: dict[bytes, set[tuple[int, int]]] = {}
        for words in template_words:
            for position, word in enumerate(words[:_OPENING_WORDS]):
                self._openings.setdefault(word, set()).add(
                    (position, len(words) - position)
                )

        term_counts = [*map(_count_terms, template_words)]
        term_licenses = {
            (term, license_id)
            for counts, license_id in zip(term_counts, self.licenses)
            for term in counts
        }
        license_freqs = Counter(term for term, _ in term_licenses)
        self._rarest = 1 + log(max(len(set(self.licenses)), 1))
        self._idf = {
            term: self._rarest - log(n) for term, n in sorted(license_freqs.items())
        }
        self._numbers = {term: term_id for term_id, term in enumerate(self._idf)}
        self._words = frozenset(term[0] for term in self._idf)

        postings = sorted(
            (self._numbers[term], template_id, weight)
            for template_id, counts in enumerate(term_counts)
            for term, weight in self._unit_vector(counts).items()
        )
        term_ids, templates, self._weights = np.array(postings).reshape(-1, 3).T
        self._templates = templates.astype(np.int64)
        self._bounds = sizes_to_bounds(np.bincount(term_ids.astype(np.int64)))
        word_ids = [
            [self._numbers[term[:1]], self._numbers[term[-1:]]] for term in self._idf
        ]
        self._term_words = np.array(word_ids, np.int64).reshape(-1, 2)

    def _unit_vector(self, counts: Counter) -> dict[tuple, float]:
        weights = {
            term: sqrt(count) * self._idf.get(term, self._rarest)
            for term, count in counts.items()
        }
        norm = sqrt(sum(weight * weight for weight in weights.values()))
        return {
            term: weight / norm for term, weight in weights.items() if term in self._idf
        }

    def _postings(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._bounds[term_ids + 1] - self._bounds[term_ids]
        return concat_ranges(self._bounds[term_ids], sizes), sizes

    def cosines(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the cosine similarity between `words` and each template."""
        vector = self._unit_vector(_count_terms(words))
        postings, sizes = self._postings(
            np.array([self._numbers[term] for term in vector], np.int64)
        )
        products = self._weights[postings] * np.repeat(list(vector.values()), sizes)
        return np.bincount(self._templates[postings], products, len(self.licenses))

    def cosine_limit(self, words: list[bytes]) -> float:
        """Return an upper bound on any span's similarity: the largest template norm over terms `words` can form."""
        is_present = np.zeros(len(self._idf), bool)
        is_present[
            [self._numbers[word,] for word in self._words.intersection(words)]
        ] = True
        postings, _ = self._postings(
            np.flatnonzero(is_present[self._term_words].all(axis=1))
        )
        return sqrt(
            np.bincount(self._templates[postings], self._weights[postings] ** 2).max(
                initial=0
            )
        )

    def _windows(self, words: list[bytes]) -> np.ndarray:
        """Return start and stop offsets of template-length windows aligned on one of the template's opening words.

        Windows ignore line and sentence boundaries. Anchoring on the opening words distinguishes "under the MIT
        License" from a passing mention of that license.
        """
        openings = self._openings
        spans = [
            (i - before, i + after)
            for i, word in enumerate(words)
            for before, after in openings.get(word, ())
        ]
        starts, stops = windows = np.array(spans, np.int64).reshape(-1, 2).T
        return windows[
            :,
            (starts >= 0)
            & (stops <= len(words))
            & (stops - starts >= _MIN_NOTICE_WORDS),
        ]

    def _known_shares(
        self, words: list[bytes], starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the in-vocabulary fraction of each span's squared norm, which bounds its squared cosine similarity."""
        vocab_sq_norms, total_sq_norms = np.zeros((2, len(starts)))
        for terms, term_stops in (
            (zip(words), stops),
            (zip(words, words[1:]), stops - 1),
        ):
            weights = np.fromiter(map(self._idf.get, terms, repeat(0.0)), np.float64)
            for acc, values in (
                (vocab_sq_norms, weights),
                (total_sq_norms, np.where(weights > 0, weights, self._rarest)),
            ):
                prefix_sums = np.cumulative_sum(values**2, include_initial=True)
                acc += prefix_sums[term_stops] - prefix_sums[starts]
        return vocab_sq_norms / total_sq_norms

    def best_match(
        self, text: bytes, min_cosine: float
    ) -> tuple[str | None, float | None]:
        """Return the license whose template best matches a span of the text, and its cosine similarity.

        A long match outranks a slightly more similar short one, since some licenses contain others. Any license grant
        outranks "All rights reserved", which many licenses start with.
        """
        words = text.translate(_NORMALIZATION_TABLE).split()
        if round(self.cosine_limit(words), _ROUNDING_DIGITS) < min_cosine:
            return None, None
        spans = np.hstack([_find_candidate_spans(text), self._windows(words)])
        matches = []
        candidates = spans.T[
            self._known_shares(words, *spans).round(_ROUNDING_DIGITS) >= min_cosine**2
        ]
        for span_words in {
            tuple(words[start:stop]) for start, stop in candidates.tolist()
        }:
            cosines = self.cosines(span_words).round(_ROUNDING_DIGITS)
            license_id, cosine = self.licenses[cosines.argmax()], float(cosines.max())
            if cosine >= min_cosine:
                score = cosine * (
                    1 + min(len(span_words), _LONG_MATCH_WORDS) / _LONG_MATCH_WORDS
                )
                matches.append(
                    (license_id == ALL_RIGHTS_RESERVED, -score, license_id, cosine)
                )
        if not matches:
            return None, None
        license_id = min(matches)[2]
        return license_id, max(
            cosine for _, _, matched_id, cosine in matches if matched_id == license_id
        )


def with_detected_license(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add `stated_license` and `similarity` for a notice anywhere in the text, in a single pass with no shuffle.

    Both columns are null if the text is null or empty, or if no span has a similarity of at least `min_cosine` to a
    template. Ties are broken by license name. Other columns are preserved unless an output column has the same name.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1.")
    index = TemplateIndex(templates)

    def match_batch(texts: list[bytes]) -> dict:
        license_ids, cosines = zip(
            *(index.best_match(text, min_cosine) for text in texts)
        )
        return {"stated_license": license_ids, "similarity": cosines}

    return expand_struct(
        files,
        text_udf(match_batch, "stated_license string, similarity double")(
            text_bytes(text_col)
        ),
    )


def _split_path(path: Column) -> Column:
    return array_remove(array_remove(split(path, "/"), ""), ".")


def _resolve_folder_licenses(scanned: DataFrame) -> DataFrame:
    """Return each folder's file count and the best license file in it or in its nearest ancestor that has one."""
    candidate = struct(
        (-col("similarity")).alias("order"), "stated_license", "path", "similarity"
    )
    license_files = scanned.filter(
        col("is_license_file") & col("stated_license").isNotNull()
    )
    folder_licenses = license_files.groupBy(col("folder").alias("ancestor")).agg(
        F.min(candidate).alias("declared")
    )

    folders = (
        scanned.filter(col("folder").isNotNull())
        .groupBy("folder")
        .agg(F.count("*").alias("n_files"))
    )
    folder_depths = store(folders, "folders").withColumn(
        "depth", explode(sequence(lit(0), size("folder")))
    )
    ancestors = folder_depths.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    joined = lookup_join(ancestors, folder_licenses, ["ancestor"], ["folder"])
    return store(
        joined.groupBy("folder", "n_files").agg(
            max_by("declared", "depth").alias("nearest")
        ),
        "inherited",
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each file's ID, `path`, `license`, `origin`, `similarity` and `license_path` (the declaring file).

    Paths are slash-separated and should start with the repository. `origin` is `license_file` or `header` if the file
    declares its own license, and `inherited` if the license comes from a folder. If there is no license, all license
    columns are null. License files that match no template are skipped. If a folder has several, the most similar one
    is used, with ties broken by license and then path. Texts are never shuffled, and large folders and repositories
    are spread across many tasks to avoid skew.

    The output has one row per input row, including duplicates, so empty input gives empty output. Files with null or
    empty text declare no license but can still inherit one, and very long texts are scanned in full. A file with a null
    path neither inherits nor propagates a license. Null IDs pass through. Other columns are ignored regardless of name.
    """
    input_df = files.select(
        column(id_col).alias("id"),
        column(path_col).cast("string").alias("path"),
        column(text_col).alias("text"),
    )
    path_parts = _split_path(col("path"))
    path_columns = {
        "folder": F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))),
        "is_license_file": coalesce(
            try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
        ),
    }
    scanned = store(
        with_detected_license(input_df, templates, min_cosine)
        .drop("text")
        .withColumns(path_columns),
        "stated",
    )
    files_with_folder = scanned.filter(col("folder").isNotNull())
    joined = lookup_join(
        files_with_folder,
        _resolve_folder_licenses(scanned),
        ["folder"],
        ["id", "path"],
        "left",
        row_count="n_files",
    )
    joined = joined.unionByName(
        scanned.filter(col("folder").isNull()), allowMissingColumns=True
    )

    has_own_license = col("stated_license").isNotNull()
    inherited = col("nearest")
    origin = when(
        has_own_license,
        when(col("is_license_file"), "license_file").otherwise("header"),
    )
    return joined.select(
        col("id").alias(id_col),
        "path",
        coalesce("stated_license", inherited["stated_license"]).alias("license"),
        origin.when(inherited.isNotNull(), "inherited").alias("origin"),
        coalesce("similarity", inherited["similarity"]).alias("similarity"),
        when(has_own_license, col("path"))
        .otherwise(inherited["path"])
        .alias("license_path"),
    )
