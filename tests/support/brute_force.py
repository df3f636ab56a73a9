"""Brute-force reference implementations for testing Spark jobs whose logic cannot be expressed in SQL."""

import math

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from itertools import islice, product

import numpy as np
import pandas as pd

from holdfast.functions.csv import NULL_TOKENS
from holdfast.queries.behavior import ENGAGEMENT_FEATURES_SQL
from holdfast.queries.claims import CLAIM_CATEGORY_FLAGS_SQL, CLAIM_FEATURES_SQL
from holdfast.queries.content import (
    ANCHOR_PROFILE_SQL,
    FAVORITE_PAGE_SQL,
    PAGE_EMBEDDINGS_SQL,
)
from holdfast.sources.deliveries import candidate_paths
from holdfast.sources.schemas import DELIVERY_SCHEMAS, EVENT_TIME_COLUMNS
from tests.support.compare import run_sql


def _query_by_member(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas().set_index("member_id").sort_index()


def personas(data_dir: str) -> pd.DataFrame:
    """Compute persona coordinates by PCA, using an SVD of one embedding per training member."""
    favorites = _query_by_member(
        data_dir,
        f"""SELECT member_id, split, embedding FROM churn_labels JOIN ({FAVORITE_PAGE_SQL}) USING (member_id)
            JOIN ({PAGE_EMBEDDINGS_SQL}) USING (title, description)""",
    )
    vectors = np.stack(favorites.embedding)
    train_vectors = vectors[favorites.split == "train"]
    axes = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )[2][:3]
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    coordinates = (vectors - train_vectors.mean(axis=0)) @ axes.T
    return pd.DataFrame(
        coordinates, favorites.index, [f"deep_persona_{axis}" for axis in range(3)]
    )


def feature_table(data_dir: str) -> pd.DataFrame:
    """Build the member feature table, indexed by member_id, with one column per claim flag."""
    flags = _query_by_member(data_dir, CLAIM_CATEGORY_FLAGS_SQL).pivot(
        columns="category", values="flag"
    )
    feature_dfs = [
        _query_by_member(data_dir, ENGAGEMENT_FEATURES_SQL),
        _query_by_member(data_dir, ANCHOR_PROFILE_SQL),
        personas(data_dir),
        _query_by_member(data_dir, CLAIM_FEATURES_SQL).drop(columns="categories"),
        flags.rename(columns={"İ": "U+0130"}).add_prefix("claim_cat_"),
    ]
    return (
        _query_by_member(
            data_dir, "SELECT member_id, split, churn, outreach FROM churn_labels"
        )
        .join(feature_dfs)
        .fillna(0)
    )


def pairwise_auc(scores, labels) -> float | None:
    """Compute the AUC by comparing the scores of every (churner, non-churner) pair."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (signs.mean() + 1) / 2 if signs.size else None


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return (gain, threshold) for the split between distinct values that most reduces weighted Gini impurity."""
    distinct, bin_ids = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return 0.0, 0.0
    cum_weight = np.bincount(bin_ids, weights).cumsum()
    cum_churn = np.bincount(bin_ids, weights * labels).cumsum()

    def impurity(churn_weight, total_weight):
        return 2 * churn_weight * (total_weight - churn_weight) / total_weight

    gains = impurity(cum_churn[-1], cum_weight[-1]) - impurity(
        cum_churn[:-1], cum_weight[:-1]
    )
    gains -= impurity(cum_churn[-1] - cum_churn[:-1], cum_weight[-1] - cum_weight[:-1])
    return gains.max(), distinct[gains.argmax() :][:2].mean()


def gini_forest(
    x_train: np.ndarray,
    labels: np.ndarray,
    x_test: np.ndarray,
    balanced: bool = True,
    n_trees: int = 200,
    max_depth: int = 5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a standard random forest with exact splits and return test probabilities and feature importances."""
    rng = np.random.default_rng(0)
    class_weights = (
        (1 / np.bincount(labels))[labels] if balanced else np.ones(len(labels))
    )
    probability_sums = np.zeros(len(x_test))
    importances = np.zeros((n_trees, x_train.shape[1]))

    def grow_tree(
        tree: int,
        weights: np.ndarray,
        train_idx: np.ndarray,
        test_idx: np.ndarray,
        remaining_depth: int,
    ) -> None:
        candidates = rng.choice(
            x_train.shape[1],
            math.isqrt(x_train.shape[1]) if remaining_depth else 0,
            replace=False,
        )
        splits = [
            (
                *_find_best_split(
                    x_train[train_idx, feature], labels[train_idx], weights[train_idx]
                ),
                feature,
            )
            for feature in candidates
        ]
        gain, threshold, feature = max(splits, default=(0.0, 0.0, 0))
        if gain < 1e-12:
            probability_sums[test_idx] += np.average(
                labels[train_idx], weights=weights[train_idx]
            )
            return
        importances[tree, feature] += gain
        for op in (np.less_equal, np.greater):
            child_train = train_idx[op(x_train[train_idx, feature], threshold)]
            child_test = test_idx[op(x_test[test_idx, feature], threshold)]
            grow_tree(tree, weights, child_train, child_test, remaining_depth - 1)

    for tree in range(n_trees):
        bootstrap_counts = np.bincount(
            rng.integers(len(labels), size=len(labels)), minlength=len(labels)
        )
        grow_tree(
            tree,
            bootstrap_counts * class_weights,
            np.flatnonzero(bootstrap_counts),
            np.arange(len(x_test)),
            max_depth,
        )
    return probability_sums / n_trees, (
        importances / importances.sum(axis=1, keepdims=True)
    ).mean(axis=0)


def _parse_first_record(lines: Iterable[str]) -> tuple[list[str] | None, int]:
    reader = csv.reader((line + "\n" for line in lines), strict=True)
    try:
        return next(reader), reader.line_num
    except csv.Error:
        return None, 1


def parse_csv_records(lines: list[str], width: int) -> Iterator[tuple[int, list[str]]]:
    """Yield (line index, fields) for each valid record after the header, skipping only the first line of a bad record."""
    line_idx = 1
    while line_idx < len(lines):
        fields, n_lines = _parse_first_record(islice(lines, line_idx, None))
        is_valid = fields and len(fields) <= width
        if is_valid:
            yield line_idx, fields
        line_idx += n_lines if is_valid else 1


def _parse_exported_value(text: str, type_name: str):
    if text in NULL_TOKENS or type_name == "string":
        return None if text in NULL_TOKENS else text
    if type_name.endswith("int") and re.fullmatch(r"-?[0-9]+(\.0)?", text):
        number = int(text.removesuffix(".0"))
        limit = 2**63 if type_name == "bigint" else 2**31
        if -limit <= number < limit:
            return number
    if not type_name.endswith("int") and re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?Z?)?", text
    ):
        timestamp = datetime.fromisoformat(text.removesuffix("Z"))
        return timestamp.date() if type_name == "date" else timestamp
    raise ValueError(text)


def parse_exported_rows(numbered_lines: list[tuple]) -> Iterator[dict]:
    """Parse (drop_id, file_path, line_no, line_text) tuples into typed rows for every drop, split and table."""
    drops = defaultdict(lambda: defaultdict(dict))
    for drop_id, path, line_no, text in sorted(numbered_lines):
        drops[drop_id][path][line_no] = text
    for (drop_id, files), split, (name, schema) in product(
        drops.items(), ("train", "test"), DELIVERY_SCHEMAS.items()
    ):
        file_lines = next(
            (files[path] for path in candidate_paths(split, name) if path in files),
            {0: '"'},
        )
        line_nos = list(file_lines)
        lines = list(file_lines.values())
        header, _ = _parse_first_record([lines[0].removeprefix("\ufeff")])
        if (
            header is None
            or name in EVENT_TIME_COLUMNS
            and EVENT_TIME_COLUMNS[name] not in header
        ):
            continue
        for line_idx, fields in parse_csv_records(lines, max(len(header), 1)):
            raw_values = dict(reversed(list(zip(header, fields))))
            with suppress(ValueError):
                values = {
                    f.name: _parse_exported_value(
                        raw_values.get(f.name, ""), f.dataType.simpleString()
                    )
                    for f in schema
                }
                yield {
                    "drop_id": drop_id,
                    "split": split,
                    "table_name": name,
                    "line_no": line_nos[line_idx],
                    **values,
                }
