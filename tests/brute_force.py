"""NumPy reference implementations of the library's Spark computations, for small inputs."""

import numpy as np
import pandas as pd

from tabwright.plans.samples_sql import VALID_SAMPLES
from tabwright.schema import USER_ROLES, ColumnRoles
from tests.compare import query


def read_valid_samples(data_dir: str) -> pd.DataFrame:
    """Read the valid labelled samples with their ``side`` column, indexed by ``sample_id``."""
    return query(data_dir, VALID_SAMPLES).df().set_index("sample_id").sort_index()


def auc(scores, labels) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not (len(positives) and len(negatives)):
        return None
    u_stat = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return u_stat / len(positives) / len(negatives)


def best_single_feature_auc(df: pd.DataFrame) -> float:
    """Return the highest AUC of any single numeric feature, ranked in either direction."""
    return max(0.5 + abs(auc(df[name], df.label) - 0.5) for name in USER_ROLES.numeric)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def log_loss(log_odds, labels) -> float:
    return float(np.mean(np.logaddexp(0, log_odds) - np.asarray(labels) * log_odds))


def term_values(df: pd.DataFrame, term: str) -> np.ndarray:
    """Evaluate a model term: ``intercept``, a numeric column, or ``<column>=<category>``."""
    if term == "intercept":
        return np.ones(len(df))
    column, is_category, category = term.partition("=")
    return (df[column] == category if is_category else df[column]).to_numpy(float)


def terms(train: pd.DataFrame, roles: ColumnRoles = USER_ROLES) -> list[str]:
    one_hot = []
    for name in roles.categorical:
        ranked = sorted(
            train[name].value_counts().items(), key=lambda item: (-item[1], item[0])
        )
        one_hot += [f"{name}={category}" for category, _ in ranked[:-1]]
    return ["intercept", *one_hot, *roles.numeric]


def fit_logistic_newton(train: pd.DataFrame, roles: ColumnRoles = USER_ROLES):
    """Fit logistic regression by Newton's method and return a function that predicts log-odds."""
    term_names = terms(train, roles)

    def design_matrix(df):
        return np.column_stack([term_values(df, term) for term in term_names])

    centre = design_matrix(train).mean(axis=0)
    scale = design_matrix(train).std(axis=0)
    centre[0], scale[0] = 0, 1
    features = (design_matrix(train) - centre) / scale
    labels = train.label.to_numpy(float)
    weights = np.zeros(len(term_names))
    for _ in range(25):
        probabilities = sigmoid(features @ weights)
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        weights += np.linalg.lstsq(hessian, features.T @ (labels - probabilities))[0]
    return lambda df: (design_matrix(df) - centre) / scale @ weights


def weighted_gini(n_rows, n_positive):
    """Return the Gini impurity multiplied by the row count."""
    return 2 * n_positive * (n_rows - n_positive) / n_rows


def best_gini_decrease(df: pd.DataFrame) -> float:
    """Return the largest decrease in weighted Gini impurity from one split on a numeric feature."""
    n_rows = len(df)
    n_positive = df.label.sum()
    best_decrease = 0.0
    for name in USER_ROLES.numeric:
        left = df.groupby(name).label.agg(["size", "sum"]).cumsum().iloc[:-1]
        split_impurity = weighted_gini(left["size"], left["sum"]) + weighted_gini(
            n_rows - left["size"], n_positive - left["sum"]
        )
        best_decrease = max(
            best_decrease, weighted_gini(n_rows, n_positive) - split_impurity.min()
        )
    return best_decrease
