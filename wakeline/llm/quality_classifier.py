"""Semi-supervised quality classifier that co-trains a content view and a metadata view from a few labels.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). Feature extraction, pseudo-label
selection and scoring run on the cluster over the whole corpus. Only model fitting uses a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.llm.quality_views import VIEWS, extract_features
from wakeline.llm.selection import draw, take_top_by_quota
from wakeline.sources.scratch import materialize

# Labelled documents are assigned to five folds by a hash of their id.
_FOLDS = 5
_HELD_OUT_FOLD = 0
_CALIBRATION_FOLD = 1
_NEWTON_STEPS = 50

# Confidence bucket resolution: log-odds that differ by less than about one part in this many are treated as ties.
_CONFIDENCE_LEVELS = 256


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Each fit uses at most ``max_labelled`` labelled rows and ``rounds * per_round`` pseudo-labelled rows. A view
    proposes a pseudo-label only if its calibrated probability reaches ``confidence`` and it halves the odds of error
    relative to the class prior.
    """

    max_labelled: int = 30_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.9
    penalty: float = 5.0
    seed: int = 0


class LinearModel(NamedTuple):
    """Log-odds as a linear function of features."""

    weights: tuple[float, ...]
    bias: float

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return features @ np.array(self.weights) + self.bias

    def expression(self, features_col: str) -> str:
        """Return a SQL expression that computes log-odds from a feature array column."""
        weights = f"CAST(array({', '.join(f'{weight!r}D' for weight in self.weights)}) AS ARRAY<DOUBLE>)"
        products = f"zip_with({features_col}, {weights}, (x, w) -> coalesce(x * w, 0D))"
        return f"aggregate({products}, {self.bias!r}D, (a, b) -> a + b)"


class QualityModel(NamedTuple):
    """A calibrated linear model per view, and the prior log-odds that both models include."""

    views: dict[str, LinearModel]
    prior: float


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Fit logistic regression with a ridge (L2) penalty on standardised features, using Newton's method."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-2)
    weights = np.zeros(design.shape[1])

    def loss(candidate_weights: np.ndarray) -> float:
        log_odds = design @ candidate_weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + ridge @ candidate_weights**2 / 2

    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            ridge
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + ridge * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    coefficients = weights[:-1] / std
    return LinearModel(
        tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean)
    )


def _feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return (
        pc.list_flatten(table[view])
        .to_numpy()
        .reshape(table.num_rows, -1)
        .astype(np.float64)
    )


def _has_both_classes(table: pa.Table) -> bool:
    return len(table["label"].unique()) == 2


def _fit_calibrated_view(
    view: str, training: pa.Table, calibration: pa.Table, penalty: float
) -> LinearModel:
    """Fit a view's model, then calibrate it with Platt scaling on the calibration set's ground-truth labels."""
    base_model = fit_logistic(
        _feature_matrix(training, view), training["label"].to_numpy(), penalty
    )
    log_odds = base_model.of(_feature_matrix(calibration, view))
    (slope,), bias = fit_logistic(
        log_odds[:, None], calibration["label"].to_numpy(), penalty=0.1
    )
    return LinearModel(
        tuple(slope * weight for weight in base_model.weights),
        slope * base_model.bias + bias,
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    count: int,
    confidence: float,
    seed: int = 0,
) -> pa.Table:
    """Select the ``count`` most confident predictions of each ``teacher`` view, stratified by the class prior.

    Documents on which the views confidently disagree are excluded, since one of the views must be wrong.
    """
    positive_rate = 1 / (1 + np.exp(-model.prior))
    min_log_odds = np.log(confidence / (1 - confidence))
    high = max(min_log_odds, model.prior + np.log(2))
    low = min(-min_log_odds, model.prior - np.log(2))
    scored = evaluate_once(
        unlabelled,
        **{f"{view}_odds": model.views[view].expression(view) for view in VIEWS},
    )
    log_odds_cols = ", ".join(f"{view}_odds" for view in VIEWS)
    non_conflicting = scored.filter(
        f"greatest({log_odds_cols}) < {high}D OR least({log_odds_cols}) > {low}D"
    )
    prediction_structs = ", ".join(
        f"struct({n} AS n, '{view}' AS teacher, {view}_odds AS odds)"
        for n, view in enumerate(VIEWS)
    )
    predictions = non_conflicting.selectExpr(
        "doc_id", *VIEWS, f"inline(array({prediction_structs}))"
    )
    candidates = with_columns(
        predictions.filter(f"odds >= {high}D OR odds <= {low}D"),
        label=f"int(odds >= {high}D)",
        choice=f"2 * n + int(odds >= {high}D)",
        level=f"floor({_CONFIDENCE_LEVELS} * log1p(abs(odds)))",
        draw=draw(seed, "doc_id", "odds"),
    )
    class_quotas = round(count * (1 - positive_rate)), round(count * positive_rate)
    selected = take_top_by_quota(candidates, dict(enumerate(class_quotas * len(VIEWS))))
    return selected.select(["doc_id", *VIEWS, "label", "teacher"])


def _with_labels(features: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Add ``label`` and ``fold`` for documents with a consistent ``quality`` of 0 or 1; both are null otherwise."""
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    consistent = labels_by_doc.agg(
        *named(label="int(min(quality))", other="max(quality)")
    ).filter("label = other")
    folds = consistent.selectExpr(
        "doc_id", "label", f"pmod(xxhash64({seed}, 'fold', doc_id), {_FOLDS}) AS fold"
    )
    return features.join(folds, "doc_id", "left")


def co_train(
    features: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on document features with ``label`` and ``fold`` columns, which are null for unlabelled rows.

    In each round, each view pseudo-labels a growing number of documents for the other, and both are refitted and
    recalibrated. If the training set lacks either class, the model always predicts the smoothed positive rate.
    """
    training_cols = ["doc_id", *VIEWS, "label"]
    labelled = features.filter(f"fold != {_HELD_OUT_FOLD}").select(
        *training_cols, "fold"
    )
    hashed = with_columns(
        labelled, choice="0", level="0", draw=draw(config.seed, "doc_id", *VIEWS)
    )
    sample = take_top_by_quota(hashed, {0: config.max_labelled})
    num_positive = pc.sum(sample["label"], min_count=0).as_py()
    prior = float(np.log((num_positive + 1) / (sample.num_rows - num_positive + 1)))

    is_calibration = pc.field("fold") == _CALIBRATION_FOLD
    training, calibration = sample.filter(~is_calibration).select(
        training_cols
    ), sample.filter(is_calibration)
    if not _has_both_classes(training):
        return QualityModel(dict.fromkeys(VIEWS, LinearModel((), prior)), prior)
    if not _has_both_classes(calibration):
        calibration = sample

    def fit_views(pseudo_labels: pa.Table | None) -> QualityModel:
        view_models = {}
        for view in VIEWS:
            other_view_labels = (
                []
                if pseudo_labels is None
                else [
                    pseudo_labels.filter(pc.field("teacher") != view).select(
                        training_cols
                    )
                ]
            )
            augmented = pa.concat_tables(
                [training, *other_view_labels], promote_options="default"
            )
            view_models[view] = _fit_calibrated_view(
                view, augmented, calibration, config.penalty
            )
        return QualityModel(view_models, prior)

    model = fit_views(None)
    unlabelled = features.filter("label IS NULL")
    for round_index in range(config.rounds):
        count = (round_index + 1) * config.per_round
        model = fit_views(
            _select_pseudo_labels(
                unlabelled, model, count, config.confidence, config.seed
            )
        )
    return model


def score(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Replace the feature columns with ``score`` (probability of good quality), ``kept`` and per-view probabilities.

    The views are assumed conditionally independent given the class, so their log-odds are summed and the
    double-counted prior is subtracted.
    """
    log_odds_df = evaluate_once(
        features,
        **{
            view: view_model.expression(view)
            for view, view_model in model.views.items()
        },
    )
    score_expr = f"1 / (1 + exp({model.prior!r}D - {' - '.join(VIEWS)}))"
    view_scores = {f"{view}_score": f"1 / (1 + exp(-{view}))" for view in VIEWS}
    return with_columns(
        log_odds_df,
        score=score_expr,
        kept=f"{score_expr} >= {threshold}",
        **view_scores,
    ).drop(*VIEWS)


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Co-train on ``labels`` and :func:`score` every document, keyed by ``doc_id``.

    A fifth of the labelled documents are held out for evaluation, with their true label in ``held_out_label``. Null,
    conflicting and unmatched labels are ignored. Texts are not truncated, null text is scored as empty, and duplicate
    rows and rows with a null id are scored normally.
    """
    features = materialize(
        _with_labels(extract_features(docs), labels, config.seed), "features"
    )
    scored = score(features, co_train(features, config))
    return with_columns(
        scored, held_out_label=f"IF(fold = {_HELD_OUT_FOLD}, label, NULL)"
    ).drop("label", "fold")
