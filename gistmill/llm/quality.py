"""Semi-supervised document quality classifier, co-trained on a few labels and many unlabelled documents.

One logistic regression uses content features and another only metadata features (Blum and Mitchell, 1998). In each
round, both score all unlabelled documents, and a sample of each model's confident predictions becomes pseudo-labels
for the other. Both are calibrated on held-out labels, so a weak view makes few confident predictions.
The same held-out labels are used to fit the final blend of the two calibrated views.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.strings import nested_lit
from gistmill.llm.quality_views import VIEWS, document_views
from gistmill.llm.word_evidence import WordLogLikelihoodRatios
from gistmill.sources.scratch import Stored, store

THRESHOLD = 0.5

_HOLDOUT_MODULUS = 4
_NEWTON_STEPS = 50
# Floor on the standard deviation, so standardization does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters. Each view is fitted on at most ``max_labelled + rounds * pseudo_labels_per_round`` rows."""

    max_labelled: int = 20_000
    rounds: int = 3
    pseudo_labels_per_round: int = 2_000
    confidence: float = 0.97
    pseudo_label_weight: float = 0.3


class TrainingExamples(NamedTuple):
    """Feature vectors with their targets (the probability that the document is good) and sample weights."""

    features: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """Linear model of the log odds that a document is good."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, *examples: TrainingExamples, penalty: float = 1.0) -> Self:
        """Fit an L2-regularized logistic regression on standardized features using Newton's method."""
        features, targets, weights = map(np.concatenate, zip(*examples))
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])

        def loss(candidate: np.ndarray) -> float:
            logits = design @ candidate
            return (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + penalty * candidate @ candidate / 2
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            gradient = design.T @ (weights * (probs - targets)) + penalty * coefs
            hessian = (
                design.T * (weights * probs * (1 - probs))
            ) @ design + penalty * np.eye(len(coefs))
            step = np.linalg.solve(hessian, gradient)
            if step @ gradient < 1e-6:
                break
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs -= step
        return cls(coefs[:-1] / scale, float(coefs[-1] - coefs[:-1] / scale @ mean))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        return features @ self.weights + self.bias

    def column(self, features: Column) -> Column:
        """Build the log-odds expression for an array column of features."""
        terms = F.zip_with(
            features,
            nested_lit(self.weights.tolist(), "ARRAY<DOUBLE>"),
            lambda x, weight: x * weight,
        )
        return F.aggregate(terms, F.lit(self.bias), lambda total, term: total + term)


@dataclass(frozen=True)
class QualityModel:
    """Word log-likelihood ratios, per-view calibrated classifiers, their blend, and per-view pseudo-label counts.

    Training requires labelled documents from both classes. Otherwise ``views`` is empty and all scores are 1.
    """

    evidence: WordLogLikelihoodRatios
    views: dict[str, LinearModel]
    blend: LinearModel | None
    pseudo_labels: dict[str, int]

    def scores(self, features: Column) -> dict[str, Column]:
        """Return per-view and blended probabilities from a ``document_views`` struct; texts without words score 0."""
        logits = {
            view: model.column(features[view]) for view, model in self.views.items()
        }
        if self.blend:
            logits["quality"] = self.blend.column(F.array(*logits.values()))
        probs = {
            name: 1 / (1 + F.exp(-logits[name])) if logits else F.lit(1.0)
            for name in (*VIEWS, "quality")
        }
        has_words = features["has_words"]
        return {
            f"{name}_score": F.when(has_words, value).otherwise(0.0)
            for name, value in probs.items()
        }


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train as in ``train_quality_model`` and return each row's ``doc_id``, scores and ``kept`` flag.

    Each row is scored from its own columns only, even if it is labelled or has a duplicate or null id. Null texts
    and texts without words score 0. A null source or language is treated as a regular value.
    """
    model, featurized = _train_and_featurize(docs, labels, settings)
    scores = model.scores(F.col("views"))
    is_kept = (F.col("quality_score") >= threshold).alias("kept")
    return featurized.frame.withColumns(scores).select("doc_id", *scores, is_kept)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train on ``docs`` and the ``(doc_id, quality)`` rows of ``labels``, where 1 is good and 0 is bad.

    Multiple labels for an id are resolved by majority vote. Ties, nulls and ids without a document are ignored.
    """
    model, featurized = _train_and_featurize(docs, labels, settings)
    featurized.release()
    return model


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    return docs.filter(
        model.scores(document_views(model.evidence))["quality_score"] >= threshold
    )


def _train_and_featurize(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> tuple[QualityModel, Stored]:
    """Return the trained model and the materialized ``(doc_id, views)`` features of all input documents."""
    label_sample = _sample_labelled_documents(docs, labels, settings.max_labelled)
    word_ratios = WordLogLikelihoodRatios.learn(
        docs.select("doc_id", "text").join(F.broadcast(label_sample), "doc_id")
    )
    featurized = store(
        docs.select("doc_id", document_views(word_ratios).alias("views")),
        "document-views",
    )
    return _co_train(featurized.frame, label_sample, word_ratios, settings), featurized


def _co_train(
    featurized: DataFrame,
    label_sample: DataFrame,
    word_ratios: WordLogLikelihoodRatios,
    settings: CoTrainingSettings,
) -> QualityModel:
    docs = featurized.filter("views.has_words").select(
        "doc_id", *(f"views.{view}" for view in VIEWS)
    )
    labelled = _collect_top_rows(
        docs.join(F.broadcast(label_sample), "doc_id"),
        F.xxhash64("doc_id"),
        settings.max_labelled,
    )
    is_good = labelled["is_good"].to_numpy()
    if is_good.all() or not is_good.any():
        return QualityModel(word_ratios, {}, None, dict.fromkeys(VIEWS, 0))

    train_mask, holdout_mask = _split(is_good)
    features = {view: _to_matrix(labelled[view]) for view in VIEWS}
    train_sets = {
        view: [
            TrainingExamples(
                features[view][train_mask],
                is_good[train_mask],
                np.ones(train_mask.sum()),
            )
        ]
        for view in VIEWS
    }

    def fit_calibrated(view: str) -> LinearModel:
        raw = LinearModel.fit(*train_sets[view])
        scaling = _calibrate(
            [raw.log_odds(features[view][holdout_mask])], is_good[holdout_mask]
        )
        return LinearModel(
            scaling.weights[0] * raw.weights,
            scaling.weights[0].item() * raw.bias + scaling.bias,
        )

    models = {view: fit_calibrated(view) for view in VIEWS}
    unlabelled = docs.join(F.broadcast(label_sample), "doc_id", "left_anti")
    for round_index in range(settings.rounds):
        for student, examples in _exchange_pseudo_labels(
            unlabelled, models, settings, round_index
        ).items():
            train_sets[student].append(examples)
            models[student] = fit_calibrated(student)
    blend = _calibrate(
        [models[view].log_odds(features[view][holdout_mask]) for view in VIEWS],
        is_good[holdout_mask],
    )
    pseudo_label_counts = {
        view: sum(len(batch.targets) for batch in train_sets[view][1:])
        for view in VIEWS
    }
    return QualityModel(word_ratios, models, blend, pseudo_label_counts)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``(doc_id, is_good)`` for at most ``limit`` labelled documents, sampled by a hash of their id."""
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
        .filter(F.col("vote") != 0.5)
    )
    matched = votes.join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
    valid_labels = store(
        matched.select("doc_id", (F.col("vote") > 0.5).alias("is_good")), "labels"
    )
    sample_hash = F.xxhash64("doc_id")
    sample = _collect_top_rows(
        valid_labels.frame.filter(
            _sampling_predicate(sample_hash, limit, valid_labels.rows)
        ),
        sample_hash,
        limit,
    )
    valid_labels.release()
    return docs.sparkSession.createDataFrame(sample, valid_labels.frame.schema)


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    settings: CoTrainingSettings,
    round_index: int,
) -> dict[str, TrainingExamples]:
    """Draw a new pseudo-labelled sample for each view from the other view's confident predictions."""
    logits = {
        student: models[teacher].column(F.col(teacher))
        for teacher, student in zip(VIEWS, reversed(VIEWS))
    }
    min_logit = math.log(settings.confidence / (1 - settings.confidence))
    is_confident = {
        student: F.abs(value) >= min_logit for student, value in logits.items()
    }
    confident_counts = unlabelled.agg(
        *(F.count_if(value).alias(student) for student, value in is_confident.items())
    ).first()

    examples = {}
    limit = settings.pseudo_labels_per_round
    for student in VIEWS:
        sample_hash = F.xxhash64(F.lit(round_index), "doc_id", student)
        sampled = unlabelled.filter(
            _sampling_predicate(sample_hash, limit, confident_counts[student])
            & is_confident[student]
        )
        rows = _collect_top_rows(
            sampled.select("doc_id", student, (logits[student] > 0).alias("is_good")),
            sample_hash,
            limit,
        )
        if rows.num_rows:
            weights = np.full(rows.num_rows, settings.pseudo_label_weight)
            examples[student] = TrainingExamples(
                _to_matrix(rows[student]), rows["is_good"].to_numpy(), weights
            )
    return examples


def _sampling_predicate(
    sample_hash: Column, sample_size: int, total_rows: int
) -> Column:
    """Build a predicate that selects about ``sample_size`` rows, to limit the combined output of all tasks."""
    return F.pmod(sample_hash, F.lit(max(total_rows, 1))) < sample_size


def _collect_top_rows(df: DataFrame, sort_key: Column, limit: int) -> pa.Table:
    return df.orderBy(sort_key).limit(limit).toArrow()


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _split(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stratified training and holdout masks. A class that is too small to split is included in both."""
    train_mask = np.ones_like(is_good)
    holdout_mask = np.ones_like(is_good)
    for class_indices in (np.flatnonzero(is_good), np.flatnonzero(~is_good)):
        if len(class_indices) >= _HOLDOUT_MODULUS**2:
            train_mask[class_indices[::_HOLDOUT_MODULUS]] = False
            holdout_mask[class_indices] = ~train_mask[class_indices]
    return train_mask, holdout_mask


def _calibrate(logits: list[np.ndarray], is_good: np.ndarray) -> LinearModel:
    """Fit Platt scaling. Its smoothed targets prevent overconfidence when there are few labels."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    return LinearModel.fit(
        TrainingExamples(np.column_stack(logits), targets, np.ones(len(targets))),
        penalty=0.01,
    )
