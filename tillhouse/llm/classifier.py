"""Train a document quality classifier with co-training (Blum and Mitchell, 1998).

A content classifier and a page-metadata classifier (see ``views``) are fitted on a bounded sample
of the labelled documents. In each round both score every unlabelled document, and each one's
confident predictions become pseudo-labels for the other. Finally, both are calibrated on a holdout
set and their log-odds are summed. Each defect type in the labels is modelled separately.

Edge cases: null text and metadata are treated as empty. Null labels are ignored; multiple labels
for a document are resolved by majority vote, and ties are ignored. Every row is scored, regardless
of its id. A defect with no labels has probability zero, so with no labels at all every document is
kept. Existing columns with the same names as the output columns are overwritten.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import from_lists, lengths_to_offsets, to_lists
from tillhouse.llm.expressions import deterministic_uniform, unpack_row
from tillhouse.llm.views import (
    FEATURE_SCHEMA,
    VIEWS,
    ViewClassifier,
    extract_features,
    probability,
)
from tillhouse.llm.words import release_memory, iter_text_blocks
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize, materialize_with_metrics, workspace

# Maximum number of labelled documents used for fitting.
MAX_LABELLED_ROWS = 8_000

# In round r, each view pseudo-labels about r * PSEUDO_LABEL_QUOTA documents per class and defect.
CO_TRAINING_ROUNDS = 3
PSEUDO_LABEL_QUOTA = 150

CONFIDENCE_THRESHOLD = 0.98

# One in this many text families (groups of duplicates) is held out for calibration.
_HOLDOUT_DIVISOR = 5

# Sample weight of a pseudo-label relative to a ground-truth label.
_PSEUDO_LABEL_WEIGHT = 0.3

_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model with one classifier per view and the prior log-odds for each defect."""

    classifiers: Mapping[str, list[ViewClassifier]]
    priors: Mapping[str, float]
    exchanged: list[int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<defect>`` for each defect, and ``kept``, true if all are below ``threshold``."""
        classifiers = self.classifiers
        priors = self.priors
        prob_cols = [f"p_{defect}" for defect in priors]
        docs = docs.drop(*prob_cols, "kept")

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                features = extract_features(block)
                for name, (defect, prior) in zip(prob_cols, priors.items()):
                    # Each view's log-odds include the prior, which must be counted only once.
                    evidence = (
                        clf.log_odds(features) - prior for clf in classifiers[defect]
                    )
                    log_odds = sum(evidence, np.full(len(block), prior))
                    block = block.append_column(name, pa.array(probability(log_odds)))
                yield block

        prob_schema = StructType.fromDDL(
            ", ".join(f"`{name}` double" for name in prob_cols)
        )
        scored_df = docs.mapInArrow(
            score_batches, StructType([*docs.schema, *prob_schema])
        )
        return scored_df.withColumn(
            "kept", F.array_max(F.array(*prob_cols)) < threshold
        )

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that pass the quality filter, with their original columns."""
        rows = docs.select(
            *_input_columns(), F.struct("*").withField("text", F.lit("")).alias("row")
        )
        return unpack_row(self.score(rows, threshold).where("kept"), text=F.col("text"))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    *,
    labelled_rows: int = MAX_LABELLED_ROWS,
    rounds: int = CO_TRAINING_ROUNDS,
    pseudo_labels: int = PSEUDO_LABEL_QUOTA,
    confidence: float = CONFIDENCE_THRESHOLD,
) -> QualityClassifier:
    """Co-train a classifier on ``docs``, given ``labels`` for a subset keyed by ``doc_id``.

    ``defects`` maps each defect type to a predicate on ``labels`` that is true when it is present.
    """
    with workspace(docs.sparkSession):
        features = _extract_features(docs)
        defect_rates = [F.avg(predicate.cast("int")) for predicate in defects.values()]
        votes = F.array(
            *(F.when(rate != 0.5, F.round(rate)).otherwise(-1) for rate in defect_rates)
        )
        doc_labels = labels.groupBy("doc_id").agg(
            votes.cast("array<int>").alias("labels")
        )
        doc_labels = materialize(doc_labels.where(F.array_max("labels") >= 0))
        rows = features.select("serial", "draw", "doc_id")
        rows = materialize(lookup(rows, {"doc_id": doc_labels}, ["serial"]))

        sample = _sample_features(
            features, rows.where(F.col("labels").isNotNull()), labelled_rows
        )
        y_true = from_lists(sample["labels"])[0].reshape(-1, len(defects)).T
        trainers = {name: _DefectLabels(sample, y) for name, y in zip(defects, y_true)}
        classifiers = {name: trainer.fit() for name, trainer in trainers.items()}

        pseudo_label_counts = []
        unlabelled = rows.where(F.col("labels").isNull()).select("serial", "draw")
        for round_num in range(1, rounds + 1 if len(sample) else 0):
            quota = round_num * pseudo_labels
            pseudo_sample = _sample_pseudo_labels(
                features, unlabelled, classifiers, confidence, quota
            )
            predictions = from_lists(pseudo_sample["labels"])[0].reshape(
                -1, len(defects), len(VIEWS)
            )
            classifiers = {
                name: trainer.fit(pseudo_sample, predictions[:, defect_idx])
                for defect_idx, (name, trainer) in enumerate(trainers.items())
            }
            pseudo_label_counts.append(int((predictions >= 0).sum()))

    calibrated = {
        name: trainers[name].calibrate(views) for name, views in classifiers.items()
    }
    priors = {name: trainer.prior_log_odds for name, trainer in trainers.items()}
    release_memory()
    return QualityClassifier(calibrated, priors, pseudo_label_counts)


class _DefectLabels:
    """Fits and calibrates classifiers on one defect's ground-truth labels (1, 0, -1 if missing)."""

    def __init__(self, sample: pa.Table, labels: np.ndarray) -> None:
        self._sample = sample
        self._rows = np.flatnonzero(labels >= 0)
        self._labels, families = (
            labels[self._rows],
            np.asarray(sample["family"])[self._rows],
        )
        # Duplicates of a text share a total weight of 1, to avoid overfitting to its words.
        _, family_idx, sizes = np.unique(
            families, return_inverse=True, return_counts=True
        )
        self._importance = 1 / sizes[family_idx]
        self._held_back = family_idx % _HOLDOUT_DIVISOR == _HOLDOUT_DIVISOR - 1
        self._rate = (self._importance @ self._labels + 0.5) / (
            self._importance.sum() + 1
        )

    @property
    def prior_log_odds(self) -> float:
        return (
            float(np.log(self._rate / (1 - self._rate)))
            if len(self._labels)
            else -np.inf
        )

    def fit(
        self,
        pseudo_sample: pa.Table | None = None,
        predictions: np.ndarray | None = None,
    ) -> list[ViewClassifier]:
        """Train each view on the ground truth and the other view's labels for ``pseudo_sample``."""
        classifiers = []
        for view_idx, view in enumerate(VIEWS if len(self._labels) else ()):
            examples, labels, sample_weights = self._part(~self._held_back)
            if pseudo_sample is not None:
                y_pseudo = predictions[:, 1 - view_idx]
                pseudo_examples = pseudo_sample.filter(y_pseudo >= 0).cast(
                    examples.schema
                )
                examples = pa.concat_tables([examples, pseudo_examples])
                y_pseudo = y_pseudo[y_pseudo >= 0]
                # Pseudo-labels are sampled equally per class, so reweight them to match the prior.
                class_freqs = np.bincount(y_pseudo, minlength=2)[y_pseudo] / max(
                    len(y_pseudo), 1
                )
                weights = (
                    _PSEUDO_LABEL_WEIGHT
                    * np.where(y_pseudo, self._rate, 1 - self._rate)
                    / class_freqs
                )
                labels = np.append(labels, y_pseudo)
                sample_weights = np.append(sample_weights, np.minimum(weights, 1))
            release_memory()
            classifiers.append(
                ViewClassifier.fit(view, examples, labels, sample_weights)
            )
        return classifiers

    def calibrate(self, classifiers: list[ViewClassifier]) -> list[ViewClassifier]:
        return [clf.calibrated(*self._part(self._held_back)) for clf in classifiers]

    def _part(self, mask: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        return (
            self._sample.take(self._rows[mask]),
            self._labels[mask],
            self._importance[mask],
        )


def _input_columns() -> list[Column]:
    string_cols = [F.col(name).cast("string") for name in ("text", "source", "lang")]
    return [*string_cols, F.col("n_chars").cast("long")]


def _extract_features(docs: DataFrame) -> DataFrame:
    """Extract features for both views, adding a row id (``serial``) and sampling key (``draw``)."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield extract_features(block).append_column("doc_id", block["doc_id"])

    rows = docs.select(F.col("doc_id").cast("long"), *_input_columns())
    return materialize(
        rows.mapInArrow(
            featurize_batches, f"{FEATURE_SCHEMA}, doc_id bigint"
        ).withColumns(
            {
                "serial": F.monotonically_increasing_id(),
                "draw": deterministic_uniform("doc_id", "family"),
            }
        )
    )


def _sample_features(
    features: DataFrame, candidates: DataFrame, max_rows: int
) -> pa.Table:
    """Collect features and ``labels`` for a uniform sample of at most ``max_rows`` candidates."""
    sampled_df = (
        candidates.select("serial", "draw", "labels")
        .orderBy("draw", "serial")
        .limit(max_rows)
    )
    sample = features.join(F.broadcast(sampled_df.drop("draw")), "serial").toArrow()
    return sample.sort_by("draw").select(["family", "terms", *VIEWS, "labels"])


def _sample_pseudo_labels(
    features: DataFrame,
    unlabelled: DataFrame,
    classifiers: Mapping[str, list[ViewClassifier]],
    confidence: float,
    quota: int,
) -> pa.Table:
    """Score unlabelled rows and collect about ``quota`` confident ones per defect, view and class.

    ``labels`` holds one prediction per defect and view: 1, 0, or -1 if there is no confident one.
    """
    models = [
        clf for views in classifiers.values() for clf in views or [None] * len(VIEWS)
    ]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = np.full((len(batch), len(models)), -1, np.int32)
            for model_idx, model in enumerate(models):
                if model:
                    probs = probability(model.log_odds(batch))
                    predictions[probs >= confidence, model_idx] = 1
                    predictions[probs <= 1 - confidence, model_idx] = 0
            label_lists = to_lists(
                predictions.ravel(), lengths_to_offsets([len(models)] * len(batch))
            )
            yield pa.record_batch({"serial": batch["serial"], "labels": label_lists})

    label_cols = [F.col("labels")[model_idx] for model_idx in range(len(models))]
    predictions, metrics = materialize_with_metrics(
        features.mapInArrow(predict_batches, "serial bigint, labels array<int>").join(
            unlabelled, "serial"
        ),
        sure=F.array(
            *(F.array(F.count_if(col == 0), F.count_if(col == 1)) for col in label_cols)
        ),
    )
    sampled_labels = [
        F.when(
            F.col("draw") * F.get(F.lit(list(class_counts)), col) < quota, col
        ).otherwise(-1)
        for col, class_counts in zip(label_cols, metrics["sure"])
    ]
    candidates = predictions.withColumn("labels", F.array(*sampled_labels)).where(
        F.array_max("labels") >= 0
    )
    return _sample_features(features, candidates, 4 * len(models) * quota)
