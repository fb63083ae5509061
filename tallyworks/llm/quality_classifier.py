"""An NBSVM quality classifier: a linear SVM with Naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features. Each feature is scaled by its Naive Bayes log-count ratio,
which measures how much more likely the n-gram is in high-quality texts than in low-quality ones. Vectors are
L2-normalized so that long texts do not outweigh short ones, and a linear hinge-loss model is fitted to them by dual
coordinate descent.

Model size is fixed by ``feature_bits``. Scoring is a single map-side pass over the texts and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import balanced_slices, release_memory, chunk_by_text_bytes
from tallyworks.llm.corpus import (
    select_keyed_texts,
    sample_labelled_texts,
    sanitized_text,
)
from tallyworks.llm.dual_descent import SparseRows, fit_hinge_loss
from tallyworks.llm.ngrams import extract_hashed_features
from tallyworks.sources.raw_files import repartition_for_parsing
from tallyworks.sources.tables import checkpoint

THRESHOLD = 0.5

# Scales the sigmoid so that a margin of +1 scores 0.95 and a margin of -1 scores 0.05.
_STEEPNESS = 3.0

# Each word produces five n-grams, so chunks are smaller than in other modules.
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ClassifierConfig:
    """Training settings. ``max_training_rows`` caps the labelled training sample and does not limit scoring.

    ``smoothing`` is added to each n-gram's count in both classes, and ``cost`` trades off hinge loss against
    regularization. Training runs in ``tasks`` Spark tasks until it is within ``tolerance`` of the optimum.
    """

    max_training_rows: int = 50_000
    word_order: int = 2
    shape_order: int = 3
    feature_bits: int = 20
    smoothing: float = 1.0
    cost: float = 0.2
    tasks: int = 4
    tolerance: float = 0.02
    max_passes: int = 40


def _scale_features(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> SparseRows:
    rows = SparseRows(features, ratios[features], offsets)
    norms = np.sqrt(rows.totals(rows.values**2))
    return SparseRows(
        features,
        rows.values / np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets)),
        offsets,
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: maximum word and shape n-gram orders, log-count ratios, and weights with the bias last."""

    word_order: int
    shape_order: int
    ratios: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of each non-null text's scaled margin. The decision boundary is at 0.5."""
        features = extract_hashed_features(
            texts, self.word_order, self.shape_order, len(self.ratios).bit_length() - 1
        )
        return (
            1
            + np.tanh(
                _STEEPNESS
                * _scale_features(self.ratios, *features).margins(self.weights)
                / 2
            )
        ) / 2

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can be reused on other corpora."""
        spark.createDataFrame(pa.Table.from_pylist([vars(self)])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved model."""
        word_order, shape_order, *arrays = (
            column[0] for column in spark.read.parquet(path).toArrow().columns
        )
        return cls(
            word_order.as_py(),
            shape_order.as_py(),
            *(array.values.to_numpy() for array in arrays),
        )


def _featurize_batches(
    config: ClassifierConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        features, offsets = extract_hashed_features(
            chunk["text"], config.word_order, config.shape_order, config.feature_bits
        )
        yield chunk.select(["doc_id", "label"]).append_column(
            "features", pa.ListArray.from_arrays(offsets, features)
        )


def _count_document_frequencies(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, size), np.int32)
    for batch in batches:
        for label in (0, 1):
            features = (
                batch["features"].filter(pc.equal(batch["label"], label)).flatten()
            )
            counts[label] += np.bincount(features.to_numpy(), minlength=size)
    yield pa.record_batch({"counts": [counts.ravel()]})


def _log_count_ratios(examples: DataFrame, size: int, smoothing: float) -> np.ndarray:
    """Return the smoothed log(P(feature | positive) / P(feature | negative)) of each feature, or 0 if unseen."""
    partition_counts = examples.mapInArrow(
        partial(_count_document_frequencies, size), "counts array<int>"
    ).toArrow()["counts"]
    counts = sum(
        (partition.values.to_numpy() for partition in partition_counts),
        np.zeros(2 * size),
    ).reshape(2, size)
    seen, ratios = counts.any(axis=0), np.zeros(size)
    negative_probs, positive_probs = (
        class_counts / class_counts.sum()
        for class_counts in counts[:, seen] + smoothing
    )
    ratios[seen] = np.log(positive_probs / negative_probs)
    return ratios


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> QualityClassifier:
    """Fit the classifier on documents whose ``labels.quality`` is 0 or 1. Pass training labels only.

    Documents are deduplicated by ID. If the labels contain only one class, every text is assigned to that class. With
    no labels, every text scores 0.5.
    """
    sample = sample_labelled_texts(docs, labels, "quality", config.max_training_rows)
    featurized = sample.mapInArrow(
        partial(_featurize_batches, config),
        "doc_id long, label int, features array<int>",
    )
    bucketed = featurized.withColumn(
        "block", F.pmod(F.hash("doc_id"), F.lit(config.tasks))
    )
    blocks = checkpoint(
        bucketed.repartitionById(config.tasks, "block").sortWithinPartitions(
            F.hash("doc_id"), "doc_id"
        )
    )

    ratios = _log_count_ratios(blocks, 2**config.feature_bits, config.smoothing)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)
    solver_params = config.cost, config.tolerance, config.max_passes
    weights = fit_hinge_loss(
        blocks,
        lambda *arrays: _scale_features(broadcast_ratios.value, *arrays),
        len(ratios),
        *solver_params,
    )
    broadcast_ratios.destroy()
    return QualityClassifier(config.word_order, config.shape_order, ratios, weights)


def _score(text: Column, model: QualityClassifier) -> Column:
    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            model.scores(texts[rows])
            for rows in balanced_slices(
                pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
            )
        ]
        release_memory()
        return pa.array(np.concatenate(chunk_scores))

    return score_batch(text)


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, computed only from that row's full text.

    The score ranks texts by model confidence and is not a calibrated probability. Texts that are null, empty or have
    no known n-grams are scored from the bias alone.
    """
    return select_keyed_texts(docs).select(
        "doc_id", _score(F.col("text"), model).alias("score")
    )


def drop_low_scoring(
    docs: DataFrame, model: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows scoring below ``threshold``, preserving all columns. Duplicate rows are all kept or all dropped."""
    return repartition_for_parsing(docs).filter(
        _score(sanitized_text(), model) >= threshold
    )
