"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

Training first learns a lexicon from the labels, so the model works for any language with labelled data. Labelled
documents are split into folds and their features are computed out-of-fold, so the trees learn how the lexicon performs
on unseen text. The last fold is held out from tree training and used for calibration.

Scoring is a single map-side pass over the texts and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    CHUNK_BYTES,
    balanced_slices,
    release_memory,
    chunk_by_text_bytes,
)
from tallyworks.llm.corpus import (
    select_keyed_texts,
    sample_labelled_texts,
    sanitized_text,
)
from tallyworks.llm.toxicity_features import (
    FEATURES,
    STRONG,
    WEAK,
    count_terms,
    dense_features,
)
from tallyworks.llm.toxicity_sample import downweight_near_duplicates
from tallyworks.operators.rows import literal_table
from tallyworks.sources.raw_files import repartition_for_parsing
from tallyworks.sources.tables import checkpoint

THRESHOLD = 0.7

_FOLDS = 5
_ROWS_PER_FITTING_TASK = 25_000

_LEXICON_SCHEMA = (
    "terms array<string>, strengths array<tinyint>, base_rate double, has_trees boolean"
)

# Minimum lower confidence bound on a term's toxic rate, as a fraction of the distance from the base rate to 1.
_EVIDENCE_THRESHOLDS = {WEAK: 0.25, STRONG: 0.55}


@dataclass(frozen=True)
class ToxicityConfig:
    """Training parameters. ``max_training_rows`` caps the labelled training sample and does not limit scoring."""

    max_training_rows: int = 50_000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strengths. Column f is learned with fold f held out; the last column uses all folds."""

    terms: pa.Array
    strengths: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If the training labels lacked either class, it has no trees and every score is ``base_rate``."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory for scoring other corpora. It is loadable only once the save completes."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        row = (
            self.lexicon.terms.to_pylist(),
            self.lexicon.strengths.ravel(),
            self.base_rate,
            self.trees is not None,
        )
        literal_table(spark, [row], _LEXICON_SCHEMA).write.parquet(f"{path}/lexicon")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        row = spark.read.schema(_LEXICON_SCHEMA).parquet(f"{path}/lexicon").first()
        lexicon = Lexicon(
            pa.array(row.terms, pa.string()),
            np.array(row.strengths, np.int8).reshape(-1, _FOLDS + 1),
        )
        if not row.has_trees:
            return cls(lexicon, row.base_rate)
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            lexicon,
            row.base_rate,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def _feature_vector(text: Column, lexicon: Lexicon, fold: Column) -> Column:
    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.empty((len(texts), len(FEATURES)))
        sizes = pc.binary_length(texts).to_numpy()
        for fold_id in np.unique(folds):
            fold_rows = np.flatnonzero(folds.to_numpy() == fold_id)
            for chunk in balanced_slices(sizes[fold_rows], CHUNK_BYTES):
                rows = fold_rows[chunk]
                matrix[rows] = dense_features(
                    texts.take(rows), lexicon.terms, lexicon.strengths[:, fold_id]
                )
        release_memory()
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, len(FEATURES)), matrix.ravel()
        )

    return array_to_vector(compute_features(text, fold))


def _count_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold in np.unique(batch["fold"]):
            for chunk in chunk_by_text_bytes(
                [batch.filter(pc.equal(batch["fold"], fold))]
            ):
                counts = count_terms(chunk["text"], chunk["label"].to_numpy() == 1)
                yield counts.append_column(
                    "fold", pa.repeat(pa.scalar(fold, pa.int32()), len(counts))
                )


def _wilson_lower_bound(n_toxic: Column, n_docs: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2) for the proportion of toxic documents."""
    adjusted_stddev = F.sqrt(
        n_toxic * (n_docs - n_toxic) / F.greatest(n_docs, F.lit(1)) + 1
    )
    return (n_toxic + 2 - 2 * adjusted_stddev) / (n_docs + 4)


def _learn_lexicon(sample: DataFrame, base_rate: float) -> Lexicon:
    """Collect all terms that meet the evidence threshold. The lexicon's size is bounded only by the sample size."""

    def out_of_fold_sum(fold: int, count_col: str) -> Column:
        return F.sum(F.when(F.col("fold") != fold, F.col(count_col)).otherwise(0))

    thresholds = {
        strength: base_rate + (1 - base_rate) * fraction
        for strength, fraction in _EVIDENCE_THRESHOLDS.items()
    }
    labelled_texts = sample.select(F.col("own_words").alias("text"), "label", "fold")
    counts = labelled_texts.mapInArrow(
        _count_by_fold, "term string, documents long, toxic long, fold int"
    )
    bounds = [
        _wilson_lower_bound(
            out_of_fold_sum(fold, "toxic"), out_of_fold_sum(fold, "documents")
        )
        for fold in range(_FOLDS + 1)
    ]
    selected_terms = (
        counts.groupBy("term")
        .agg(F.array(*bounds).alias("bounds"))
        .filter(F.array_max("bounds") >= thresholds[WEAK])
    )
    term_table = selected_terms.toArrow().sort_by("term")
    lower_bounds = (
        pc.list_flatten(term_table["bounds"]).to_numpy().reshape(-1, _FOLDS + 1)
    )
    strengths = np.select(
        [lower_bounds >= thresholds[STRONG], lower_bounds >= thresholds[WEAK]],
        [STRONG, WEAK],
    ).astype(np.int8)
    return Lexicon(term_table["term"].combine_chunks(), strengths)


def _predict_uncalibrated(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("uncalibrated")
    )


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the full training sample with ``weight``, ``own_words`` and ``fold``. Identical texts share a fold."""
    sample = downweight_near_duplicates(
        checkpoint(sample_labelled_texts(docs, labels, "toxic", max_rows))
    )
    return sample.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).cast("int")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels.toxic``. Pass only training labels.

    Each sampled id is used once, for either tree training or calibration, even if several rows share it.
    Near-duplicates are downweighted so that together they count as one text.
    """
    sample = build_training_sample(docs, labels, config.max_training_rows)
    is_train = F.col("fold") < _FOLDS - 1
    toxic_rate = F.zeroifnull(F.expr("sum(weight * label) / sum(weight)"))
    stats = sample.agg(
        F.count("*"), toxic_rate, F.avg(F.when(is_train, F.col("label")))
    )
    sample_size, base_rate, train_toxic_rate = stats.first()
    lexicon = _learn_lexicon(sample, base_rate)
    if train_toxic_rate in (None, 0, 1):
        return ToxicityModel(lexicon, base_rate)

    # Split candidates are sampled per partition, so partition and sort by id to make the trees reproducible.
    features_df = sample.withColumn(
        "features", _feature_vector(F.col("text"), lexicon, F.col("fold"))
    ).drop("text", "own_words")
    n_partitions = -(-sample_size // _ROWS_PER_FITTING_TASK)
    features_df = checkpoint(
        features_df.repartitionById(
            n_partitions, F.hash("doc_id")
        ).sortWithinPartitions("doc_id")
    )
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        minInstancesPerNode=3,
        seed=0,
    )
    trees = classifier.setWeightCol("weight").fit(features_df.filter(is_train))

    # Synthetic endpoints keep the curve from degenerating if the calibration fold lacks a class.
    endpoints = literal_table(
        docs.sparkSession,
        [(0, 0, 1), (1, 1, 1)],
        "uncalibrated double, label int, weight double",
    )
    points = (
        _predict_uncalibrated(trees, features_df.filter(~is_train))
        .select(*endpoints.columns)
        .union(endpoints)
    )
    calibration = IsotonicRegression(
        featuresCol="uncalibrated", predictionCol="score", weightCol="weight"
    ).fit(points)
    return ToxicityModel(lexicon, base_rate, trees, calibration)


def _with_score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    if model.trees is None:
        return df.withColumn("score", F.lit(model.base_rate))
    features_df = df.withColumn(
        "features", _feature_vector(F.col("text"), model.lexicon, F.lit(_FOLDS))
    )
    return model.calibration.transform(_predict_uncalibrated(model.trees, features_df))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] per row. Scores depend only on the text; null is treated as empty."""
    return _with_score(select_keyed_texts(docs), model).select("doc_id", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, with all columns. Duplicate rows are all kept or all dropped."""
    nested_df = repartition_for_parsing(
        docs.select(F.struct("*").alias("doc"))
    ).withColumn("text", F.col("doc.text"))
    return (
        _with_score(nested_df.withColumn("text", sanitized_text()), model)
        .filter(F.col("score") < threshold)
        .select("doc.*")
    )
