"""Feature encoding, scaling and train/test splitting for the churn model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.labels import map_values
from tallyworks.operators.joins import broadcast_if_small, broadcast_or_salted_join
from tallyworks.operators.rows import explode_variants
from tallyworks.operators.splits import stratified_holdout
from tallyworks.plans.churn.profile import clean_subscribers
from tallyworks.sources.tables import checkpoint

# Model input columns.
CATEGORICAL = (
    "contract",
    "internet_service",
    "payment_method",
    "online_security",
    "tech_support",
    "paperless_billing",
    "senior_citizen",
    "partner",
    "dependents",
)
NUMERIC = ("tenure", "monthly_charges")
INPUTS = (*CATEGORICAL, *NUMERIC)
MISSING_LEVEL = "nan"

TEST_SHARE = 0.25


def _fill_missing_level(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(MISSING_LEVEL))


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted feature metadata and the training row count of each class.

    ``features`` has one row per numeric ``column`` and per categorical ``level`` encoded as a binary ``feature``.
    Each row has an ``id`` and training statistics: ``mean``, ``scale``, ``varies`` (non-zero variance),
    ``rows`` (number of rows with the feature) and ``churned`` (number of churners among them).
    """

    features: DataFrame
    stayed: int
    churned: int


def has_numeric_inputs() -> Column:
    """Check that all numeric inputs are non-null. Null categorical values are encoded as a separate level."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC))


def select_model_rows(subscribers_df: DataFrame) -> DataFrame:
    """Return the cleaned subscribers that the model can score."""
    return clean_subscribers(subscribers_df).filter(has_numeric_inputs())


def with_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = 42
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``), stratified by churn. Assignment depends on the IDs, not on row order."""
    is_holdout = stratified_holdout(
        df, "churn_flag", "subscriber_id", test_fraction, seed
    )
    return df.withColumn("split", F.when(is_holdout, "test").otherwise("train"))


def _unpivot_inputs() -> Column:
    """Return a generator of one row per input ``column``, with its categorical ``own_level`` or numeric ``number``."""
    variants = [
        {"column": name, "own_level": _fill_missing_level(name), "number": None}
        for name in CATEGORICAL
    ]
    variants += [
        {"column": name, "own_level": None, "number": F.col(name).cast("double")}
        for name in NUMERIC
    ]
    return explode_variants(variants)


def _compute_input_stats(df: DataFrame, is_training: Column) -> DataFrame:
    """Compute training-set statistics for each numeric column and each categorical level found in any row."""
    training_flag = F.col("trains")
    training_value = F.when(training_flag, F.col("number"))
    return (
        df.withColumn("trains", is_training)
        .select("trains", "churn_flag", _unpivot_inputs())
        .groupBy("column", F.col("own_level").alias("level"))
        .agg(
            F.count_if(training_flag).alias("rows"),
            F.count_if(training_flag & (F.col("churn_flag") == 1)).alias("churned"),
            F.avg(training_value).alias("mean"),
            F.when(
                F.min(training_value) < F.max(training_value),
                F.stddev_pop(training_value),
            ).alias("scale"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def fit_encoding(df: DataFrame, is_training: Column | None = None) -> FeatureEncoding:
    """Fit the one-hot encoding on all rows and the scaling on the training rows (all by default), in one pass.

    Cardinality is unlimited. Each column's first level in code point order is dropped as the baseline.
    Scaling uses the population standard deviation, or 1 for a constant feature.
    """
    stats_df = checkpoint(
        _compute_input_stats(df, F.lit(True) if is_training is None else is_training)
    )
    column_stats = (
        stats_df.groupBy("column")
        .agg(F.min("level"), F.sum("rows"), F.sum("churned"))
        .collect()
    )
    baselines = dict.fromkeys(CATEGORICAL, "") | {
        name: first_level for name, first_level, _, _ in column_stats
    }
    train_count, churned_count = column_stats[0][2:] if column_stats else (0, 0)

    is_numeric = F.col("level").isNull()
    frequency = F.try_divide("rows", F.lit(train_count))
    stddev = F.nullifzero(
        F.when(is_numeric, F.col("scale")).otherwise(
            F.sqrt(frequency * (1 - frequency))
        )
    )
    features_df = stats_df.filter(
        is_numeric | (F.col("level") != map_values(F.col("column"), baselines))
    ).withColumns(
        {
            "feature": F.concat_ws("_", "column", "level"),
            "mean": F.when(is_numeric, F.col("mean")).otherwise(frequency),
            "scale": F.coalesce(stddev, F.lit(1.0)),
            "varies": stddev.isNotNull(),
        }
    )
    return FeatureEncoding(features_df, train_count - churned_count, churned_count)


def _numeric_features(lookup_df: DataFrame) -> dict[str, Column]:
    """Return each numeric input's metadata as a literal struct, since it is the same for all rows; null if missing."""
    details_type = lookup_df.schema["details"].dataType
    details_by_name = dict(lookup_df.filter(F.col("feature").isin(*NUMERIC)).collect())
    literals = {
        name: (
            F.struct(*map(F.lit, details_by_name[name]))
            if name in details_by_name
            else F.lit(None)
        )
        for name in NUMERIC
    }
    return {
        f"{name}_feature": details.cast(details_type.toNullable())
        for name, details in literals.items()
    }


def with_input_features(
    df: DataFrame, features_df: DataFrame, *fields: str
) -> DataFrame:
    """For each input, add ``<column>_input`` and a ``<column>_feature`` struct with the matching feature's ``fields``.

    The input value is the z-score for a numeric column, or 1 / scale for a categorical level. Both columns are null
    for a level with no matching feature. Levels may be of any length.
    """
    lookup_df = broadcast_if_small(
        features_df.select(
            "feature", F.struct("mean", "scale", *fields).alias("details")
        )
    )
    for name in CATEGORICAL:
        join_key = F.concat(F.lit(f"{name}_"), _fill_missing_level(name))
        df = df.join(
            lookup_df.toDF(f"{name}_key", f"{name}_feature"),
            join_key == F.col(f"{name}_key"),
            "left",
        )
    inputs = {
        f"{name}_input": F.expr(f"1 / {name}_feature.scale") for name in CATEGORICAL
    }
    inputs |= {
        f"{name}_input": F.expr(
            f"({name} - {name}_feature.mean) / {name}_feature.scale"
        )
        for name in NUMERIC
    }
    return df.withColumns(_numeric_features(lookup_df)).withColumns(inputs)


def feature_values(df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return one row per input row and ``feature``, including zeros, with its ``value`` and z-score ``z``.

    ``z`` is null if there were no training rows.
    """
    lookup_df = features_df.select("feature", "column", "level", "mean", "scale")
    joined_df = broadcast_or_salted_join(
        df.select("*", _unpivot_inputs()),
        lookup_df,
        "column",
        spread_by=F.col("subscriber_id"),
    )
    value = F.coalesce("number", (F.col("own_level") == F.col("level")).cast("double"))
    z_score = (value - F.col("mean")) / F.col("scale")
    return joined_df.select(
        *df.columns, "feature", value.alias("value"), z_score.alias("z")
    )
