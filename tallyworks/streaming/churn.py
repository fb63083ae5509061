"""Streaming churn scoring for incoming subscriber records."""

from pyspark.sql import SparkSession

from tallyworks.plans.churn.features import select_model_rows
from tallyworks.plans.churn.jobs import MODEL_FOLDER
from tallyworks.plans.churn.model import ChurnModel
from tallyworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    TriggerConfig,
    append_to_table,
    read_table_stream,
)


def append_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingTable:
    """Score incoming subscribers with the ``model`` saved in ``output_dir``, and append the results to ``live_scores``.

    The model is loaded once, so every micro-batch uses the same categorical levels, scaling and coefficients.
    """
    model = ChurnModel.load(spark, f"{output_dir}/{MODEL_FOLDER}")
    scores_df = model.score(
        select_model_rows(read_table_stream(spark, data_dir, "subscribers", pace))
    )
    return append_to_table(
        scores_df.select("subscriber_id", "churn_prob", "high_risk"),
        output_dir,
        "live_scores",
        pace,
    )
