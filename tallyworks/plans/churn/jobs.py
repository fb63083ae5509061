"""Jobs that write the churn findings, model and scores. Reruns overwrite the previous output."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.churn import evaluation, profile, retention
from tallyworks.plans.churn.features import (
    INPUTS,
    has_numeric_inputs,
    select_model_rows,
)
from tallyworks.plans.churn.model import ChurnModel, train
from tallyworks.sources.tables import (
    checkpoint,
    read_table,
    staged,
    write_table,
    write_tables,
)

MODEL_FOLDER = "model"


def write_churn_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Profile churn, train and test the model, write the findings and four report tables, and return the findings."""
    clean_df = profile.clean_subscribers(read_table(spark, data_dir, "subscribers"))
    with staged(clean_df.select("subscriber_id", "churn_flag", *INPUTS)) as clean_df:
        model, scores_df = evaluation.train_and_test(
            clean_df.filter(has_numeric_inputs())
        )
        scores_df = checkpoint(scores_df)
        tables = {
            "churn_findings": evaluation.findings(clean_df, scores_df),
            "churn_rates": profile.rates(clean_df),
            "churn_by_tenure": profile.by_tenure(clean_df),
            "churn_fit": model.effects().coalesce(1),
            "churn_classification_report": evaluation.classification_report(scores_df),
        }
        return write_tables(spark, tables, output_dir)["churn_findings"]


def train_and_save_model(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Train on all valid subscribers and save the ``model`` with its categorical levels and scaling parameters."""
    train(select_model_rows(read_table(spark, data_dir, "subscribers"))).save(
        f"{output_dir}/{MODEL_FOLDER}"
    )


def score_base(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train and save a ``model`` on the full subscriber base, then write and return its ``scores`` for that base."""
    train_and_save_model(spark, data_dir, output_dir)
    model = ChurnModel.load(spark, f"{output_dir}/{MODEL_FOLDER}")
    scores_df = model.score(
        select_model_rows(read_table(spark, data_dir, "subscribers"))
    )
    return write_table(
        scores_df.select("subscriber_id", "churn_flag", "churn_prob"),
        f"{output_dir}/scores",
    )


def plan_retention(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Save a ``model`` trained on the full base, write a contact list per action, and write and return ``retention``."""
    train_and_save_model(spark, data_dir, output_dir)
    model = ChurnModel.load(spark, f"{output_dir}/{MODEL_FOLDER}")
    playbook_df = write_table(
        retention.build_retention_playbook(
            read_table(spark, data_dir, "subscribers"), model
        ),
        f"{output_dir}/retention",
    )
    actions = list(retention.action_conditions())
    write_tables(
        spark,
        {action: playbook_df.filter(action).drop(*actions) for action in actions},
        output_dir,
    )
    return playbook_df


def estimate_offer_impact(
    spark: SparkSession, data_dir: str, output_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Write and return ``offer_impact``, the scores after applying retention offers, and write ``offer_totals``.

    Loads the ``model`` saved by ``score_base`` from ``scores_dir``, which defaults to ``output_dir``.
    """
    model = ChurnModel.load(spark, f"{scores_dir or output_dir}/{MODEL_FOLDER}")
    impact_df = retention.offer_impact(
        read_table(spark, data_dir, "subscribers"), model
    )
    written_df = write_table(impact_df, f"{output_dir}/offer_impact")
    write_table(retention.offer_totals(written_df), f"{output_dir}/offer_totals")
    return written_df
