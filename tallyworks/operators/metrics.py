"""Exact evaluation metrics for classifiers and forecasts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import safe_ratio
from tallyworks.operators.ranking import with_position, with_running_total
from tallyworks.operators.rows import explode_variants


def wape(actual_col: str, prediction_col: str) -> Column:
    """Return an aggregate for weighted absolute percentage error, which is null if all actuals are 0."""
    return safe_ratio(
        F.sum(F.abs(F.col(actual_col) - F.col(prediction_col))),
        F.sum(F.abs(actual_col)),
    )


def roc_auc(
    scored: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` (null if a class is empty) per group, without binning.

    AUC is the fraction of (positive, negative) pairs that the score ranks correctly, with ties counting as half.
    Pairs are counted from a running total over the distinct scores and are never materialised.
    """
    is_positive = F.col(label_col) == 1
    per_score = scored.groupBy(*by, score_col).agg(
        F.count_if(is_positive).alias("hits"), F.count_if(~is_positive).alias("misses")
    )
    cumulative = with_running_total(per_score, "misses", [score_col], by)
    twice_concordant = F.sum(
        F.col("hits").cast("decimal(19,0)")
        * (2 * F.col("running_total") - F.col("misses"))
    )
    twice_total_pairs = 2.0 * F.sum("hits") * F.sum("misses")
    return cumulative.groupBy(*by).agg(
        F.sum("hits").alias("positives"),
        F.sum("misses").alias("negatives"),
        safe_ratio(twice_concordant, twice_total_pairs).alias("auc"),
    )


def _class_metrics(is_actual: Column, is_predicted: Column) -> Column:
    """Return an aggregate struct of precision, recall, F1 and support for one class."""
    true_positives = F.count_if(is_actual & is_predicted)
    n_predicted = F.count_if(is_predicted)
    support = F.count_if(is_actual)
    return F.struct(
        safe_ratio(true_positives, n_predicted, 0.0).alias("precision"),
        safe_ratio(true_positives, support, 0.0).alias("recall"),
        safe_ratio(2 * true_positives, n_predicted + support, 0.0).alias("f1"),
        support.alias("support"),
    )


def classification_report(
    scored: DataFrame, prediction_col: str, label_col: str, class_names: Sequence[str]
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages.

    Class ``i`` is labelled ``class_names[i]``. Undefined ratios are reported as 0.
    """
    actual = F.col(label_col)
    predicted = F.col(prediction_col)
    total = F.col("total")
    totals = scored.agg(
        F.array(
            [
                _class_metrics(actual == i, predicted == i)
                for i in range(len(class_names))
            ]
        ).alias("classes"),
        F.count_if(actual == predicted).alias("right"),
        F.count("*").alias("total"),
    )
    class_stats = [F.col("classes")[i] for i in range(len(class_names))]

    def build_row(
        name: str, get_metric: Callable[[str], Column | None], support: Column
    ) -> dict:
        return {
            "label": name,
            **{metric: get_metric(metric) for metric in ("precision", "recall", "f1")},
            "support": support,
        }

    def macro_average(metric: str) -> Column:
        return sum(stats[metric] for stats in class_stats) / len(class_stats)

    def weighted_average(metric: str) -> Column:
        return safe_ratio(
            sum(stats[metric] * stats["support"] for stats in class_stats), total, 0.0
        )

    rows = [
        build_row(name, stats.getField, stats["support"])
        for name, stats in zip(class_names, class_stats)
    ]
    rows.append(
        build_row("accuracy", {"f1": safe_ratio(F.col("right"), total, 0.0)}.get, total)
    )
    rows += [
        build_row("macro avg", macro_average, total),
        build_row("weighted avg", weighted_average, total),
    ]
    return totals.select(explode_variants(rows))


def rank_by_score(
    scored: DataFrame, score_col: str, label_col: str, key_col: str
) -> DataFrame:
    """Assign each row a ``position`` by descending score, breaking ties by ascending key."""
    return with_position(
        scored.select(key_col, score_col, label_col), [F.desc(score_col), key_col]
    )


def ranked_auc(ranked: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the ``auc`` of already ranked rows, computed from the average rank of each score."""
    per_score = ranked.groupBy(score_col).agg(
        F.sum(label_col).alias("hits"),
        F.count("*").alias("rows"),
        (F.min("position") + F.max("position")).alias("ends"),
    )
    positives = F.sum("hits").cast("decimal(18,0)")
    twice_discordant = F.sum(
        F.col("hits").cast("decimal(18,0)") * F.col("ends")
    ) - positives * (positives + 1)
    return per_score.agg(
        (
            1
            - safe_ratio(
                twice_discordant, 2.0 * positives * (F.sum("rows") - positives)
            )
        ).alias("auc")
    )


def lift_table(ranked: DataFrame, label_col: str, percents: Sequence[int]) -> DataFrame:
    """Compute cumulative gains and lift for the top ``top_pct`` percent of ranked rows, rounding row counts down.

    Returns the number of rows ``contacted``, the ``positives`` among them, their ``captured_share`` of all positives,
    and the ``lift`` over random selection.
    """
    top_positives = [
        F.expr(f"count_if(`{label_col}` = 1 AND position * 100 <= group_size * {pct})")
        for pct in percents
    ]
    totals = ranked.agg(
        F.count("*").alias("total"),
        F.sum(label_col).alias("hits"),
        F.array(*top_positives).alias("positives"),
    )
    cutoffs = totals.select(
        "total",
        "hits",
        F.inline(F.arrays_zip(F.lit(list(percents)).alias("top_pct"), "positives")),
    )
    contacted = F.expr("total * top_pct div 100")
    positives = F.col("positives")
    return cutoffs.select(
        "top_pct",
        contacted.alias("contacted"),
        "positives",
        safe_ratio(positives, F.col("hits")).alias("captured_share"),
        safe_ratio(
            safe_ratio(positives, contacted), safe_ratio(F.col("hits"), F.col("total"))
        ).alias("lift"),
    )
