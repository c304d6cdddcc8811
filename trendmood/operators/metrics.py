"""Binary classification metrics, computed over rows with `label` and a prediction or score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.numbers import safe_ratio
from trendmood.operators.ordering import running_sum

_METRIC_NAMES = ("precision", "recall", "f1")


def _round_score(score_col: str) -> Column:
    """Round scores to a fixed precision, so floating-point summation order cannot break a tie."""
    return F.col(score_col).cast("decimal(10,9)")


def _label_counts() -> list[Column]:
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("n_positive"),
        F.count_if(label == 0).alias("n_negative"),
    ]


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row with the counts `tp`, `fp`, `fn` and `tn`, plus `accuracy` and `auc_hard`.

    `auc_hard` is the ROC AUC of the hard predictions, which equals the mean per-class recall.
    """
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = predictions.agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in cells.items()
        )
    )
    tp, fp, fn, tn = map(F.col, cells)
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "auc_hard": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
        }
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus macro/weighted averages."""
    class_counts = confusion_matrix(predictions).selectExpr(
        "accuracy",
        "stack(2, '0', tn, fn, fp, '1', tp, fp, fn) AS (class, hits, wrong, missed)",
    )
    tp = F.col("hits")
    fp = F.col("wrong")
    fn = F.col("missed")
    class_metrics = class_counts.filter(tp + fp + fn > 0).withColumns(
        {
            "precision": safe_ratio(tp, tp + fp),
            "recall": safe_ratio(tp, tp + fn),
            "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
            "support": tp + fn,
        }
    )
    weights_expr = (
        "stack(3, class, 1L, 'macro', 1L, 'weighted', support) AS (report_row, weight)"
    )
    means = [
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in _METRIC_NAMES
    ]
    return (
        class_metrics.selectExpr("*", weights_expr)
        .groupBy("report_row")
        .agg(
            *means,
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def area_under_roc(scored: DataFrame, score_col: str = "sentiment_score") -> DataFrame:
    """Return one row with `n_positive`, `n_negative` and the exact `auc`, counting ties as half.

    Computes the Mann-Whitney U statistic from a running sum of negatives, avoiding a pairwise join.
    """
    score_counts = scored.groupBy(_round_score(score_col).alias("level")).agg(
        *_label_counts()
    )
    cumulative = running_sum(score_counts, ["level"], "n_negative", "up_to")
    u_statistic = F.sum(
        F.col("n_positive") * (F.col("up_to") - F.col("n_negative") / 2)
    )
    positives, negatives = (
        F.zeroifnull(F.sum(name)) for name in ("n_positive", "n_negative")
    )
    return cumulative.agg(
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Return the confusion counts, precision and recall at each threshold from 1% to 99%.

    Scores strictly above the threshold are predicted positive.
    """
    percent = F.ceil(_round_score("sentiment_score") * 100).alias("percent")
    # The histogram has at most 101 bins.
    histogram = (
        scored.groupBy(percent)
        .agg(*_label_counts())
        .agg(
            F.collect_list(F.struct("percent", "n_positive", "n_negative")).alias(
                "bins"
            )
        )
    )

    def sum_bins(count_field: str, predicted_positive: bool) -> Column:
        bins = F.filter(
            "bins",
            lambda entry: (entry["percent"] > F.col("threshold_pct"))
            == predicted_positive,
        )
        return F.aggregate(
            bins, F.lit(0).cast("long"), lambda acc, entry: acc + entry[count_field]
        )

    thresholds = F.explode(F.sequence(F.lit(1), F.lit(99)))
    counts = histogram.withColumn("threshold_pct", thresholds).select(
        "threshold_pct",
        sum_bins("n_positive", True).alias("tp"),
        sum_bins("n_negative", True).alias("fp"),
        sum_bins("n_positive", False).alias("fn"),
        sum_bins("n_negative", False).alias("tn"),
    )
    tp = F.col("tp")
    return counts.withColumns(
        {
            "precision": safe_ratio(tp, tp + F.col("fp")),
            "recall": safe_ratio(tp, tp + F.col("fn")),
        }
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Return the mean score, observed positive rate and Brier score in ten equal-width bins."""
    bin_index = F.least(
        F.floor(_round_score("sentiment_score") * 10).cast("int"), F.lit(9)
    )
    return scored.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("sentiment_score").alias("avg_score"),
        F.avg("label").alias("positive_rate"),
        F.avg((F.col("sentiment_score") - F.col("label")) ** 2).alias("brier"),
    )
