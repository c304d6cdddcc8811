"""Evaluation of multiple naive Bayes models at once, using one counts table keyed by model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.columns import explode_literals, columns_except
from trendmood.functions.text import NOISE_RULES
from trendmood.operators.bayes import (
    CountTotals,
    merge_counts,
    count_terms,
    in_vocabulary,
    predict,
    compute_totals,
    term_occurrences,
)
from trendmood.operators.lookup import TableSize, sum_term_weights
from trendmood.operators.terms import DEFAULT_TOKENIZER, Tokenizer
from trendmood.workspace import materialize


def _predict_by_model(
    docs: DataFrame, counts: DataFrame, by: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """Return a `prediction` per document and `alpha`, using the model keyed by the `by` columns."""
    totals = compute_totals(counts, by)

    def build_model_case(value_fn: Callable[..., Column | float], *args) -> Column:
        cases = (
            (
                reduce(
                    and_, (F.col(name) == key_value for name, key_value in zip(by, key))
                ),
                model,
            )
            for key, model in totals.items()
        )
        case_expr = F.raise_error("a model has no training documents").cast("double")
        for condition, model in cases:
            case_expr = F.when(condition, value_fn(model, *args)).otherwise(case_expr)
        return case_expr

    alpha_by_column = {
        f"sum_{index}": float(alpha) for index, alpha in enumerate(alphas)
    }
    log_ratios = (
        F.when(in_vocabulary(), build_model_case(CountTotals.log_ratio, alpha)).alias(
            name
        )
        for name, alpha in alpha_by_column.items()
    )
    size = TableSize(
        *map(sum, zip((0, 0, 0), *(model.size for model in totals.values())))
    )
    sums = sum_term_weights(
        docs, counts.select(*by, "term", term_occurrences(), *log_ratios), size, by
    )
    predictions = (
        F.struct(F.lit(alpha), predict(F.col("prior") + F.col(name)))
        for name, alpha in alpha_by_column.items()
    )
    return sums.withColumn(
        "prior", build_model_case(lambda model: model.prior_log_odds)
    ).select(
        *columns_except(docs, "terms"),
        F.inline(F.array(*predictions)).alias("alpha", "prediction"),
    )


def cross_validate(
    examples: DataFrame,
    stopwords: DataFrame,
    alphas: Sequence[float] = (0.25, 0.5, 1, 2, 4),
    n_folds: int = 5,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Return the accuracy per smoothing `alpha` and fold. `is_best` flags the best overall alpha.

    Terms are counted once per fold. The model for a fold is the sum of the other folds' counts.
    """
    fold = F.pmod("line_id", F.lit(n_folds)).cast("int")
    docs = tokenizer.terms(examples).withColumn("fold", fold)
    other_folds = F.explode(F.array_remove(F.lit(list(range(n_folds))), F.col("fold")))
    replicated_counts = count_terms(docs, stopwords, ["fold"]).withColumn(
        "fold", other_folds
    )
    counts = materialize(merge_counts(replicated_counts, ["fold"]), "counts")

    grouped_predictions = _predict_by_model(docs, counts, ["fold"], alphas).groupBy(
        "alpha", "fold"
    )
    n_correct = F.count_if(F.col("prediction") == F.col("label"))
    fold_metrics = materialize(
        grouped_predictions.agg(
            F.count("*").alias("n_lines"),
            n_correct.alias("n_correct"),
            (n_correct / F.count("*")).alias("accuracy"),
        ),
        "folds",
    )
    alpha_totals = fold_metrics.groupBy("alpha").agg(F.sum("n_correct").alias("n"))
    best_alpha = alpha_totals.orderBy(F.desc("n"), "alpha").limit(1).select("alpha")
    return fold_metrics.withColumn("is_best", F.col("alpha") == best_alpha.scalar())


def _tokenize_variants(
    tokenizers: Mapping[str, Tokenizer], examples: DataFrame, by: str
) -> DataFrame:
    variants = (
        tokenizer.terms(examples).withColumn(by, F.lit(name))
        for name, tokenizer in tokenizers.items()
    )
    return reduce(DataFrame.unionByName, variants)


def _compare_models(
    counts: DataFrame, test: DataFrame, by: list[str], is_default: Column
) -> DataFrame:
    """Return each model's `n_terms`, `accuracy` and `n_changed` predictions versus the default."""
    predictions = _predict_by_model(test, counts, by, [1])
    default_prediction = F.max(F.when(is_default, F.col("prediction"))).over(
        Window.partitionBy("line_id")
    )
    outcomes = predictions.select(
        *by,
        (F.col("prediction") == F.col("label")).cast("int").alias("correct"),
        (F.col("prediction") != default_prediction).alias("changed"),
    )
    terms = counts.select(*by, in_vocabulary().alias("is_term"))
    combined = terms.unionByName(outcomes, allowMissingColumns=True)
    return combined.groupBy(*by).agg(
        F.count_if("is_term").alias("n_terms"),
        F.avg("correct").alias("accuracy"),
        F.count_if("changed").alias("n_changed"),
    )


def compare_text_settings(
    train: DataFrame, test: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Compare models for each cleaning `profile`, with and without stop word removal."""
    tokenizers = {profile: Tokenizer(profile) for profile in NOISE_RULES}
    use_stopwords = explode_literals([True, False])
    counts = (
        count_terms(
            _tokenize_variants(tokenizers, train, "profile"), stopwords, ["profile"]
        )
        .withColumn("use_stopwords", use_stopwords)
        .withColumn("is_stop", F.col("is_stop") & F.col("use_stopwords"))
    )
    return _compare_models(
        materialize(counts, "counts"),
        _tokenize_variants(tokenizers, test, "profile").withColumn(
            "use_stopwords", use_stopwords
        ),
        by=["profile", "use_stopwords"],
        is_default=(F.col("profile") == DEFAULT_TOKENIZER.profile)
        & F.col("use_stopwords"),
    )


def compare_tokenizers(
    train: DataFrame,
    test: DataFrame,
    stopwords: DataFrame,
    tokenizers: Mapping[str, Tokenizer],
) -> DataFrame:
    """Compare models for each named `tokenizer`, using the first as the baseline."""
    counts = count_terms(
        _tokenize_variants(tokenizers, train, "tokenizer"), stopwords, ["tokenizer"]
    )
    return _compare_models(
        materialize(counts, "counts"),
        _tokenize_variants(tokenizers, test, "tokenizer"),
        by=["tokenizer"],
        is_default=F.col("tokenizer") == next(iter(tokenizers)),
    )
