"""Detect license statements with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over unigrams and bigrams assigns each paragraph to a license
family or `unknown`. It is trained on templates augmented with word dropout, hard negatives, and a
background sample of the corpus. A finding is confirmed if the paragraph also contains most of the
n-grams of one of its family's templates. No step runs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.columns import explode_literals, evaluate_once
from trendmood.functions.text import lower_case
from trendmood.llm.license_texts import FUNCTION_WORDS, HARD_NEGATIVES, TEMPLATES
from trendmood.llm.rows import literal_table, hash_sample, pack_with_row_id
from trendmood.workspace import materialize

UNKNOWN = "unknown"

_N_VARIANTS = 30
_WORD_DROPOUT_PERCENT = 12
_CALIBRATION_FOLDS = 5
_TRAINING_TASKS = 2
_INVERSE_TEMPERATURE_GRID = [2 ** (step / 4) for step in range(-4, 7)]
_UNKNOWN_BIAS_GRID = [step / 2 for step in range(-6, 7)]
_SENTENCE_END = r"[.!?][^.!?\p{L}\p{N}]*+$"


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier and the templates used to confirm its predictions.

    `weights` has one row per `ngram`, with a coefficient for each of `families`, `unknown` first.
    `templates` has one row per `family`, with the n-gram sets of its templates. Both tables are
    broadcast, since their size depends only on the templates and not on the corpus.
    """

    families: list[str]
    weights: DataFrame
    intercepts: list[float]
    templates: DataFrame
    sharpness: float = 1.0
    unknown_bias: float = 0.0

    def scan(
        self, docs: DataFrame, separator: str = "\n", min_similarity: float = 0.6
    ) -> DataFrame:
        """Return `doc_id`, `license`, `probability`, `similarity` and `findings` for each document.

        Text is split into paragraphs on the regex `separator`. `findings` lists the paragraphs not
        classified as unknown, by zero-based index. A finding is `confirmed` if its `similarity`,
        the largest fraction of a template's n-grams that it contains, is at least `min_similarity`.
        The document's license is its most probable confirmed finding, with ties going to the
        earliest.

        A sentence wrapped across several paragraphs is also classified as a whole. If this confirms
        a family that none of those paragraphs confirms alone, the finding is listed under the first
        paragraph's index and replaces their unconfirmed findings. It also takes precedence over
        their lower-similarity findings when the document's license is selected.

        If there is no confirmed finding, as with null or empty text, the license is `unknown` and
        both scores are null. Rows with null or duplicate ids each get their own result. Other
        columns are ignored.
        """
        rows = pack_with_row_id(docs.select("doc_id", "text"))
        paragraphs = _split_paragraphs(rows, separator)
        tokenized = paragraphs.select(
            "row_id", "paragraph", "last", _words("text").alias("words")
        )
        classified = self.classify(_extract_ngram_sets(tokenized, self.weights))
        candidates = classified.join(F.broadcast(self.templates), "family").withColumn(
            "similarity", _max_template_similarity(F.col("ngrams"), F.col("templates"))
        )
        is_confirmed = (F.col("similarity") >= min_similarity).alias("confirmed")
        finding = F.struct(
            "paragraph", "family", "probability", "similarity", is_confirmed, "last"
        )
        is_wrapped = F.col("last") > F.col("paragraph")
        doc_findings = candidates.groupBy("row_id").agg(
            F.collect_list(F.when(~is_wrapped, finding)).alias("single"),
            F.collect_list(F.when(is_wrapped & is_confirmed, finding)).alias("wrapped"),
        )
        doc_findings = _reconcile_findings(doc_findings)
        return rows.join(doc_findings, "row_id", "left").select(
            "record.doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.similarity",
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add the `family` predicted from `ngrams` and its `probability`. Rows must be distinct."""
        scores = _unnormalized_probabilities(
            F.col("logits"), F.lit(self.sharpness), F.lit(self.unknown_bias)
        )
        max_score = F.array_max("odds")
        family = F.element_at(
            F.lit(self.families), F.array_position("odds", max_score).cast("int")
        )
        return (
            self._with_logits(rows)
            .withColumn("odds", evaluate_once(scores))
            .withColumns({"family": family, "probability": max_score / _sum("odds")})
            .drop("logits", "odds")
        )

    def _with_logits(self, rows: DataFrame) -> DataFrame:
        logits = [
            F.zeroifnull(F.sum(F.col("weights")[index])) + intercept
            for index, intercept in enumerate(self.intercepts)
        ]
        return (
            rows.withColumn("ngram", F.explode_outer("ngrams"))
            .join(F.broadcast(self.weights), "ngram", "left")
            .groupBy(*rows.columns)
            .agg(F.array(*logits).alias("logits"))
        )


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    n_background: int = 2000,
) -> LicenseModel:
    """Train and calibrate a license classifier on the `templates` of each family.

    The unknown class is trained on `hard_negatives` and on background lines that resemble no
    template, sampled from at most `n_background` documents in `docs`. If the corpus is empty, only
    the hard negatives are used. One fifth of the examples is held out to calibrate the inverse
    temperature (`sharpness`) and the bias of the unknown class.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *templates]
    labeled_texts = [
        {"label": label, "text": text}
        for label, class_texts in enumerate([hard_negatives, *templates.values()])
        for text in class_texts
    ]
    seed_examples = literal_table(spark, labeled_texts, "label: int, text: string")
    seed_examples = seed_examples.withColumn("words", _words("text"))
    seed_ngrams = materialize(
        _extract_ngram_sets(seed_examples).coalesce(1), "templates"
    )
    ngrams = sorted({ngram for row in seed_ngrams.collect() for ngram in row.ngrams})
    family = F.lit(families)[F.col("label")].alias("family")
    family_templates = seed_ngrams.filter(F.col("label") > 0).groupBy(family)
    family_templates = family_templates.agg(F.collect_list("ngrams").alias("templates"))
    family_templates = materialize(family_templates.coalesce(1), "families")

    vocabulary = seed_ngrams.select(F.explode("ngrams").alias("ngram"))
    background = _sample_background_lines(
        docs, vocabulary, seed_ngrams.filter(F.col("label") > 0), n_background
    )
    examples = _build_training_examples(seed_examples, background, vocabulary).coalesce(
        _TRAINING_TASKS
    )
    examples = materialize(examples, "license-examples")
    is_held_out = F.pmod("example", F.lit(_CALIBRATION_FOLDS)) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        ngrams, "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter(~is_held_out)))
    coefficients = lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    weights = [
        {"ngram": ngram, "weights": coefs} for ngram, coefs in zip(ngrams, coefficients)
    ]
    weights = literal_table(spark, weights, "ngram: string, weights: array<double>")
    intercepts = lr_model.interceptVector.toArray().round(4).tolist()
    model = LicenseModel(
        families, materialize(weights, "weights"), intercepts, family_templates
    )
    return _calibrate_model(model, examples.filter(is_held_out))


def _split_paragraphs(rows: DataFrame, separator: str) -> DataFrame:
    """Return one row per paragraph and one per run of paragraphs spanned by a wrapped sentence.

    Each row's `text` covers the paragraph indices from `paragraph` to `last`, inclusive.
    """
    paragraphs = F.col("pieces")
    end_indices = F.col("ends")
    indices = F.sequence(F.lit(0), F.array_size(paragraphs) - 1)

    def is_blank(index: Column) -> Column:
        return ~F.coalesce(F.get(paragraphs, index), F.lit("")).rlike(r"[\p{L}\p{N}]")

    def is_sentence_end(index: Column) -> Column:
        return (
            is_blank(index)
            | is_blank(index + 1)
            | paragraphs[index].rlike(_SENTENCE_END)
        )

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("paragraph"), last.alias("last"))

    def with_text(span: Column) -> Column:
        span_paragraphs = F.slice(
            paragraphs, span.paragraph + 1, span.last - span.paragraph + 1
        )
        return span.withField("text", F.array_join(span_paragraphs, " "))

    paragraph_spans = F.transform(indices, lambda index: make_span(index, index))
    sentence_spans = F.transform(
        end_indices,
        lambda end, i: make_span(F.zeroifnull(F.get(end_indices, i - 1) + 1), end),
    )
    spans = F.concat(
        paragraph_spans,
        F.filter(sentence_spans, lambda span: span.last > span.paragraph),
    )
    return (
        rows.select(
            "row_id", evaluate_once(F.split("record.text", separator)).alias("pieces")
        )
        .withColumn("ends", evaluate_once(F.filter(indices, is_sentence_end)))
        .select("row_id", F.inline(F.transform(spans, with_text)))
    )


def _reconcile_findings(doc_findings: DataFrame) -> DataFrame:
    """Merge `single` and confirmed `wrapped` findings into `findings`, and select the `best`."""

    def covers(wrapped: Column, finding: Column) -> Column:
        return finding.paragraph.between(wrapped.paragraph, wrapped.last)

    def confirms_new_family(wrapped: Column) -> Column:
        return ~F.exists(
            "single",
            lambda single: covers(wrapped, single)
            & single.confirmed
            & (single.family == wrapped.family),
        )

    def should_report(finding: Column) -> Column:
        return finding.confirmed | ~F.exists(
            "wrapped", lambda wrapped: covers(wrapped, finding)
        )

    def is_best_candidate(finding: Column) -> Column:
        return finding.confirmed & ~F.exists(
            "wrapped",
            lambda wrapped: covers(wrapped, finding)
            & (wrapped.similarity > finding.similarity),
        )

    def with_sort_key(finding: Column) -> Column:
        return F.struct(
            finding.probability, -finding.paragraph, finding.alias("finding")
        )

    reported = F.filter(F.concat("single", "wrapped"), should_report)
    return doc_findings.withColumn(
        "wrapped", evaluate_once(F.filter("wrapped", confirms_new_family))
    ).select(
        "row_id",
        F.array_max(
            F.transform(F.filter(reported, is_best_candidate), with_sort_key)
        ).finding.alias("best"),
        F.sort_array(
            F.transform(reported, lambda finding: finding.dropFields("last"))
        ).alias("findings"),
    )


def _words(text_col: str) -> Column:
    """Tokenize text, dropping numbers because versions and years do not distinguish families."""
    normalized = F.replace(lower_case(text_col), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}[\p{L}\p{N}]*+"), 0)


def _extract_ngram_sets(
    rows: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Replace `words` with their distinct `ngrams`, restricted to `vocabulary` if given.

    Rows with no n-grams are dropped. Every bigram contains a word that is also a unigram feature,
    so bigrams are only built around those words.
    """
    keys = rows.drop("words").columns
    words = F.col("words")
    padding = F.array(F.lit(None))
    prev_words = F.slice(F.concat(padding, words), 1, F.size(words)).alias("before")
    next_words = F.slice(words, 2, F.size(words)).alias("after")
    tokens = rows.select(
        *keys, F.inline(F.arrays_zip(prev_words, words.alias("ngram"), next_words))
    )
    if vocabulary is None:
        tokens = tokens.filter(~F.col("ngram").isin(*FUNCTION_WORDS))
    else:
        vocabulary = F.broadcast(vocabulary.select("ngram"))
        tokens = tokens.join(vocabulary, "ngram", "semi")
    bigrams = (
        F.concat("before", F.lit(" "), "ngram"),
        F.concat("ngram", F.lit(" "), "after"),
    )
    ngrams = tokens.select(*keys, F.explode(F.array("ngram", *bigrams)).alias("ngram"))
    if vocabulary is not None:
        ngrams = ngrams.join(vocabulary, "ngram", "semi")
    return ngrams.groupBy(*keys).agg(
        F.sort_array(F.collect_set("ngram")).alias("ngrams")
    )


def _max_template_similarity(ngrams: Column, templates: Column) -> Column:
    def containment(template: Column) -> Column:
        return F.size(F.array_intersect(template, ngrams)) / F.size(template)

    return F.array_max(F.transform(templates, containment))


def _sample_background_lines(
    docs: DataFrame, vocabulary: DataFrame, template_ngrams: DataFrame, sample_size: int
) -> DataFrame:
    """Sample distinct non-license lines and return their `ngrams` with a zero-based `number`."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").filter(
        "text != ''"
    )
    lines = F.split("text", "\n")
    one_line_per_doc = keyed.withColumn(
        "text", lines[F.pmod("key", F.size(lines)).cast("int")]
    )
    sample = hash_sample(one_line_per_doc, "key", sample_size).select(
        F.xxhash64("text").alias("line"), "text"
    )
    sample = materialize(
        sample.distinct().select("line", _words("text").alias("words")), "lines"
    )
    templates = template_ngrams.agg(F.collect_list("ngrams")).scalar()
    negatives = (
        sample.join(_extract_ngram_sets(sample, vocabulary), "line", "left")
        .select("line", F.coalesce("ngrams", F.array()).alias("ngrams"))
        .withColumn("templates", evaluate_once(templates))
        .filter(_max_template_similarity(F.col("ngrams"), F.col("templates")) < 0.5)
    )
    line_index = F.row_number().over(Window.orderBy("line")) - 1
    return materialize(
        negatives.select(line_index.alias("number"), "ngrams"), "background"
    )


def _build_training_examples(
    seed_examples: DataFrame, background: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Augment the seed examples with word dropout and add the background lines as negatives.

    About half of the augmented examples are also mixed with the n-grams of a background line.
    """
    example_id = F.col("example")

    def should_keep_word(_: Column, position: Column) -> Column:
        return (
            F.pmod(F.xxhash64(example_id, position), F.lit(100))
            >= _WORD_DROPOUT_PERCENT
        )

    variants = (
        seed_examples.withColumn("variant", explode_literals(range(_N_VARIANTS)))
        .withColumn("example", F.xxhash64("text", "variant"))
        .select("example", "label", F.filter("words", should_keep_word).alias("words"))
    )
    background_index = F.pmod(F.xxhash64(example_id), F.lit(2 * background.count() + 1))
    context_ngrams = F.coalesce("around", F.array())
    augmented = (
        _extract_ngram_sets(variants, vocabulary)
        .withColumn("number", background_index)
        .join(F.broadcast(background.toDF("number", "around")), "number", "left")
        .select(
            "example", "label", F.array_union("ngrams", context_ngrams).alias("ngrams")
        )
    )
    return augmented.union(background.select(F.xxhash64("number"), F.lit(0), "ngrams"))


def _unnormalized_probabilities(
    logits: Column, inverse_temperature: Column, unknown_bias: Column
) -> Column:
    """Return the softmax numerators after temperature scaling and biasing the unknown class."""

    def softmax_numerator(logit: Column, label: Column) -> Column:
        bias = F.when(label == 0, unknown_bias).otherwise(0.0)
        return F.exp((logit - F.array_max(logits)) * inverse_temperature + bias)

    return F.transform(logits, softmax_numerator)


def _sum(array_col: str) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the inverse temperature and unknown bias to maximize held-out log-likelihood."""
    likelihood = F.greatest(F.col("odds")[F.col("label")] / _sum("odds"), F.lit(1e-12))
    best_params = (
        model._with_logits(held_out)
        .withColumn("sharpness", explode_literals(_INVERSE_TEMPERATURE_GRID))
        .withColumn("bias", explode_literals(_UNKNOWN_BIAS_GRID))
        .withColumn(
            "odds",
            _unnormalized_probabilities(
                F.col("logits"), F.col("sharpness"), F.col("bias")
            ),
        )
        .groupBy("sharpness", "bias")
        .agg(F.sum(F.log(likelihood)).alias("fit"))
        .orderBy(F.desc("fit"), "sharpness", "bias")
        .first()
    )
    return replace(
        model, sharpness=best_params.sharpness, unknown_bias=best_params.bias
    )
