"""k-nearest-neighbour toxicity classifier that returns the nearest examples as evidence.

Similarity is exact TF-IDF cosine similarity. Over the full vocabulary it would mostly reflect topic
and language, since abuse is usually a few words in a long text, so the vectors are restricted to
terms that discriminate between the labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trendmood.llm.kernels.retrieval import (
    BlockMaxIndex,
    count_terms,
    compute_normalized_tfidf,
)
from trendmood.llm.kernels.texts import to_list_array
from trendmood.llm.rows import hash_sample, pack_with_row_id, unpack_records
from trendmood.session import limit_arrow_batch_size
from trendmood.workspace import materialize, scratch_scope

_MAX_TERMS = 2**16
_MAX_TERM_BYTES = 128
_TOP_TERMS_PER_EXAMPLE = 3
_MIN_RATE_RATIO = 4
_CALIBRATION_FOLDS = 5
_MAX_EVIDENCE_EXAMPLES = 3
_VOTES_SCHEMA = (
    "share double, terms array<string>, "
    "evidence array<struct<doc_id: bigint, cosine: double, toxic: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN toxicity classifier.

    `examples` broadcasts the index plus a document id, example count and toxic fraction for each
    distinct vector. `calibration` holds the coefficients for `_calibration_features`.
    """

    vocabulary: list[str]
    idf: np.ndarray
    examples: Broadcast
    n_neighbours: int
    base_rate: float
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score`, `predicted`, `terms` and `evidence` columns.

        The score is a probability computed only from the full `text`, so no shuffle is needed and
        ids and duplicate rows have no effect. `predicted` is 1 for scores of at least 0.5.
        `evidence` lists the nearest examples with their cosine similarity and label. Null and empty
        texts score like any other text with no vocabulary terms, and have no evidence.
        """
        limit_arrow_batch_size(docs.sparkSession)
        votes = self._votes(_term_vector(self.vocabulary, F.col("text"))).alias("votes")
        log_odds = sum(
            map(mul, _calibration_features(F.col("votes")), self.calibration)
        )
        score = 1 / (1 + F.exp(-log_odds))
        return unpack_records(
            docs.select(F.struct("*").alias("record"), votes),
            score=score,
            predicted=(score >= 0.5).cast("int"),
            terms=F.col("votes.terms"),
            evidence=F.col("votes.evidence"),
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, leaving the remaining rows unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("original")))
        return scored.where(F.col("predicted") == 0).select("original.*")

    def _votes(self, vector: Column) -> Column:
        """Compute the toxic `share` of the k-NN vote, weighted by squared cosine similarity.

        The base rate acts as a prior with weight 1, which limits the influence of few or distant
        neighbours. Examples with identical vectors split whatever remains of the k votes.
        """
        vocabulary = self.vocabulary
        idf = self.idf
        examples = self.examples
        k, base_rate = self.n_neighbours, self.base_rate
        result_type = to_arrow_type(DataType.fromDDL(_VOTES_SCHEMA))

        @F.arrow_udf(_VOTES_SCHEMA)
        def compute_votes(vectors: pa.Array) -> pa.Array:
            postings, doc_ids, example_counts, labels = examples.value
            index = BlockMaxIndex(*postings)
            entries = vectors.flatten()
            row_indices = pc.list_parent_indices(vectors).to_numpy()
            terms = entries.field(0).to_numpy()
            weights = compute_normalized_tfidf(
                row_indices, entries.field(1).to_numpy(), idf[terms]
            )
            votes = [(base_rate, [], [])] * len(vectors)
            for row_index, start, length in zip(
                *np.unique(row_indices, True, return_counts=True)
            ):
                row_slice = slice(start, start + length)
                neighbours, cosines = index.nearest(
                    terms[row_slice], weights[row_slice], k
                )
                vote_weights = (
                    np.diff(
                        np.minimum(example_counts[neighbours].cumsum(), k), prepend=0
                    )
                    * cosines**2
                )
                toxic_share = (vote_weights @ labels[neighbours] + base_rate) / (
                    vote_weights.sum() + 1
                )
                evidence = list(
                    zip(
                        doc_ids[neighbours[:_MAX_EVIDENCE_EXAMPLES]],
                        cosines,
                        labels[neighbours],
                    )
                )
                votes[row_index] = (
                    toxic_share,
                    [vocabulary[term] for term in terms[row_slice]],
                    evidence,
                )
            return pa.array(votes, result_type)

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
        return compute_votes.asNondeterministic()(vector)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 200_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs`, using `labels` with `doc_id` and `toxic` (0 or 1) columns.

    Document frequencies are computed over all `docs`. At most `max_examples` labelled documents are
    sampled, and the index is capped at `max_postings` postings to bound the broadcast size. One
    fifth of the sample is held out for calibration.

    Null ids and labels are ignored. Identical texts are deduplicated into one example, which is
    toxic if any copy is. With no examples, every text scores 0.25 and none is rejected.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        rows = pack_with_row_id(docs.select("doc_id", "text")).select(
            "row_id", "record.*"
        )
        examples = materialize(_sample_examples(rows, labels, max_examples), "examples")
        training = examples.where(~F.col("calibrates"))
        n_examples, n_toxic = training.agg(F.count("*"), F.count_if("toxic")).first()
        texts = rows.select("row_id", "text").join(F.broadcast(training), "row_id")
        vocabulary = _select_discriminative_terms(texts, n_examples, n_toxic)

        vectors = rows.select(
            "row_id", _term_vector(vocabulary, F.col("text")).alias("vector")
        )
        vectors = materialize(vectors, "term-vectors")
        idf = _compute_idf(vectors, len(vocabulary))
        labelled = vectors.join(F.broadcast(examples), "row_id")
        broadcast_index = _build_index(
            labelled.where(~F.col("calibrates")), idf, max_postings
        )
        base_rate = (n_toxic + 0.25) / (n_examples + 1)
        model = ToxicityModel(vocabulary, idf, broadcast_index, n_neighbours, base_rate)

        holdout = labelled.where("calibrates").withColumn(
            "votes", model._votes(F.col("vector"))
        )
        holdout = holdout.select(
            "toxic", *_calibration_features(F.col("votes"))
        ).collect()
    holdout = np.array(sorted(holdout), float).reshape(-1, 1 + len(model.calibration))
    return replace(model, calibration=fit_calibration(holdout[:, 1:], holdout[:, 0]))


def _calibration_features(votes: Column) -> list[Column]:
    """Return the vote's log-odds, log term count (lost in cosine similarity) and an intercept."""
    return [
        F.log(votes.share / (1 - votes.share)),
        F.log1p(F.size(votes.terms)),
        F.lit(1.0),
    ]


def fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit coefficients mapping `features` to calibrated log-odds. The first is the raw log-odds.

    This is logistic regression, L2-regularised towards the identity calibration, which dominates on
    small samples. Each step minimises a quadratic upper bound of the loss, so it cannot overshoot.
    """
    penalty = np.eye(features.shape[1])
    weights = prior_weights = penalty[0]
    for _ in range(2000):
        margins = np.maximum(np.abs(features @ weights), 1e-9)
        curvature = (
            features.T * (np.tanh(margins / 2) / (2 * margins))
        ) @ features + penalty
        prev_weights = weights
        weights = np.linalg.solve(
            curvature, features.T @ (is_toxic - 0.5) + prior_weights
        )
        if np.abs(weights - prev_weights).max() < 1e-5:
            break
    return tuple(weights.tolist())


def _sample_examples(
    rows: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = hash_sample(doc_labels, "doc_id", max_examples)
    return (
        rows.join(F.broadcast(doc_labels), "doc_id")
        .groupBy(F.xxhash64("text").alias("digest"))
        .agg(
            F.min("row_id").alias("row_id"),
            F.min("doc_id").alias("doc_id"),
            F.max("toxic").alias("toxic"),
        )
        .orderBy("digest")
        .limit(max_examples)
        .withColumn("calibrates", F.pmod("digest", F.lit(_CALIBRATION_FOLDS)) == 0)
    )


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int
) -> list[str]:
    """Select terms ranked in the top three of any toxic example, by descending G statistic.

    The association between term and label must be significant. On large samples even function words
    reach significance, so a term must also be over four times as common in toxic texts. The limit
    of three per example stops near-duplicates of a toxic text from flagging all of its words.
    """

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary, row_indices, terms, _ = count_terms(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
            terms_by_label = (terms[is_toxic], terms[~is_toxic])
            doc_freqs = (
                np.bincount(term_ids, minlength=len(vocabulary))
                for term_ids in terms_by_label
            )
            yield pa.record_batch([vocabulary, *doc_freqs], ["term", "toxic", "clean"])

    def deviance(toxic: Column, clean: Column) -> Column:
        parts = (
            F.when(n > 0, n * F.log((toxic + clean) / n)).otherwise(0)
            for n in (toxic, clean)
        )
        return 2 * sum(parts)

    n_clean = n_examples - n_toxic
    toxic, clean = F.col("toxic"), F.col("clean")
    residual_deviance = deviance(toxic, clean) + deviance(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = deviance(F.lit(n_toxic), F.lit(n_clean)) - residual_deviance
    top_terms = (
        examples.select("text", "toxic")
        .mapInArrow(count_terms_by_label, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(F.octet_length("term") <= _MAX_TERM_BYTES)
        .where(toxic * n_clean > _MIN_RATE_RATIO * clean * n_toxic)
        .where(g_statistic >= 2 * math.log(n_examples + 1))
        .orderBy(g_statistic.desc(), "term")
        .limit(_MAX_TERMS)
    )
    candidates = [row.term for row in top_terms.collect()]
    top_term_ids = F.slice(
        _term_vector(candidates, F.col("text")).term, 1, _TOP_TERMS_PER_EXAMPLE
    )
    selected_ids = examples.where("toxic").select(F.explode(top_term_ids)).distinct()
    return [candidates[term] for (term,) in sorted(selected_ids.collect())]


def _term_vector(vocabulary: list[str], text: Column) -> Column:
    """Convert text to a sparse vector of (vocabulary index, count) entries, sorted by index."""

    @F.arrow_udf("array<struct<term: int, count: int>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        _, row_indices, terms, counts = count_terms(
            texts, pa.array(vocabulary, pa.string())
        )
        entries = pa.StructArray.from_arrays([terms, counts], ["term", "count"])
        return to_list_array(np.bincount(row_indices, minlength=len(texts)), entries)

    return vectorize(text)


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    terms = vectors.select(F.explode("vector.term").alias("term"))
    n_docs = dict(terms.groupBy("term").count().collect())
    frequencies = np.array([n_docs.get(term, 0) for term in range(n_terms)])
    return 1 + np.log((1 + vectors.count()) / (1 + frequencies))


def _build_index(examples: DataFrame, idf: np.ndarray, max_postings: int) -> Broadcast:
    """Build and broadcast the block-max index over the distinct example vectors.

    Sorting by vector gives similar examples adjacent ids, which keeps the block bounds tight.
    """
    distinct_vectors = (
        examples.where(F.size("vector") > 0)
        .groupBy("vector")
        .agg(
            F.min("doc_id").cast("bigint").alias("doc_id"),
            F.count("*").alias("n"),
            F.avg(F.col("toxic").cast("int")).alias("toxic"),
            F.min("digest").alias("digest"),
        )
    )
    distinct_vectors = materialize(distinct_vectors, "example-vectors")
    sizes = distinct_vectors.select("digest", F.size("vector").alias("size"))
    n_postings = F.sum("size").over(Window.orderBy("digest"))
    within_limit = sizes.withColumn("n_postings", n_postings).where(
        F.col("n_postings") <= max_postings
    )
    table = (
        distinct_vectors.join(F.broadcast(within_limit), "digest", "semi")
        .orderBy("vector")
        .toArrow()
    )

    vectors = table["vector"].combine_chunks()
    row_indices = pc.list_parent_indices(vectors).to_numpy()
    terms, counts = (field.to_numpy() for field in vectors.flatten().flatten())
    index = BlockMaxIndex.build(
        row_indices,
        terms,
        compute_normalized_tfidf(row_indices, counts, idf[terms]),
        len(idf),
    )
    metadata = (table[name].to_numpy() for name in ("doc_id", "n", "toxic"))
    return examples.sparkSession.sparkContext.broadcast((tuple(index), *metadata))
