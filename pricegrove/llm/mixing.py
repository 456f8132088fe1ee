"""Resample a corpus to target domain weights with soft domain membership, using only DataFrame operations.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior ``p`` over the domains. A
document of ``n`` tokens that is sampled at rate ``r`` is expected to add ``r * n * p[d]`` tokens to domain ``d``.
Projected gradient descent fits one bounded, non-negative rate per document so that those totals meet the targets.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.llm.corpus import (
    broadcast_if_small,
    documents,
    deduplicate_by_id,
    sample_per_label,
    words,
    materialize_table,
)
from pricegrove.operators.staging import checkpoint

# The classifier has one weight per domain and word bucket, so these two limits cap its broadcast size at 32 MiB.
MAX_DOMAINS = 64
WORD_BUCKETS = 1 << 16
UNKNOWN_DOMAIN = "unknown"

_SMOOTHING = 0.1
_STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling rates, with the available, target and expected token counts for each domain."""

    rates: DataFrame
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]


def fit_domain_mixture(
    df: DataFrame,
    labelled: DataFrame,
    domain_column: str = "domain",
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.7,
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    token_counts: DataFrame | None = None,
    examples_per_domain: int = 1000,
    tolerance: float = 1e-4,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Mixture:
    """Fit sampling rates that yield ``budget`` times the corpus's tokens, split across domains by ``weights``.

    ``labelled`` must have the id and text columns and ``domain_column``; the classifier is trained on at most
    ``examples_per_domain`` of its rows per domain. Without ``weights``, each domain is weighted by its size to the
    power of ``exponent``; a domain missing from ``weights`` has weight zero. Words count as tokens unless
    ``token_counts`` provides ``n_tokens`` by ``doc_id``. Targets that are infeasible under ``max_rate`` are met as
    closely as possible. A ``budget`` of None selects the largest budget for which no domain's target exceeds
    ``max_rate`` times its available tokens.

    The ``rates`` DataFrame has ``doc_id``, ``n_tokens``, the ``posterior`` map, the most likely ``domain`` (ties
    broken by name), ``rate`` and ``copies`` (the rate after unbiased stochastic rounding by a seeded hash of the id).

    Null or empty text has no tokens and a uniform posterior. Null labels are ignored; if there are no labels, all
    documents are assigned to the domain ``unknown``. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text.
    """
    if (budget is not None and budget <= 0) or max_rate <= 0:
        raise ValueError("The budget and the highest rate must be positive.")
    examples = documents(labelled, id_column, text_column, domain=domain_column)
    domains, classifier = _fit_classifier(
        sample_per_label(examples, "domain", examples_per_domain)
    )
    posteriors = _compute_posteriors(
        documents(df, id_column, text_column), classifier, len(domains)
    )
    if token_counts is not None:
        tokens_per_doc = token_counts.groupBy("doc_id").agg(
            F.max("n_tokens").alias("n_tokens")
        )
        posteriors = (
            posteriors.drop("n_tokens")
            .join(tokens_per_doc, "doc_id", "left")
            .fillna({"n_tokens": 0})
        )
    posteriors = materialize_table(posteriors, "domain-posteriors")

    available = _domain_totals(posteriors.withColumn("rate", F.lit(1.0)), len(domains))
    shares = (
        [size**exponent for size in available]
        if weights is None
        else _weights_in_domain_order(weights, domains)
    )
    if budget is None:
        budget = max_rate * _max_budget_without_repeats(available, shares)
    targets = [budget * sum(available) * share / (sum(shares) or 1) for share in shares]
    initial_rates = posteriors.withColumn("rate", F.lit(float(min(budget, max_rate))))
    fitted_rates, expected = _fit_rates(
        initial_rates, available, targets, max_rate, tolerance
    )

    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(
        1 << 53
    )
    rates = fitted_rates.select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(F.lit(domains), "p").alias("posterior"),
        F.element_at(
            F.lit(domains), F.expr("int(array_position(p, array_max(p)))")
        ).alias("domain"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).cast("int").alias("copies"),
    )
    return Mixture(
        rates,
        *(dict(zip(domains, totals)) for totals in (available, targets, expected)),
    )


def sample_mixture(
    df: DataFrame,
    rates: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the resampled corpus, repeating each document by its ``copies`` in ``rates`` and keeping all columns.

    Documents without a rate and rows with a null id are dropped. Duplicate ids are deduplicated by keeping the row
    with the maximum text.
    """
    copy_counts = broadcast_if_small(
        rates.where("copies > 0").select("doc_id", "copies")
    )
    deduplicated = deduplicate_by_id(df, id_column, [text_column])
    packed = deduplicated.select(
        F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    return (
        packed.join(copy_counts, "doc_id")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _weights_in_domain_order(
    weights: Mapping[str, float], domains: list[str]
) -> list[float]:
    if domains == [UNKNOWN_DOMAIN]:
        return [1.0]
    if (
        not set(weights) <= set(domains)
        or min(weights.values(), default=0) < 0
        or not sum(weights.values())
    ):
        raise ValueError(
            f"Expected non-negative weights, not all zero, for domains among {domains}."
        )
    return [weights.get(domain, 0.0) for domain in domains]


def _max_budget_without_repeats(available: list[float], shares: list[float]) -> float:
    """Return the minimum ratio of available share to target share, skipping empty domains, which no budget can fill."""
    ratios = (
        size / sum(available) * sum(shares) / share
        for size, share in zip(available, shares)
        if size and share
    )
    return min(ratios, default=1.0)


def _word_bucket(word_column: str) -> Column:
    return F.when(
        F.col(word_column).isNotNull(), F.hash(word_column).bitwiseAND(WORD_BUCKETS - 1)
    )


def _fit_classifier(examples: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the sorted domains and the per-domain log-likelihoods ``w0, w1, ...`` of each observed word ``bucket``."""
    occurrences = examples.select("domain", F.explode(words("text")).alias("word"))
    counts = checkpoint(
        occurrences.groupBy("domain", _word_bucket("word").alias("bucket")).count()
    )
    domain_sizes = dict(
        sorted(counts.groupBy("domain").sum("count").head(MAX_DOMAINS + 1))
    ) or {UNKNOWN_DOMAIN: 0}
    if len(domain_sizes) > MAX_DOMAINS:
        raise ValueError(f"The labelled table has more than {MAX_DOMAINS} domains.")

    def log_likelihood(domain: str) -> Column:
        bucket_count = F.sum(
            F.when(F.col("domain") == domain, F.col("count")).otherwise(0)
        )
        return F.log(
            (bucket_count + _SMOOTHING)
            / (domain_sizes[domain] + _SMOOTHING * WORD_BUCKETS)
        )

    weight_columns = (
        log_likelihood(domain).alias(f"w{i}") for i, domain in enumerate(domain_sizes)
    )
    return list(domain_sizes), counts.groupBy("bucket").agg(*weight_columns)


def _compute_posteriors(
    docs: DataFrame, classifier: DataFrame, num_domains: int
) -> DataFrame:
    """Compute ``n_tokens`` and the posterior ``p`` for each document. Word weights are aggregated map-side.

    Naive Bayes assumes that words are independent, so it is overconfident on long texts. Dividing the log-likelihood
    by the square root of the length preserves soft membership for mixed-domain documents.
    """
    occurrences = docs.select("doc_id", F.explode_outer(words("text")).alias("word"))
    word_weights = occurrences.select(
        "doc_id", _word_bucket("word").alias("bucket")
    ).join(F.broadcast(classifier), "bucket", "left")
    scale = F.sqrt(F.greatest(F.count("bucket"), F.lit(1)))
    logits = F.array(
        *(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) / scale for i in range(num_domains))
    )
    return (
        word_weights.groupBy("doc_id")
        .agg(F.count("bucket").alias("n_tokens"), logits.alias("evidence"))
        .withColumn(
            "odds", F.expr("transform(evidence, x -> exp(x - array_max(evidence)))")
        )
        .selectExpr(
            "doc_id",
            "n_tokens",
            "transform(odds, x -> x / aggregate(odds, 0D, (a, b) -> a + b)) AS p",
        )
    )


def _domain_totals(rates: DataFrame, num_domains: int) -> list[float]:
    totals = rates.agg(
        *(
            F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[i])
            for i in range(num_domains)
        )
    ).first()
    return [total or 0.0 for total in totals]


def _fit_rates(
    rates: DataFrame,
    available: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
) -> tuple[DataFrame, list[float]]:
    """Minimise the sum of ``(expected - target)² / available`` over the domains, with rates kept within bounds.

    Each step runs one aggregation that collects one value per domain; the rates stay on the executors. Dividing each
    document's gradient by its token count bounds the curvature by 1, so a unit step never overshoots. Iteration stops
    when the error, relative to the corpus size, is within ``tolerance`` or improves by less than a tenth of that.
    """
    steps, previous_error = 0, math.inf
    while True:
        expected = _domain_totals(rates, len(targets))
        residuals = [
            (total - target) / max(size, 1.0)
            for total, target, size in zip(expected, targets, available)
        ]
        error = math.sqrt(
            sum(size * residual**2 for size, residual in zip(available, residuals))
            / max(sum(available), 1.0)
        )
        if error <= tolerance or previous_error - error < tolerance / 10:
            return rates, expected
        gradient = sum(F.col("p")[i] * residual for i, residual in enumerate(residuals))
        rates = rates.withColumn(
            "rate",
            F.least(F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)),
        )
        steps, previous_error = steps + 1, error
        if steps % _STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint(rates)
