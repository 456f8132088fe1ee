"""Score document quality with weak supervision, using only DataFrame operations.

Heuristic labeling rules vote for or against a document, or abstain. No ground truth is needed: expectation-
maximisation estimates each rule's reliability from the agreement between rules (Dawid and Skene, 1979). Documents
are scored by their posterior probability of being good, so one failed rule does not automatically reject a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.llm.corpus import documents, words, materialize_table

# There are at most 3 ** MAX_RULES distinct vote patterns, which bounds the rows collected to the driver for fitting.
MAX_RULES = 11

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with be as by this at are have "
    "der die und den von zu das mit sich des auf für ist im nicht dem ein eine "
    "de la le et les en un du une que est pour qui dans au sur par pas "
    "el y los se del las por con no una para su es"
).split()


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function that votes -1 if ``bad`` is true, else 1 if ``good`` is true, and otherwise abstains (0).

    Both are SQL predicates on the columns returned by :func:`text_statistics`.
    """

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


DEFAULT_RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.05 * n_words"),
    LabelingRule(
        "shouting",
        "n_shouted_words > 0.3 * n_words",
        "n_shouted_words <= 0.1 * n_words",
    ),
    LabelingRule(
        "punctuation_runs",
        "n_punctuation_runs > 0.1 * n_words",
        "n_punctuation_runs <= 0.05 * n_words",
    ),
    LabelingRule(
        "irregular_words",
        "n_irregular_words > 0.3 * n_words",
        "n_irregular_words <= 0.2 * n_words",
    ),
    LabelingRule(
        "stop_words",
        "n_stop_words NOT BETWEEN 0.05 * n_words AND 0.7 * n_words",
        "n_stop_words >= 0.1 * n_words",
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars <= 8 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.2 * n_lines"
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words <= 0.4 * n_words",
    ),
    LabelingRule(
        "stutter",
        "n_stuttered_words > 0.15 * n_words",
        "n_stuttered_words <= 0.1 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where ``prior`` is the fraction of good documents.

    ``votes[c, r, v + 1]`` is the probability that rule ``r`` votes ``v`` given class ``c`` (0 is bad, 1 is good).
    """

    rules: Sequence[LabelingRule]
    prior: float
    votes: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.votes * np.array([1 - self.prior, self.prior])[:, None, None]
        correct = joint[0, :, 0] + joint[1, :, 2]
        incorrect = joint[0, :, 2] + joint[1, :, 0]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        weights = np.log(self.votes[1] / self.votes[0]).tolist()
        log_likelihood_ratio = sum(
            F.get(F.lit(weight), votes[i] + 1) for i, weight in enumerate(weights)
        )
        return 1 / (1 + (1 - self.prior) / self.prior * F.exp(-log_likelihood_ratio))


def score_quality(
    df: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all documents, and return the scored documents and the model.

    The output has the :func:`text_statistics` columns, the rules' ``votes``, the posterior ``quality``,
    ``base_failed`` and ``kept``. Regardless of the votes, a document fails the base filter if it has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent of them are in repeated trigrams. Any other
    document is kept if its ``quality`` is at least ``min_probability``.

    For null or empty text, all counts are zero, all rules abstain and the base filter fails. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Expected 1 to {MAX_RULES} rules.")
    statistics = materialize_table(
        text_statistics(documents(df, id_column, text_column)), "text-statistics"
    )
    n_words = F.col("n_words")
    votes_df = statistics.withColumn(
        "votes",
        F.array(*(F.when(n_words > 0, rule.vote).otherwise(0) for rule in rules)),
    )
    model = fit_label_model(votes_df, rules)
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return (
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        ),
        model,
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[LabelingRule], max_steps: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation, after aggregating ``votes`` to one count per pattern in Spark.

    Pseudo-counts for each class assume that every rule is mostly correct. They determine which class is the good one
    and prevent a small or entirely clean corpus from being forced into two classes.
    """
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns], float)
    one_hot_votes = np.array([votes for votes, _ in patterns]).reshape(
        len(patterns), len(rules), 1
    ) == np.array([-1, 0, 1])
    pseudo_counts = np.array([[10.0, 2.0, 8.0], [1.0, 2.0, 17.0]])[:, None, :].repeat(
        len(rules), axis=1
    )
    vote_counts = pseudo_counts
    p_good = np.zeros(len(patterns))
    for _ in range(max_steps):
        class_sizes = vote_counts[:, 0].sum(axis=1)
        model = LabelModel(
            rules,
            float(class_sizes[1] / class_sizes.sum()),
            vote_counts / class_sizes[:, None, None],
        )
        log_odds = np.log(class_sizes[1] / class_sizes[0]) + (
            one_hot_votes * np.log(model.votes[1] / model.votes[0])
        ).sum(axis=(1, 2))
        previous_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.allclose(p_good, previous_p_good, rtol=0, atol=1e-9):
            break
        vote_counts = pseudo_counts + np.tensordot(
            np.stack([1 - p_good, p_good]) * counts, one_hot_votes, 1
        )
    return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the labeling rules, row by row. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters among ``#*$%&|<>``);
    * ``n_lines`` (non-blank lines) and ``n_dup_lines`` (duplicates of an earlier line);
    * ``n_repeat_words``: words covered by a trigram that occurs more than once;
    * ``n_stuttered_words`` (equal to the previous word), ``n_stop_words``, ``n_shouted_words`` (uppercase runs);
    * ``n_irregular_words``: words containing anything other than letters and single sentence punctuation marks;
    * ``n_punctuation_runs``: runs of two or more ASCII punctuation marks.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    tokenized = docs.select(
        "doc_id", "text", words("text").alias("words"), lines.alias("lines")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_lines": F.size("lines"),
        "n_stuttered_words": F.size(
            F.filter("words", lambda word, i: word == F.get("words", i - 1))
        ),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_shouted_words": _count_matches(r"\p{Lu}{2,}"),
        "n_irregular_words": _count_matches(
            r"(?:[^a-z\s\p{L}\p{M}.,;:!?'\"()\-]|[!?]{2})\S*"
        ),
        "n_punctuation_runs": _count_matches(r"\p{Punct}{2,}"),
    }
    return _add_repeated_trigrams(tokenized).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_matches(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def _add_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of repeated trigrams, in O(n log n) time for a text of n words.

    Each trigram is packed into one integer key: its hash, with its position in the low bits. Sorting the keys makes
    equal trigrams adjacent, and neighbours with equal hashes are then compared word by word.
    """
    n_words, mask = F.size("words"), F.col("mask")

    def trigram_key(position: Column) -> Column:
        return (
            F.xxhash64(
                *(F.get("words", position + offset) for offset in range(3))
            ).bitwiseOR(mask)
            - mask
            + position
        )

    def position_at(rank: Column) -> Column:
        return F.get("keys", rank).bitwiseAND(mask).cast("int")

    def equals_next(rank: Column) -> Column:
        same_hash = F.get("keys", rank).bitwiseOR(mask) == F.get(
            "keys", rank + 1
        ).bitwiseOR(mask)
        return same_hash & (
            F.slice("words", position_at(rank) + 1, 3)
            == F.slice("words", position_at(rank + 1) + 1, 3)
        )

    starts = F.concat(
        F.transform("twins", position_at),
        F.transform("twins", lambda rank: position_at(rank + 1)),
    )
    return (
        tokenized.withColumn(
            "mask", F.expr("shiftleft(1L, length(bin(size(words)))) - 1")
        )
        .withColumn(
            "keys",
            F.when(
                n_words > 3,
                F.sort_array(
                    F.transform(F.sequence(F.lit(0), n_words - 3), trigram_key)
                ),
            ),
        )
        .withColumn(
            "twins",
            F.when(
                n_words > 3, F.filter(F.sequence(F.lit(0), n_words - 4), equals_next)
            ),
        )
        .withColumn("repeats", F.coalesce(F.sort_array(starts), F.array()))
    )


def _count_covered_words(starts: Column) -> Column:
    covered_lengths = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
    )
    return F.aggregate(covered_lengths, F.lit(0), lambda acc, x: acc + x)
