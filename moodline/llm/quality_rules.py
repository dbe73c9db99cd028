"""Quality filtering by weak supervision.

Rules look at a document's statistics and vote for good (1) or bad (-1), or
abstain (0).  No rule has to pass: expectation-maximisation over how the rules
agree finds how accurate each of them is and how common good documents are, and
a document stays if the posterior probability that it is good is high enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.text_arrays import add_columns
from moodline.llm.text_stats import SCHEMA, text_counts


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and bad from ``bad`` on; abstains between the two."""

    name: str
    value: Column | str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.value) if isinstance(self.value, str) else self.value
        return F.when(value <= self.good, 1).when(value >= self.bad, -1).otherwise(0)


#: Shares are taken of words or letters, so that the length of a text does not matter.
RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 0.02, 0.1),
    Rule("punctuation", "n_marks / greatest(word_chars, 1)", 0.06, 0.12),
    Rule("capitals", "n_upper / greatest(n_letters, 1)", 0.1, 0.25),
    Rule("repeated_phrases", "n_repeat_words / greatest(n_words, 1)", 0.1, 0.3),
    Rule("repeated_words", "n_twins / greatest(n_words, 1)", 0.03, 0.1),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.1, 0.3),
    Rule("few_different_words", "1 - n_distinct_words / greatest(n_words, 1)", 0.6, 0.8),
    Rule("digits", "n_digits / greatest(word_chars, 1)", 0.05, 0.2),
)


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and each rule's chance of each vote on good and on bad ones."""

    good_share: float
    on_good: np.ndarray  # a row per rule: chance of -1, 0 and 1
    on_bad: np.ndarray

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for vote, good, bad in zip(votes, self.on_good, self.on_bad, strict=True):
            weight = [float(x) for x in np.log(good / bad)]
            odds = odds + F.when(vote < 0, weight[0]).when(vote > 0, weight[2]).otherwise(weight[1])
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, max_rounds: int = 500, tolerance: float = 1e-7) -> VoteModel:
    """Accuracies of rules by expectation-maximisation.

    ``patterns``: the different rows of votes; ``counts``: documents with each.
    It starts from the balance of the votes, which also settles which of the
    two classes is the good one.
    """
    counts = counts.astype(float)
    good = 1 / (1 + np.exp(-(patterns.sum(axis=1) - 0.5 * patterns.shape[1])))
    is_vote = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(max_rounds):
        share = (counts @ good + 1) / (counts.sum() + 2)
        chances = []
        for weight in (counts * good, counts * (1 - good)):
            seen = np.einsum("p,prv->rv", weight, is_vote) + 1
            chances.append(seen / seen.sum(axis=1, keepdims=True))
        log_odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", is_vote, np.log(chances[0] / chances[1]))
        new = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        moved, good = np.abs(new - good).max(initial=0), new
        if moved < tolerance:
            break
    return VoteModel(float(share), *chances)


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics that the rules read."""
    return add_columns(docs, lambda batch: {k: pa.array(v) for k, v in text_counts(batch.column("text")).items()}, SCHEMA)


def learn_rules(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> VoteModel:
    """The vote model of all documents: at most 3 ** len(rules) patterns reach the driver."""
    votes = [rule.vote().alias(f"v{i}") for i, rule in enumerate(rules)]
    seen = counted.select(*votes).groupBy(*[f"v{i}" for i in range(len(rules))]).count().collect()
    table = np.array([list(row) for row in seen], dtype=np.int64).reshape(-1, len(rules) + 1)
    return fit_votes(table[:, :-1], table[:, -1])


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_probability: float = 0.5, min_words: int = 50) -> DataFrame:
    """``docs`` with their statistics, ``quality_probability``, ``base_failed`` and ``kept``.

    ``base_failed`` holds for documents that are too short to judge (fewer than
    ``min_words`` words) or more than half repetition; they are never kept.
    Null and empty texts have no words and so fail it.  All other columns and
    rows of ``docs`` stay as they are.
    """
    model = learn_rules(with_counts(docs.select("text")), rules)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = with_counts(docs).withColumn("quality_probability", model.posterior([rule.vote() for rule in rules]))
    return judged.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_probability") >= min_probability)
    )
