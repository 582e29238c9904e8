"""Weak supervision for text quality: heuristic labelling functions and a label model.

No hand-labelled data is used. Each labelling function votes good or bad, or abstains. Their accuracies
are estimated from agreement on overlapping votes using expectation-maximisation (Dawid and Skene, 1979).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from policyrisk.llm.words import DIGIT, LOWER, STOP, SYMBOL, UPPER, Words

BAD, GOOD, ABSTAIN = 0, 1, 2

# Priors, weighted by a pseudo-count of PRIOR_TEXTS. Each labelling function targets one kind of defect,
# so it is assumed to detect a quarter of the bad texts and to rarely mislabel a good one.
PRIOR_ACCURACY = (0.25, 0.995)
PRIOR_GOOD_SHARE = 0.8
PRIOR_TEXTS = 4
MAX_ITERATIONS = 500

# Vocabulary size plateaus, so texts beyond this word count are not expected to have more distinct words.
BOOK_WORDS = 50_000


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad or good when ``measure`` reaches the ``bad`` or ``good`` threshold, respectively.

    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[Words], np.ndarray]
    bad: float
    good: float
    min_words: int

    def vote(self, words: Words) -> np.ndarray:
        """Return one vote per text."""
        normalized_score = (self.measure(words) - self.bad) / (self.good - self.bad)
        conditions = [
            words.per_text < self.min_words,
            normalized_score <= 0,
            normalized_score >= 1,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


def _plain_word_ratio(words: Words) -> np.ndarray:
    return words.share(words.kinds & (LOWER | DIGIT | SYMBOL) == LOWER)


def _uppercase_word_ratio(words: Words) -> np.ndarray:
    return words.share(words.kinds & (LOWER | UPPER) == UPPER)


def _vocabulary_growth(words: Words) -> np.ndarray:
    """Estimate the Heaps' law exponent, which unlike the type-token ratio barely depends on length."""
    return np.log(words.count(words.is_new).clip(1)) / np.log(
        words.per_text.clip(2, BOOK_WORDS)
    )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain words", _plain_word_ratio, bad=0.65, good=0.8, min_words=5
    ),
    LabellingFunction(
        "symbols",
        lambda w: w.share(w.kinds & SYMBOL != 0),
        bad=0.25,
        good=0.1,
        min_words=5,
    ),
    LabellingFunction(
        "no letters",
        lambda w: w.share(w.kinds & (LOWER | UPPER) == 0),
        bad=0.3,
        good=0.2,
        min_words=8,
    ),
    LabellingFunction(
        "capitals", _uppercase_word_ratio, bad=0.5, good=0.2, min_words=5
    ),
    LabellingFunction(
        "choppy sentences",
        lambda w: w.share(w.last == STOP),
        bad=0.6,
        good=0.3,
        min_words=12,
    ),
    LabellingFunction(
        "one word dominates", Words.top_share, bad=0.3, good=0.15, min_words=15
    ),
    LabellingFunction(
        "echoed words", lambda w: w.share(w.is_echo), bad=0.3, good=0.1, min_words=8
    ),
    LabellingFunction(
        "repeated phrases",
        lambda w: w.share(w.is_stale),
        bad=0.6,
        good=0.4,
        min_words=30,
    ),
    LabellingFunction(
        "poor vocabulary", _vocabulary_growth, bad=0.7, good=0.8, min_words=12
    ),
)


def compute_votes(words: Words, labellers: Sequence[LabellingFunction]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.column_stack([labeller.vote(words) for labeller in labellers]).astype(
        np.uint8
    )


@dataclass(frozen=True)
class LabelModel:
    """Holds the class prior for good texts and ``accuracy[true_label, labeller]``, excluding abstentions."""

    good_share: float
    accuracy: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model from distinct vote patterns and the number of texts with each pattern."""
        prior = np.array(PRIOR_ACCURACY)[:, None]
        model = cls(PRIOR_GOOD_SHARE, prior.repeat(votes.shape[1], axis=1))
        for _ in range(MAX_ITERATIONS):
            good_counts = counts * model.posterior(votes)
            class_counts = np.stack([counts - good_counts, good_counts])
            correct_counts = np.stack(
                [class_counts[label] @ (votes == label) for label in (BAD, GOOD)]
            )
            accuracy = (correct_counts + PRIOR_TEXTS * prior) / (
                class_counts @ (votes != ABSTAIN) + PRIOR_TEXTS
            )
            good_share = (good_counts.sum() + PRIOR_TEXTS * PRIOR_GOOD_SHARE) / (
                counts.sum() + PRIOR_TEXTS
            )
            delta = np.abs(accuracy - model.accuracy).max() + abs(
                good_share - model.good_share
            )
            model = cls(good_share, accuracy)
            if delta < 1e-9:
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a text is good."""
        return np.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        specificity, sensitivity = self.accuracy
        log_odds = (
            self.prior_log_odds
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
