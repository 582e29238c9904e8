"""A weakly supervised quality classifier that needs no hand-labelled text.

Heuristic labelling functions vote on every document, and only the count of each vote pattern is
collected. A label model maps a pattern to the probability that a document is good. These soft labels
train a logistic regression on hashed features, which also covers documents where the labellers abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from policyrisk.llm.rows import column
from policyrisk.llm.samples import hash_sample
from policyrisk.llm.texts import unflatten_bytes, map_texts
from policyrisk.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    sigmoid,
    compute_votes,
)
from policyrisk.llm.words import KIND_BITS, Words
from policyrisk.sources.scratch import materialize, scratch_scope

BUCKET_BITS = 16
TRAINING_DOCUMENTS = 10_000
TRAINING_FEATURES = 2**24
TRAINING_STEPS = 60_000
LEARNING_RATE = 4.0

# Short texts carry little evidence, so every text is smoothed with this many pseudo-words, which
# shrink its score towards the prior share of good texts.
NEUTRAL_WORDS = 8

# With three possible votes per labeller, this caps the number of vote patterns at 531,441.
MAX_LABELLING_FUNCTIONS = 12

# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the classifier's weight for each hash bucket."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        training_documents: int = TRAINING_DOCUMENTS,
        training_features: int = TRAINING_FEATURES,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit the label model on all documents, and the classifier on at most ``training_documents``.

        The sample takes the ids with the lowest hashes. Long texts have many non-zero features, so it
        also stops at the text that brings their total to ``training_features``, at 8 bytes each.

        Rows with the same id all count towards the label model, but yield one training example. Texts
        without words are skipped; a model trained only on those accepts every text that has words.
        """
        if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(f"Give from 1 to {MAX_LABELLING_FUNCTIONS} labellers.")
        label_model = LabelModel.fit(*_count_vote_patterns(docs, text, labellers))

        def build_examples(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            posterior = pa.array(label_model.posterior(compute_votes(words, labellers)))
            return pa.StructArray.from_arrays(
                [posterior, *_extract_features(words)], ["label", "buckets", "shares"]
            )

        projected = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
        sampled_docs = hash_sample(projected, "id", training_documents, seed)
        examples = map_texts(
            "text",
            build_examples,
            "label double, buckets array<int>, shares array<float>",
        )
        deduplicated = sampled_docs.groupBy("draw").agg(F.min("text").alias("text"))
        sample = deduplicated.select("draw", examples.alias("example")).select(
            "draw", "example.*"
        )
        return cls(
            label_model,
            _train(_limit_to_feature_budget(sample, training_features), seed),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        weights = self.weights
        prior_term = NEUTRAL_WORDS * self.labels.prior_log_odds

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            totals = np.bincount(
                words.text, weights[_hash_to_buckets(words)].sum(axis=0), len(texts)
            )
            log_odds = (totals + prior_term) / (words.per_text + NEUTRAL_WORDS)
            return pa.array(np.where(words.per_text > 0, sigmoid(log_odds), 0.0))

        return map_texts(text, score_batch, "double")

    def classify(
        self, docs: DataFrame, text: Column | str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add or replace ``quality_score`` and ``keep``, which is true for scores of at least ``threshold``."""
        scored = docs.withColumn("quality_score", self.score(text))
        return scored.withColumn("keep", col("quality_score") >= threshold)

    def keep_good(
        self, docs: DataFrame, text: Column | str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``classify`` would keep, without changing columns or shuffling."""
        return docs.filter(self.score(text) >= threshold)


def _count_vote_patterns(
    docs: DataFrame, text: str, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    def encode_votes(texts: pa.Array) -> pa.Array:
        votes = compute_votes(Words(texts), labellers)
        return unflatten_bytes(
            votes.ravel(), np.arange(len(texts) + 1) * len(labellers)
        ).cast(pa.binary())

    pattern_counts = (
        docs.select(map_texts(text, encode_votes, "binary").alias("votes"))
        .groupBy("votes")
        .count()
    )
    pattern_counts = pattern_counts.toArrow().sort_by("votes")
    votes = np.frombuffer(b"".join(pattern_counts["votes"].to_pylist()), np.uint8)
    return votes.reshape(-1, len(labellers)), pattern_counts["count"].to_numpy()


def _hash_to_buckets(words: Words) -> np.ndarray:
    """Hash four features per word: the word, its shape, its shape bigram and its repetition flags."""
    shape = (
        words.first.astype(np.int64) << KIND_BITS | words.kinds
    ) << KIND_BITS | words.last
    prev_shape = np.where(np.diff(words.text, prepend=-1) == 0, np.roll(shape, 1), 0)
    repetition = 2 * words.is_echo + words.is_stale
    features = np.stack(
        [words.hashes(), shape, prev_shape << 3 * KIND_BITS | shape, repetition]
    )
    namespaced = (features * len(features) + np.arange(len(features))[:, None]).view(
        np.uint64
    )
    return (namespaced * HASH_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _extract_features(words: Words) -> list[pa.ListArray]:
    """Return each text's sparse features: bucket indices and their counts divided by its word count."""
    keys, counts = np.unique(
        words.text << BUCKET_BITS | _hash_to_buckets(words), return_counts=True
    )
    text_indices, buckets = np.divmod(keys, 2**BUCKET_BITS)
    offsets = np.searchsorted(text_indices, np.arange(len(words.per_text) + 1))
    frequencies = counts / words.per_text[text_indices]
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (np.int32(buckets), np.float32(frequencies))
    ]


def _limit_to_feature_budget(sample: DataFrame, n_features: int) -> pa.Table:
    """Collect the examples with the lowest ``draw``, through the one that brings the total to ``n_features``."""
    with scratch_scope(sample.sparkSession):
        sample = materialize(sample)
        sizes = (
            sample.select("draw", size("buckets").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        cutoff_index = np.searchsorted(sizes["size"].to_numpy().cumsum(), n_features)
        if cutoff_index < len(sizes):
            sample = sample.filter(col("draw") <= sizes["draw"][cutoff_index].as_py())
        return sample.toArrow()


def _train(sample: pa.Table, seed: int) -> np.ndarray:
    """Fit a logistic regression on soft labels using SGD with a linearly decaying learning rate."""
    sample = sample.sort_by("draw")
    columns = (sample[name].to_numpy() for name in ("label", "buckets", "shares"))
    examples = [example for example in zip(*columns) if len(example[1])]
    weights = np.zeros(2**BUCKET_BITS)
    if examples:
        indices = np.random.default_rng(seed).permutation(TRAINING_STEPS) % len(
            examples
        )
        for index, rate in zip(indices, np.linspace(LEARNING_RATE, 0, TRAINING_STEPS)):
            label, buckets, values = examples[index]
            active_weights = weights.take(buckets)
            weights.put(
                buckets,
                active_weights
                + rate * (label - sigmoid(active_weights @ values)) * values,
            )
    return weights
