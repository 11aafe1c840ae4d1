"""Text quality classifier: pooled random-indexing word vectors, a two-layer network and temperature scaling.

Word vectors are learnt unsupervised from the whole corpus. The network is trained on a bounded sample of the
labelled documents. Scoring is a single pass with no shuffle and depends only on the text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tallyframe.llm.arrays import Ragged
from tallyframe.llm.corpus import bounded_sample, text_or_empty
from tallyframe.llm.fitting import (
    optimize_adam,
    fit_temperature,
    logit_gradient,
    softmax,
)
from tallyframe.llm.word_vectors import learn_word_vectors, pool_word_vectors
from tallyframe.llm.words import WORD, to_utf8_bytes, slice_by_size

HIDDEN_UNITS = 32
TRAINING_STEPS = 2000
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.003
# Every Nth example is held out of training to calibrate the temperature.
CALIBRATION_STRIDE = 5
# Short texts are noisy, so shrink features towards the mean as if each text had this many extra average words.
AVERAGE_WORDS = 30


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and logits for labels 0 and 1."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled inputs, hidden activations and logits for `features` from `pool_word_vectors`."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        means = features[:, :-1]
        word_counts = features[:, -1:]
        inputs = (
            (means - self.centre)
            / self.spread
            * word_counts
            / (word_counts + AVERAGE_WORDS)
        )
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return (
            inputs,
            hidden,
            (hidden @ output_weights + output_bias) / self.temperature,
        )


@dataclass(frozen=True)
class QualityModel:
    """Model fitted by `train_quality_model`. It is serialised with the tasks and has a fixed size of a few megabytes."""

    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability that `text` has label 1. Null texts and texts without words score 0."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            features = _pooled_features(texts, self.vectors)
            *_, logits = self.network.forward(features)
            return pa.array(softmax(logits)[:, 1] * (features[:, -1] > 0))

        return predict_quality(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Learn word vectors from all `docs` and train the network on at most `max_examples` labelled documents.

    `labels` has columns `doc_id` and `quality` (0 or 1). Sampling is hash-based, so it is deterministic. Labels that
    are null, conflicting or have no matching text with words are ignored, and duplicate rows count once. If there
    are no training examples, every text with words scores 0.5.
    """
    vectors = learn_word_vectors(docs)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = _pooled_features(texts, vectors)
        return Ragged(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        ).to_arrow()

    quality = col("quality").cast("int")
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(avg(quality).alias("label"))
        .where(col("label").isin(0, 1))
    )
    sampled_labels = bounded_sample(
        valid_labels.withColumn("draw", xxhash64("doc_id")),
        max_examples,
        labels.count(),
    )
    texts = docs.select("doc_id", text_or_empty()).where(col("text").rlike(WORD))
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        xxhash64("doc_id", "text").alias("draw"),
        col("label").cast("int"),
        extract_features("text").alias("features"),
    )
    sample = (
        examples.distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
        .sort_by("draw")
    )
    features = Ragged.from_arrow(sample["features"]).values.reshape(
        len(sample), vectors.shape[1] + 2
    )
    return QualityModel(vectors, fit_network(features, sample["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` for each document's full text and a `predicted` label, which is 1 if the score is >= 0.5.

    Null and empty texts score 0, and identical texts get the same score. All rows and columns are preserved, except
    that existing columns with these two names are overwritten. Empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, unchanged."""
    return docs.where(model.score(text_or_empty()) >= min_score)


def _pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    features = np.empty((len(texts), vectors.shape[1] + 2))
    for chunk in slice_by_size(texts):
        features[chunk] = pool_word_vectors(to_utf8_bytes(texts[chunk]), vectors)
    return features


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network and calibrate its temperature on a held-out split."""
    means = features[:, :-1]
    input_dim = features.shape[1] - 1
    rng = np.random.default_rng(0)
    hidden_weights = rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_UNITS))
    output_weights = np.zeros((HIDDEN_UNITS, 2))
    layers = [hidden_weights, np.zeros(HIDDEN_UNITS), output_weights, np.zeros(2)]
    if not len(labels):
        return Network(np.zeros(input_dim), np.ones(input_dim), layers)
    network = Network(means.mean(axis=0), means.std(axis=0).clip(min=1e-3), layers)

    def compute_gradients(batch_indices: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = network.forward(features[batch_indices])
        logit_grad = logit_gradient(logits, labels[batch_indices])
        hidden_grad = logit_grad @ output_weights.T * (hidden > 0)
        return [
            inputs.T @ hidden_grad + WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + WEIGHT_DECAY * output_weights,
            logit_grad.sum(axis=0),
        ]

    label_order = np.argsort(labels, kind="stable")
    held_out = label_order[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    optimize_adam(
        layers,
        compute_gradients,
        np.setdiff1d(label_order, held_out),
        TRAINING_STEPS,
        LEARNING_RATE,
    )
    *_, logits = network.forward(features[held_out])
    return replace(network, temperature=fit_temperature(logits, labels[held_out]))
