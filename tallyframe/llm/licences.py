"""Licence detection: logistic regression predicts each paragraph's licence family, and template matching confirms it.

Features are binary indicators for the unigrams and bigrams of the known notices. This keeps the feature space small
and gives a notice the same weight inside a long paragraph as on its own. No labelled data is required. Positive
examples are generated from the templates by word dropout and insertion into corpus paragraphs. The `unknown` class
is trained on plain corpus paragraphs, hard negatives and notices with the licence name removed. A held-out split
calibrates the temperature and the `unknown` bias. The scan is a single pass over all paragraphs, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    get,
    lit,
    octet_length,
    pmod,
    size,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.llm.arrays import Ragged, sizes_to_offsets
from tallyframe.llm.corpus import bounded_sample, text_or_empty
from tallyframe.llm.fitting import (
    calibration_loss,
    optimize_adam,
    fit_temperature,
    logit_gradient,
    softmax,
)
from tallyframe.llm.licence_notices import HARD_NEGATIVES, PHRASES, notice_templates
from tallyframe.llm.words import to_utf8_bytes, encode_words, folded, slice_by_size

UNKNOWN = "unknown"
VARIANTS_PER_SENTENCE = 10
WORD_DROPOUT = 0.05
# Bounds the training sample size in bytes. Longer paragraphs are still scanned, but are not used for training.
MAX_EXAMPLE_BYTES = 4000
TRAINING_STEPS = 800
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-5
CALIBRATION_STRIDE = 5
PARAGRAPHS_PER_BATCH = 2048
NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "probability": pa.float64(),
            "family": pa.string(),
            "paragraph": pa.int32(),
            "similarity": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)


class Templates:
    """Known licence notices, whose indexed unigrams and bigrams define the entire feature space."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.families = [UNKNOWN, *notices]
        self.texts = [
            _normalize_text(text.encode())
            for texts in notices.values()
            for text in texts
        ]
        self.classes = np.repeat(
            np.arange(1, len(self.families)), [len(texts) for texts in notices.values()]
        )
        vocabulary = sorted({word for text in self.texts for word in text.split()})
        self._words = {
            word: word_id for word_id, word in enumerate(vocabulary, start=1)
        }

        word_ids, next_ids = self._numbered(self.texts)
        self._pairs = np.zeros((len(vocabulary) + 1,) * 2, np.int32)
        self._pairs[word_ids.values[next_ids > 0], next_ids[next_ids > 0]] = 1
        self.feature_count = len(self._pairs) + self._pairs.sum()
        self._pairs[self._pairs > 0] = np.arange(len(self._pairs), self.feature_count)
        self._own_features = self.features(self.texts)

    def _numbered(self, paragraphs: list[bytes]) -> tuple[Ragged, np.ndarray]:
        """Return the id of each word and of the next word. 0 means out of vocabulary or end of paragraph."""
        word_ids = encode_words(paragraphs, defaultdict(int, self._words).__getitem__)
        next_ids = np.append(word_ids.values, np.uint64(0))
        next_ids[word_ids.bounds] = 0
        return Ragged(word_ids.values.view(np.int64), word_ids.bounds), next_ids[
            1:
        ].view(np.int64)

    def features(self, paragraphs: list[bytes]) -> Ragged:
        """Return the distinct feature ids of each paragraph."""
        word_ids, next_ids = self._numbered(paragraphs)
        feature_ids = np.stack(
            [word_ids.values, self._pairs[word_ids.values, next_ids]], axis=1
        )
        flat_indices = np.sort(
            (word_ids.owners[:, None] * self.feature_count + feature_ids)[
                feature_ids > 0
            ]
        )
        paragraph_ids, feature_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.feature_count
        )
        return Ragged(
            feature_ids, np.searchsorted(paragraph_ids, np.arange(len(word_ids) + 1))
        )

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return the fraction of each template's unigrams and bigrams present in a paragraph's `features`."""
        present = np.zeros(self.feature_count, bool)
        present[features] = True
        return (
            self._own_features.sums(present[self._own_features.values])
            / self._own_features.sizes
        )


@dataclass(frozen=True)
class LicenceModel:
    """Model fitted by `train_licence_model`. It is serialised with the tasks, and the templates determine its size."""

    templates: Templates
    weights: np.ndarray
    bias: np.ndarray
    min_similarity: float

    def logits(self, features: Ragged) -> np.ndarray:
        return features.sums(self.weights[features.values]) + self.bias

    def notices(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return each text's paragraphs with a probability above 0.5 of declaring a licence, as `NOTICES_TYPE`."""
        split_texts = [_normalize_text(text).split(b"\n") for text in texts]
        paragraphs = [part for parts in split_texts for part in parts]
        offsets = sizes_to_offsets(list(map(len, split_texts)))
        results = [[] for _ in texts]
        for start in range(0, len(paragraphs), PARAGRAPHS_PER_BATCH):
            features = self.templates.features(
                paragraphs[start : start + PARAGRAPHS_PER_BATCH]
            )
            probs = softmax(self.logits(features))
            for row in np.flatnonzero(probs[:, 0] < 0.5):
                label = 1 + probs[row, 1:].argmax()
                text_idx = np.searchsorted(offsets, start + row, "right") - 1
                similarity = float(
                    self.templates.similarities(features[row])[
                        self.templates.classes == label
                    ].max()
                )
                prediction = (
                    probs[row, label],
                    self.templates.families[label],
                    start + row - offsets[text_idx],
                )
                results[text_idx].append(
                    (*prediction, similarity, similarity >= self.min_similarity)
                )
        return results


def train_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 3000,
    min_similarity: float = 0.8,
) -> LicenceModel:
    """Train the classifier on `notices` by family, using up to `max_paragraphs` from `docs` as negative examples.

    One candidate paragraph is taken per document, and sampling is hash-based, so it is deterministic. Paragraphs
    that match a template are excluded. A prediction is confirmed if the paragraph's similarity to a template of the
    predicted family is at least `min_similarity`.
    """
    templates = Templates(notices or notice_templates())
    sampled = _sample_paragraphs(docs, max_paragraphs)
    max_similarities = (
        templates.similarities(features).max()
        for features in templates.features(sampled)
    )
    negatives = [
        paragraph
        for paragraph, similarity in zip(sampled, max_similarities)
        if similarity < min_similarity
    ]
    paragraphs, labels = zip(*_generate_examples(templates, negatives))
    features, labels = templates.features(list(paragraphs)), np.array(labels)

    shape = templates.feature_count, len(templates.families)
    model = LicenceModel(templates, np.zeros(shape), np.zeros(shape[1]), min_similarity)

    def compute_gradients(batch_indices: np.ndarray) -> list[np.ndarray]:
        batch = features.take(batch_indices)
        logit_grad = logit_gradient(model.logits(batch), labels[batch_indices])
        weight_grad = WEIGHT_DECAY * model.weights
        flat_indices = batch.values[:, None] * shape[1] + np.arange(shape[1])
        np.add.at(
            weight_grad.ravel(), flat_indices.ravel(), logit_grad[batch.owners].ravel()
        )
        return [weight_grad, logit_grad.sum(axis=0)]

    held_out = np.arange(len(labels)) % CALIBRATION_STRIDE == 0
    optimize_adam(
        [model.weights, model.bias],
        compute_gradients,
        np.flatnonzero(~held_out),
        TRAINING_STEPS,
        LEARNING_RATE,
    )
    return _calibrate(model, features.take(np.flatnonzero(held_out)), labels[held_out])


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Scan the full text of each document, treating each line as a paragraph, and add these columns:

    - `notices`: one entry per paragraph predicted to declare a licence, with the `family`, its `probability`, the
      zero-based paragraph index, the `similarity` to the family's closest template and a `confirmed` flag;
    - `licences`: the confirmed families, sorted;
    - `licence` and `probability`: the most probable confirmed notice (ties go to the family that sorts last), or
      `unknown` and null if there is none.

    Null and empty texts have no notices, and identical texts get identical results. All rows and columns are
    preserved, except that existing columns with these four names are overwritten. Empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(NOTICES_TYPE))
    def detect_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                notices
                for chunk in slice_by_size(texts)
                for notices in model.notices(to_utf8_bytes(texts[chunk]))
            ],
            NOTICES_TYPE,
        )

    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return docs.withColumn("notices", detect_notices(text_or_empty())).withColumns(
        {
            "licences": array_sort(array_distinct(confirmed["family"])),
            "licence": coalesce(array_max(confirmed)["family"], lit(UNKNOWN)),
            "probability": array_max(confirmed)["probability"],
        }
    )


def _normalize_text(text: bytes) -> bytes:
    return folded(text).replace(b"licenc", b"licens")


def _sample_paragraphs(docs: DataFrame, max_paragraphs: int) -> list[bytes]:
    split_docs = docs.select(
        xxhash64(text_or_empty()).alias("draw"),
        split(text_or_empty(), "\n").alias("parts"),
    )
    candidates = split_docs.select(
        "draw", get("parts", pmod("draw", size("parts")).cast("int")).alias("paragraph")
    )
    eligible = candidates.where(octet_length("paragraph") <= MAX_EXAMPLE_BYTES)
    sample = (
        bounded_sample(eligible, max_paragraphs, docs.count()).toArrow().sort_by("draw")
    )
    return [
        _normalize_text(paragraph) for paragraph in to_utf8_bytes(sample["paragraph"])
    ]


def _generate_examples(
    templates: Templates, negatives: list[bytes]
) -> Iterator[tuple[bytes, int]]:
    """Yield (paragraph, label) pairs. Sentences get word dropout, and about half are embedded in a corpus paragraph."""
    rng = Random(0)
    hard_negatives = [
        _normalize_text(text.encode())
        for text in [
            *HARD_NEGATIVES,
            *(phrase.format("? license") for phrase in PHRASES),
        ]
    ]
    for sentence, label in [
        *zip(templates.texts, templates.classes),
        *((text, 0) for text in hard_negatives * 4),
    ]:
        for _ in range(VARIANTS_PER_SENTENCE):
            retained_words = [
                word for word in sentence.split() if rng.random() > WORD_DROPOUT
            ]
            context = (
                rng.choice(negatives).split()
                if negatives and rng.random() < 0.5
                else []
            )
            insert_at = rng.randint(0, len(context))
            yield b" ".join(
                context[:insert_at] + retained_words + context[insert_at:]
            ), label
    # Add each vocabulary word as a negative example, since a single word never declares a licence.
    yield from (
        (word, 0)
        for word in sorted({word for text in templates.texts for word in text.split()})
        * 2
    )
    yield from ((paragraph, 0) for paragraph in negatives)


def _calibrate(
    model: LicenceModel, features: Ragged, labels: np.ndarray
) -> LicenceModel:
    """Fit a temperature, then an offset for the `unknown` logit, and apply both to the model parameters."""
    logits = model.logits(features)
    temperature = fit_temperature(logits, labels)
    offsets = np.linspace(-3, 3, 25)[:, None] * np.eye(len(model.bias))[0]
    best_offset = min(
        offsets,
        key=lambda offset: calibration_loss(logits / temperature + offset, labels),
    )
    return replace(
        model,
        weights=model.weights / temperature,
        bias=model.bias / temperature + best_offset,
    )
