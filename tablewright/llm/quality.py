"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches", KDD 2013.

Text is tokenized into words, punctuation runs and line breaks. Features are n-grams of the tokens and n-grams of their
shapes. A shape encodes the classes of a token's first and last characters and whether it repeats the previous token.
Shape features let the model detect all-caps text and repetition even in words that were not seen during training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import sample_labelled_docs
from tablewright.llm.words import (
    WHITE_SPACE,
    WordSpans,
    map_texts,
    mix64,
    rolling_hashes,
    to_numpy_rows,
)
from tablewright.plans.lineage import Snapshot, releasing_shuffles, temporary_snapshots

SEPARATOR, LINE_BREAK, PUNCTUATION, LOWER, UPPER, DIGIT, BEYOND_ASCII = range(7)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    class_checks = {
        BEYOND_ASCII: byte >= 0x80,
        LOWER: character.islower(),
        UPPER: character.isupper(),
        DIGIT: character.isdigit(),
        LINE_BREAK: character == b"\n",
        SEPARATOR: character in WHITE_SPACE,
    }
    return next(
        (byte_class for byte_class, matches in class_checks.items() if matches),
        PUNCTUATION,
    )


BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
TOKEN_KINDS = np.minimum(BYTE_CLASSES, LOWER).tobytes()


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that maps n-grams of up to ``longest`` tokens to ``2 ** bits`` features, plus a bias term."""

    longest: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def vectors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in CSR format: row offsets, feature indices and values.

        Each value is the square root of the n-gram's relative frequency in the text.
        """
        words = WordSpans(texts, TOKEN_KINDS)
        data = np.frombuffer(words.data, np.uint8)
        token_hashes = words.hashes()
        row_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
        shapes = (
            BYTE_CLASSES[data[words.starts]] << 4
            | BYTE_CLASSES[data[words.ends - 1]] << 1
        )
        shapes[1:] |= (token_hashes[1:] == token_hashes[:-1]) & (
            row_ids[1:] == row_ids[:-1]
        )

        keys = [np.arange(len(texts), dtype=np.uint64) << 32 | (self.size - 1)]
        for tokens in (token_hashes, mix64(shapes.astype(np.uint64))):
            for length in range(1, self.longest + 1):
                ngrams = rolling_hashes(tokens, length)
                start_row_ids = row_ids[: len(ngrams)]
                keys.append(
                    (start_row_ids << 32 | ngrams >> (64 - self.bits))[
                        start_row_ids == row_ids[length - 1 :]
                    ]
                )
        keys, counts = np.unique(
            np.concatenate(keys).view(np.int64), return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        values = np.sqrt(
            counts / np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
        )
        values[offsets[1:] - 1] = 1
        return offsets, keys.astype(np.int32), values


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with learning rate ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss from each feature's two accumulators."""
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(squared)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the two accumulator rows of ``state`` in place with one training example."""
        linear, squared = state[:, features]
        weights = self.weights(linear, squared)
        gradient = (sigmoid(weights @ values) - label) * values
        new_squared = squared + gradient**2
        state[:, features] = (
            linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(squared)) / self.alpha * weights,
            new_squared,
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the full, untruncated text. Null, empty and blank texts score 0.

        Identical texts get the same score regardless of ids or other columns. Empty input produces empty output.
        """
        return map_texts(text, self._score_block, "double")

    def _score_block(self, texts: list[bytes]) -> pa.Array:
        offsets, features, values = self.ngrams.vectors(texts)
        probabilities = sigmoid(
            np.add.reduceat(self.weights[features] * values, offsets[:-1])
        )
        return pa.array(probabilities * [bool(text.strip()) for text in texts])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    shard_examples: int = 2_500,
    passes: int = 3,
    ngrams: HashedNgrams = HashedNgrams(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a quality classifier on the texts of at most ``max_examples`` ids selected by ``sample_labelled_docs``.

    In each pass, shards of about ``shard_examples`` examples train in parallel from the same optimiser state, and their
    updates are averaged. Only the fixed-size state is collected to the driver. Duplicate rows count once. With no
    training examples, every non-blank text scores 0.5.
    """

    def vectorize(texts: list[bytes]) -> pa.Array:
        offsets, *columns = ngrams.vectors(texts)
        features, values = (
            pa.ListArray.from_arrays(offsets, column) for column in columns
        )
        return pa.record_batch(
            {"features": features, "values": values.cast(pa.list_(pa.float32()))}
        ).to_struct_array()

    vector = map_texts(
        F.col("text"), vectorize, "features array<int>, values array<float>"
    )
    sample = sample_labelled_docs(docs, labels, max_examples)
    state = np.zeros((2, ngrams.size))
    with releasing_shuffles(docs.sparkSession), temporary_snapshots():
        vectors = sample.select(
            F.xxhash64("doc_id", "text").alias("turn"), "label", vector.alias("vector")
        )
        examples = Snapshot(
            vectors.select("turn", "label", "vector.*"), size=F.count("*")
        )
        num_shards = max(math.ceil(examples.measures["size"] / shard_examples), 1)
        sharded = examples.rows.repartition(num_shards, "turn").sortWithinPartitions(
            "turn"
        )
        for _ in range(passes):
            deltas = sharded.mapInArrow(
                partial(_train_shard, ftrl, state),
                "feature int, linear double, squared double",
            )
            totals = (
                deltas.groupBy("feature")
                .agg(F.count("*"), F.sum("linear"), F.sum("squared"))
                .toArrow()
            )
            features, shard_counts, *delta_sums = (
                column.to_numpy() for column in totals.columns
            )
            state[:, features] += np.array(delta_sums) / shard_counts.max(initial=1)
    return QualityModel(ngrams, ftrl.weights(*state))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))


def _train_shard(
    ftrl: Ftrl, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state = start.copy()
    for batch in batches:
        for example in zip(
            to_numpy_rows(batch["features"]),
            to_numpy_rows(batch["values"]),
            batch["label"].to_pylist(),
        ):
            ftrl.learn(state, *example)
    updated_features = np.flatnonzero((state != start).any(axis=0)).astype(np.int32)
    linear, squared = (state - start)[:, updated_features]
    yield pa.record_batch(
        {"feature": updated_features, "linear": linear, "squared": squared}
    )
