"""A supervised text classifier on subword embeddings (Joulin et al., 2017).

Each hashed word, word bigram and character n-gram has a learned embedding. A document is represented by the mean of
its feature embeddings and classified by a softmax layer. The model is trained with stochastic gradient descent on a
bounded sample of the labelled rows, has a fixed size, and scores all rows in one pass without a shuffle.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from stubatlas.llm.batches import to_bytes_and_offsets, map_slices
from stubatlas.llm.expressions import text_or_empty
from stubatlas.llm.sampling import sample_by_hash
from stubatlas.llm.sharing import PortableBroadcast
from stubatlas.llm.subwords import Subwords
from stubatlas.scaling.tasks import map_rows
from stubatlas.sources.storage import materialize

Example = tuple[np.ndarray, np.ndarray, int]
_MAX_WEIGHT = 8.0
# Score this many bytes of text at a time, since the features take about 50 times as much memory as the text.
_SCORING_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    buckets: int = 2**18
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    learning_rate: float = 2.0
    epochs: int = 5
    # Small samples get extra epochs to reach at least this many SGD steps.
    min_steps: int = 20_000
    # Labelled rows are sampled in id hash order until either limit is reached. Each distinct feature of a
    # document takes 8 bytes in the single task that trains the model.
    max_rows: int = 8_000
    max_features: int = 20_000_000


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class Classifier:
    # ``embeddings`` has one row per hash bucket; ``output`` has one row per class.
    embeddings: np.ndarray
    output: np.ndarray
    char_ngrams: tuple[int, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(class 1) for each text. The output layer is linear, so it is applied before mean pooling."""
        features = Subwords.of(texts, self.char_ngrams, len(self.embeddings))
        return _softmax(
            np.stack(
                [features.means(logits) for logits in self.output @ self.embeddings.T]
            )
        )[1]

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        broadcast_model = PortableBroadcast(spark, self)
        return map_slices(
            text_or_empty(text),
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
            _SCORING_SLICE_BYTES,
        )


def run_sgd(
    examples: list[Example], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output layer with SGD and linear learning rate decay.

    Each step uses one (buckets, feature weights, label) example.
    """
    rng = np.random.default_rng(0)
    dim = training.dimensions
    embeddings = rng.uniform(-1 / dim, 1 / dim, (training.buckets, dim)).astype(
        np.float32
    )
    # NumPy scatters rows several times faster when each row is viewed as a single element.
    row_view = embeddings.view(f"V{embeddings.strides[0]}")
    output = np.zeros((2, dim), np.float32)
    epochs = (
        max(training.epochs, math.ceil(training.min_steps / len(examples)))
        if examples
        else 0
    )
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        buckets, weights, label = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        error = _softmax(output @ doc_vector)
        error[label] -= 1
        error *= training.learning_rate * (1 - step / len(order))
        vectors -= np.dot(weights[:, None], (error @ output)[None])
        row_view.put(buckets, vectors.view(row_view.dtype))
        # Clip the weights, since contradictory labels could otherwise make both layers diverge.
        np.clip(
            output - np.outer(error, doc_vector), -_MAX_WEIGHT, _MAX_WEIGHT, out=output
        )
    return embeddings, output


def _serialize_features(
    training: TrainingConfig, text: str | None
) -> tuple[bytes, bytes]:
    buckets, weights = Subwords.of(
        pa.array([text], pa.string()), training.char_ngrams, training.buckets
    ).shares()
    return buckets.tobytes(), weights.tobytes()


def _fit(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on zero-copy views of the input batches, so the sample is held in memory only once."""

    def to_array_views(column: pa.Array, dtype: type) -> list[np.ndarray]:
        data, offsets = to_bytes_and_offsets(column)
        return [part.view(dtype) for part in np.split(data, offsets[1:-1])]

    examples, n_features = [], 0
    for labels, buckets, weights in (batch.columns for batch in batches):
        for example in zip(
            to_array_views(buckets, np.int32),
            to_array_views(weights, np.float32),
            labels.to_pylist(),
        ):
            if n_features < training.max_features:
                examples.append(example)
                n_features += len(example[0])
    if examples:
        yield pa.record_batch({"weights": [pickle.dumps(run_sgd(examples, training))]})


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Classifier:
    """Train a binary classifier on the full text of a sample of labelled rows, with limits set by ``training``.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Duplicate ids are
    deduplicated by taking the minimum label and text. With no training examples, the model scores every text 0.5.
    The result is independent of partitioning.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    targets = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    targets = (
        targets.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    labelled = materialize(targets.join(texts, "id", "left_semi"))
    sampled_labels = sample_by_hash(labelled, "id", training.max_rows, labelled.count())
    sample = texts.join(broadcast(sampled_labels), "id").repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "id"
    )
    sample = sample.groupBy("id", "label").agg(F.min("text").alias("text"))
    features = map_rows(
        sample,
        ["text"],
        partial(_serialize_features, training),
        "buckets binary, shares binary",
    )
    sorted_features = (
        features.repartition(1).sortWithinPartitions(xxhash64("id"), "id").drop("id")
    )
    fitted = sorted_features.mapInArrow(
        partial(_fit, training), "weights binary"
    ).collect()
    return Classifier(
        *(pickle.loads(fitted[0].weights) if fitted else run_sgd([], training)),
        training.char_ngrams,
    )


def score_documents(
    docs: DataFrame,
    classifier: Classifier,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability of label 1, computed from the full text alone.

    Null text is scored as an empty string. Returns one row per input row, including those with null or duplicate
    ids; empty input returns no rows. Other columns are ignored.
    """
    return docs.select(
        id_col, classifier.score(docs.sparkSession, text_col).alias("score")
    )


def filter_by_score(
    docs: DataFrame,
    classifier: Classifier,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(classifier.score(docs.sparkSession, text_col) >= min_score)
