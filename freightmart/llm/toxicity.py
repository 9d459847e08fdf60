"""Score text toxicity with a bidirectional gated recurrent network over word and character features.

Each text is split into overlapping word windows and gets its maximum window score, so surrounding clean text does not
dilute a toxic passage. Labels are per document, so training also backpropagates through the highest-scoring window. The
network is trained on a bounded sample; scoring covers every window of every text, without a shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.frames import aggregate, join_lookup
from freightmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    struct_array,
)
from freightmart.llm.corpus import TEXT_EXPR, apply_text_udf, with_struct_fields
from freightmart.llm.recurrent import Adam, Pass, Weights, init_weights, sigmoid
from freightmart.llm.shingles import compute_minhash_tokens, build_shingle_sets
from freightmart.llm.texts import Texts
from freightmart.llm.word_features import Bags, Words, select_vocabulary
from freightmart.sources.scratch import materialise, scratch_scope

TOXICITY_THRESHOLD = 0.5

_LOWERCASE_TEXT_EXPR = f"lower({TEXT_EXPR})"
_CHUNK_BYTES = 2 * 1024**2
_WINDOWS_PER_BATCH = 512
_EMBEDDING_LR_MULTIPLIER = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling limits and hyperparameters for the toxicity model.

    Training uses at most ``sample_documents`` full texts and ``sample_bytes`` bytes, split evenly between the classes.
    Texts larger than one eighth of the per-class byte budget are not sampled. Scoring has no such limit.
    """

    sample_documents: int = 4000
    sample_bytes: int = 8 * 1024**2
    window_words: int = 96
    stride_words: int = 72
    features: int = 2048
    embedding_size: int = 8
    units: int = 8
    steps: int = 160
    batch_documents: int = 48
    learning_rate: float = 0.03
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "The stride must be positive and leave no gap between windows."
            )


class Windows(NamedTuple):
    """Window starts and lengths, in words. The windows of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, word_offsets: np.ndarray, settings: ToxicitySettings) -> "Windows":
        """Build sliding windows that cover every word, with each text's last window aligned to its end."""
        word_counts = np.diff(word_offsets)
        last_start = np.maximum(word_counts - settings.window_words, 0)
        n_windows = (word_counts > 0) - (-last_start // settings.stride_words)
        relative_starts = np.minimum(
            concat_ranges(0, n_windows) * settings.stride_words,
            np.repeat(last_start, n_windows),
        )
        return cls(
            np.repeat(word_offsets[:-1], n_windows) + relative_starts,
            np.repeat(word_counts - last_start, n_windows),
            lengths_to_offsets(n_windows),
        )

    def grid(
        self, window_ids: np.ndarray | slice, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of the given windows, shaped (step, window), and a mask that is false for padding."""
        steps = np.arange(self.lengths[window_ids].max())[:, None]
        return (
            words.numbers.take(self.starts[window_ids] + steps, mode="clip"),
            steps < self.lengths[window_ids],
        )


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    vocabulary: pd.Index
    weights: Weights

    def score(self, texts: Texts) -> pa.StructArray:
        words = Words.of(texts)
        embeddings = Bags.of(words.distinct, self.vocabulary).embed(
            self.weights["embedding"]
        )
        windows = Windows.over(words.offsets, self.settings)
        logits = np.empty(len(windows.starts))
        length_order = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            window_ids = length_order[start : start + _WINDOWS_PER_BATCH]
            word_ids, mask = windows.grid(window_ids, words)
            logits[window_ids] = Pass(
                self.weights, embeddings.take(word_ids, axis=0).swapaxes(1, 2), mask
            ).logits
        return struct_array(
            score=reduce_segments(np.maximum, sigmoid(logits), windows.offsets),
            n_windows=np.diff(windows.offsets),
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the model on a sample of the documents that have a ``(doc_id, toxic)`` row in ``labels``.

    Sampling is by text hash, so it does not depend on partitioning. Null labels and ids are ignored, identical texts
    are deduplicated, and conflicting labels resolve to toxic. If either class has no examples, the model predicts a
    constant score, which exceeds 0.5 only if all examples are toxic.
    """
    valid_labels = labels.where("toxic IS NOT NULL").selectExpr(
        "doc_id", "int(toxic) > 0 AS toxic"
    )
    hashed_docs = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "octet_length(text) AS size", "text"
    )
    bytes_per_class, label_by_hash = settings.sample_bytes // 2, {}
    with scratch_scope(docs.sparkSession):
        valid_labels = materialise(
            aggregate(valid_labels, ["doc_id"], {"toxic": "max(toxic)"})
        )
        labelled_docs = join_lookup(
            hashed_docs.drop("text").where(
                f"size BETWEEN 1 AND {bytes_per_class // 8}"
            ),
            valid_labels,
            ["doc_id"],
        )
        distinct_docs = materialise(
            aggregate(
                labelled_docs,
                ["text_hash"],
                {"toxic": "max(toxic)", "size": "max(size)"},
            )
        )
        for label in (False, True):
            sorted_docs = distinct_docs.where(F.col("toxic") == label).orderBy(
                "text_hash"
            )
            candidates = sorted_docs.limit(settings.sample_documents // 2).toArrow()
            sampled_hashes = candidates["text_hash"].to_numpy()[
                np.cumsum(candidates["size"].to_numpy()) <= bytes_per_class
            ]
            label_by_hash |= dict.fromkeys(sampled_hashes.tolist(), label)
    sampled_docs = hashed_docs.where(
        f"text_hash IN ({', '.join(f'{key}L' for key in label_by_hash) or 'NULL'})"
    )
    sample = (
        aggregate(sampled_docs, ["text_hash"], {"text": f"min({_LOWERCASE_TEXT_EXPR})"})
        .toArrow()
        .sort_by("text_hash")
    )
    is_toxic = np.array(
        [label_by_hash[key] for key in sample["text_hash"].to_pylist()], bool
    )
    return fit_network(Texts.of(sample["text"]), is_toxic, settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``n_windows``, based only on the text. Null texts and texts without words score 0."""
    return with_struct_fields(docs, _score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.where(_score_column(model)["score"] < threshold)


def fit_network(
    texts: Texts, is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Train the network on texts that are already lowercased."""
    train_indices = _deduplicate_training_texts(texts, is_toxic)
    words = Words.of(texts.take(train_indices))
    is_toxic = is_toxic[train_indices]
    rng = np.random.default_rng(settings.seed)
    weights = init_weights(settings.embedding_size, settings.units, rng)
    if is_toxic.all() or not is_toxic.any():
        weights["embedding"] = np.zeros((0, settings.embedding_size), np.float32)
        weights["bias"] += np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
        return ToxicityModel(settings, pd.Index([], np.int64), weights)

    # Initialise one embedding dimension from count-based scores so the network can learn from a few dozen toxic examples.
    vocabulary, feature_scores = select_vocabulary(words, is_toxic, settings.features)
    weights["embedding"] = np.zeros(
        (len(vocabulary), settings.embedding_size), np.float32
    )
    weights["embedding"][:, 0] = feature_scores
    bags = Bags.of(words.distinct, vocabulary)
    windows = Windows.over(words.offsets, settings)
    optimiser = Adam(weights)
    toxic_count = max(settings.batch_documents // 4, 1)
    for step in range(settings.steps):
        toxic_indices = rng.choice(np.flatnonzero(is_toxic), toxic_count)
        batch = np.append(
            toxic_indices,
            rng.choice(
                np.flatnonzero(~is_toxic), settings.batch_documents - toxic_count
            ),
        )
        learning_rate = settings.learning_rate * min(1, 2 * (1 - step / settings.steps))
        gradients = _compute_gradients(
            weights, words, bags, windows, batch, is_toxic[batch]
        )
        # Use plain SGD for embeddings: Adam would give rare features updates as large as those of frequent ones.
        weights["embedding"] -= (
            _EMBEDDING_LR_MULTIPLIER * learning_rate * gradients.pop("embedding")
        )
        optimiser.step(gradients, learning_rate)
    return ToxicityModel(settings, vocabulary, weights)


def _compute_gradients(
    weights: Weights,
    words: Words,
    bags: Bags,
    windows: Windows,
    batch: np.ndarray,
    is_toxic: np.ndarray,
) -> Weights:
    """Compute the gradients of the cross-entropy loss on each text's highest-scoring window."""

    def forward(window_ids: np.ndarray, cache_activations: bool) -> tuple[Pass, Bags]:
        word_ids, mask = windows.grid(window_ids, words)
        input_bags = bags.take(word_ids.ravel())
        inputs = (
            input_bags.embed(weights["embedding"])
            .reshape(*word_ids.shape, -1)
            .swapaxes(1, 2)
        )
        return Pass(weights, inputs, mask, cache_activations), input_bags

    n_windows = np.diff(windows.offsets)[batch]
    window_ids = concat_ranges(windows.offsets[batch], n_windows)
    batch_offsets = lengths_to_offsets(n_windows)
    top_window_ids = window_ids[
        np.lexsort(
            (
                -forward(window_ids, False)[0].logits,
                offsets_to_segment_ids(batch_offsets),
            )
        )[batch_offsets[:-1]]
    ]
    result, input_bags = forward(top_window_ids, True)
    gradients, d_inputs = result.gradients(
        (sigmoid(result.logits) - is_toxic) / len(batch)
    )
    d_words = d_inputs.swapaxes(1, 2).reshape(-1, d_inputs.shape[1])
    gradients["embedding"] = np.zeros_like(weights["embedding"])
    np.add.at(
        gradients["embedding"],
        input_bags.features,
        d_words[offsets_to_segment_ids(input_bags.offsets)],
    )
    return gradients


def _deduplicate_training_texts(texts: Texts, is_toxic: np.ndarray) -> np.ndarray:
    """Return the indices to train on, dropping texts without words and same-label near-duplicates found by MinHash LSH.

    Without deduplication, every word in a repeated text would appear predictive of its label.
    """
    signatures = [
        np.empty((0, 6), np.int32),
        *(
            compute_minhash_tokens(build_shingle_sets(chunk, 5), 6)
            for chunk in texts.chunks(1 << 19)
        ),
    ]
    bands = (
        np.column_stack([band, is_toxic])
        for band in np.hsplit(np.vstack(signatures), 3)
    )
    is_duplicate = np.any([pd.DataFrame(band).duplicated() for band in bands], axis=0)
    return np.flatnonzero(~is_duplicate & (np.diff(Words.of(texts).offsets) > 0))


def _score_column(model: ToxicityModel) -> Column:
    return apply_text_udf(
        model.score, "score double, n_windows long", _CHUNK_BYTES, _LOWERCASE_TEXT_EXPR
    )
