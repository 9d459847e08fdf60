"""Input features for the toxicity network: whole words, plus character n-grams to cover out-of-vocabulary forms."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from freightmart.llm.arrays import (
    sliding_int64_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)
from freightmart.llm.texts import Texts, hash_spans

_NGRAM_BYTE_LENGTHS = range(4, 9)
_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_CHUNK_BYTES = 128 * 1024

# Feature selection thresholds: the minimum toxic-to-clean frequency ratio and the minimum G statistic.
_MIN_FREQUENCY_RATIO = 4
_MIN_EVIDENCE = 20


class Words(NamedTuple):
    """Dictionary-encoded words: ``numbers[offsets[i]:offsets[i + 1]]`` indexes into ``distinct`` for text ``i``."""

    numbers: np.ndarray
    distinct: Texts
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        spans = texts.runs(
            np.frombuffer(texts.data.tobytes().translate(_IS_WORD_BYTE), bool)
        )
        return cls(*texts.cut(spans).numbered(), spans.offsets)


class Bags(NamedTuple):
    """A bag of features per word: word ``i`` has the feature IDs ``features[offsets[i]:offsets[i + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Texts, vocabulary: pd.Index) -> "Bags":
        batches = [
            np.empty((2, 0), np.int64),
            *_iter_vocabulary_features(words, vocabulary),
        ]
        word_ids, feature_ids = np.hstack(batches)
        return cls(
            feature_ids[np.argsort(word_ids, kind="stable")],
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words))),
        )

    def take(self, word_ids: np.ndarray) -> "Bags":
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return Bags(
            self.features[concat_ranges(self.offsets[word_ids], sizes)],
            lengths_to_offsets(sizes),
        )

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Compute each word's vector by summing its features' rows in ``embeddings``."""
        return reduce_segments(np.add, embeddings[self.features], self.offsets)


def select_vocabulary(
    words: Words, is_toxic: np.ndarray, max_size: int
) -> tuple[pd.Index, np.ndarray]:
    """Select up to ``max_size`` features, each scored from 0 to 1 by its association with toxic texts.

    Picks the features most significantly overrepresented in toxic texts, plus the most common words for context.
    """
    pairs = np.unique(offsets_to_segment_ids(words.offsets) << 32 | words.numbers)
    doc_freq = np.bincount(pairs & 0xFFFFFFFF, minlength=len(words.distinct))
    toxic_doc_freq = np.bincount(
        pairs[is_toxic[pairs >> 32]] & 0xFFFFFFFF, minlength=len(words.distinct)
    )
    toxic_codes = [
        pd.unique(codes)
        for _, codes in _iter_features(
            words.distinct.take(np.flatnonzero(toxic_doc_freq))
        )
    ]
    candidates = pd.Index(pd.unique(np.concatenate(toxic_codes)))
    toxic = np.zeros(len(candidates), np.int64)
    total = np.zeros(len(candidates), np.int64)
    for word_ids, feature_ids in _iter_vocabulary_features(words.distinct, candidates):
        np.add.at(toxic, feature_ids, toxic_doc_freq[word_ids])
        np.add.at(total, feature_ids, doc_freq[word_ids])

    prior = toxic_doc_freq.sum() / doc_freq.sum()
    clean = total - toxic
    g_stat = 2 * (
        toxic * np.log(toxic / total / prior)
        + clean * np.log(np.maximum(clean, 1) / total / (1 - prior))
    )
    freq_ratio = toxic / (clean + 1) * (1 - prior) / prior
    selected = np.flatnonzero(
        (freq_ratio >= _MIN_FREQUENCY_RATIO) & (g_stat >= _MIN_EVIDENCE)
    )
    selected = selected[
        np.argsort(-g_stat[selected], kind="stable")[: max_size - max_size // 16]
    ]
    common_words = words.distinct.take(
        np.argsort(-doc_freq, kind="stable")[: max_size // 16]
    )
    vocabulary = (
        candidates[selected].append(pd.Index(_hash_words(common_words))).unique()
    )
    scores = np.log(freq_ratio[selected]) * np.sqrt(g_stat[selected])
    return vocabulary, np.pad(
        scores / scores.max(initial=1), (0, len(vocabulary) - len(selected))
    )


def _iter_vocabulary_features(
    words: Texts, vocabulary: pd.Index
) -> Iterator[np.ndarray]:
    for word_ids, codes in _iter_features(words):
        feature_ids = vocabulary.get_indexer(codes)
        in_vocabulary = np.flatnonzero(feature_ids >= 0)
        yield np.stack([word_ids[in_vocabulary], feature_ids[in_vocabulary]])


def _iter_features(words: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word IDs and feature codes. An n-gram's code is its packed bytes from the space-padded word."""
    chunk_start = 0
    for chunk in words.chunks(_CHUNK_BYTES):
        yield np.arange(chunk_start, chunk_start + len(chunk)), _hash_words(chunk)
        windows = sliding_int64_view(np.insert(chunk.data, chunk.offsets, ord(" ")))[
            :-1
        ].copy()
        word_ids = np.repeat(
            np.arange(chunk_start, chunk_start + len(chunk)), chunk.lengths + 1
        )
        remaining_bytes = np.repeat(
            chunk.lengths + 2, chunk.lengths + 1
        ) - concat_ranges(0, chunk.lengths + 1)
        for length in _NGRAM_BYTE_LENGTHS:
            valid_starts = np.flatnonzero(remaining_bytes >= length)
            yield word_ids[valid_starts], (
                windows[valid_starts] & 256**length - 1
            ).view(np.int64)
        chunk_start += len(chunk)


def _hash_words(words: Texts) -> np.ndarray:
    return hash_spans(words.data, words.offsets[:-1], words.offsets[1:]).view(np.int64)
