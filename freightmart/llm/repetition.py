"""Repetition-based document quality rules, computed from a word-level suffix array.

Suffixes with a common prefix are adjacent in the array, so each interval of high longest-common-prefix (LCP) values is
a repeated passage. This finds repeats of any length at any distance, whereas n-gram rules need a fixed list of lengths.
No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.arrays import (
    list_array,
    offsets_to_segment_ids,
    reduce_segments,
    struct_array,
)
from freightmart.llm.corpus import apply_text_udf, with_struct_fields
from freightmart.llm.suffix_array import common_prefixes, build_suffix_array
from freightmart.llm.texts import Spans, Texts

_CHUNK_BYTES = 256 * 1024
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    longest_repeat long, repeated_chars long, repeated_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for base rules (short windows) and passage rules (maximal repeats of at least ``passage_words``)."""

    min_words: int = 10
    window_words: int = 5
    max_window_percent: int = 20
    passage_words: int = 10
    max_covered_percent: int = 15
    max_repeat_words: int = 200

    def __post_init__(self):
        if min(self.window_words, self.passage_words) < 1:
            raise ValueError("A repeat needs at least one word.")


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each full text. Words are split on ASCII whitespace.

    - ``n_words``: word count. ``word_chars``: code points in words. ``n_symbols``: count of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeated windows. All occurrences count, including overlapping ones.
    - ``longest_repeat``: length in words of the longest repeated sequence.
    - ``repeated_spans``: union of the repeated passages, as zero-based, end-exclusive word indices.
      ``repeated_chars``: code points in those words. ``covered_fraction``: their share of ``word_chars``.
    - ``base_failed``: too few words, or too many in repeated windows. ``kept``: all rules pass.

    A metric equal to its threshold passes. Null or blank texts get 0 for every metric and fail the minimum word count.
    """
    metrics_df = with_struct_fields(
        docs,
        apply_text_udf(
            partial(_compute_metrics, rules=rules), _METRICS_SCHEMA, _CHUNK_BYTES
        ),
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_window_percent} * n_words"
    coverage_ok = f"100 * repeated_chars <= {rules.max_covered_percent} * word_chars"
    return metrics_df.withColumns(
        {
            "covered_fraction": F.expr("repeated_chars / greatest(word_chars, 1)"),
            "base_failed": F.expr(base_failed),
            "kept": F.expr(
                f"NOT ({base_failed}) AND {coverage_ok} AND longest_repeat <= {rules.max_repeat_words}"
            ),
        }
    )


def _compute_metrics(texts: Texts, rules: RepetitionRules) -> pa.StructArray:
    in_word = texts.in_word()
    words = texts.runs(in_word)
    char_counts = np.add.reduceat(
        in_word & (texts.data & 0xC0 != 0x80), words.starts, dtype=np.int64
    )
    symbol_positions = np.flatnonzero(
        np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
    )
    repeat_lengths = _longest_repeat_lengths(texts, words)
    in_passage = _repeat_coverage_mask(repeat_lengths, rules.passage_words)
    passages = Texts(in_passage, words.offsets).runs(in_passage)
    first_word = words.offsets[offsets_to_segment_ids(passages.offsets)]
    return struct_array(
        n_words=np.diff(words.offsets),
        word_chars=reduce_segments(np.add, char_counts, words.offsets),
        n_symbols=np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=reduce_segments(
            np.add,
            _repeat_coverage_mask(repeat_lengths, rules.window_words),
            words.offsets,
        ),
        longest_repeat=reduce_segments(np.maximum, repeat_lengths, words.offsets),
        repeated_chars=reduce_segments(np.add, char_counts * in_passage, words.offsets),
        repeated_spans=list_array(
            struct_array(
                start=passages.starts - first_word, end=passages.ends - first_word
            ),
            passages.offsets,
        ),
    )


def _longest_repeat_lengths(texts: Texts, words: Spans) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    This is the depth of the innermost LCP interval containing the word's suffix. Each text has a disjoint alphabet and
    its own end sentinel, so a single suffix array covers the whole chunk.
    """
    word_ids, vocabulary = texts.cut(words).numbered()
    sentinels = np.arange(len(texts)) * (len(vocabulary) + 1)
    symbols = np.insert(
        np.repeat(sentinels, np.diff(words.offsets)) + 1 + word_ids,
        words.offsets[1:],
        sentinels,
    )
    order = build_suffix_array(symbols)
    lcp = common_prefixes(symbols, order)
    depths = np.empty_like(lcp)
    depths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return np.delete(depths, words.offsets[1:] + np.arange(len(texts)))


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    line_ids, _ = texts.cut(lines).numbered()
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    keys = np.sort((offsets_to_segment_ids(lines.offsets) << 32 | line_ids)[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
