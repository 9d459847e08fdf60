"""Language identification using prediction by partial matching (PPM): select the model that compresses a text best.

Each language has a tree of byte contexts up to a maximum order, with next-byte counts. A byte is encoded in the
longest context where it was observed, after escaping from every longer context that exists. The escape count is the
number of distinct bytes observed (method C; Moffat, 1990), and bytes ruled out by an escape are excluded from
lower-order contexts. The counts are static, so a text's code length does not depend on what else is scored.

A byte n-gram is packed into an integer with a leading sentinel bit and its last byte in the lowest position. Shifting
it right by one byte gives its context.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_lookup
from freightmart.llm.arrays import (
    sliding_int64_view,
    numbered,
    reduce_segments,
    struct_array,
)
from freightmart.llm.corpus import (
    TEXT_EXPR,
    limit_arrow_batch_size,
    apply_text_udf,
    with_struct_fields,
)
from freightmart.llm.texts import Texts
from freightmart.sources.scratch import materialise, scratch_scope

UNDETERMINED = "und"

_CHUNK_BYTES = 2 * 1024**2
# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_BEFORE_START = 0xFF


class ContextTree:
    """PPM code lengths derived from one language's counts. ``ngrams`` must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._grams = pd.Index(ngrams)
        context_ids, contexts = numbered(ngrams >> 8)
        self._contexts = pd.Index(contexts)
        escape_counts = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + escape_counts

        # The empty context backs off to a uniform distribution, where each of the 256 bytes has a count of one.
        backoff_counts = np.where(
            ngrams >> 8 == 1,
            1,
            counts[self._grams.get_indexer(_drop_first_byte(ngrams))],
        )
        backoff_totals = np.where(
            contexts == 1,
            256,
            totals[self._contexts.get_indexer(_drop_first_byte(contexts))],
        )
        remaining_mass = 1 - np.bincount(context_ids, backoff_counts) / backoff_totals
        self._hit_bits = np.log2(totals[context_ids] / counts)
        self._escape_bits = np.append(
            np.log2(totals / escape_counts * remaining_mass), 0
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits for the last byte of each n-gram of ``order + 1`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = ngrams[pending] & (1 << 8 * length) - 1 | 1 << 8 * length
            indices = self._grams.get_indexer(suffixes)
            bits[pending[indices >= 0]] += self._hit_bits[indices[indices >= 0]]
            pending = pending[indices < 0]
            bits[pending] += self._escape_bits[
                self._contexts.get_indexer(suffixes[indices < 0] >> 8)
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            ngram_ids, unique_ngrams = numbered(ngrams)
            is_text = unique_ngrams & 0xFF != _BEFORE_START
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(unique_ngrams, self.order) * is_text
                bits[:, lang_idx] += reduce_segments(
                    np.add, costs.take(ngram_ids), offsets
                )
        return bits

    def identify(self, texts: Texts) -> pa.StructArray:
        best_idx = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(
            texts.to_arrow().view(pa.large_string()), r"\p{L}"
        )
        is_scorable = has_letters.to_numpy(zero_copy_only=False) & bool(self.trees)
        if is_scorable.any():
            bits = self.code_lengths(texts)[is_scorable]
            best_idx[is_scorable], min_bits = bits.argmin(axis=1), bits.min(axis=1)
            score[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = min_bits / texts.lengths[is_scorable]
        predictions = pa.array([*self.trees, UNDETERMINED]).take(best_idx)
        return struct_array(
            lang_pred=predictions,
            score=score,
            bits_per_byte=pa.array(bits_per_byte, mask=~is_scorable),
        )


def train_language_models(
    labelled_df: DataFrame, order: int = 4, max_entries: int = 1_000_000
) -> LanguageModels:
    """Train one PPM model per non-null ``lang`` on the full ``text`` of each row. Rows are not deduplicated.

    The models are sent to every task, so ``max_entries`` caps their total size, split equally between languages. A
    language over its quota keeps its most frequent n-grams and backs off to shorter contexts for the rest. Languages
    with no text are skipped.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6.")
    texts_df = labelled_df.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT_EXPR} AS text"
    )
    limit_arrow_batch_size(labelled_df.sparkSession)
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, seen long"
    )
    suffixes = ", ".join(
        f"gram & {(1 << 8 * n) - 1}L | {1 << 8 * n}L" for n in range(1, order + 2)
    )
    max_order_df = aggregate(partial_counts_df, ["lang", "gram"], {"seen": "sum(seen)"})
    all_orders_df = max_order_df.selectExpr(
        "lang", f"explode(array({suffixes})) AS gram", "seen"
    )
    with scratch_scope(labelled_df.sparkSession):
        counts_df = materialise(
            aggregate(all_orders_df, ["lang", "gram"], {"seen": "sum(seen)"})
        )
        entries = _keep_most_frequent(counts_df, max_entries).toArrow().sort_by("gram")
    trees = {}
    for lang in sorted(entries["lang"].unique().to_pylist()):
        lang_entries = entries.filter(pc.equal(entries["lang"], lang))
        trees[lang] = ContextTree(
            lang_entries["gram"].to_numpy(), lang_entries["seen"].to_numpy()
        )
    return LanguageModels(order, trees)


def identify_language(docs_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its posterior probability under a uniform prior) and ``bits_per_byte`` columns.

    Ties go to the first language name in order. Null texts, texts without letters, and all texts if no language was
    trained, are labelled ``und`` with score 0 and null ``bits_per_byte``.
    """
    return with_struct_fields(
        docs_df,
        apply_text_udf(
            models.identify,
            "lang_pred string, score double, bits_per_byte double",
            _CHUNK_BYTES,
        ),
    )


def _keep_most_frequent(counts_df: DataFrame, max_entries: int) -> DataFrame:
    """Prune each language's n-grams using the lowest count threshold that fits its quota.

    A suffix is at least as frequent as its n-gram, so the suffixes of retained n-grams are also retained.
    """
    histogram_df = materialise(
        aggregate(counts_df, ["lang", "seen"], {"entries": "count(*)"})
    )
    quota = max_entries // max(histogram_df.select("lang").distinct().count(), 1)
    cumulative_df = histogram_df.selectExpr(
        "*", "sum(entries) OVER (PARTITION BY lang ORDER BY seen DESC) AS so_far"
    )
    thresholds_df = materialise(
        aggregate(
            cumulative_df.where(f"so_far <= {quota}"),
            ["lang"],
            {"least_seen": "min(seen)"},
        )
    )
    return (
        join_lookup(counts_df, thresholds_df, ["lang"])
        .where("seen >= least_seen")
        .drop("least_seen")
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in Texts.of(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).chunks(_CHUNK_BYTES):
                for ngrams, _ in _iter_ngrams(texts, order):
                    unique_ngrams, counts = pc.value_counts(
                        ngrams[ngrams & 0xFF != _BEFORE_START]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "seen": counts,
                        }
                    )


def _iter_ngrams(texts: Texts, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of packed n-grams of ``order + 1`` bytes, along with the text offsets within each chunk.

    N-grams that end in the start-of-text padding byte do not belong to any text.
    """
    padded = np.insert(texts.data, np.repeat(texts.offsets[:-1], order), _BEFORE_START)
    offsets = texts.offsets + np.arange(len(texts) + 1) * order
    step = _CHUNK_BYTES + order * len(texts)
    for start in range(0, len(padded) - order, step):
        chunk = padded[start : start + step + order]
        ngrams = (
            sliding_int64_view(chunk, ">u8")[: len(chunk) - order] >> 8 * (7 - order)
        ).view(np.int64)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Remove the first byte of each packed n-gram. Empty n-grams are unchanged."""
    lengths = np.searchsorted(1 << 8 * np.arange(1, 8), ngrams, "right")
    sentinel_bits = 1 << 8 * np.maximum(lengths - 1, 0)
    return ngrams & sentinel_bits - 1 | sentinel_bits
