"""Encode texts as byte-level BPE token ids and decode them, without a shuffle.

Output matches the tokenizers library with special token insertion, truncation and padding disabled. Each document's ids
are packed into one binary value of little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.byte_pairs import MergeTable
from freightmart.llm.corpus import BATCH_BYTES, apply_text_udf
from freightmart.llm.texts import Texts
from freightmart.llm.word_splitting import WordSplitter

ID_BYTES = 4

# Each distinct word is encoded once per batch, but pre-tokenization runs on smaller chunks of this size.
_STEP_BYTES = 256 * 1024

# Vocabulary files map these bytes to the same code points, and all other bytes to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairCodec:
    """A byte-level BPE codec, loaded once from ``tokenizer.json`` and serialised to the executors with their tasks."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100)
        )
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in self._added.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.table = MergeTable(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            np.array(
                [
                    (vocabulary[left], vocabulary[right], vocabulary[left + right])
                    for left, right in pairs
                ]
            ),
        )
        self._splitter = WordSplitter(self._added)

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "BytePairCodec":
        """Load ``file_name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], file_name))

    def encode(self, texts: Texts) -> pa.BinaryArray:
        words = []
        word_offsets = [np.zeros(1, np.int64)]
        n_words = 0
        for chunk in texts.chunks(_STEP_BYTES):
            chunk_words = self._splitter.split(chunk)
            words.append(chunk_words.to_arrow().cast(pa.binary()))
            word_offsets.append(
                n_words + np.searchsorted(chunk_words.offsets, chunk.offsets[1:])
            )
            n_words += len(chunk_words)
        dict_array = pa.concat_arrays(words).dictionary_encode()
        encoded = self.table.encode(Texts.of(dict_array.dictionary)).to_arrow()
        added_indices = pc.index_in(
            dict_array.dictionary, pa.array(self._added, pa.binary())
        )
        added_ids = pa.array(
            [
                token_id.to_bytes(ID_BYTES, "little")
                for token_id in self._added.values()
            ],
            encoded.type,
        )
        ids_by_word = pc.coalesce(added_ids.take(added_indices), encoded).take(
            dict_array.indices
        )
        return (
            Texts.of(ids_by_word)
            .joined(np.concatenate(word_offsets))
            .to_arrow()
            .cast(pa.binary())
        )

    def decode(self, encoded: Texts) -> pa.StringArray:
        if (encoded.offsets % ID_BYTES).any():
            raise ValueError(f"Token ids take {ID_BYTES} bytes each.")
        # Clamp out-of-vocabulary ids to the empty token at the end of the table.
        ids = np.minimum(encoded.data.view("<u4"), len(self.table.tokens) - 1)
        decoded_bytes = self.table.tokens.take(ids).joined(encoded.offsets // ID_BYTES)
        return pa.array(
            [
                text.decode(errors="replace")
                for text in decoded_bytes.to_arrow().to_pylist()
            ],
            pa.string(),
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each full text, adding ``ids`` and ``n_tokens``. Null or empty texts produce no tokens.

    Special tokens that appear literally in the text are encoded as their special token ids.
    """
    encoded_docs = docs.withColumn(
        "ids", apply_text_udf(codec.encode, "binary", BATCH_BYTES)
    )
    return encoded_docs.withColumn("n_tokens", F.expr(f"length(ids) div {ID_BYTES}"))


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded", apply_text_udf(codec.decode, "string", 4 * _STEP_BYTES, "ids")
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in model_options)
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, word marks or dropout."
        )
