"""Predefined reports that each run one operator on the full ``documents`` table and return per-document results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.functions.literals import is_in
from freightmart.llm.chosen_path import ChosenPathForest
from freightmart.llm.corpus import TEXT_EXPR, in_fold, read_table
from freightmart.llm.language import identify_language, train_language_models
from freightmart.llm.near_duplicates import find_near_duplicates
from freightmart.llm.packing import split_into_pieces, pack_pieces
from freightmart.llm.repeated_passages import find_repeated_passages
from freightmart.llm.repetition import evaluate_repetition
from freightmart.llm.secret_scan import BASE_RULES, find_secrets
from freightmart.llm.sharding import write_shards
from freightmart.llm.tokenization import BytePairCodec, decode_ids, encode_texts
from freightmart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from freightmart.sources.scratch import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# Folds held out from training, as (remainder, modulus).
_TOXICITY_HOLDOUT_FOLD = (0, 5)
_LANGUAGE_HOLDOUT_FOLD = (2, 4)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% shingle similarity and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir), ChosenPathForest(percent=85)
    ).drop("row_key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    encoded_df = encode_texts(
        read_table(spark, data_dir), BytePairCodec.named(VOCABULARY_FILE, tokenizer_dir)
    )
    return pack_pieces(
        split_into_pieces(encoded_df, END_OF_DOCUMENT_ID)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(f'filter(secrets, s -> {is_in("s.kind", kinds)})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the ``labels`` table, holding out 20% of the documents."""
    return train_toxicity(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_HOLDOUT_FOLD)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Rows flagged ``held_out`` measure model performance on unseen text."""
    return score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*_TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        F.expr(f"int(score >= {TOXICITY_THRESHOLD}) AS predicted"),
        "n_windows",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed as 50-byte duplicates of earlier documents, with a digest of the remaining bytes."""
    return find_repeated_passages(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        f"bigint(octet_length({TEXT_EXPR})) AS n_bytes",
        "aggregate(repeated_spans, 0L, (total, s) -> total + s.end - s.start) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.named(VOCABULARY_FILE, tokenizer_dir)
    return decode_ids(
        encode_texts(read_table(spark, data_dir), codec), codec
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shards of at most 64 MiB, to scratch storage by default, and return each document's shard assignment."""
    sharded_df = write_shards(
        read_table(spark, data_dir),
        output_dir or f"{create_scratch_folder(spark)}/shards",
    )
    return sharded_df.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "shard_id",
        "shard_prefix",
        "shard_depth",
        "shard_bytes",
        "shard_rows",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the 75% of documents that are not ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_HOLDOUT_FOLD)
    return identify_language(
        docs, train_language_models(docs.filter(~held_out))
    ).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
