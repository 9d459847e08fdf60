"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, deduplicate near-duplicate documents, remove passages that appear in an earlier
document, redact secrets, and finally tokenise and pack the result. Each stage's output is written as Parquet and read
back as the next stage's input to avoid recomputation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.llm.corpus import read_table
from freightmart.llm.near_duplicates import drop_near_duplicates
from freightmart.llm.packing import split_into_pieces, pack_pieces
from freightmart.llm.queries import END_OF_DOCUMENT_ID, VOCABULARY_FILE, toxicity_model
from freightmart.llm.repeated_passages import remove_repeated_passages
from freightmart.llm.secret_scan import redact_secrets
from freightmart.llm.tokenization import BytePairCodec, encode_texts
from freightmart.llm.toxicity import drop_toxic
from freightmart.sources.scratch import create_scratch_folder, scratch_scope


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte span that appears in an earlier document, and drop documents left empty."""
    return _refresh_char_counts(remove_repeated_passages(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder."""
    return _refresh_char_counts(redact_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence."""
    pieces = split_into_pieces(
        encode_texts(docs, BytePairCodec.named(VOCABULARY_FILE)), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``. Only the final stage's output is kept."""
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir)
    result_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        for stage in cleaning_stages:
            docs = _run_stage(stage, docs, sf_dir, create_scratch_folder(spark))
        return _run_stage(final_stage, docs, sf_dir, result_folder)


def _run_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, output_folder: str
) -> DataFrame:
    spark = docs.sparkSession
    path = f"{output_folder}/{stage.__name__}"
    with scratch_scope(spark):
        stage(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.expr("coalesce(bigint(length(text)), n_chars)"))
