"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freightmart.llm.texts import Texts

Row = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zö".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words in which any 5-gram is unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[Row]:
    """Return rows covering nulls, empty, blank and very long texts, duplicate rows, duplicate ids and extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "x"),
        (9005, "İ ß ǅ 😀 日本語 \x00 é �"),
        (9006, make_text(9006, long_text_words)),
        (9007, "z" * 3000),
        (9008, make_text(9008, 40)),
        (9008, make_text(9008, 40)),
        (9008, make_text(9009, 40)),
        (None, make_text(9008, 40)),
        (None, make_text(9010, 40)),
        (None, None),
        (2**63 - 1, make_text(9011, 40)),
        (-(2**63), make_text(9011, 40)),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Row], *extra_columns: str
) -> DataFrame:
    """Build a corpus DataFrame with up to three partitions. Each extra column is filled with its own name."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_arrays = {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_arrays})
    ).coalesce(3)


def make_texts(texts: Iterable[str | bytes]) -> Texts:
    return Texts.of(pa.array(list(texts), pa.binary()))


def as_list(texts: Texts) -> list[bytes]:
    return texts.to_arrow().to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
