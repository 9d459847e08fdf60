from collections import Counter, defaultdict

from freightmart.llm import queries
from freightmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, uses_python_udf


def reference_shard_prefixes(
    docs: list[tuple[str, int, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Map each document id to its shard prefix, given (hash bits, id, size in bytes) tuples."""
    if len(docs) < 2 or sum(size for _, _, size in docs) <= max_bytes:
        return {doc_id: prefix for _, doc_id, _ in docs}
    low, high = ([doc for doc in docs if doc[0][len(prefix)] == bit] for bit in "01")
    return reference_shard_prefixes(
        low, max_bytes, prefix + "0"
    ) | reference_shard_prefixes(high, max_bytes, prefix + "1")


def test_shards_match_recursive_bucket_splitting(spark):
    """Some buckets need more than one splitting pass, and some individual documents exceed the size limit."""
    docs_df = make_corpus_df(
        spark,
        (
            (doc_id, "é" * (doc_id % 7 if doc_id % 100 else 60))
            for doc_id in range(3000)
        ),
    )
    hashed_docs = docs_df.selectExpr(
        "lpad(bin(xxhash64(doc_id)), 64, '0')", "doc_id", "octet_length(text)"
    ).collect()
    sharded_df = assign_shards(docs_df, max_bytes=100)
    rows = sharded_df.collect()
    assert not uses_python_udf(sharded_df)
    assert {row.doc_id: row.shard_prefix for row in rows} == reference_shard_prefixes(
        hashed_docs, 100
    ) and len(rows) == 3000
    assert all(
        row.shard_id == int(f"1{row.shard_prefix}", 2)
        and row.shard_depth == len(row.shard_prefix)
        for row in rows
    )


def test_writes_edge_case_rows_and_skewed_ids_within_size_limit(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *[(7, "the same row")] * 600,
        *((None, f"no id {i}") for i in range(600)),
    ]
    written_rows = write_shards(
        make_corpus_df(spark, rows, "shard_id", "_hash", "low"),
        str(tmp_path / "shards"),
        4000,
    ).collect()
    shards = defaultdict(list)
    for row in written_rows:
        shards[row.shard_id, row.shard_bytes, row.shard_rows].append(
            len((row.text or "").encode())
        )
    assert Counter(
        (row.doc_id, row.text, row._hash, row.low) for row in written_rows
    ) == Counter((*r, "_hash", "low") for r in rows)
    assert all((sum(sizes), len(sizes)) == shard[1:] for shard, sizes in shards.items())
    assert all(sum(sizes) <= 4000 or len(sizes) == 1 for sizes in shards.values())
    assert len(list((tmp_path / "shards").glob("shard_id=*"))) == len(shards)


def test_empty_corpus_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(make_corpus_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )


def test_small_corpus_fits_in_one_shard(spark, data_root):
    actual = queries.document_shards(spark, str(data_root / "sf0.001")).collect()
    assert {row[2:] for row in actual} == {
        (1, "", 0, sum(row.n_bytes for row in actual), len(actual))
    }
