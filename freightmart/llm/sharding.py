"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only built-in SQL functions.

A bucket holds the documents whose hash starts with its prefix, and splits on the next bit only while it is oversized.
As the corpus grows, a shard that stays within the limit therefore keeps its id and its documents. A bucket's id is its
prefix with a leading 1 bit: the whole corpus is bucket 1, and bucket ``b`` splits into ``2b`` and ``2b + 1``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.frames import aggregate, join_lookup, union_all
from freightmart.llm.corpus import unique_column_name
from freightmart.sources.scratch import materialise

MAX_SHARD_BYTES = 64 * 1024**2

_HASH_BITS = 62
_BITS_PER_PASS = 9
_TEXT_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0))"
_OUTPUT_COLUMNS = (
    "shard_id",
    "shard_prefix",
    "shard_depth",
    "shard_bytes",
    "shard_rows",
)
_SHARD_AGGREGATES = {
    "shard_bytes": "sum(shard_bytes)",
    "shard_rows": "sum(shard_rows)",
    "low": "min(low)",
    "high": "max(high)",
}


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``shard_id``, ``shard_prefix``, ``shard_depth``, ``shard_bytes`` and ``shard_rows`` to each row.

    A shard holds at most ``max_bytes`` of UTF-8 text, except that a single document over the limit gets its own shard.
    Null texts count as zero bytes. Rows are hashed by ``doc_id``, so rows with the same id (including null) share a
    shard if they fit. Otherwise, their hashes are salted with a unique row id.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    hash_col = unique_column_name(docs, "hash")
    hashed_docs = docs.drop(*_OUTPUT_COLUMNS).withColumn(
        hash_col, F.expr(_hash("bigint(doc_id)"))
    )
    sizes = materialise(_aggregate_sizes(hashed_docs, hash_col))
    skewed_keys = materialise(
        sizes.filter(f"shard_rows > 1 AND shard_bytes > {max_bytes}").selectExpr(
            f"low AS {hash_col}"
        )
    )
    if not skewed_keys.isEmpty():
        salted_hash = F.expr(_hash("doc_id, monotonically_increasing_id()"))
        salted_docs = materialise(
            join_lookup(hashed_docs, skewed_keys, [hash_col], "left_semi").withColumn(
                hash_col, salted_hash
            )
        )
        hashed_docs = join_lookup(
            hashed_docs, skewed_keys, [hash_col], "left_anti"
        ).unionByName(salted_docs)
        sizes = materialise(_aggregate_sizes(hashed_docs, hash_col))
    directory = materialise(_split_oversized_buckets(sizes, max_bytes))

    # Exactly one prefix of each hash is in the directory, so the join does not duplicate rows.
    depths = [
        row.shard_depth for row in directory.select("shard_depth").distinct().collect()
    ] or [0]
    prefixes = ", ".join(_bucket(hash_col, depth) for depth in sorted(depths))
    sharded_docs = join_lookup(
        hashed_docs.withColumn("shard_id", F.expr(f"explode(array({prefixes}))")),
        directory,
        ["shard_id"],
    )
    return sharded_docs.drop(hash_col)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write Parquet partitioned by ``shard_id`` to ``path``, which must not exist yet, and read the rows back."""
    sharded_docs = assign_shards(docs, max_bytes)
    sharded_docs.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _split_oversized_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets and return the hash directory, with one row per non-empty leaf bucket.

    Each pass aggregates byte counts for several prefix lengths at once. The next pass processes only the buckets that
    are still oversized.
    """
    sibling_window = "OVER (PARTITION BY shiftright(shard_id, 1))"
    needs_split = f"shard_bytes > {max_bytes} AND low < high"
    parent_needs_split = f"sum(shard_bytes) {sibling_window} > {max_bytes} AND min(low) {sibling_window} < max(high) {sibling_window}"
    leaves = []
    for min_depth in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, _HASH_BITS)
        sizes = sizes.withColumn("shard_id", F.expr(_bucket("low", max_depth)))
        levels = (
            aggregate(sizes, ["shard_id"], _SHARD_AGGREGATES)
            .withColumn(
                "shard_depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
            )
            .withColumn("shard_id", F.expr(_bucket("low", "shard_depth")))
        )
        buckets = materialise(
            aggregate(levels, ["shard_id", "shard_depth"], _SHARD_AGGREGATES)
            .selectExpr(
                "*",
                f"{needs_split} AS splits",
                f"shard_depth = 0 OR ({parent_needs_split}) AS is_reached",
            )
            .filter("is_reached")
        )
        leaves.append(buckets.filter("NOT splits"))
        oversized = buckets.filter(f"splits AND shard_depth = {max_depth}").select(
            "shard_id"
        )
        if oversized.isEmpty():
            break
        sizes = materialise(join_lookup(sizes, oversized, ["shard_id"], "left_semi"))
    return (
        union_all(leaves)
        .withColumn("shard_prefix", F.expr("substring(bin(shard_id), 2)"))
        .select(*_OUTPUT_COLUMNS)
    )


def _aggregate_sizes(hashed_docs: DataFrame, hash_col: str) -> DataFrame:
    totals = aggregate(
        hashed_docs,
        [hash_col],
        {"shard_bytes": f"sum({_TEXT_BYTES_EXPR})", "shard_rows": "count(*)"},
    )
    return totals.selectExpr(
        f"{hash_col} AS low", f"{hash_col} AS high", "shard_bytes", "shard_rows"
    )


def _hash(values: str) -> str:
    return f"shiftrightunsigned(xxhash64({values}), {64 - _HASH_BITS}) | {1 << _HASH_BITS}L"


def _bucket(full_hash: str, depth: int | str) -> str:
    return f"shiftright({full_hash}, {_HASH_BITS} - {depth})"
