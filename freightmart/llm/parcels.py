"""Shuffle large numbers of small records by batching them into a few compressed rows.

As individual Spark rows, records of a few bytes would take several times their size and a microsecond each. All records
from one sender to one receiver are therefore batched into a shuffle block. With millions of receivers these blocks
would be nearly empty, so they are routed over multiple hops that each narrow the receiver range, as in a butterfly
network.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightmart.llm.arrays import mark_run_starts, reduce_segments, run_offsets
from freightmart.llm.texts import Texts

SHUFFLE_BLOCK_SCHEMA = "address int, letters binary, payload binary"
FAN_OUT = 16_384

# A block's ``letters`` column holds one header per run of records in its payload.
_HEADER_DTYPE = np.dtype([("sender", "<i4"), ("receiver", "<i4"), ("records", "<i4")])
_MIN_COMPRESSION_BYTES = 256


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records from ``addresses`` senders to as many receivers, with at most ``fan_out`` targets per task."""

    addresses: int
    fan_out: int = FAN_OUT

    def send(self, records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
        """Pack records into shuffle blocks for the first hop. Runs inside a task."""
        return _pack_blocks(
            records, np.full(len(records), sender), receivers, self._ranges()[0]
        )

    def deliver(self, blocks_df: DataFrame, dtype: np.dtype) -> DataFrame:
        """Route blocks through the remaining hops so that each block's ``address`` is its final receiver."""
        for width in self._ranges()[1:]:
            blocks_df = _relay_blocks(blocks_df, dtype, width)
        return blocks_df

    def _ranges(self) -> list[int]:
        """Return the width of the receiver range served by one address after each hop."""
        n_hops = max(math.ceil(math.log(self.addresses, self.fan_out)), 1)
        return [
            math.ceil(self.addresses ** (1 / n_hops)) ** hops_left
            for hops_left in reversed(range(n_hops))
        ]


def unpack_blocks(
    blocks: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise shuffle blocks into parallel arrays of records, senders and receivers."""
    header_buffers = Texts.of(blocks["letters"])
    headers = header_buffers.data.view(_HEADER_DTYPE)
    sizes = (
        reduce_segments(
            np.add,
            headers["records"].astype(np.int64),
            header_buffers.offsets // _HEADER_DTYPE.itemsize,
        )
        * dtype.itemsize
    )
    data = b"".join(
        (
            payload
            if len(payload) == size
            else pa.decompress(payload, size, "zstd", asbytes=True)
        )
        for payload, size in zip(blocks["payload"].to_pylist(), sizes.tolist())
    )
    senders, receivers = (
        np.repeat(headers[field], headers["records"])
        for field in ("sender", "receiver")
    )
    return np.frombuffer(data, dtype), senders, receivers


def _relay_blocks(blocks_df: DataFrame, dtype: np.dtype, width: int) -> DataFrame:
    return blocks_df.groupBy("address").applyInArrow(
        lambda blocks: _pack_blocks(*unpack_blocks(blocks, dtype), width),
        SHUFFLE_BLOCK_SCHEMA,
    )


def _pack_blocks(
    records: np.ndarray, senders: np.ndarray, receivers: np.ndarray, width: int
) -> pa.Table:
    """Batch records by address. The receiver selects a range of ``width`` addresses and the sender an offset in it."""
    addresses = (
        receivers - receivers % width + senders % width if width > 1 else receivers
    )
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order]
    senders = senders[order]
    receivers = receivers[order]
    runs = run_offsets(mark_run_starts(senders) | mark_run_starts(receivers))
    bounds = run_offsets(mark_run_starts(addresses))
    headers = np.rec.fromarrays(
        [senders[runs[:-1]], receivers[runs[:-1]], np.diff(runs)], dtype=_HEADER_DTYPE
    )
    header_buffers = Texts(
        np.frombuffer(headers.tobytes(), np.uint8),
        np.searchsorted(runs, bounds) * _HEADER_DTYPE.itemsize,
    )
    data = records.take(order).tobytes()
    offsets = (bounds * records.itemsize).tolist()
    return pa.table(
        {
            "address": addresses[bounds[:-1]].astype(np.int32),
            "letters": header_buffers.to_arrow().cast(pa.binary()),
            "payload": pa.array(
                [
                    _maybe_compress(data[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.binary(),
            ),
        }
    )


def _maybe_compress(data: bytes) -> bytes:
    if len(data) < _MIN_COMPRESSION_BYTES:
        return data
    return min(data, pa.compress(data, "zstd", asbytes=True), key=len)
