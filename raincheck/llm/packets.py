"""Shuffle small fixed-width records in packets, with one row per sender and receiver.

Per-row overhead would be several times the size of a five-byte record. Replies preserve the order
of the request records, so they do not need to repeat any key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raincheck.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    run_starts,
)

PACKET_SCHEMA = "receiver long, sender long, part long, records binary"


def build_packets(
    records: np.ndarray, receivers: np.ndarray, sender: int, part: int = 0
) -> pa.Table:
    """Pack `records` into one packet per receiver. The input must be sorted by `receivers`."""
    starts = run_starts(receivers)
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int64),
            "sender": np.full(len(starts), sender),
            "part": np.full(len(starts), part),
            "records": binary_array(records, np.append(starts, len(records))),
        }
    )


class ReceivedPackets(NamedTuple):
    """One receiver's packets sorted by part and sender, their records, and the packet offsets."""

    packets: pa.Table
    records: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, packets: pa.Table, record_dtype: np.dtype) -> ReceivedPackets:
        packets = packets.sort_by([("part", "ascending"), ("sender", "ascending")])
        data, byte_offsets = flatten_binary(packets["records"])
        return cls(
            packets, data.view(record_dtype), byte_offsets // record_dtype.itemsize
        )

    def reply(self, responses: np.ndarray, only: np.ndarray | None = None) -> pa.Table:
        """Build reply packets with one response per record, optionally masked by `only`."""
        offsets = self.bounds
        if only is not None:
            responses = responses[only]
            offsets = lengths_to_offsets(only)[offsets]
        return pa.table(
            {
                "receiver": self.packets["sender"],
                "sender": self.packets["receiver"],
                "part": self.packets["part"],
                "records": binary_array(responses, offsets),
            }
        )


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each 64-bit hash to one of `num_partitions` equal ranges, preserving sort order."""
    return (hashes >> 32) * np.uint64(num_partitions) >> 32
