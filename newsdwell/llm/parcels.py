"""Batch many small records into a few compressed rows for shuffling.

Using one Spark row per word or suffix would take several times the size of the text. Instead, all records
of one kind that a task sends to a target partition are packed into a single row, called a message,
which is split into byte planes and compressed. Spark shuffles messages like any other rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from newsdwell.llm.arrays import sizes_to_offsets, run_offsets
from newsdwell.llm.texts import binary_array, flatten_strings

MESSAGE_SCHEMA = "target int, source int, kind string, size int, body binary"

Records = dict[str, np.ndarray | pa.Array]


class RecordLayout:
    """Schema for one kind of record. Fields have NumPy types, or ``bytes`` for strings, which are passed as Arrow arrays."""

    def __init__(self, kind: str, **fields: type):
        self.kind, self.fields = kind, fields
        self._strings = [name for name, dtype in fields.items() if dtype is bytes]
        self._record = np.dtype(
            [
                (name, np.int32 if dtype is bytes else dtype)
                for name, dtype in fields.items()
            ]
        )

    def pack(
        self, source: int, targets: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Table:
        """Serialize records into one message per target, preserving their order within each message."""
        sort_indices = np.argsort(targets, kind="stable")
        records = np.empty(len(sort_indices), self._record)
        strings = {
            name: flatten_strings(fields[name].take(sort_indices))
            for name in self._strings
        }
        for name in self._record.names:
            records[name] = (
                np.diff(strings[name][1])
                if name in strings
                else np.asarray(fields[name])[sort_indices]
            )

        byte_planes = records.view(np.uint8).reshape(-1, self._record.itemsize).T
        target_offsets = run_offsets(targets[sort_indices])
        compressor = zstandard.ZstdCompressor(level=1)
        bodies = []
        for start, stop in pairwise(target_offsets.tolist()):
            string_buffers = (
                data[offsets[start] : offsets[stop]]
                for data, offsets in strings.values()
            )
            bodies.append(
                compressor.compress(
                    b"".join([byte_planes[:, start:stop].tobytes(), *string_buffers])
                )
            )
        return pa.table(
            {
                "target": targets[sort_indices[target_offsets[:-1]]].astype(np.int32),
                "source": np.full(len(bodies), source, np.int32),
                "kind": pa.repeat(self.kind, len(bodies)),
                "size": np.diff(target_offsets).astype(np.int32),
                "body": pa.array(bodies, pa.binary()),
            }
        )

    def note(self, block_id: int, **fields: np.ndarray) -> pa.Table:
        """Pack a message from a block to itself, making the records available in a later pass."""
        return self.pack(
            block_id, np.full(len(next(iter(fields.values()))), block_id), **fields
        )

    def among(self, messages: pa.Table) -> pa.Table:
        return messages.filter(pc.equal(messages["kind"], self.kind))

    def unpack(self, messages: pa.Table) -> Records:
        """Deserialize the records of this kind, sorted by sender id, which is added as the ``source`` field."""
        messages = self.among(messages).sort_by("source")
        sizes = messages["size"].to_numpy()
        records = np.empty(sizes.sum(), self._record)
        byte_planes = records.view(np.uint8).reshape(-1, self._record.itemsize).T
        decompressor = zstandard.ZstdDecompressor()
        strings = {name: [] for name in self._strings}
        for body, (start, stop) in zip(
            messages["body"].to_pylist(), pairwise(sizes_to_offsets(sizes).tolist())
        ):
            body = decompressor.decompress(body)
            offset = (stop - start) * self._record.itemsize
            byte_planes[:, start:stop] = np.frombuffer(body, np.uint8, offset).reshape(
                len(byte_planes), -1
            )
            for name, chunks in strings.items():
                chunks.append(
                    body[offset : (offset := offset + records[name][start:stop].sum())]
                )

        fields = {name: records[name].copy() for name in self._record.names}
        fields |= {
            name: binary_array(b"".join(chunks), sizes_to_offsets(fields[name]))
            for name, chunks in strings.items()
        }
        return fields | {"source": np.repeat(messages["source"].to_numpy(), sizes)}

    def answers(self, messages: pa.Table, request_targets: np.ndarray) -> Records:
        """Match responses to requests by position, where request ``i`` was sent to ``request_targets[i]``.

        Each target must have responded to every request it received, in the order received.
        """
        fields = self.unpack(messages)
        sort_indices = np.argsort(request_targets, kind="stable")
        if not np.array_equal(fields.pop("source"), request_targets[sort_indices]):
            raise ValueError(
                f"the {self.kind} do not fit their questions; the input must not change while it is read"
            )
        response_indices = np.empty(len(sort_indices), np.int64)
        response_indices[sort_indices] = np.arange(len(sort_indices))
        return {name: values.take(response_indices) for name, values in fields.items()}


def group_by_target(num_targets: int, *messages: DataFrame) -> GroupedData:
    """Union the messages and group them by target, with one partition per target."""
    return (
        reduce(DataFrame.unionByName, messages)
        .repartitionById(num_targets, "target")
        .groupBy("target")
    )


def apply_per_shard(
    shards: int,
    function: Callable[[int, pa.Table], pa.Table],
    *messages: DataFrame,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``function(shard, inbox)`` to each shard that receives at least one message."""
    return group_by_target(shards, *messages).applyInArrow(
        lambda key, inbox: function(key[0].as_py(), inbox), schema
    )
