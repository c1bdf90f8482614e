"""Partition documents into evenly sized blocks for operators that make multiple passes over the text.

The text is compressed and shuffled once, and every pass reuses that shuffle output. Only messages are
shuffled between passes. A document's block and its position within it depend only on its content, so a
task retried after executor loss sees the same block and emits the same messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsdwell.llm.arrays import sizes_to_offsets
from newsdwell.llm.parcels import MESSAGE_SCHEMA, Records, group_by_target
from newsdwell.llm.texts import binary_array
from newsdwell.session import shuffle_partitions

# Sized for about 1.5 GB of memory per core. Increase it with available memory: larger blocks batch messages better.
BLOCK_BYTES = 16 << 20

_BYTES_PER_ROW = 32


class Block:
    """The documents in one of ``count`` blocks, sorted by ascending id with nulls last."""

    def __init__(self, number: int, count: int, rows: pa.Table):
        rows = rows.sort_by([("id", "ascending"), ("packed", "ascending")])
        texts = list(
            map(zstandard.ZstdDecompressor().decompress, rows["packed"].to_pylist())
        )
        self.number, self.count = number, count
        self.ids = rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.texts = binary_array(
            b"".join(texts), sizes_to_offsets(list(map(len, texts)))
        ).view(pa.string())
        self.other_columns = rows["others"]


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.to_pylist()), pa.binary()
    )


class Blocks:
    """Documents hash-partitioned into blocks of about ``block_bytes`` of text, at least one per shuffle partition.

    Null text is treated as an empty string. Duplicate texts are distributed across blocks like any other documents.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
        total_bytes = (
            documents.agg(F.sum(F.octet_length(text) + _BYTES_PER_ROW)).first()[0] or 0
        )
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            shuffle_partitions(documents.sparkSession),
        )
        self._rows = documents.select(
            F.pmod(F.xxhash64("doc_id", text), F.lit(self.count))
            .cast("int")
            .alias("block"),
            F.col("doc_id").cast("long").alias("id"),
            F.arrow_udf(_compress, "binary")(text).alias("packed"),
            F.struct("*").dropFields("text").alias("others"),
        ).repartitionById(self.count, "block")

    def send(self, func: Callable[[Block], pa.Table]) -> DataFrame:
        """Apply ``func`` to each block and return the messages it emits."""
        num_blocks = self.count
        grouped = self._rows.groupBy("block")
        return grouped.applyInArrow(
            lambda key, rows: func(Block(key[0].as_py(), num_blocks, rows)),
            MESSAGE_SCHEMA,
        )

    def respond(
        self, func: Callable[[Block, pa.Table], pa.Table], *messages: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block and its incoming messages, and return the messages it emits."""
        return self._with_parcels(func, messages, MESSAGE_SCHEMA)

    def finish(
        self,
        func: Callable[[Block, pa.Table], Records],
        schema: str,
        *messages: DataFrame,
    ) -> DataFrame:
        """Return one row per document: its input columns except ``text``, followed by those computed by ``func``."""
        new_fields = StructType.fromDDL(schema)
        result_df = self._with_parcels(
            lambda block, inbox: pa.table(
                {"others": block.other_columns, **func(block, inbox)}
            ),
            messages,
            StructType([self._rows.schema["others"], *new_fields]),
        )
        keep_cols = [
            name
            for name in result_df.schema["others"].dataType.names
            if name.lower() not in new_fields.names
        ]
        return result_df.select(
            *(F.col("others")[name].alias(name) for name in keep_cols),
            *new_fields.names,
        )

    def _with_parcels(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        messages: tuple[DataFrame, ...],
        schema: StructType | str,
    ) -> DataFrame:
        num_blocks = self.count
        groups = self._rows.groupBy("block").cogroup(
            group_by_target(num_blocks, *messages)
        )
        return groups.applyInArrow(
            lambda key, rows, inbox: func(
                Block(key[0].as_py(), num_blocks, rows), inbox
            ),
            schema,
        )
