"""Pack tokenised documents into training sequences of fixed capacity, wasting little space.

Documents longer than a sequence are cut into full pieces; the rest stays
whole. Pieces are then placed one by one (online) by best fit: into the open
sequence that they leave the least room in. The number of open sequences is
bounded. They are kept by free space, with one bit per amount of free space in
a single integer, so that the best fit is the lowest set bit at or above the
piece's length. When too many are open, the fullest closes.

Each task packs a share of the pieces whose number of tokens is bounded, dealt
out by a hash, and needs memory only for its open sequences.
"""

from __future__ import annotations

import os

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.frames import documents, give_back_memory, map_arrow, stored
from tracewright.llm.tokens import load_definition, worker_encoder
from tracewright.llm.words import blocks

CAPACITY = 4096
#: Open sequences of one task.
OPEN_SEQUENCES = 1024
#: Id written after each document.
END_ID = 1
#: Tokens that one task packs, about; a task's last open sequences are the only ones with much room left.
TASK_TOKENS = 1 << 27

_PIECES = "doc_id long, piece int, start long, length long"


class OpenSequences:
    """Open sequences keyed by free space; bit ``f`` of ``bits`` is set while one has ``f`` tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.bits, self.count, self.opened = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.bits ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and its place there."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            sequence, space = self.opened, self.capacity
            self.opened += 1
        left = space - length
        if left:
            if self.count == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.bits |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``, which
    holds little-endian unsigned 32-bit numbers. A null or empty text is the end id alone.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(load_definition(tokenizer_path))

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        encoder = worker_encoder(broadcast.value)
        for texts in blocks(batch.column("text")):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            size = np.diff(offsets)
            pieces = -(-size // capacity)
            owner = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(size[owner] - start, capacity)
            edges = 4 * np.append(offsets[owner] + start, offsets[-1])
            yield {
                "doc_id": batch.column("doc_id").slice(texts.first, len(texts)).take(pa.array(owner)),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)]),
            }

    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), cut, f"{_PIECES}, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Give each row of ``pieces`` its ``sequence_id`` and ``offset`` there; all columns stay.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. It is
    read twice, so pass a stored table. Sequences have no gaps. An empty table gives no rows.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = int(tokens // TASK_TOKENS) + 1
    order = F.xxhash64("doc_id", "piece", "length")
    dealt = pieces.withColumn("_order", order).repartition(tasks, "_order").sortWithinPartitions("_order", "doc_id", "piece").drop("_order")
    numbered = dealt.withColumn("sequence_id", F.spark_partition_id().cast("long")).withColumn("offset", F.lit(0).cast("long"))
    length_at, task_at = numbered.columns.index("length"), numbered.columns.index("sequence_id")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.array([bins.place(length) for length in batch.column(length_at).to_pylist()], np.int64)
            task = batch.column(task_at)[0].as_py()
            columns = [*batch.columns[:-2], pa.array((task << 40) + places[:, 0]), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
        give_back_memory()

    return numbered.mapInArrow(placed, numbered.schema)


def packed_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document goes, with the CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"))


def packing_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(documents(spark, root), path)
