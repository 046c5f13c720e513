"""Write training sequences in their shuffled order, as fixed-stride shards that are read front to back.

Every sequence has a number, and a keyed permutation gives each number a slot
in the training order. The permutation is a Feistel network over the smallest
even number of bits that holds all numbers; results beyond the last sequence are
put through it again until they land inside (cycle-walking). It needs no table
and no sort of the whole corpus: any worker can compute any slot.

Slot ``s`` is record ``s % shard_size`` of shard ``s // shard_size``. All
records have the same number of bytes, so a trainer resumes at any slot by
opening one file and seeking once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.frames import documents, map_arrow, new_folder, stored
from tracewright.llm.tokens import load_definition, worker_encoder
from tracewright.llm.words import blocks, mix

SEQUENCE_TOKENS = 1024
#: Records of one shard file.
SHARD_SEQUENCES = 2048
#: Most shards that one task writes.
RANGE_SHARDS = 64
#: Zero bytes that close each record; the writer puts them between rows.
TRAILER = 2
ROUNDS = 6
#: Sequences by which ids are numbered anew while they are shuffled.
PACKER_SAMPLE = 1000


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` (each below ``total``) in the order that ``key`` chooses."""
    half = np.uint64(max(1, -(-(max(total, 2) - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= np.uint64(total)]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents' ids one after the other, an end id behind each, cut every ``length`` ids.

    Returns ``task``, ``number`` (from 0 in each task) and ``ids``, unsigned
    numbers of two bytes, or four for vocabularies beyond 65,536. Only the last sequence of a task is filled up, with end ids. Store the result before
    using it twice, since another run may deal documents to tasks differently.
    """
    definition = load_definition(tokenizer_path)
    broadcast = docs.sparkSession.sparkContext.broadcast(definition)
    width, end = id_width(definition), end_id(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(broadcast.value)
        task, number = TaskContext.get().partitionId(), 0
        rest = np.zeros(0, np.uint32)

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            records = [x.tobytes() for x in ids.astype(f"<u{width}").reshape(-1, length)]
            numbers = np.arange(number, number + len(records))
            number += len(records)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(records), task, np.int32)), pa.array(numbers), pa.array(records, pa.binary())], names=["task", "number", "ids"])

        for batch in batches:
            for texts in blocks(batch.column("text")):
                ids, offsets = encoder.encode(texts)
                rest = np.concatenate([rest, np.insert(ids, offsets[1:], end)])
                whole = len(rest) // length * length
                yield rows(rest[:whole])
                rest = rest[whole:]
        if len(rest):
            yield rows(np.pad(rest, (0, length - len(rest)), constant_values=end))

    return docs.select("text").mapInArrow(cut, "task int, number long, ids binary")


def id_width(definition: str) -> int:
    return 2 if len(json.loads(definition)["model"]["vocab"]) <= 1 << 16 else 4


def end_id(definition: str) -> int:
    """The id of the tokenizer's last special token, which ends a text."""
    return json.loads(definition)["added_tokens"][-1]["id"]


class SequencePacker:
    """Packs sequences for their way to the shards.

    Ids are numbered anew by how common they are in ``sample``, and bytes of equal
    significance are put together, so that the upper ones are mostly zero. The sample
    changes the size, never the content.
    """

    def __init__(self, sample: list[bytes], width: int) -> None:
        self.kind = np.dtype(f"<u{width}")
        ids = np.frombuffer(b"".join(sample), self.kind)
        self.size = int(ids.max()) + 1
        self.common = np.argsort(-np.bincount(ids), kind="stable").astype(self.kind)

    def pack(self, records: list[bytes]) -> list[bytes]:
        codec, numbers = pa.Codec("zstd", compression_level=1), np.empty(self.size, self.kind)
        numbers[self.common] = np.arange(self.size)
        ids = np.frombuffer(b"".join(records), self.kind)
        known = ids < self.size  # ids beyond the sample's stay as they are
        ids = np.where(known, numbers[np.where(known, ids, 0)], ids)
        return [codec.compress(row.tobytes(), asbytes=True) for row in self._swapped(ids, len(records), -1, self.kind.itemsize)]

    def unpack(self, packed: list[bytes], length: int) -> list[bytes]:
        codec, width = pa.Codec("zstd"), self.kind.itemsize
        raw = np.frombuffer(b"".join(codec.decompress(x, length * width, asbytes=True) for x in packed), np.uint8)
        ids = np.ascontiguousarray(self._swapped(raw, len(packed), width, length)).view(self.kind).ravel()
        known = ids < self.size
        return [row.tobytes() for row in np.where(known, self.common[np.where(known, ids, 0)], ids).reshape(len(packed), length)]

    @staticmethod
    def _swapped(values: np.ndarray, rows: int, first: int, second: int) -> np.ndarray:
        return values.view(np.uint8).reshape(rows, first, second).transpose(0, 2, 1)


def write_training_order(docs: DataFrame, tokenizer_path: str, path: str, key: int = 0, length: int = SEQUENCE_TOKENS, shard_size: int = SHARD_SEQUENCES) -> int:
    """Write all sequences of ``docs`` to shards under ``path`` in the order of ``key``; returns how many there are.

    Shard ``k`` is the one file in ``path/shard=k``. An empty table writes nothing; a null or empty text is an end id.
    """
    sequences = stored(token_sequences(docs, tokenizer_path, length), "token-sequences", "zstd")
    counts = dict(sequences.groupBy("task").count().collect())  # one number for each task
    total = sum(counts.values())
    if not total:
        return 0
    before, first = 0, {}
    for task in sorted(counts):
        first[task], before = before, before + counts[task]

    packer = SequencePacker([row.ids for row in sequences.select("ids").limit(PACKER_SAMPLE).collect()], id_width(load_definition(tokenizer_path)))

    def slotted(batch: pa.RecordBatch) -> Iterator[dict]:
        if not batch.num_rows:
            return
        offsets = np.array([first[task] for task in batch.column("task").to_pylist()], np.int64)
        slots = permute(offsets + batch.column("number").to_numpy(), total, key)
        yield {"shard": slots // shard_size, "slot": slots, "ids": pa.array(packer.pack(batch.column("ids").to_pylist()), pa.binary())}

    def unpacked(batch: pa.RecordBatch) -> Iterator[dict]:
        if batch.num_rows:
            records = pa.array(packer.unpack(batch.column("ids").to_pylist(), length), pa.binary())
            yield {"shard": batch.column("shard"), "slot": batch.column("slot"), "record": records}

    # Slots are dense, so equal ranges of shards are known without looking at the rows.
    shards = -(-total // shard_size)
    ranges = min(shards, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-shards // RANGE_SHARDS)))
    own_range = F.floor(F.col("shard") * ranges / shards).cast("int")
    dealt = map_arrow(sequences, slotted, "shard long, slot long, ids binary").repartitionById(ranges, own_range)
    # The writer needs rows by shard and keeps this order; another one would make it sort again, by shard alone.
    ordered = map_arrow(dealt, unpacked, "shard long, slot long, record binary").sortWithinPartitions("shard", "slot")
    records = ordered.select("shard", F.col("record").cast("string").alias("record"))
    records.write.partitionBy("shard").option("lineSep", "\0" * TRAILER).text(path)
    return total


def read_records(spark: SparkSession, path: str, width: int, length: int = SEQUENCE_TOKENS, shard_size: int = SHARD_SEQUENCES) -> DataFrame:
    """Each record of the shards under ``path``: ``slot``, ``shard``, ``position`` (its first byte) and ``ids`` (its bytes)."""
    stride = width * length + TRAILER

    def split(batch: pa.RecordBatch) -> Iterator[dict]:
        for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
            content = content.as_buffer()
            number = np.arange(len(content) // stride)
            records = np.frombuffer(content, np.uint8).reshape(-1, stride)[:, :-TRAILER]
            yield {
                "slot": shard * shard_size + number,
                "shard": np.full(len(number), shard, np.int64),
                "position": number * stride,
                "ids": pa.array([record.tobytes() for record in records], pa.binary()),
            }

    files = spark.read.format("binaryFile").load(path).selectExpr("cast(shard as long) shard", "content")
    return map_arrow(files, split, "slot long, shard long, position long, ids binary")


def training_order_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as shards in training order and list every record with the CRC-32 of its ids."""
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_folder(spark, "training-order")
    if not write_training_order(documents(spark, root), tokenizer_path, path):
        return spark.createDataFrame([], "slot long, shard long, position long, ids_crc32 long")
    records = read_records(spark, path, id_width(load_definition(tokenizer_path)))
    return records.select("slot", "shard", "position", F.crc32("ids").alias("ids_crc32"))
