"""Count each document's tokens without shuffling words.

A token count needs only the number of tokens of each piece of text (roughly a
word with its leading space). Two tiers answer that inside the map task. First a
compact hash table, broadcast to all workers, of the corpus's most frequent
pieces; its size is a parameter, so it doesn't grow with the corpus. Pieces
that it lacks are encoded and remembered by the worker. What the table holds
changes only the speed.

The table's contents come from one pass over the corpus in which every task
counts its pieces and reports its most frequent ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.frames import documents, map_arrow
from tracewright.llm.tokens import find_pieces, load_definition, worker_encoder
from tracewright.llm.words import blocks, span_hashes

#: Pieces in the broadcast table; at 12 bytes a slot and two slots a piece, 1.6 MB.
TABLE_PIECES = 1 << 16
#: Tokens of one training sequence; longer documents are flagged.
TOKEN_LIMIT = 1024


class LengthTable:
    """Open hash table from a piece's hash to its number of tokens, in two numpy arrays."""

    PROBES = 8

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        self.keys = np.zeros(1 << max(4, int(2 * len(hashes)).bit_length()), np.uint64)
        self.lengths = np.zeros(len(self.keys), np.int32)
        waiting = np.arange(len(hashes))
        for probe in range(self.PROBES):  # the few pieces that find no slot are left to the second tier
            slots = self._slots(hashes[waiting], probe)
            free = self.keys[slots] == 0
            _, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slots[placed]] = hashes[waiting[placed]]
            self.lengths[slots[placed]] = lengths[waiting[placed]]
            waiting = np.delete(waiting, placed)

    def _slots(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        return ((hashes + np.uint64(probe)) & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece, -1 where the table lacks it."""
        found = np.full(len(hashes), -1, np.int32)
        left = np.arange(len(hashes))
        for probe in range(self.PROBES):
            slots = self._slots(hashes[left], probe)
            keys = self.keys[slots]
            hit = keys == hashes[left]
            found[left[hit]] = self.lengths[slots[hit]]
            left = left[~hit & (keys != 0)]
            if not len(left):
                break
        return found


def frequent_pieces(docs: DataFrame, definition: str, size: int = TABLE_PIECES) -> LengthTable:
    """Token counts of the pieces that are most frequent over all texts of ``docs``.

    Each task reports at most ``size`` pieces: those it met most often.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(definition)

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(broadcast.value)
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def merged(parts_keys: list[np.ndarray], parts_counts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
            distinct, back = np.unique(np.concatenate(parts_keys), return_inverse=True)
            total = np.bincount(back, weights=np.concatenate(parts_counts), minlength=len(distinct)).astype(np.int64)
            best = np.argsort(-total, kind="stable")[:most]
            return distinct[best], total[best]

        lengths: dict[int, int] = {}
        for batch in batches:
            for texts in blocks(batch.column("text"), 1 << 22):
                starts, ends = find_pieces(texts, encoder.drops_space)
                hashes = span_hashes(texts.data, starts, ends, fold_case=False)
                distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                number = np.bincount(back, minlength=len(distinct))
                best = np.argsort(-number, kind="stable")[:size]
                _, length = encoder.lookup(texts.data, starts[at[best]], ends[at[best]], distinct[best])
                lengths.update(zip(distinct[best].tolist(), length.tolist()))
                keys, counts = merged([keys, distinct[best]], [counts, number[best]], 4 * size)
                lengths = {key: lengths[key] for key in keys.tolist()}
        keys, counts = keys[:size], counts[:size]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array([lengths[k] for k in keys.tolist()], pa.int32()), pa.array(counts)],
            names=["piece", "length", "n"],
        )

    found = docs.select("text").mapInArrow(top, "piece long, length int, n long")
    best = found.groupBy("piece").agg(F.first("length").alias("length"), F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    table = best.select("piece", "length").toArrow()  # at most ``size`` rows
    return LengthTable(table["piece"].to_numpy().view(np.uint64), table["length"].to_numpy())


def count_tokens(docs: DataFrame, tokenizer_path: str, table_size: int = TABLE_PIECES) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    Counts equal those of the tokenizer on the whole text, without added special
    tokens. Null and empty texts have no tokens; repeated rows are counted one by
    one; an empty table gives no rows.
    """
    definition = load_definition(tokenizer_path)
    context = docs.sparkSession.sparkContext
    broadcast = context.broadcast((definition, frequent_pieces(docs, definition, table_size)))

    def counted(batch: pa.RecordBatch) -> Iterator[dict]:
        definition, table = broadcast.value
        encoder = worker_encoder(definition)
        for texts in blocks(batch.column("text")):
            starts, ends = find_pieces(texts, encoder.drops_space)
            hashes = span_hashes(texts.data, starts, ends, fold_case=False)
            length = table.find(hashes)
            missing = np.flatnonzero(length < 0)
            _, length[missing] = encoder.lookup(texts.data, starts[missing], ends[missing], hashes[missing])
            sums = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
            edges = np.searchsorted(starts, texts.offsets)
            yield {
                "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                "n_bytes": np.diff(texts.offsets),
                "n_tokens": sums[edges[1:]] - sums[edges[:-1]],
            }

    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), counted, "doc_id long, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, flagging those too long for one training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, root), path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
