"""Remove long passages that stand anywhere else in the corpus, found with a suffix array of the repeated parts.

Two equal passages of 200 bytes have the same anchor: the 64-byte string in
them with the least hash. Documents are therefore cut into overlapping
fragments, runs of passages with one anchor, and only fragments whose anchor
occurs again can hold a repeat. All fragments with the same anchor meet in one
task, each distinct one once.

A string that very many documents hold, with other text around it, would bring
more fragments together than a task can arrange. Those are cut again by longer
anchors, up to whole passages, until what shares an anchor fits. Equal passages
have equal anchors of any length, so they still meet.

The task builds the Burrows-Wheeler transform and the common prefixes of its
fragments column by column: each round puts the next symbol, from the right, of
every fragment into place, reading the two arrays from files in order and
writing them anew. A symbol is several bytes, and each fragment takes part once
for each way to divide it into symbols, so that few rounds reach every byte. The result is the suffix array of the collection in implicit
form. A passage is repeated where the common prefix with a neighbour reaches
200 bytes. Most fragments that share an anchor differ within every passage;
hashes of their passages tell which these are, and they are left out beforehand.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.frames import documents, id_value, keyed_texts, map_arrow, stored
from tracewright.llm.words import Texts, blocks, owners, span_hashes

#: Bytes of a passage; at most 254, since common prefixes are kept in one byte.
PASSAGE_BYTES = 200
ANCHOR_BYTES = 64
#: Bytes of the fragments that a task arranges at once, at most, about. Fragments of one anchor that have more are cut again; those of several anchors are arranged from a quarter of it on.
COLLECTION_BYTES = 1 << 19

_FRAGMENTS = "anchor long, doc_id long, version long, start int, size int, twice boolean"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value among ``width`` neighbours from each place on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def fragments(texts: Texts, passage: int = PASSAGE_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first byte and size of each fragment of a block, and whether its anchor stands in it twice or more.

    Every passage lies in exactly one fragment.
    """
    if len(texts.data) < passage:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, dtype=bool),)
    at = np.arange(len(texts.data) - anchor_bytes + 1)
    hashes = span_hashes(texts.data, at, at + anchor_bytes, fold_case=False)
    anchors = _sliding_min(hashes, passage - anchor_bytes + 1)
    last = texts.offsets[1:][owners(texts.offsets)[: len(anchors)]] - passage  # last passage of the text that a byte is in
    inside = np.arange(len(anchors)) <= last
    begins = np.ones(len(anchors) + 1, dtype=bool)
    begins[1:-1] = (anchors[1:] != anchors[:-1]) | ~inside[:-1] | ~inside[1:]
    begins[texts.offsets[texts.offsets < len(anchors)]] = True
    edges = np.flatnonzero(begins)
    starts, ends = edges[:-1], edges[1:]
    whole = inside[starts]
    starts, ends = starts[whole], ends[whole]
    parts = -(-(ends - starts) // passage)  # a text of one repeated string has one anchor throughout
    if len(parts) and parts.max() > 1:
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + number * passage, np.repeat(ends, parts)
        ends = np.minimum(ends, starts + passage)
    sizes = ends - starts + passage - 1
    spans = sizes - anchor_bytes + 1
    edges = np.cumsum(spans) - spans
    is_anchor = hashes[np.arange(spans.sum()) + np.repeat(starts - edges, spans)] == np.repeat(anchors[starts], spans)
    twice = np.add.reduceat(is_anchor, edges, dtype=np.int64) > 1 if len(edges) else np.zeros(0, dtype=bool)
    return anchors[starts].view(np.int64), starts, sizes, twice


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least of ``values[low:high]`` for each pair; no range is empty."""
    order = np.argsort(-low, kind="stable")
    bounds = np.empty(2 * len(low), np.int64)
    bounds[::2], bounds[1::2] = low[order], high[order]
    found = np.empty(len(low), values.dtype)
    found[order] = np.minimum.reduceat(np.append(values, values.dtype.type(0)), bounds)[::2]
    return found


def _merged(values: np.ndarray, old: np.ndarray, file: BinaryIO) -> np.ndarray:
    """``values`` by way of ``file`` at the places that are ``old``, and 0 at the others."""
    file.seek(0)
    file.write(values)
    file.seek(0)
    grown = np.zeros(len(old), values.dtype)
    grown[old] = np.frombuffer(file.read(values.nbytes), values.dtype)
    return grown


def _numbered(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct ones, from 0 on."""
    order = np.argsort(values)
    ranks = np.zeros(len(values), np.uint32)
    ranks[1:] = np.cumsum(values[order[1:]] != values[order[:-1]], dtype=np.uint32)
    numbers = np.empty(len(values), np.uint32)
    numbers[order] = ranks
    return numbers


def _columns(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings as rows of symbols of ``width`` bytes, once for each way to align these with a string's end.

    Returns the symbols of all rows, numbered in their order from 1 on, with a 0
    before each row; the byte where each symbol starts in the joined strings; and
    the number of symbols in each row. Every ``width`` bytes of a string are one
    symbol of one row.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    left = lengths[:, None] - np.arange(width)  # bytes up to where the row's last symbol ends
    sizes = np.maximum(left // width, 0).ravel()
    firsts = ((np.cumsum(lengths) - lengths)[:, None] + left % width).ravel()
    marks = np.cumsum(sizes + 1) - sizes - 1
    at = np.repeat(firsts - width * (marks + 1), sizes + 1) + width * np.arange(len(sizes) + sizes.sum())
    at[marks] = 0
    numbers, span = np.frombuffer(b"".join(strings), np.uint8), 1
    while span < width:  # as many numbers as fit stand for a longer piece together; the last two may overlap
        bits = max(1, int(numbers.max(initial=0)).bit_length())
        steps = [min(i * span, width - span) for i in range(min(64 // bits, -(-width // span)))]
        count = max(0, len(numbers) - steps[-1])
        values = np.zeros(count, np.uint64)
        for step in steps:
            values = (values << np.uint64(bits)) | numbers[step : step + count]
        numbers, span = _numbered(values), steps[-1] + span
    text = np.append(numbers, np.zeros(width, np.uint32))[at] + np.uint32(1)
    text[marks] = 0
    return text, at, sizes


def repeated_starts(strings: list[bytes], length: int, folder: str) -> list[np.ndarray]:
    """For each string, the places where ``length`` bytes start that also start elsewhere in ``strings``.

    A column is several bytes wide, a tenth of ``length`` at most, so that there are fewer rounds.
    ``folder`` takes the two files of the arrays while they grow.
    """
    width = next(n for n in range(max(1, length // 10), 0, -1) if length % n == 0)
    text, at, sizes = _columns(strings, width)
    n_rows = len(sizes)
    last = np.cumsum(sizes + 1) - 1
    ends = last.copy()

    symbols, prefixes = text[ends], np.zeros(n_rows, np.uint8)
    places, own = np.arange(n_rows), np.arange(n_rows)  # of each row's newest suffix, in order
    bits = len(text).bit_length()
    place = (1 << bits) - 1
    order, spare = np.empty((2, len(text)), np.int64)  # all symbols but the newest, each with its place, sorted; and room for the next such list
    n_sorted = 0
    with open(os.path.join(folder, "symbols"), "w+b", 0) as symbol_file, open(os.path.join(folder, "prefixes"), "w+b", 0) as prefix_file:
        while True:
            newest = (symbols[places].astype(np.int64) << bits) | places
            by_symbol = np.argsort(newest)
            newest = newest[by_symbol]
            new = np.searchsorted(order[:n_sorted], newest) + np.arange(len(newest))
            old = np.ones(len(symbols), dtype=bool)
            old[new] = False
            spare[: len(old)][old] = order[:n_sorted]
            spare[new] = newest
            order, spare, n_sorted = spare, order, len(old)
            ended = np.searchsorted(newest, place, side="right")  # rows whose start was reached
            new, own = new[ended:], own[by_symbol[ended:]]
            if not len(new):
                break
            shift = n_rows - np.searchsorted(order[:n_sorted], place, side="right")
            places = new + shift

            touched = np.zeros(n_sorted + 1, dtype=bool)
            touched[new] = touched[new + 1] = True
            touched[0] = touched[-1] = False
            touched = np.flatnonzero(touched)
            low, high = order[touched - 1], order[touched]
            same = low >> bits == high >> bits
            touched, low, high = touched[same], low[same] & place, high[same] & place
            common = np.minimum(_least_between(prefixes, low + 1, high + 1), 254) + np.uint8(1) if len(touched) else np.zeros(0, np.uint8)

            old = np.ones(len(symbols) + len(new), dtype=bool)
            old[places] = False
            np.bitwise_and(order[:n_sorted], place, out=spare[:n_sorted])
            order[:n_sorted] += np.flatnonzero(old).astype(np.int32)[spare[:n_sorted]] - spare[:n_sorted]
            symbols = _merged(symbols, old, symbol_file)
            ends[own] -= 1
            symbols[places] = text[ends[own]]
            prefixes = _merged(prefixes, old, prefix_file)
            prefixes[touched + shift] = common

    before = np.empty(len(symbols), np.int64)  # place of the suffix that is one symbol longer
    before[order & place] = np.arange(len(symbols))
    repeated = prefixes >= length // width
    repeated[:-1] |= repeated[1:]
    found = np.zeros(sum(map(len, strings)), dtype=bool)
    places, own = np.arange(n_rows), np.arange(n_rows)
    for done in range(1, int(sizes.max()) + 1):
        going = sizes[own] >= done
        places, own = before[places[going]], own[going]
        found[at[last[own] - done + 1]] = repeated[places]
    ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)))
    return [np.flatnonzero(found[end - len(s) : end]) for end, s in zip(ends.tolist(), strings)]


def may_repeat(strings: list[bytes], settled: np.ndarray, length: int) -> np.ndarray:
    """Which of ``strings`` the construction needs to find what repeats in those that aren't ``settled``.

    These are the strings with a passage whose hash stands at two places or more,
    one of them in a string that isn't settled. Equal passages have equal hashes,
    so no repeat is lost.
    """
    ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)))
    counts = np.maximum(np.diff(ends, prepend=0) - length + 1, 0)
    own = np.repeat(np.arange(len(strings)), counts)
    at = np.arange(len(own)) + np.repeat(np.append(0, ends[:-1]) - (np.cumsum(counts) - counts), counts)
    hashes = span_hashes(np.frombuffer(b"".join(strings), np.uint8), at, at + length, fold_case=False)
    order = np.argsort(hashes)
    hashes, own = hashes[order], own[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    needed = np.zeros(len(strings), dtype=bool)
    if len(first):
        times = np.diff(first, append=len(hashes))
        needed[own[np.repeat((times > 1) & np.logical_or.reduceat(~settled[own], first), times)]] = True
    return needed


def _runs(starts: np.ndarray, length: int) -> list[int]:
    """Bytes covered by passages at ``starts`` (rising), as first, end, first, end and so on."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + length], 1).ravel().tolist()


def _arrange(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From distinct fragments sorted by anchor, the repeated bytes of each.

    A fragment that has its anchor for itself needs no neighbours: if it stands in
    several places, all its bytes are repeated.
    """

    def result(rows: list[tuple], runs: list[list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(runs, pa.list_(pa.int32()))], names=["anchor", "fragment", "runs"])

    def solved(rows: list[tuple]) -> pa.RecordBatch:
        runs = [[0, len(row[2])] if row[3] > 1 else [] for row in rows]
        needed = np.flatnonzero(may_repeat([row[2] for row in rows], np.array([row[3] > 1 for row in rows]), length)).tolist()
        if needed:
            with tempfile.TemporaryDirectory() as folder:
                starts = repeated_starts([rows[i][2] for i in needed], length, folder)
            for i, found in zip(needed, starts):
                runs[i] = runs[i] or _runs(found, length)
        return result(rows, runs)

    waiting: list[tuple] = []
    group: list[tuple] = []
    size = 0
    for batch in batches:
        alone = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if group and row[0] != group[0][0]:
                if len(group) == 1 and group[0][3] > 1:
                    alone += group
                else:
                    waiting += group
                    size += sum(len(r[2]) for r in group)
                group = []
                if size >= COLLECTION_BYTES // 4:  # small collections stay in a core's cache
                    yield solved(waiting)
                    waiting, size = [], 0
            group.append(row)
        if alone:
            yield result(alone, [[0, len(row[2])] for row in alone])
    if waiting or group:
        yield solved(waiting + group)


def _recurring(found: DataFrame) -> DataFrame:
    """The fragments whose anchor stands in another one, or in the same one again."""
    found = stored(found, "fragments")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice")
    return found.join(anchors.select("anchor"), "anchor", "left_semi")


def repeated_runs(texts: DataFrame, passage: int = PASSAGE_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Texts that may hold repeats, with their repeated bytes: ``doc_id``, ``version``, ``text``, ``runs``.

    ``texts`` has ``doc_id``, ``version`` and ``text`` as bytes. ``runs`` lists first
    byte and end of the repeated stretches, as arrays that may overlap. A short text
    has none, repeated rows repeat each other whole.
    """

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in blocks(batch.column("text")):
            anchor, start, size, twice = fragments(block, passage, anchor_bytes)
            own = np.searchsorted(block.offsets, start, side="right") - 1
            rows = block.first + own
            yield {"anchor": anchor, "doc_id": batch.column("doc_id").to_numpy()[rows], "version": batch.column("version").to_numpy()[rows], "start": (start - block.offsets[own]).astype(np.int32), "size": size.astype(np.int32), "twice": twice}

    def cut_out(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, (raw, parts) in enumerate(zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist())):
            yield {
                "anchor": pa.array([p["anchor"] for p in parts], pa.int64()),
                "doc_id": np.full(len(parts), batch.column("doc_id")[row].as_py()),
                "version": np.full(len(parts), batch.column("version")[row].as_py()),
                "start": pa.array([p["start"] for p in parts], pa.int32()),
                "content": pa.array([raw[p["start"] : p["start"] + p["size"]] for p in parts], pa.binary()),
            }

    parts = _recurring(map_arrow(texts, cut, _FRAGMENTS)).groupBy("doc_id", "version").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("parts"))
    candidates = stored(texts.join(parts, ["doc_id", "version"]), "repeat-candidates")
    places = map_arrow(candidates, cut_out, "anchor long, doc_id long, version long, start int, content binary").withColumn("fragment", F.xxhash64("content"))
    distinct = stored(places.groupBy("anchor", "fragment").agg(F.first("content").alias("content"), F.count("*").alias("n")), "distinct-fragments")
    large = stored(distinct.groupBy("anchor").agg(F.sum(F.octet_length("content")).alias("size")).where(F.col("size") > COLLECTION_BYTES).select("anchor"), "large-anchors")
    cut_again = anchor_bytes < passage and not large.isEmpty()  # fragments of one whole passage are few

    together = distinct.join(large, "anchor", "left_anti") if cut_again else distinct
    arranged = together.repartition("anchor").sortWithinPartitions("anchor", "fragment").select("anchor", "fragment", "content", "n")
    repeated = arranged.mapInArrow(lambda batches: _arrange(batches, passage), "anchor long, fragment long, runs array<int>").where(F.size("runs") > 0)
    if cut_again:
        crowded = distinct.join(large, "anchor")
        whole = crowded.where("n > 1").select("anchor", "fragment", F.array(F.lit(0), F.octet_length("content")).alias("runs"))
        inner = repeated_runs(crowded.select(F.col("anchor").alias("doc_id"), F.col("fragment").alias("version"), F.col("content").alias("text")), passage, passage - (passage - anchor_bytes) // 4)
        repeated = repeated.unionByName(whole).unionByName(inner.select(F.col("doc_id").alias("anchor"), F.col("version").alias("fragment"), "runs"))
    repeated = stored(repeated, "repeated-fragments")
    runs = places.drop("content").join(repeated, ["anchor", "fragment"]).select("doc_id", "version", F.transform("runs", lambda x: x + F.col("start")).alias("runs"))
    return candidates.select("doc_id", "version", "text").join(runs.groupBy("doc_id", "version").agg(F.flatten(F.collect_set("runs")).alias("runs")), ["doc_id", "version"])


def remove_repeats(docs: DataFrame, passage: int = PASSAGE_BYTES) -> DataFrame:
    """Documents that lose bytes: ``doc_id``, ``version``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes."""

    def removed(batch: pa.RecordBatch) -> Iterator[dict]:
        n_removed, n_spans, kept = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs")):
            raw = np.frombuffer(text, np.uint8)
            edges = np.asarray(runs.values, dtype=np.int64)
            change = np.bincount(edges[::2], minlength=len(raw) + 1) - np.bincount(edges[1::2], minlength=len(raw) + 1)
            gone = np.cumsum(change)[:-1] > 0
            n_removed.append(int(gone.sum()))
            n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(raw[~gone].tobytes())
        yield {"doc_id": batch.column("doc_id"), "version": batch.column("version"), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())}

    texts = keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return map_arrow(repeated_runs(texts, passage), removed, "doc_id long, version long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its bytes, those that repeated passages take away, and the SHA-256 of the rest."""
    docs = documents(spark, root)
    changed = remove_repeats(docs).select("doc_id", "version", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")).dropDuplicates(["doc_id", "version"])
    whole = keyed_texts(docs).select("doc_id", "version", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(changed, ["doc_id", "version"], "left").select(
        id_value().alias("doc_id"),
        "n_bytes",
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
    )
