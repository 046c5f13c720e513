"""Remove lines that several documents share, keeping them in one document.

Each line is reduced to a 128-bit hash of its key (white space stripped at both
ends, A-Z as a-z). The hashes are partitioned by range and sorted by document
and position, so that one pass over a partition meets the document that keeps a
line before all others. A line that a large share of all documents hold may
span partitions: each partition also reports the first document of its border
lines, at most two rows, which settle the rows that a partition can't decide.
The result per document is a compressed bitmap of the lines to keep; texts are
never shuffled with the hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracewright.llm.frames import documents, id_key, keyed_texts, map_arrow, stored
from tracewright.llm.words import NON_SPACE, Texts, blocks, owners, runs, span_hashes

#: Lines with shorter keys, in characters, are never removed.
MIN_KEY_CHARS = 10

_DROP, _OPEN, _BORDER = 0, 1, 2
_LINES = "key long, check long, doc_id long, version long, line int"


def split_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all lines of a block and the offsets of each text's lines; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    before = np.searchsorted(breaks, texts.offsets)
    offsets = before + np.arange(len(texts.offsets))
    starts, ends = np.zeros(offsets[-1], np.int64), np.zeros(offsets[-1], np.int64)
    own = np.arange(len(breaks)) + owners(before)  # position of the line that a break ends
    ends[own] = breaks
    starts[own + 1] = breaks + 1
    starts[offsets[:-1]] = texts.offsets[:-1]
    ends[offsets[1:] - 1] = texts.offsets[1:]
    return starts, ends, offsets


def _line_keys(batch: pa.RecordBatch, min_chars: int) -> Iterator[dict]:
    ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
    for texts in blocks(batch.column("text")):
        starts, ends, offsets = split_lines(texts)
        word_starts, word_ends = runs(NON_SPACE[texts.data], texts.offsets)
        first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
        full = np.flatnonzero(last > first)
        left, right = word_starts[first[full]], word_ends[last[full] - 1]
        chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        long = chars[right] - chars[left] >= min_chars
        full, left, right = full[long], left[long], right[long]
        owner = owners(offsets)[full]
        yield {
            "key": span_hashes(texts.data, left, right).view(np.int64),
            "check": span_hashes(texts.data, left, right, seed=1).view(np.int64),
            "doc_id": ids[texts.first + owner],
            "version": versions[texts.first + owner],
            "line": (full - offsets[owner]).astype(np.int32),
        }


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream lines sorted by key and document; tell which to drop, which to settle later, and the partition's borders."""
    names = ["kind", "key", "check", "doc_id", "version", "line"]

    def rows(kind: int, c: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(c["key"]), kind, np.int32)), *(pa.array(c[n]) for n in names[1:])], names=names)

    opening, current = None, None  # keys of the partition's first line and of the line at hand; the latter with its first document
    for batch in batches:
        if not batch.num_rows:
            continue
        c = {name: batch.column(name).to_numpy() for name in names[1:]}
        new = np.ones(batch.num_rows, dtype=bool)
        new[1:] = (c["key"][1:] != c["key"][:-1]) | (c["check"][1:] != c["check"][:-1])
        begins = np.flatnonzero(new)
        holder = c["doc_id"][begins].copy()
        if current and current[:2] == (c["key"][0], c["check"][0]):
            holder[0] = current[2]
        holders = holder[np.cumsum(new) - 1]
        if opening is None:
            opening = (c["key"][0], c["check"][0])
            yield rows(_BORDER, {n: v[:1] for n, v in c.items()})
        undecided = (c["key"] == opening[0]) & (c["check"] == opening[1])
        drop = ~undecided & (c["doc_id"] != holders)
        yield rows(_DROP, {n: v[drop] for n, v in c.items()})
        if undecided.any():
            yield rows(_OPEN, {n: v[undecided] for n, v in c.items()})
        current = (c["key"][-1], c["check"][-1], holder[-1])
    if current:
        key, check, doc = (np.array([v], np.int64) for v in current)
        yield rows(_BORDER, {"key": key, "check": check, "doc_id": doc, "version": np.zeros(1, np.int64), "line": np.zeros(1, np.int32)})


def _bitmaps(batch: pa.RecordBatch) -> Iterator[dict]:
    maps, counts = [], []
    for lines in batch.column("lines"):
        drop = np.asarray(lines.values, dtype=np.int64)
        keep = np.ones(int(drop.max()) // 8 * 8 + 8, dtype=np.uint8)  # whole bytes, since lines past the last bit stay
        keep[drop] = 0
        maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        counts.append(len(keep) - int(keep.sum()))
    yield {"doc_id": batch.column("doc_id"), "version": batch.column("version"), "keep_lines": pa.array(maps, pa.binary()), "n_dropped": pa.array(counts, pa.int64())}


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``version``, ``keep_lines`` and ``n_dropped``.

    A line goes when another document with a smaller id holds its key; the
    document that keeps it keeps all its copies. ``keep_lines`` is a
    zlib-compressed bitmap, first line first, with a set bit for each line that
    stays; lines past its end stay. ``doc_id`` is the number from
    :func:`~tracewright.llm.frames.id_key`. Documents without a removed line,
    and empty tables, have no row.
    """
    lines = map_arrow(keyed_texts(docs), lambda batch: _line_keys(batch, min_chars), _LINES)
    order = ["key", "check", "doc_id", "version", "line"]
    found = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_first_holders, f"kind int, {_LINES}"), "shared-lines")
    keepers = found.where(F.col("kind") == _BORDER).groupBy("key", "check").agg(F.min("doc_id").alias("keeper"))
    settled = found.where(F.col("kind") == _OPEN).join(F.broadcast(keepers), ["key", "check"]).where("doc_id != keeper")
    drops = found.where(F.col("kind") == _DROP).select("doc_id", "version", "line").unionByName(settled.select("doc_id", "version", "line"))
    return map_arrow(drops.groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines")), _bitmaps, "doc_id long, version long, keep_lines binary, n_dropped long")


@F.pandas_udf(StringType())
def _without_dropped(text: pd.Series, keep_lines: pd.Series) -> pd.Series:
    kept = []
    for content, bitmap in zip(text, keep_lines):
        if bitmap is not None:
            lines = content.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)].tolist()
            content = "\n".join([line for line, stays in zip(lines, keep) if stays] + lines[len(keep) :])
        kept.append(content)
    return pd.Series(kept, dtype=object)


def _with_bitmaps(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, beside its bitmap."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), id_key().alias("doc_id"), F.xxhash64(text).alias("version"))
    return rows.join(keep_bitmaps(docs, min_chars), ["doc_id", "version"], "left")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` with all its columns, ``text`` without the lines that another document keeps.

    A text that loses all its lines becomes empty; a null text stays null.
    """
    joined = _with_bitmaps(docs, min_chars)
    kept = _without_dropped(F.col("row.text"), F.col("keep_lines"))
    return joined.select(*[kept.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of lines, how many go because another document keeps them, and the SHA-256 of what stays."""
    docs = documents(spark, root).withColumn("text", F.coalesce("text", F.lit("")))
    joined = _with_bitmaps(docs, MIN_KEY_CHARS)
    return joined.select(
        F.col("row.doc_id"),
        F.regexp_count("row.text", F.lit("\n")).cast("long").alias("n_lines") + 1,
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(_without_dropped(F.col("row.text"), F.col("keep_lines")), 256).alias("kept_sha256"),
    ).toDF("doc_id", "n_lines", "n_dropped", "kept_sha256")
