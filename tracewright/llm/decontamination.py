"""Find benchmark items inside training documents by an exact, prefix-filtered join of word windows.

A benchmark item leaks where ten of its words in a row, a window, stand in a
document. A window that occurs brings all its five-word shingles along, so one
of them is enough to find it: the prefix of a set that must be contained whole
has length one. The shingles of each window are ordered by how often they occur
in the documents, and only the rarest is joined. Its places in window and
document fix where the window would begin; windows that would pass the ends of
the text are left out, and the others are compared word by word.

Only document shingles that pass a bit filter built from the benchmark leave
the map tasks. The filter's size is fixed; a fuller one passes more rows but
changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.frames import documents, id_key, id_value, keyed_texts, map_arrow, stored
from tracewright.llm.words import ALPHANUMERIC, Texts, Words, blocks, find_words, ngram_hashes, owners, within

#: Words of a window; a shorter item is one window of all its words.
WINDOW_WORDS = 10
#: Words of a shingle; a shorter window is one shingle.
SHINGLE_WORDS = 5
#: Bits of the filter that is sent to all workers (8 MB).
FILTER_BITS = 1 << 26

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WINDOWS = "item_id string, words string, size int, shingle long, place int, shingle_words int"
_SCAN = "doc_id long, version long, n_words long, found array<struct<shingle: long, at: int, before: int, context: string>>"


def _joined(texts: Texts, words: Words, low: int, high: int) -> str:
    """Words ``low`` to ``high`` of a block in small letters, joined by spaces."""
    return b" ".join(texts.data[s:e].tobytes() for s, e in zip(words.starts[low:high].tolist(), words.ends[low:high].tolist())).translate(_LOWER).decode("utf-8", "replace")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each shingle of each window of each item; items without an id or a word have none."""

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch.column("item_id").to_pylist()
        rows: list[tuple] = []
        for texts in blocks(batch.column("text")):
            words = find_words(texts, ALPHANUMERIC)
            for i, (low, high) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
                size = min(window, high - low)
                n = min(shingle, size)
                hashes = ngram_hashes(words.hashes[low:high], n).view(np.int64).tolist() if size else []
                for start in range(low, high - size + 1) if size else ():
                    text = _joined(texts, words, start, start + size)
                    rows += [(ids[texts.first + i], text, size, hashes[start - low + place], place, n) for place in range(size - n + 1)]
        yield {name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(zip(["item_id", "words", "size", "shingle", "place", "shingle_words"], [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]))}

    return map_arrow(items.selectExpr("cast(item_id as string) item_id", "text").where("item_id is not null and text is not null"), cut, _WINDOWS)


def _bit_filter(windows: DataFrame, bits: int) -> np.ndarray:
    """One bit for each shingle hash modulo ``bits``; at most ``bits / 64`` rows reach the driver."""
    bit = F.pmod("shingle", F.lit(bits))
    cells = windows.select(F.shiftright(bit, 6).alias("cell"), F.expr(f"shiftleft(1L, cast(pmod(shingle, {bits}) & 63 as int))").alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return found.view(np.uint8)


def _scan(docs: DataFrame, bits: np.ndarray, lengths: list[int], window: int) -> DataFrame:
    """Each document's number of words, and its shingles that pass the filter, each with the words around it."""
    broadcast = docs.sparkSession.sparkContext.broadcast(bits)
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("context", pa.string())]))

    def scanned(batch: pa.RecordBatch) -> Iterator[dict]:
        table = broadcast.value
        for texts in blocks(batch.column("text")):
            words = find_words(texts, ALPHANUMERIC)
            owner = owners(words.offsets)
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for n in lengths:
                hashes = ngram_hashes(words.hashes, n)
                place = hashes & np.uint64(8 * len(table) - 1)
                hit = (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                for at in np.flatnonzero(hit.astype(bool) & within(words.offsets, n, len(words))).tolist():
                    own = owner[at]
                    first, last = int(words.offsets[own]), int(words.offsets[own + 1])
                    low = max(first, at - (window - n))
                    found[own].append({"shingle": int(hashes[at].view(np.int64)), "at": at - first, "before": at - low, "context": _joined(texts, words, low, min(last, at + window))})
            yield {
                "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                "version": batch.column("version").slice(texts.first, len(texts)),
                "n_words": np.diff(words.offsets),
                "found": pa.array(found, kind),
            }

    return map_arrow(keyed_texts(docs), scanned, _SCAN)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``version``, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists each occurrence of a window as first word and end, in order;
    ``items`` lists the ids of the items that those windows come from, sorted as
    strings. Both are null for clean documents. A null text has no words. ``doc_id``
    is the number from :func:`~tracewright.llm.frames.id_key`.
    """
    windows = stored(item_windows(items, window, shingle), "item-windows")
    lengths = sorted(row[0] for row in windows.select("shingle_words").distinct().collect())  # at most ``shingle`` numbers
    scan = stored(_scan(docs, _bit_filter(windows, filter_bits), lengths, window), "benchmark-shingles")
    found = scan.select("doc_id", "version", F.explode("found").alias("f")).select("doc_id", "version", "f.*")

    frequency = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        windows.select("words", "size", "shingle", "place").distinct().join(frequency, "shingle")
        .groupBy("words", "size").agg(F.min(F.struct("n", "shingle", "place")).alias("rarest"), F.count("*").alias("known"))
        .where(F.col("known") == F.col("size") - F.least(F.lit(shingle), F.col("size")) + 1)  # a shingle that no document has rules the window out
        .select("words", "size", "rarest.shingle", "rarest.place")
    )
    offset = F.col("before") - F.col("place")
    context = F.split("context", " ")
    leaks = (
        found.join(rarest, "shingle")
        .where((offset >= 0) & (offset + F.col("size") <= F.size(context)))
        .where(F.array_join(F.slice(context, offset + 1, F.col("size")), " ") == F.col("words"))
        .select("doc_id", "version", "words", (F.col("at") - F.col("place")).alias("start"), (F.col("at") - F.col("place") + F.col("size")).alias("end"))
        .distinct()
    )
    leaks = stored(leaks, "benchmark-leaks")
    spans = leaks.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    owners_of = windows.select("words", "item_id").distinct()
    listed = leaks.select("doc_id", "version", "words").distinct().join(owners_of, "words").groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return scan.select("doc_id", "version", "n_words").join(spans.join(listed, ["doc_id", "version"]), ["doc_id", "version"], "left")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no window of any item."""
    leaky = find_leaks(docs, items).where(F.col("items").isNotNull()).select(F.col("doc_id").alias("_leaky_id"), F.col("version").alias("_leaky_version")).distinct()
    version = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    return docs.join(leaky, (id_key() == F.col("_leaky_id")) & (version == F.col("_leaky_version")), "left_anti")


def decontamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words inside benchmark windows and a digest of the items that they come from."""
    leaks = find_leaks(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["reach"], span["start"]))).alias("n"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        ),
        lambda done: done["n"],
    )
    n_hit = F.coalesce(covered, F.lit(0)).cast("long")
    return leaks.select(
        id_value().alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
