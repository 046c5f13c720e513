"""Exact near-duplicate groups under Jaccard distance on five-word shingles.

Jaccard distance is a metric, so pivots can divide the documents into regions.
The first pivots are single shingles: a document's nearest ones are those it
holds, ranked by one order for all documents. A document within reach (a
similarity of at least 0.8) shares some of the first fifth of them, so each
document is replicated to the regions of that window. Documents that meet too
few others there, and then those with under 80 percent of their shingles in
any other document, can't be linked and are out. For the rest, the shingles of
the most common passages come last in the order, so that a license line makes no
region of its own.

Inside a region, one document becomes the pivot, and the others are compared with
it from whole texts. Links found so far connect most copies of a text, and a
region whose documents are all connected is closed. In an open one, only pairs
that aren't connected yet matter. The triangle inequality settles most of those
unseen: documents are represented by how many shingles fall into each of 256
bins, and these profiles are never further apart than the sets themselves. What
they leave open is compared from whole texts: first the closest partner of each
document, which connects most of the rest, and then, in the regions that are still
open, every pair left. Large regions are divided into blocks of documents, and
each pair of blocks is a task's unit of work.

Documents with equal shingle sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.frames import documents, id_key, id_value, keyed_texts, map_arrow, stored
from tracewright.llm.words import Texts, blocks, find_words, mix, ngram_hashes, owners, within
from tracewright.operators.components import connected_components

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
MIN_PERCENT = 80
#: In the first window, a document is in one more region for every so many shingles; linked ones then share several.
MARGIN = 16
#: Shingles that come last in the order of regions: at most so many, the most common ones.
COMMON_SHINGLES = 1 << 18
#: Bins of a document's profile.
BINS = 256
#: Documents of a region that are held side by side; larger regions are divided into blocks.
BLOCK_DOCUMENTS = 4096


def shingle_sets(texts: Texts, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, in one array, and the offsets of each text's.

    A text with fewer than ``n`` words but not none has one shingle of all its words.
    """
    words = find_words(texts)
    whole = np.flatnonzero(within(words.offsets, n, len(words)))
    owner = owners(words.offsets)
    hashes, doc = ngram_hashes(words.hashes, n)[whole], owner[whole]
    size = np.diff(words.offsets)
    for few in range(1, n):
        short = np.flatnonzero(size == few)
        if len(short):
            hashes = np.append(hashes, ngram_hashes(words.hashes, few)[words.offsets[short]])
            doc = np.append(doc, short)
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order].astype(np.uint16) if len(texts) < 1 << 16 else doc[order], kind="stable")]
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _margin(n):
    """Regions that a linked pair shares at least when its smaller set has ``n`` shingles."""
    return np.maximum(1, n // MARGIN)


def _shared_at_least(n: Column) -> Column:
    """Regions that a document of ``n`` shingles shares at least with any document it is linked to."""
    return F.greatest(F.lit(1), F.floor(F.floor(n * MIN_PERCENT / 100) / MARGIN))


def _summaries(batch: pa.RecordBatch) -> Iterator[dict]:
    for texts in blocks(batch.column("text")):
        hashes, offsets = shingle_sets(texts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
        n = np.diff(offsets)
        set_id = mix(sums[offsets[1:]] - sums[offsets[:-1]] + n.astype(np.uint64)).view(np.int64)
        rows = slice(texts.first, texts.first + len(texts))
        yield {"doc_id": batch.column("doc_id")[rows], "version": batch.column("version")[rows], "set_id": set_id, "n_shingles": n}


def _window(n: np.ndarray, margin: np.ndarray | int) -> np.ndarray:
    """Regions of a document of ``n`` shingles: linked ones share ``margin`` of them at least. Sets below four shingles equal all that they are linked to."""
    return np.minimum(n, n - -(-n * MIN_PERCENT // 100) + margin) * (n > 3)


def _all_regions(batch: pa.RecordBatch) -> Iterator[dict]:
    """The first window of each text: its lowest hashes."""
    for summary, texts in zip(_summaries(batch), blocks(batch.column("text"))):
        hashes, offsets = shingle_sets(texts)
        n = summary["n_shingles"]
        window = _window(n, _margin(n))
        chosen = np.arange(len(hashes)) - np.repeat(offsets[:-1], n) < np.repeat(window, n)
        yield {"region": hashes[chosen].view(np.int64), "set_id": np.repeat(summary["set_id"], window)}


def _all_shingles(batch: pa.RecordBatch) -> Iterator[dict]:
    for texts in blocks(batch.column("text")):
        hashes, offsets = shingle_sets(texts)
        yield {"region": hashes.view(np.int64), "set_id": np.repeat(batch.column("set_id").to_numpy()[texts.first : texts.first + len(texts)], np.diff(offsets))}


def _rare_regions(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """``region``, ``set_id`` and ``n`` (shingles) for the final window, in which ``common`` shingles come last."""
    broadcast = texts.sparkSession.sparkContext.broadcast(np.sort(common))

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        last = broadcast.value
        for texts in blocks(batch.column("text")):
            hashes, offsets = shingle_sets(texts)
            n, region = np.diff(offsets), hashes.view(np.int64)
            is_common = np.zeros(len(region), dtype=np.int64)
            if len(last):
                is_common = (last[np.minimum(np.searchsorted(last, region), len(last) - 1)] == region).astype(np.int64)
            region = region[np.argsort(2 * owners(offsets) + is_common, kind="stable")]
            window = _window(n, 1)
            chosen = np.arange(len(region)) - np.repeat(offsets[:-1], n) < np.repeat(window, n)
            yield {"region": region[chosen], "set_id": np.repeat(batch.column("set_id").to_numpy()[texts.first : texts.first + len(texts)], window), "n": np.repeat(n, window)}

    return map_arrow(texts, cut, "region long, set_id long, n long")


def _shared_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by region and set, those of regions with two sets or more; equal rows once."""
    held = None  # the last row, whose region may go on in the next batch; with it, whether it has been sent
    for batch in batches:
        region, set_id = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if held:
            region, set_id = np.append(held[0], region), np.append(held[1], set_id)
        if not len(region):
            continue
        new = np.ones(len(region), dtype=bool)
        new[1:] = (region[1:] != region[:-1]) | (set_id[1:] != set_id[:-1])
        sent = bool(held and held[2])
        region, set_id = region[new], set_id[new]
        same = region[1:] == region[:-1]
        shared = np.append(same, False) | np.append(False, same)
        last_sent = bool(shared[-1]) or (len(region) == 1 and sent)
        if sent:
            shared[0] = False
        held = (region[-1], set_id[-1], last_sent)
        yield pa.RecordBatch.from_arrays([pa.array(region[shared]), pa.array(set_id[shared])], names=["region", "set_id"])


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """Of ``region`` and ``set_id``, the rows of regions that hold two sets or more, stored."""
    spread = rows.repartition("region").sortWithinPartitions("region", "set_id")
    return stored(spread.mapInArrow(_shared_regions, "region long, set_id long"), name)


def _similarities(batch: pa.RecordBatch) -> Iterator[dict]:
    """Shared and joint shingles of the two texts of each row."""
    sides = []
    for column in ("text", "pivot_text"):
        own: list[np.ndarray] = []
        for texts in blocks(batch.column(column)):
            hashes, offsets = shingle_sets(texts)
            own += np.split(hashes, offsets[1:-1])
        sides.append(own)
    both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)], np.int64)
    joint = np.array([len(a) + len(b) for a, b in zip(*sides)], np.int64) - both
    yield {"set_id": batch.column("set_id"), "pivot": batch.column("pivot"), "shared": both, "joint": joint}


def _near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs ``a`` and ``b`` of set ids, those within reach, from whole texts."""
    sides = pairs.select(F.col("a").alias("set_id"), F.col("b").alias("pivot"))
    compared = sides.join(texts, "set_id").join(texts.select(F.col("set_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    measured = map_arrow(compared.select("set_id", "pivot", "text", "pivot_text"), _similarities, "set_id long, pivot long, shared long, joint long")
    near = measured.where(F.col("shared") * 100 >= F.col("joint") * MIN_PERCENT)
    return stored(near.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")), "near-pairs")


def _profiles(batch: pa.RecordBatch) -> Iterator[dict]:
    """How many shingles of each text fall into each bin, one byte a bin; more than 255 count as 255."""
    for texts in blocks(batch.column("text")):
        hashes, offsets = shingle_sets(texts)
        bins = (hashes >> np.uint64(20)).astype(np.int64) % BINS
        counts = np.bincount(owners(offsets) * BINS + bins, minlength=len(texts) * BINS)
        profiles = np.minimum(counts, 255).astype(np.uint8).tobytes()
        yield {
            "set_id": batch.column("set_id")[texts.first : texts.first + len(texts)],
            "profile": pa.array([profiles[i : i + BINS] for i in range(0, len(profiles), BINS)], pa.binary()),
        }


def _open_pairs(part: pa.Table, closest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one part of a region that may be linked and aren't connected; with ``closest``, one for each document at most."""
    set_id, n, component, block = (part.column(c).to_numpy() for c in ("set_id", "n", "component", "block"))
    profiles = np.frombuffer(b"".join(part.column("profile").to_pylist()), np.uint8).reshape(-1, BINS)
    names, component, sizes = np.unique(component, return_inverse=True, return_counts=True)
    across = block.min() != block.max()
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(component != sizes.argmax()) if len(names) > 1 else ():
        others = (component != component[i]) & (np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * MIN_PERCENT)
        if across:
            others &= block != block[i]
        others = np.flatnonzero(others)
        apart = (np.maximum(profiles[others], profiles[i]) - np.minimum(profiles[others], profiles[i])).sum(1, dtype=np.int64)
        # Linked sets differ in (100 - MIN_PERCENT) / (100 + MIN_PERCENT) of their joint size at most.
        within_reach = apart * (100 + MIN_PERCENT) <= (n[others] + n[i]) * (100 - MIN_PERCENT)
        others, apart = others[within_reach], apart[within_reach]
        if closest and len(others):
            others = others[[apart.argmin()]]
        left.append(np.full(len(others), set_id[i]))
        right.append(set_id[others])
    a, b = np.concatenate(left), np.concatenate(right)
    return np.minimum(a, b), np.maximum(a, b)


def _pairs_of_parts(batches: Iterator[pa.RecordBatch], closest: bool) -> Iterator[pa.RecordBatch]:
    """:func:`_open_pairs` of each part, from rows sorted by part."""

    def pairs(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(side) for side in _open_pairs(pa.Table.from_batches(group), closest)], names=["a", "b"])

    held: list[pa.RecordBatch] = []  # rows of the last part, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part").to_numpy()
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for low, high in zip(edges, edges[1:]):
            if held and held[0].column("part")[0].as_py() != part[low]:
                yield pairs(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pairs(held)


def near_duplicate_links(texts: DataFrame, regions: DataFrame, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Links that connect every two documents of a region within reach of each other, directly or through others.

    ``texts`` has ``set_id`` and ``text``; ``regions`` has ``region``, ``set_id`` and
    ``n``, the size of the set. Returns ``a`` and ``b``.
    """
    regions = stored(regions, "regions")
    # Regions with the same documents settle the same pairs, so one of them is enough.
    members = regions.groupBy("region").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("one"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("two"), F.min(F.struct("set_id", "n")).alias("pivot"))
    distinct = members.where("size > 1").groupBy("size", "one", "two").agg(F.min(F.struct("region", "pivot")).alias("r")).select("r.region", "size", F.col("r.pivot.set_id").alias("pivot"), F.col("r.pivot.n").alias("pivot_n"))
    regions = stored(regions.join(distinct, "region"), "regions")
    to_pivot = regions.where((F.col("set_id") != F.col("pivot")) & (F.least("n", "pivot_n") * 100 >= F.greatest("n", "pivot_n") * MIN_PERCENT))
    links = _near(to_pivot.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct(), texts)

    profiles = stored(map_arrow(texts, _profiles, "set_id long, profile binary"), "profiles")
    n_blocks = F.ceil(F.col("size") / block_documents)
    for closest in (True, False):
        groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
        placed = stored(regions.select("region", "set_id", "n", "size").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "open-regions")
        still_open = placed.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("region")
        blocked = placed.join(still_open, "region").withColumn("block", F.pmod(F.xxhash64("set_id"), n_blocks))
        parts = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))).withColumn("part", F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")))
        work = parts.join(profiles, "set_id").select("part", "set_id", "n", "component", "block", "profile").repartition("part").sortWithinPartitions("part")
        pairs = work.mapInArrow(lambda batches, closest=closest: _pairs_of_parts(batches, closest), "a long, b long").distinct()
        links = links.unionByName(_near(pairs, texts))
    return links


def near_duplicates(docs: DataFrame, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``version``, ``n_shingles``, ``component`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document itself
    included. Groups that share that id differ in ``component``. Documents without
    words are linked with nothing, equal ones neither. ``doc_id`` and ``component_id`` are numbers from
    :func:`~tracewright.llm.frames.id_key`.
    """
    texts = keyed_texts(docs)
    summaries = stored(map_arrow(texts, _summaries, "doc_id long, version long, set_id long, n_shingles long"), "shingle-sets")
    sets = summaries.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("doc_id", "version")).alias("first"), F.first("n_shingles").alias("n_shingles"))

    met = _shared(map_arrow(texts, _all_regions, "region long, set_id long"), "shared-regions").groupBy("set_id").agg(F.count("*").alias("n_met"))
    wanted = met.join(sets, "set_id").where(F.col("n_met") >= _shared_at_least(F.col("n_shingles"))).select("set_id", "first.doc_id", "first.version")
    candidates = stored(texts.join(wanted, ["doc_id", "version"]).dropDuplicates(["set_id"]).select("set_id", "text"), "candidate-texts")

    shared = _shared(map_arrow(candidates, _all_shingles, "region long, set_id long"), "shared-shingles")
    common = shared.groupBy("region").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "region").limit(COMMON_SHINGLES).select("region").toArrow()["region"].to_numpy()
    enough = shared.groupBy("set_id").agg(F.count("*").alias("n_met")).join(sets, "set_id").where(F.col("n_met") * 100 >= F.col("n_shingles") * MIN_PERCENT).select("set_id")
    candidates = stored(candidates.join(enough, "set_id"), "candidate-texts")
    groups = connected_components(near_duplicate_links(candidates, _rare_regions(candidates, common), block_documents))

    labelled = summaries.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return labelled.join(least, "component", "left").select("doc_id", "version", "n_shingles", "component", own.alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, of each group of near duplicates; of repeated rows one.

    It is the one of the smallest id. Of several texts with that id the one with the
    smallest hash stays, and of rows that differ only in other columns the first by these.
    """
    group = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.xxhash64("doc_id", "version"))  # texts without words only repeat themselves
    rows = near_duplicates(docs).groupBy((F.col("n_shingles") > 0).alias("has_words"), group.alias("group"), "doc_id", "version").agg(F.count("*").alias("n"))
    first = rows.groupBy("has_words", "group").agg(F.min(F.struct("doc_id", "version", "n")).alias("first"))
    kept = stored(first.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.version").alias("_kept_version"), F.col("first.n").alias("_n")), "first-of-groups")

    version = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    same = (id_key() == F.col("_kept_id")) & (version == F.col("_kept_version"))
    others = F.to_json(F.struct(*[F.col(c) for c in docs.columns if c != "text"]))
    repeated = docs.join(kept.where("_n > 1"), same).groupBy("_kept_id", "_kept_version").agg(F.min_by(F.struct(*docs.columns), F.struct(F.col("text").isNull(), others)).alias("_row"))
    return docs.join(kept.where("_n = 1"), same, "left_semi").unionByName(repeated.select("_row.*"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    found = near_duplicates(documents(spark, root))
    return found.select(id_value().alias("doc_id"), "n_shingles", id_value("component_id").alias("component_id"))
