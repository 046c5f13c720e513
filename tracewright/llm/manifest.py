"""A Merkle tree over a table of documents: one root digest for the table and a proof for every row.

Each row is a leaf. The rows of a language, in order of their ids, are the leaves
of one tree; the roots of all languages are the leaves of the last tree. Whoever
keeps the root can check a single row by its proof, without the table.

Trees are computed time-forward: every node has a label, higher levels later, and
sends its digest to its parent through a priority queue ordered by label, so a node
is computed when all its children's digests stand at the head of the queue. A
second sweep in reverse hands each node's proof on to its children. A task does this for
a block of neighbouring nodes at a time. Between blocks the queue is a table that Spark
sorts and keeps on shared storage, so no tree has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewright.llm.frames import stored
from tracewright.operators.ranges import with_positions

#: Levels of a tree that are computed at a time, so a block has 4,096 nodes.
LEVELS = 12
#: Bytes of a digest in a proof.
DIGEST = 32
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode("ascii")).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes, a colon and its text, or ``-`` for null.

    ``changed`` gives other values for some of the fields.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return (size - 1).bit_length()


def fold_block(digests: list[str], levels: int) -> tuple[str, list[bytes]]:
    """The digest that ``digests`` come to ``levels`` higher, and each one's siblings on the way up."""
    queue = [(1, i >> 1, i & 1, d) for i, d in enumerate(digests)]  # level and place of the parent, which child, digest; sorted, so a heap
    families = []
    while queue[0][0] <= levels:
        level, place, _, first = heappop(queue)
        children = [first]
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        families.append((level, place, children))
        heappush(queue, (level + 1, place >> 1, place & 1, digest(*children)))

    proofs = {(levels, 0): b""}
    for level, place, children in reversed(families):
        rest = proofs.pop((level, place))
        for side in range(len(children)):
            siblings = children[:side] + children[side + 1 :]
            proofs[level - 1, 2 * place + side] = bytes.fromhex("".join(siblings)) + rest
    return queue[0][3], [proofs[0, i] for i in range(len(digests))]


def _fold_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, position, size, digest) with the digest ``top`` of each one's block and its ``proof`` up to there."""

    def folded(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        top, proofs = fold_block(block["digest"].to_pylist(), min(levels, height(block["size"][0].as_py())))
        return block.append_column("top", pa.array([top] * len(proofs))).append_column("proof", pa.array(proofs, pa.binary()))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return nodes.groupBy("tree", F.shiftright("position", levels)).applyInArrow(folded, f"{fields}, top string, proof binary")


def hash_trees(leaves: DataFrame, levels: int) -> DataFrame:
    """``leaves`` (tree, position, size, digest and others) with the root of each one's tree, ``top``, and its ``proof``."""
    layers = [stored(_fold_blocks(leaves, levels), "tree-layer")]
    while (layers[-1].agg(F.max("size").alias("size")).first().size or 0) > 1 << levels:
        firsts = layers[-1].where(F.col("position") % (1 << levels) == 0)
        above = firsts.select("tree", F.shiftright("position", levels).alias("position"), F.ceil(F.col("size") / (1 << levels)).alias("size"), F.col("top").alias("digest"))
        layers.append(stored(_fold_blocks(above, levels), "tree-layer"))
    found = layers.pop()
    while layers:
        below = layers.pop()
        above = found.select("tree", F.col("position").alias("_block"), F.col("top").alias("_top"), F.col("proof").alias("_rest"))
        joined = below.withColumn("_block", F.shiftright("position", levels)).join(above, ["tree", "_block"])
        found = joined.select(*[c for c in below.columns if c not in ("top", "proof")], F.col("_top").alias("top"), F.concat("proof", "_rest").alias("proof"))
    return found


def build_manifest(docs: DataFrame, claimed: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """One row for every row of ``docs``: its place in the trees, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A proof holds the siblings of a leaf and of the nodes above it, 32 bytes each, from
    the leaf to the root. ``claimed`` is a digest to be checked in place of the leaf later,
    by default the leaf itself. Null ids come first in their tree, rows of one id in the
    order of their digests, and a null language before all others. Columns beyond the
    five hashed ones are ignored. An empty table gives no rows and has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))  # sorts as the language does, null first
    leaf = leaf_digest()
    leaves = stored(docs.select("doc_id", tree.alias("tree"), leaf.alias("digest"), (leaf if claimed is None else claimed).alias("claimed")), "leaves")
    placed = with_positions(leaves, [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()], ["tree"], ties=True, size="size")
    rows = hash_trees(placed, levels)

    subroots = stored(rows.where("position = 0").select("tree", F.col("top").alias("digest")), "subroots")
    ordered = with_positions(subroots, [F.col("tree").asc()], size="size")
    last = hash_trees(ordered.withColumnRenamed("tree", "language").withColumn("tree", F.lit("")), levels)
    above = last.select(F.col("language").alias("tree"), F.col("position").alias("tree_position"), F.col("size").alias("n_trees"), F.col("top").alias("root"), F.col("proof").alias("_rest"))
    return rows.join(above, "tree").select(
        "doc_id", "position", "size", "tree_position", "n_trees", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "_rest").alias("proof"), "claimed"
    )


def climb(node: str, position: int, size: int, siblings: Iterator[str]) -> str:
    """The root of a tree of ``size`` leaves that follows from one leaf and its siblings on the way up."""
    while size > 1:
        if position ^ 1 < size:
            other = next(siblings)
            node = digest(other, node) if position & 1 else digest(node, other)
        else:
            node = digest(node)
        position, size = position >> 1, (size + 1) >> 1
    return node


def check_claims(manifest: DataFrame) -> DataFrame:
    """``manifest`` with ``folded_root``, which follows from the claimed leaf and the proof, and ``verified``, whether it is the root."""

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = []
            for row in batch.select(["claimed", "position", "size", "tree_position", "n_trees", "proof"]).to_pylist():
                siblings = (row["proof"][i : i + DIGEST].hex() for i in range(0, len(row["proof"]), DIGEST))
                roots.append(climb(climb(row["claimed"], row["position"], row["size"], siblings), row["tree_position"], row["n_trees"], siblings))
            yield batch.append_column("folded_root", pa.array(roots, pa.string()))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in manifest.schema.fields)
    return manifest.mapInArrow(folded, f"{fields}, folded_root string").withColumn("verified", F.col("folded_root") == F.col("root"))
