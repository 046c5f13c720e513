"""The Merkle manifest against a plain-Python tree, on made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tracewright.llm.manifest import build_manifest, check_claims, leaf_digest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, position string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, source, lang, n_chars, *_ = row
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(leaves):
    """The root and each leaf's siblings, level by level."""
    proofs, members, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for k in pair:
                for i in members[k]:
                    proofs[i] += "".join(nodes[j] for j in pair if j != k)
        members = [[i for k in pair for i in members[k]] for pair in pairs]
        nodes = [digest(*[nodes[k] for k in pair]) for pair in pairs]
    return nodes[0], proofs


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    trees = {}
    for row in rows:
        trees.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf_of(row), row[0]))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    found = [plain_tree([leaf for _, _, leaf, _ in sorted(trees[lang], key=lambda r: r[:3])]) for lang in langs]
    root, rest = plain_tree([top for top, _ in found])
    return [(doc_id, leaf, top, root, proof + tail) for lang, (top, proofs), tail in zip(langs, found, rest) for (_, _, leaf, doc_id), proof in zip(sorted(trees[lang], key=lambda r: r[:3]), proofs)]


def made_up_rows(n):
    rng = random.Random(n)
    langs = ["en"] * 8 + [None, "", "-", "é", "fr", "z", "en "]
    rows = [(rng.choice([None, *range(n)]), rng.choice([None, "", "ünï\ncode", "x" * 70_000, f"text {i}"]), rng.choice([None, "s"]), rng.choice(langs), rng.choice([None, i]), "p", "t") for i in range(n)]
    return rows + rows[: n // 3]


@pytest.mark.parametrize("levels", [1, 3, 12])
@pytest.mark.parametrize("n", [1, 2, 150])
def test_manifest_equals_plain_tree(spark, n, levels):
    rows = made_up_rows(n)
    found = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), levels=levels).collect()
    assert sorted(map(repr, ((r.doc_id, r.leaf, r.subroot, r.root, r.proof.hex()) for r in found))) == sorted(map(repr, plain_manifest(rows)))


def test_changed_rows_do_not_verify(spark):
    rows = made_up_rows(60)
    docs = spark.createDataFrame(rows, SCHEMA)
    odd = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    checked = check_claims(build_manifest(docs, leaf_digest(source=F.when(odd, "other").otherwise(F.col("source"))), levels=2)).collect()
    assert {(r.verified, r.folded_root == r.root) for r in checked if r.doc_id is not None and r.doc_id % 2} == {(False, False)}
    assert {(r.verified, r.folded_root == r.root) for r in checked if r.doc_id is None or r.doc_id % 2 == 0} == {(True, True)}


def test_empty_table(spark):
    assert check_claims(build_manifest(spark.createDataFrame([], SCHEMA))).count() == 0
