"""Every text operator against a plain-Python version, on made-up rows with nulls, copies, ties and long texts."""

from __future__ import annotations

import os
import random
import tempfile
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import brute
from tracewright.llm import decontamination, jaccard_join, katz, line_dedup, packing, quality, repeats, token_counts, training_order, url_filters
from tracewright.llm.frames import id_value
from tracewright.llm.tokens import Encoder, load_definition
from tracewright.llm.words import blocks
from tracewright.sources.tables import work_dir


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def same(df_rows, expected) -> None:
    assert sorted(map(repr, map(tuple, df_rows))) == sorted(map(repr, expected))


@pytest.fixture(scope="module")
def root(docs, no_docs, spark, tmp_path_factory):
    """Folders of tables: ``full`` and ``empty``."""
    folder = tmp_path_factory.mktemp("tables")
    words = docs.where("doc_id = 15").first().text.split()
    items = [(0, " ".join(words[:14])), (1, "never written words of a made up item that stays clean"), (2, "One two, THREE four"), (3, None), (None, " ".join(words[:12])), (0, " ".join(words[:14]))]
    for name, table in (("full", docs), ("empty", no_docs)):
        table.write.parquet(f"{folder}/{name}/documents.parquet")
        spark.createDataFrame(items if name == "full" else [], "item_id int, text string").write.parquet(f"{folder}/{name}/benchmark.parquet")
    return str(folder), items


def test_lines(spark, root, rows):
    same(line_dedup.line_dedup_report(spark, f"{root[0]}/full").collect(), brute.lines_kept(rows))
    assert line_dedup.line_dedup_report(spark, f"{root[0]}/empty").count() == 0


def test_line_spanning_partitions(spark):
    """One line in most documents, over more partitions than it has room in."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(i, f"a line in every document\nown line number {i}") for i in range(60)], "doc_id long, text string")
        kept = line_dedup.drop_shared_lines(docs).where("text like 'a line%'").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.doc_id for r in kept] == [0]


def test_passages(spark, root, rows):
    same(repeats.repeat_report(spark, f"{root[0]}/full").collect(), brute.passages_removed(rows))
    assert repeats.repeat_report(spark, f"{root[0]}/empty").count() == 0


def test_shared_strings_with_other_text_around(spark, monkeypatch):
    """Strings shorter and longer than a passage in most of many made-up documents: no task gets all their surroundings."""
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = [letters(n) for n in (90, 170, 199, 230)]
    rows = [(i, "".join(letters(250) + s for s in rng.sample(shared, 3)) + letters(250)) for i in range(80)]
    limit, arrange = 12_000, repeats._arrange

    def watched(batches, length):
        batches, sizes = list(batches), Counter()
        for batch in batches:
            for anchor, content in zip(batch.column("anchor").to_pylist(), batch.column("content").to_pylist()):
                sizes[anchor] += len(content)
        assert max(sizes.values(), default=0) <= limit
        yield from arrange(iter(batches), length)

    monkeypatch.setattr(repeats, "COLLECTION_BYTES", limit)
    monkeypatch.setattr(repeats, "_arrange", watched)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    same(found, [(i, removed, spans, kept) for i, _, removed, spans, kept in brute.passages_removed(rows) if removed])


def test_suffix_construction_on_random_strings():
    rng = random.Random(3)
    for trial in range(40):
        strings = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randint(5, 50))) for _ in range(rng.randint(1, 8))]
        strings += strings[: trial % 2]
        with tempfile.TemporaryDirectory() as folder:
            found = repeats.repeated_starts(strings, 5, folder)
        times = Counter(s[i : i + 5] for s in strings for i in range(len(s) - 4))
        assert [f.tolist() for f in found] == [[i for i in range(len(s) - 4) if times[s[i : i + 5]] > 1] for s in strings]


def test_long_passages_take_few_rounds(tmp_path, monkeypatch):
    """Columns are as wide as the passage allows, and repeats at any distance from a string's end are still found."""
    rng = random.Random(4)
    letters = lambda n: bytes(rng.choice(b"abcdefgh ") for _ in range(n))
    passages = [letters(n) for n in (200, 207, 230)]
    strings = [letters(rng.randint(0, 90)) + rng.choice(passages) + letters(rng.randint(0, 90)) for _ in range(12)] + [letters(199), b"", b"ab" * 150]
    merged, rounds = repeats._merged, []
    monkeypatch.setattr(repeats, "_merged", lambda *arrays: rounds.append(1) or merged(*arrays))
    found = repeats.repeated_starts(strings, 200, str(tmp_path))
    times = Counter(s[i : i + 200] for s in strings for i in range(len(s) - 199))
    assert [f.tolist() for f in found] == [[i for i in range(len(s) - 199) if times[s[i : i + 200]] > 1] for s in strings]
    assert 0 < len(rounds) <= 2 * max(map(len, strings)) / 10  # two arrays a round


def test_only_fragments_that_may_repeat_are_arranged(monkeypatch):
    """Made-up fragments around one string: two share a passage, one shares a passage with a copied one, the others share less."""
    rng = random.Random(5)
    letters = lambda n: bytes(rng.choice(b"abcdefgh ") for _ in range(n))
    anchor, passage, copied = letters(64), letters(136), letters(260)
    contents = [letters(20) + anchor + passage, anchor + passage + letters(30), copied, copied[:230], anchor + letters(150), letters(150) + anchor, letters(136) + anchor]
    copies = [1, 1, 3, 1, 1, 1, 2]
    arranged, construct = [], repeats.repeated_starts
    monkeypatch.setattr(repeats, "repeated_starts", lambda strings, *rest: arranged.extend(strings) or construct(strings, *rest))
    batch = pa.RecordBatch.from_pydict({"anchor": [1] * 7, "fragment": list(range(7)), "content": contents, "n": copies})
    found = {row["fragment"]: row["runs"] for out in repeats._arrange(iter([batch]), 200) for row in out.to_pylist()}
    assert found == {0: [20, 220], 1: [0, 200], 2: [0, 260], 3: [0, 230], 4: [], 5: [], 6: [0, 200]}
    assert arranged == contents[:4]


def test_leaks(spark, root, rows):
    same(decontamination.decontamination_report(spark, f"{root[0]}/full").collect(), brute.leaks(rows, root[1]))
    assert decontamination.decontamination_report(spark, f"{root[0]}/empty").count() == 0


def test_near_duplicates(spark, root, rows):
    same(jaccard_join.near_duplicate_report(spark, f"{root[0]}/full").collect(), brute.near_groups(rows))
    assert jaccard_join.near_duplicate_report(spark, f"{root[0]}/empty").count() == 0


@pytest.mark.parametrize("block_documents", [8, 4096])
def test_many_edited_copies(spark, block_documents):
    """Copies of one text with few to many edits, so that some are linked only through others and some not at all."""
    rng = random.Random(5)
    base = [f"word{i}" for i in range(150)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(150)] = f"edit{rng.randint(0, 9)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs, block_documents).select("doc_id", "n_shingles", "component_id").collect()
    assert 1 < len({r.component_id for r in found}) < 60
    same(found, brute.near_groups(rows))


def test_one_of_each_group(spark):
    """Made-up rows that repeat, share an id or have none."""
    text = " ".join(f"word{i}" for i in range(60))
    near, other = text + " end", "quite another text that has nothing in common with the first"
    rows = [(1, text, "b"), (1, text, "a"), (1, near, "c"), (2, text, "d"), (1, other, "e"), (None, other + " one", "f"), (None, "alone without any id at all here", "g"), (None, "alone without any id at all here", "g"), (3, "", "h"), (3, None, "h"), (4, "", "i"), (5, "a text of its own, once", "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [tuple(r) for r in jaccard_join.one_of_each_group(docs).collect()]
    first = [r for r in found if r[1] in (text, near)]
    assert first in ([(1, text, "a")], [(1, near, "c")])
    same([r for r in found if r not in first], [(None, other + " one", "f"), (None, "alone without any id at all here", "g"), (3, "", "h"), (4, "", "i"), (5, "a text of its own, once", "j")])


def test_repetition(spark, docs, no_docs, rows):
    rng = random.Random(12)
    some = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    passage, line = " ".join("long" * 5 + str(i) for i in range(11)), some(9)
    copied = [f"{some(150)} {passage} {some(times)} {passage}" for times in range(0, 120, 8)] + [f"{some(60)}\n" + f"{line}\n" * times + some(40) for times in range(1, 9)]
    case = [f"{some(30)} One two three four five {some(10)} {again}" for again in ("One two three four five", "one two three four five")]
    rows = [*rows, *[(200 + i, text) for i, text in enumerate(copied + case)]]
    found = quality.repetition_measures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {repr(r[:8]): r[8:] for r in brute.repetition(rows, quality.NGRAM_LIMITS, quality.LINE_LIMIT)}
    assert len(found) == len(rows) and {repr(tuple(r)[:8]) for r in found} == set(expected)
    assert all(tuple(r)[8:] == pytest.approx(expected[repr(tuple(r)[:8])]) for r in found)
    verdicts = {(r.base_failed, r.kept) for r in found}
    assert verdicts == {(True, False), (False, False), (False, True)}
    assert [r.n_repeat_words for r in sorted((r for r in found if r.doc_id and r.doc_id >= 200 + len(copied)), key=lambda r: r.doc_id)] == [10, 0]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == quality.repetition_measures(docs).where("kept").count() > 30
    assert quality.keep_good(no_docs).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(rows, name):
    texts = [t or "" for _, t in rows] + ["a  <|endoftext|>  b <|ENDOFTEXT|>", "x  y  z", "  two  leading", "tab\t\tand \r\n end  ", "it's we'LL 'd"]
    encoder = Encoder(load_definition(tokenizer(name)), bits=6)  # a tiny cache, so that pieces push each other out
    found = [ids[a:b].tolist() for block in blocks(pa.array(texts), 2000) for ids, offsets in [encoder.encode(block)] for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == [x.ids for x in Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)]


def test_token_counts(spark, root, rows, no_docs):
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    found = token_counts.token_count_report(spark, f"{root[0]}/full").collect()
    same([r[:3] for r in found], expected)
    assert all(r.over_limit == (r.n_tokens > 1024) for r in found)
    assert token_counts.count_tokens(no_docs, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing(spark, docs, no_docs, rows):
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = []
    for i, t in rows:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        expected += [(i, k // 4096, k, len(ids[k : k + 4096]), zlib.crc32(np.array(ids[k : k + 4096], "<u4").tobytes())) for k in range(0, len(ids), 4096)]
    found = packing.packed_documents(docs, tokenizer("word_bpe_49k.json")).collect()
    same([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found], expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(r.length for r in found) / 4096 + 2
    assert packing.packed_documents(no_docs, tokenizer("word_bpe_49k.json")).count() == 0


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(capacity=10, limit=2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]


def test_training_order_round_trip(spark, docs, no_docs, rows, tmp_path):
    path, plain = str(tmp_path / "shards"), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    total = training_order.write_training_order(docs, tokenizer("byte_bpe_50k.json"), path, key=9, length=64, shard_size=10)
    found = training_order.read_records(spark, path, 2, length=64, shard_size=10).orderBy("slot").collect()
    assert [r.slot for r in found] == list(range(total))
    written = Counter(np.frombuffer(b"".join(r.ids for r in found), "<u2").tolist())
    expected = Counter(i for _, t in rows for i in plain.encode(t or "", add_special_tokens=False).ids)
    expected[50256] = written[50256]  # ends of texts, and what fills the last sequences
    assert written == expected
    record = found[12]
    [file] = (tmp_path / "shards" / "shard=1").glob("part*")
    assert file.read_bytes()[record.position : record.position + 128] == record.ids
    assert training_order.write_training_order(no_docs, tokenizer("byte_bpe_50k.json"), str(tmp_path / "none")) == 0


@pytest.mark.parametrize("width, most", [(2, 60_000), (4, 200_000)])
def test_sequences_pack_and_unpack(width, most):
    """Ids that the sample lacks, or that lie beyond all of its ids, come back as well."""
    rng = np.random.default_rng(3)
    records = [(most * rng.random(50) ** 4).astype(f"<u{width}").tobytes() for _ in range(40)]
    packer = training_order.SequencePacker(records[:2], width)
    assert packer.unpack(packer.pack(records), 50) == records


def test_training_order_survives_spills(spark, tmp_path):
    """Every sequence stands in the slot of its number even if no sort fits into memory."""
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(3000)], "doc_id long, text string").repartition(3).cache()
    settings, spills = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().conf(), "spark.shuffle.spill.numElementsForceSpillThreshold"
    before = settings.get(spills, str(2**31 - 1))
    settings.set(spills, "50")
    try:
        path, file = str(tmp_path / "shards"), tokenizer("byte_bpe_50k.json")
        total = training_order.write_training_order(docs, file, path, key=4, length=8, shard_size=300)
        found = {r.slot: r.ids for r in training_order.read_records(spark, path, 2, length=8, shard_size=300).collect()}
    finally:
        settings.set(spills, before)
    numbered = training_order.token_sequences(docs, file, 8).orderBy("task", "number").collect()
    assert [found[slot] for slot in training_order.permute(np.arange(total), total, key=4)] == [r.ids for r in numbered]


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_permutation(total):
    order = training_order.permute(np.arange(total), total, key=5)
    assert sorted(order.tolist()) == list(range(total))
    assert total < 17 or order.tolist() != training_order.permute(np.arange(total), total, key=6).tolist()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores(spark, docs, no_docs, rows, order):
    out = [i is not None and i % 3 == 0 for i, _ in rows]
    found = katz.score_documents(docs, F.coalesce(id_value() % 3 == 0, F.lit(False)), order).collect()
    expected = [(i, o, *scores) for (i, _), o, scores in zip(rows, out, brute.katz(rows, out, katz.discounts, order))]
    order = lambda r: (repr(r[0]), r[2], r[3], round(r[5], 6))
    for a, b in zip(sorted(map(tuple, found), key=order), sorted(expected, key=order), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)
    assert katz.score_documents(no_docs, F.lit(False)).count() == 0


def test_scores_store_less_than_the_texts(spark):
    """Hardly any run of these words, which are made up, stands there twice; stored as rows, they would take many times the room."""
    numbers = np.random.default_rng(3).integers(100000, 109999, (500, 200))
    texts = spark.createDataFrame([(i, " ".join(map(str, row))) for i, row in enumerate(numbers.tolist())], "doc_id long, text string")
    size = lambda: sum(f.stat().st_size for f in Path(work_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())
    before = size()
    assert katz.score_documents(texts, id_value() % 5 == 1).count() == 500
    assert size() - before < 7 * numbers.size


def test_slices_are_about_equally_large(spark):
    """A few words are far more frequent than the rest, as in any language; these are made up."""
    frequency = 1 / np.arange(1, 5001)
    numbers = np.random.default_rng(5).choice(5000, (400, 250), p=frequency / frequency.sum())
    texts = spark.createDataFrame([(i, " ".join(map(str, row))) for i, row in enumerate(numbers.tolist())], "doc_id long, text string")
    layout = katz.Layout.of(texts, 3, 4000)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(400)), "training": [True] * 400, "text": [" ".join(map(str, row)) for row in numbers.tolist()]})
    sizes = sum(np.bincount(place, minlength=layout.parts * katz.SLICES) for *_, place, _ in layout.buffers(iter([batch])))
    assert sizes.sum() == numbers.size + 400 and sizes.max() < 2 * 4000


def test_scoring_tasks_end_without_their_arrays(monkeypatch):
    """Workers stay after a task. What it still holds when it gives memory back would stand beside the next one's."""
    numbers = np.random.default_rng(4).integers(100000, 999999, (500, 200))  # made-up words
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "training": [True] * 500, "text": [" ".join(map(str, row)) for row in numbers.tolist()]})
    layout = katz.Layout(token_counts.LengthTable(np.zeros(0, np.uint64), np.zeros(0, np.int64)), np.ones(3, np.int64), 4, 3, np.zeros(3, np.int64))
    held = []
    monkeypatch.setattr(katz, "give_back_memory", lambda: held.append(tracemalloc.get_traced_memory()[0]))
    list(layout.counted(iter([batch])))  # tables that are made once
    tracemalloc.start()
    try:
        for _ in layout.counted(iter([batch])):
            pass
    finally:
        tracemalloc.stop()
    assert held[-1] < numbers.size  # a single column has eight bytes a token


@pytest.mark.parametrize("order", [2, 3])
def test_scores_in_many_parts(spark, docs, order):
    """Frequent words have more followers than a task may take at once, so that these are divided."""
    held_out = F.coalesce(id_value() % 3 == 0, F.lit(False))
    whole, divided = (sorted(map(tuple, katz.score_documents(docs, held_out, order, size).collect()), key=lambda r: (repr(r[0]), r[2], r[3], round(r[5], 6))) for size in (katz.SLICE_TOKENS, 20))
    for a, b in zip(whole, divided, strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_captures_are_judged_as_of_their_time(spark):
    entries = [("spam", "bad.example", "2024-01-10", True), ("spam", "bad.example", "2024-02-10", False), ("spam", "bad.example", "2024-02-10", False), ("adult", "ok.example/x", "2024-01-01", True), ("deep", "ok.example/p/q/r", "2024-01-01", True), ("odd", None, "2024-01-01", True)]
    captures = [
        (1, "https://www.BAD.example/a?b", "2024-01-09"), (2, "http://bad.example:80", "2024-01-10"), (3, "https://u:p@a.b.bad.example#f", "2024-02-09"), (4, "https://bad.example/", "2024-02-10"),
        (5, "https://ok.example/x/y", "2024-05-01"), (6, "https://ok.example/xy", "2024-05-01"), (7, None, "2024-05-01"), (8, "not an address", "2024-05-01"), (9, "https://bad.example/", None),
        (10, "https://www.ok.example/p/Q/r/s.html?t=/u", "2024-05-01"), (11, "https://ok.example/p/q/r/", "2024-05-01"), (12, "https://ok.example/p/q/rs", "2024-05-01"), (13, "https://ok.example/p/q?/r", "2024-05-01"), (3, "https://u:p@a.b.bad.example#f", "2024-02-09"),
    ]
    found = url_filters.judge_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at")).withColumn("pattern", F.lit("own")),
        spark.createDataFrame(entries, "list_name string, pattern string, changed_at string, listed boolean").withColumn("changed_at", F.to_timestamp("changed_at")),
    )
    same(found.select("page_id", "block_lists", "blocked").collect(), [(i, {2: "spam", 3: "spam", 5: "adult", 10: "deep", 11: "deep"}.get(i, ""), i in (2, 3, 5, 10, 11)) for i, *_ in captures])
    assert found.where("pattern = 'own'").count() == len(captures)
