"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

A text fails the base rules when it has fewer than ten words or when more than
a fifth of its words lie in five-word windows found twice or more. The coverage
rules then measure characters: for n-grams of several lengths, the share of the
text's word characters inside later copies of an n-gram; for lines, the share
inside later copies of a line. Longer n-grams have lower limits, since a long
copy is less likely to be chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tracewright.llm.frames import documents, give_back_memory, map_arrow
from tracewright.llm.words import STEP, Texts, blocks, find_words, mix, ngram_hashes, owners, runs, span_hashes, within

#: Largest share of word characters inside later copies of an n-gram, by its length in words.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters inside later copies of a line.
LINE_LIMIT = 0.30
MIN_WORDS = 10
#: Window of the base rule, in words; the shortest of the lengths above.
REPEAT_WINDOW = 5
#: Largest share of words, in percent, inside five-word windows that repeat.
MAX_REPEAT_PERCENT = 20

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ngram_share double, line_share double"
)

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs twice or more, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    ranked = keys[order]
    same[1:-1] = ranked[1:] == ranked[:-1]
    again, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return again, later


def _covered(at: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in the windows of ``n`` words that start at ``at``."""
    change = np.bincount(at, minlength=total + 1) - np.bincount(at + n, minlength=total + 1)
    return np.cumsum(change)[:total] > 0


def _per_text(sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """All measures and verdicts for a block of texts."""
    words = find_words(texts, fold_case=False)
    chars = _running((texts.data & 0xC0) != 0x80)
    word_size = chars[words.ends] - chars[words.starts]
    sizes = _running(word_size)
    n_words, word_chars = np.diff(words.offsets), _per_text(sizes, words.offsets)
    owner = mix(owners(words.offsets).astype(np.uint64) + np.uint64(1)) * STEP

    n_repeat_words = np.zeros(len(texts), np.int64)
    failed = np.zeros(len(texts), dtype=bool)
    share = np.zeros(len(texts))
    repeated = np.ones(len(words) + 1, dtype=bool)  # a longer n-gram can only repeat where the shorter one does
    for n, limit in sorted(NGRAM_LIMITS.items()):
        inside = within(words.offsets, n, len(words))
        whole = np.flatnonzero(inside & repeated[: len(inside)])
        again, later = _repeats(mix(ngram_hashes(words.hashes, n)[whole] ^ owner[whole]))
        repeated[:] = False
        repeated[whole[again]] = True
        if n == REPEAT_WINDOW:
            n_repeat_words = _per_text(_running(_covered(whole[again], n, len(words))), words.offsets)
        copied = _per_text(_running(word_size * _covered(whole[later], n, len(words))), words.offsets) / np.maximum(word_chars, 1)
        failed |= copied > limit
        share = np.maximum(share, copied)

    line_starts, line_ends = runs(texts.data != 0x0A, texts.offsets)
    first, last = np.searchsorted(words.starts, line_starts), np.searchsorted(words.starts, line_ends)
    full = np.flatnonzero(last > first)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_size = sizes[last[full]] - sizes[first[full]]
    line_offsets = np.searchsorted(line_starts, texts.offsets)
    line_owner = mix(owners(line_offsets).astype(np.uint64) + np.uint64(1)) * STEP
    _, later = _repeats(mix(span_hashes(texts.data, line_starts, line_ends, fold_case=False) ^ line_owner))
    line_share = _per_text(_running(line_size * later), line_offsets) / np.maximum(word_chars, 1)

    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _per_text(_running(_SYMBOL[texts.data]), texts.offsets),
        "n_dup_lines": _per_text(_running(later), line_offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | failed | (line_share > LINE_LIMIT)),
        "ngram_share": share,
        "line_share": line_share,
    }


def repetition_measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. Repeated rows are judged one by
    one; an empty table gives no rows.
    """

    def measured(batch: pa.RecordBatch) -> Iterator[dict]:
        for texts in blocks(batch.column("text")):
            yield {"doc_id": batch.column("doc_id").slice(texts.first, len(texts)), **measure(texts)}

    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), measured, SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = [measure(texts)["kept"] for texts in blocks(batch.column("text"))]
            if verdicts:
                yield batch.filter(pa.array(np.concatenate(verdicts)))
        give_back_memory()

    return docs.mapInArrow(kept, docs.schema)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    return repetition_measures(documents(spark, root))
