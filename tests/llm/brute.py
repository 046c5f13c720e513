"""Plain-Python versions of the text operators, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

SPACES = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def rank(doc_id: int | None) -> tuple:
    """A null id comes first."""
    return (doc_id is not None, doc_id or 0)


def sha(text: bytes | str) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lines_kept(rows):
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in holders or min(holders[key(x)], key=rank) == i]
        yield i, len(lines), len(lines) - len(kept), sha("\n".join(kept))


def passages_removed(rows, length=200):
    texts = [(text or "").encode() for _, text in rows]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = len(re.findall(b"\x01+", bytes(gone)))
        yield doc_id, len(t), sum(gone), spans, sha(bytes(b for b, g in zip(t, gone) if not g))


def leaks(rows, items):
    windows = defaultdict(set)
    for item_id, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        if item_id is not None and size:
            for i in range(len(words) - size + 1):
                windows[tuple(words[i : i + size])].add(str(item_id))
    for doc_id, text in rows:
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        yield doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def near_groups(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id, key=rank)
    for i, (doc_id, _) in enumerate(rows):
        yield doc_id, len(sets[i]), least[top(i)]


def repetition(rows, ngram_limits, line_limit):
    for doc_id, text in rows:
        text = text or ""
        words = WORD.findall(text)
        chars = max(1, sum(map(len, words)))
        repeated_words, ngram_shares, kept = set(), [], True
        for n, limit in ngram_limits.items():
            windows, seen, copied = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)], set(), set()
            for i, window in enumerate(windows):
                copied |= set(range(i, i + n)) if window in seen else set()
                seen.add(window)
            times = Counter(windows)
            if n == 5:
                repeated_words = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
            ngram_shares.append(sum(len(words[i]) for i in copied) / chars)
            kept &= ngram_shares[-1] <= limit
        lines, seen, repeated, line_chars = [line for line in text.split("\n") if WORD.search(line)], set(), 0, 0
        for line in lines:
            if line in seen:
                repeated, line_chars = repeated + 1, line_chars + sum(map(len, WORD.findall(line)))
            seen.add(line)
        failed = len(words) < 10 or 100 * len(repeated_words) > 20 * len(words)
        kept &= not failed and line_chars / chars <= line_limit
        yield doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(repeated_words), failed, kept, max(ngram_shares), line_chars / chars


def katz(rows, held_out, discounts, order):
    """Scores by a backoff model, evaluated token by token."""
    tokens = [["\n", *WORD.findall((text or "").translate(LOWER)), None] for _, text in rows]
    training = [t for t, out in zip(tokens, held_out) if not out]
    words = Counter(w for t in training for w in t[1:])
    total = sum(words.values())
    by_word = discounts(Counter(words.values()))
    single = {w: n * by_word.get(n, 1) / (total + 1) for w, n in words.items()}
    unknown = 1 - sum(single.values())
    own, free, covered = {}, {(): unknown}, Counter()

    def probability(context, word):
        if not context:
            return single.get(word, unknown)
        if (context, word) in own:
            return own[context, word]
        weight = free[context] / max(1 - covered[context], free[context[1:]]) if context in free else 1
        return weight * probability(context[1:], word)

    for size in range(1, order):
        grams = Counter((tuple(t[i - size : i]), t[i]) for t in training for i in range(size, len(t)))
        factors, seen, kept = discounts(Counter(grams.values())), Counter(), Counter()
        for (context, word), n in grams.items():
            seen[context] += n
            kept[context] += n * factors.get(n, 1)
            covered[context] += probability(context[1:], word)
        for context in seen:
            seen[context] += seen[context] - kept[context] < 1e-6
            free[context] = 1 - kept[context] / seen[context]
        own |= {(context, word): n * factors.get(n, 1) / seen[context] for (context, word), n in grams.items()}
        for context in list(seen)[:20]:
            assert math.isclose(sum(probability(context, w) for w in words) + probability(context, "\n never"), 1, rel_tol=1e-9)
    for t in tokens:
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in t[1:])
        yield len(t) - 1, sum(words[w] > 0 for w in t[1:]), total, base, sum(math.log10(probability(tuple(t[max(0, i - order + 1) : i]), t[i])) for i in range(1, len(t)))
