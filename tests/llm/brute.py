"""Plain single-machine versions of the corpus operators, for comparison on small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def common_lines(docs: list[tuple], min_docs: int) -> dict:
    """doc_id -> (lines, dropped lines, remaining text)."""
    keys = {i: [line.strip(" \t\n\x0b\f\r").translate(LOWER) for line in (t or "").split("\n")] for i, t in docs}
    found = Counter(k for own in keys.values() for k in set(own) if k)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        left = [line for line, k in zip(lines, keys[i], strict=True) if not k or found[k] < min_docs]
        out[i] = (len(lines), len(lines) - len(left), "\n".join(left))
    return out


def text_statistics(text: str | None) -> tuple:
    """(words, code points in words, symbols, repeated lines, words in repeated five-word windows)."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def smallest_reachable(nodes, links) -> dict:
    """node -> smallest node of its connected component."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def near_duplicates(docs: list[tuple], size: int, percent: int) -> dict:
    """doc_id -> (shingles, component)."""
    sets = {i: shingles(t, size) for i, t in docs}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    shared = Counter((a, b) for own in holders.values() for a in own for b in own if a < b)
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    component = smallest_reachable(sets, links)
    return {i: (len(s), component[i]) for i, s in sets.items()}


def repeated_bytes(docs: list[tuple], length: int) -> dict:
    """doc_id -> (bytes, removed, removed runs, remaining bytes)."""
    data = {i: (t or "").encode() for i, t in docs}
    starts = Counter(d[s : s + length] for d in data.values() for s in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - length + 1):
            if starts[d[s : s + length]] > 1:
                gone[s : s + length] = b"\x01" * length
        runs = sum(gone[k] and (k == 0 or not gone[k - 1]) for k in range(len(d)))
        out[i] = (len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone, strict=True) if not g))
    return out


def close_vectors(rows: list[tuple], least: float) -> dict:
    """vec_id -> (links, component) for rows (vec_id, vector, label)."""
    usable = {}
    for i, vector, label in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            norm = math.sqrt(sum(x * x for x in vector))
            usable[i] = ([x / norm for x in vector], label)
    links = [
        (a, b) for a, (u, la) in usable.items() for b, (v, lb) in usable.items()
        if a < b and la == lb and len(u) == len(v) and sum(x * y for x, y in zip(u, v, strict=True)) >= least
    ]
    degree = Counter(n for link in links for n in link)
    component = smallest_reachable([r[0] for r in rows], links)
    return {i: (degree[i], component[i]) for i, _, _ in rows}


def phrases(texts: list[tuple], most_words: int) -> Counter:
    """(lang, phrase) -> occurrences, with all words under the empty phrase."""
    found = Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            if words:
                found[lang or "und", ""] += len(words)
            for size in range(1, most_words + 1):
                found.update((lang or "und", " ".join(words[i : i + size])) for i in range(len(words) - size + 1))
    return found


def collocations(texts: list[tuple], most_words: int, least: int, percent: int, top: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score), ordered."""
    count = phrases(texts, most_words)
    chosen = {(lang, p): a for (lang, p), a in count.items() if a >= least and " " in p}
    rows = []
    for (lang, phrase), a in chosen.items():
        if any(o == lang and len(p) > len(phrase) and f" {phrase} " in f" {p} " and 100 * b >= percent * a for (o, p), b in chosen.items()):
            continue
        words = phrase.split(" ")
        cuts = [(count[lang, " ".join(words[:k])], count[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, -score, -a, phrase.encode(), left, right))
    out = []
    for lang in sorted({r[0] for r in rows}):
        best = sorted(r for r in rows if r[0] == lang)[:top]
        out += [(lang, k, p.decode(), -a, x, y, count[lang, ""], -s) for k, (_, s, a, p, x, y) in enumerate(best, 1)]
    return out
