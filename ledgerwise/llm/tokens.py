"""Token ids of texts by a tokenizer file, with a cache of words.

A tokenizer's split pattern cuts a text into words before it merges pieces, so the
ids of a text are the ids of its words in order.  Corpora repeat their words:
each batch is reduced to its distinct words, only new ones go through the
tokenizer, and the ids of the texts are gathered from there.  Texts with unusual
white space go through the tokenizer whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CLOSING = ".,;:!?*$%&#|"
_AT_ONCE = 4000
_START, _BREAK = "\x00", "\n"


def text_slices(texts: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """(first row, rows) of runs that hold at most ``most`` bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    first = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield first, i - first
            first, held = i, 0
        held += size
    if sizes:
        yield first, len(sizes) - first


def _without_marks(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words of letters without the closing marks behind them, and those marks; other words stay whole."""
    stems = pc.utf8_rtrim(words, characters=_CLOSING)
    # In lower case U+0130 ends in a combining dot, to which tokenizers join the marks.
    stems = pc.if_else(pc.and_not(pc.utf8_is_alpha(stems), pc.match_substring(stems, "\u0130")), stems, words)
    cut = np.flatnonzero(pc.not_equal(pc.binary_length(stems), pc.binary_length(words)).to_numpy(zero_copy_only=False))
    marks = np.full(len(words), "", object)
    ends = pc.extract_regex(words.take(pa.array(cut)), f"(?P<mark>[{_CLOSING}]+)$").field("mark")
    marks[cut] = ends.to_numpy(zero_copy_only=False)
    return stems, pa.array(marks, pa.large_string())


def _spread(pool: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of ``pool`` named by ``index``, one after another, and where each ends."""
    own = sizes[index]
    ends = np.cumsum(own)
    shift = (np.cumsum(sizes) - sizes)[index] - ends + own
    return pool[np.arange(ends[-1]) + np.repeat(shift, own)], ends


def _gathered(entries: list[bytes], index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries named by ``index``, one after another, and how many each has."""
    sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
    return _spread(np.frombuffer(b"".join(entries), np.uint32), sizes, index)[0], sizes[index]


class WordCachedTokenizer:
    """Encodes texts to the tokenizer's own ids, without added special tokens.

    For tokenizers that split texts at white space and either drop it or keep a
    single space at the start of the next word.  Texts that hold the tokenizer's
    special marks, such as the one that ends a text, go through it whole.
    """

    def __init__(self, path: str, cached_words: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [mark.content for mark in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.newline = self.whole("\n")
        self.space = " " if len(self.newline) else ""
        # Marks the first piece of a word after a space, or the last piece of any word.
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for piece, number in vocabulary.items():
            self.edge[number] = piece.startswith("Ġ") if self.space else piece.endswith("</w>")
        self.cached_words = cached_words
        # Words used lately, and those before them; the older half goes first.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text straight from the tokenizer."""
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encode_stems(self, stems: list[str]) -> dict[str, bytes]:
        """Encode many words of letters at once and cut the ids at the words' edges."""
        text = self.space + " ".join(stems)
        ids = np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        edges = np.flatnonzero(self.edge[ids])
        if len(edges) != len(stems):
            return {stem: self.whole(self.space + stem).tobytes() for stem in stems}
        cuts = ((np.append(edges, len(ids)) if self.space else np.append(0, edges + 1)) * 4).tolist()
        data = ids.tobytes()
        return {stem: data[a:b] for stem, a, b in zip(stems, cuts, cuts[1:], strict=False)}

    def _other(self, word: str) -> bytes | None:
        """Ids of a word that is not only letters; None if it holds white space or is empty."""
        marker = word[:1] if self.space and word[:1] in (_START, _BREAK) else ""
        body = word[len(marker) :]
        if not body and not self.space:
            return b""
        if body.split() != [body]:
            # Python also takes U+001C to U+001F for white space; the tokenizer may not.
            return None
        if marker:
            return (self.newline.tobytes() if marker == _BREAK else b"") + self.whole(body).tobytes()
        return self.whole(self.space + body).tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes | None]:
        """Ids of words that are not cached."""
        stems = [word for word in words if word.isalpha()]
        found: dict[str, bytes | None] = {word: self._other(word) for word in words if not word.isalpha()}
        # The tokenizer's results take far more memory than the ids.
        for first in range(0, len(stems), _AT_ONCE):
            found |= self._encode_stems(stems[first : first + _AT_ONCE])
        return found

    def _words(self, words: list[str]) -> list[bytes | None]:
        """Ids of distinct words; None if the word holds white space or is empty."""
        if len(self.recent) > self.cached_words // 2:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        missing = [word for word, ids in zip(words, found, strict=True) if ids is None]
        if not missing:
            return found
        again = {word: ids for word in missing if (ids := self.older.get(word)) is not None}
        learnt = self._learn([word for word in missing if word not in again]) | again
        self.recent.update((word, ids) for word, ids in learnt.items() if ids is not None)
        return [learnt[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; a null text has none."""
        out: list[np.ndarray] = []
        for first, rows in text_slices(texts):
            out += self._encode(pc.fill_null(texts.slice(first, rows).cast(pa.large_string()), ""))
        return out

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        marked = pc.replace_substring(texts, "\n", " " + _BREAK if self.space else " ")
        if self.space:
            marked = pc.binary_join_element_wise(pa.scalar(_START, pa.large_string()), marked, pa.scalar("", pa.large_string()))
        split = pc.split_pattern(marked, " ")
        words = split.flatten().dictionary_encode()
        index, bounds = words.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
        stems, marks = _without_marks(words.dictionary)
        stems, marks = stems.dictionary_encode(), marks.dictionary_encode()
        found = self._words(stems.dictionary.to_pylist())
        unusual = np.zeros(len(index), bool)
        if None in found:
            unusual = np.fromiter((ids is None for ids in found), bool, len(found))[stems.indices.to_numpy()][index]
            found = [ids or b"" for ids in found]
        if self.space:
            odd_start = pc.starts_with(words.dictionary, _START).to_numpy(zero_copy_only=False)[index]
            odd_start[bounds[:-1]] = False
            unusual |= odd_start
        closing = [self.whole(mark).tobytes() for mark in marks.dictionary.to_pylist()]
        # The ids of the distinct words, one after another, and from there those of the texts.
        both = np.stack([stems.indices.to_numpy(), marks.indices.to_numpy() + len(found)], axis=1).ravel()
        pool, sizes = _gathered(found + closing, both)
        sizes = sizes.reshape(-1, 2).sum(axis=1)
        ids, ends = _spread(pool, sizes, index)
        cuts = np.append(0, ends)[bounds]
        fallback = np.logical_or.reduceat(unusual, bounds[:-1])
        for mark in self.marks:
            fallback |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        return [
            self.whole(texts[i].as_py()) if fallback[i] else ids[cuts[i] : cuts[i + 1]] for i in range(len(texts))
        ]


@functools.lru_cache(maxsize=1)
def cached_tokenizer(path: str) -> WordCachedTokenizer:
    """The tokenizer of ``path``, kept with its words for the next task of the same Python worker."""
    return WordCachedTokenizer(path)
