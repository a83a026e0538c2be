"""Token ids of texts through a memory of their words.

A tokenizer that drops white space encodes a text as its white-space-separated
pieces one after the other, and most pieces are a word of letters with or
without punctuation behind it.  A corpus repeats most of these parts, so a
worker that remembers them calls the tokenizers library only for new ones.
Texts are cut and looked up as arrays, so Python sees each part of a chunk
once.  Tokenizers that keep white space (checked when the encoder is made) get
whole texts instead.
"""

from __future__ import annotations

import ctypes
import json
import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leadloom.llm.textarrays import NOT_SPACE, Texts, byte_set, per_text, runs, span_items

#: Memory that a worker's parts may take before it starts anew, and what one takes besides its ids.
REMEMBER_BYTES = 256 << 20
_PER_ENTRY = 200
#: Seconds that a worker keeps its encoder for a next task.
IDLE_SECONDS = 2.0

_LETTER, _MARK, _OTHER = 1, 2, 3
_CAPITALS = byte_set((0x41, 0x5A))
#: ASCII punctuation that no tokenizer rule ties to the letters before it.
_MARKS = byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x3B), (0x3D, 0x3D), (0x3F, 0x40), (0x5B, 0x60), (0x7B, 0x7B),
                  (0x7D, 0x7E))
_KINDS = np.where(_CAPITALS | byte_set((0x61, 0x7A)), _LETTER, np.where(_MARKS, _MARK, _OTHER * NOT_SPACE)).astype(np.uint8)
#: The letters from U+00C0 to U+00FF are the byte C3 and one of these; capitals come first, 32 before their small letters.
_LATIN_LEAD, _LATIN = 0xC3, byte_set((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
_LATIN_CAPITALS = byte_set((0x80, 0x96), (0x98, 0x9E))
_ALL_CAPITALS = " ".join(map(chr, [*range(0x41, 0x5B), *range(0xC0, 0xD7), *range(0xD8, 0xDF)]))
_PROBES = ("Two words", "a, b. C!", " lead\n\n\ttrail  ", "it's 12 34x", "Über façade ###", "x<|y|> z")
_JOINED = 200


@dataclass
class Encoder:
    """Encodes with the library's defaults for a ``tokenizer.json`` text, without adding special tokens.

    ``frequent`` are pieces to know from the start.
    """

    definition: str
    frequent: list[bytes] = field(default_factory=list)

    def __post_init__(self) -> None:
        # Each task has one core; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole = self._library(list(_PROBES))
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_piece = not any(c.isspace() for t in special for c in t) and all(
            ids == [i for part in self._library(text.split()) for i in part]
            for text, ids in zip(_PROBES, whole, strict=True))
        word, mark, both, joined, capitals, small = self._library(
            ["Word", "###", "Word###", "Word Word", _ALL_CAPITALS, _ALL_CAPITALS.lower()])
        self.by_part = self.by_piece and both == word + mark and joined == word + word
        self.folds_case = capitals == small
        suffix = json.loads(self.definition).get("model", {}).get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        """Start anew with the parts: the number of each, and where the ids of each number begin in ``flat``."""
        self.index: dict[bytes, int] = {}
        self.begins, self.flat, self.kept_bytes = np.zeros(1, np.int64), np.zeros(0, np.uint32), 0
        if self.by_piece and self.frequent:
            known = np.frombuffer(b"\n".join(self.frequent), np.uint8)
            self._numbers(Texts(0, known, np.array([0, len(known)])))

    def _letters(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, ends of words in them) of words of letters, many in one call, told apart by the tokens that end a word."""
        groups = [words[i:i + _JOINED] for i in range(0, len(words), _JOINED)]
        for group, found in zip(groups, self._library([" ".join(g) for g in groups]), strict=True):
            ids = np.array(found, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            yield (ids, ends) if len(ends) == len(group) else self._others(group)

    def _others(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._library(parts)
        return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([len(ids) for ids in found], dtype=np.int64)

    def _learn(self, words: list[bytes], others: list[bytes]) -> None:
        """Encode new parts, words of letters apart from all others, and number them in this order."""
        words_text, others_text = ([part.decode("utf-8", "replace") for part in parts] for parts in (words, others))
        found = [*self._letters(words_text), self._others(others_text)]
        lengths = np.concatenate([np.diff(ends, prepend=0) for _, ends in found])
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(lengths))
        self.flat = np.concatenate([self.flat, *(ids for ids, _ in found)])
        self.index.update(zip(words + others, range(len(self.index), len(self.begins) - 1), strict=True))
        self.kept_bytes = _PER_ENTRY * len(self.index) + 4 * len(self.flat)

    def _parts(self, texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """(parts, which of them are words of letters, first part of each text).

        A piece that is more than letters and punctuation behind them is one part.
        """
        data = texts.data
        kinds = (_KINDS if self.by_part else _OTHER * NOT_SPACE.astype(np.uint8))[data]
        capital = _CAPITALS[data]
        if self.by_part:
            latin = np.flatnonzero(data[:-1] == _LATIN_LEAD) + 1
            latin = latin[_LATIN[data[latin]]]
            kinds[latin - 1] = kinds[latin] = _LETTER
            capital[latin] = _LATIN_CAPITALS[data[latin]]
        starts, ends = runs(kinds, texts.offsets)
        first = np.searchsorted(starts, texts.offsets)
        opens = np.ones(len(starts) + 1, bool)
        opens[1:-1] = starts[1:] != ends[:-1]
        opens[first] = True
        opens, kind = opens[:-1], kinds[starts]
        piece = np.cumsum(opens) - 1
        whole = np.zeros(len(starts), bool)
        whole[piece[(kind == _OTHER) | (kind == _LETTER) & ~opens]] = True
        whole = whole[piece]
        begin = np.flatnonzero(opens | ~whole)
        solid = data[kinds != 0]
        bounds = np.append(0, np.cumsum(ends - starts))[np.append(begin, len(starts))]
        if self.by_part and self.folds_case:
            at = np.flatnonzero(capital[kinds != 0])
            at = at[~whole[begin][np.searchsorted(bounds, at, "right") - 1]]
            solid[at] += 32
        parts = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(solid)])
        return parts, (kind[begin] == _LETTER) & ~whole[begin], np.searchsorted(begin, first)

    def _numbers(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(number of each part, first part of each text)."""
        if self.kept_bytes > REMEMBER_BYTES:
            self._forget()
        parts, letters, first = self._parts(texts)
        coded = parts.dictionary_encode()
        which, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.index.get, distinct, repeat(-1)), np.int64, len(distinct))
        fresh = numbers < 0
        if fresh.any():
            word = np.zeros(len(distinct), bool)
            word[which] = letters
            words, others = np.flatnonzero(fresh & word), np.flatnonzero(fresh & ~word)
            new = np.append(words, others)
            numbers[new] = len(self.index) + np.arange(len(new))
            self._learn([distinct[i] for i in words.tolist()], [distinct[i] for i in others.tolist()])
        return numbers[which], first

    def _whole(self, texts: Texts) -> list[list[int]]:
        raw = texts.data.tobytes()
        return self._library([raw[a:b].decode("utf-8", "replace")
                              for a, b in zip(texts.offsets, texts.offsets[1:], strict=False)])

    def counts(self, texts: Texts) -> np.ndarray:
        """Number of tokens of each text."""
        if not self.by_piece:
            return np.array([len(ids) for ids in self._whole(texts)], np.int64)
        at, first = self._numbers(texts)
        return per_text(np.diff(self.begins)[at], first)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, where each text's ids begin)."""
        if not self.by_piece:
            ids = self._whole(texts)
            return (np.fromiter((i for x in ids for i in x), np.uint32),
                    np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64))
        at, first = self._numbers(texts)
        lengths = np.diff(self.begins)[at]
        return self.flat[span_items(self.begins[at], lengths)], np.append(0, np.cumsum(lengths))[first]


_encoders: dict[int, Encoder] = {}
_lock = threading.Lock()
_release: threading.Timer | None = None


def _drop() -> None:
    with _lock:
        _encoders.clear()
    # The C library keeps freed memory for itself unless told to hand it back.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@contextmanager
def worker_encoder(definition: str, frequent: list[bytes] | None = None) -> Iterator[Encoder]:
    """This worker process's encoder for a tokenizer.

    The next task gets the same one if it starts within ``IDLE_SECONDS``;
    after that its memory is free for other stages.
    """
    global _release
    if _release:
        _release.cancel()
    key = hash((definition, len(frequent or ())))
    with _lock:
        encoder = _encoders.get(key)
        _encoders.clear()
    encoder = encoder or Encoder(definition, frequent or [])
    try:
        yield encoder
    finally:
        with _lock:
            _encoders[key] = encoder
        _release = threading.Timer(IDLE_SECONDS, _drop)
        _release.daemon = True
        _release.start()
