"""Token ids of whole texts by a public tokenizer, one call per new word.

Texts are made of the same words again and again. Where a tokenizer drops white
space and never joins characters across it, a text's ids are its words' ids in
order, so each worker asks the tokenizer only for words that it has not met, and
copies known ids with numpy. Words also end before punctuation that follows an
ASCII letter; capital letters count as small ones, as they do for the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from reelhouse.llm import words

# ASCII punctuation that never belongs to the same token as the letter before it.
_MARK = np.zeros(256, bool)
_MARK[list(b".,!?;:|*#$%&()/")] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
SLOTS = 21
MOST_IDS = 12_000_000


class WordTokenizer:
    """Encode texts with a lower-casing tokenizer file that drops white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        """Forget all words; their ids are asked for again."""
        self.keys = np.zeros(1 << SLOTS, np.uint64)
        self.at = np.zeros(1 << SLOTS, np.int32)
        self.sizes = np.zeros(1 << SLOTS, np.int32)
        self.ids = np.zeros(1 << 16, np.uint16)
        self.used = 0

    def ask(self, texts: list[str]) -> list[list[int]]:
        """The tokenizer's own ids."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offset; null counts as empty."""
        data, offsets = words.flat(texts)
        special = [i for i in np.unique(np.searchsorted(offsets, _find(data, b"<|"), "right") - 1).tolist()]
        marked = np.zeros(len(data), bool)
        if len(data) > 2:
            marked[1:-1] = _MARK[data[1:-1]] & _LETTER[data[:-2]] & (data[2:] < 128)
        starts, bounds = words.spans(data, offsets, marked)
        at, sizes = self.look_up(data, starts)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(at - ends[:-1], sizes) + np.arange(ends[-1])]
        places = ends[bounds]
        if special:  # control strings count as one token wherever they stand
            parts = [ids[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]
            for i, own in zip(special, self.ask([texts[i].as_py() for i in special]), strict=True):
                parts[i] = np.array(own, np.uint16)
            ids, places = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, places

    def look_up(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids stand in ``self.ids``, and how many they are."""
        if self.used > MOST_IDS:
            self.clear()
        hashes = words.span_hashes(data, starts)
        slots = (hashes >> np.uint64(64 - SLOTS)).astype(np.int64)
        known = self.keys[slots] == hashes
        at, sizes = self.at[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
        new = np.flatnonzero(~known)
        if len(new):
            values, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            found = self.ask([raw[starts[i] : ends[i]].decode() for i in new[first]])
            lengths = np.array([len(x) for x in found], np.int64)
            places = self.used + np.concatenate([[0], np.cumsum(lengths)])
            while places[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids), np.uint16)])
            self.ids[self.used : places[-1]] = np.fromiter((i for x in found for i in x), np.uint16, int(lengths.sum()))
            self.used = int(places[-1])
            at[new], sizes[new] = places[:-1][back], lengths[back]
            slots = (values >> np.uint64(64 - SLOTS)).astype(np.int64)
            self.keys[slots], self.at[slots], self.sizes[slots] = values, places[:-1], lengths
        return at, sizes


def _find(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Where a string of two bytes stands."""
    return np.flatnonzero((data[:-1] == mark[0]) & (data[1:] == mark[1]))


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file; kept, so that later tasks know its words."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
