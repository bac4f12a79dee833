"""Token ids of whole texts, with each word encoded once and then remembered."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quarry.llm.textbytes import WHITESPACE, byte_values, run_hashes, text_buffers

SLOTS = 1 << 20  # words remembered at most; a new word replaces an old one with the same slot
WIDTH = 8  # longer words are encoded again each time
_VALUES = byte_values()
# 0: white space, 1: letters, 2: signs, 3: digits, 4: bytes that are never parted from their neighbours
_KIND = np.full(256, 4, np.uint8)
_KIND[list(WHITESPACE)] = 0
for _byte in range(33, 127):
    _KIND[_byte] = 1 if chr(_byte).isalpha() else 3 if chr(_byte).isdigit() else 4 if chr(_byte) == "'" else 2


class WordTokenizer:
    """Equals ``Tokenizer.encode(text, add_special_tokens=False)`` for a tokenizer file that encodes words separately.

    Other tokenizer files are refused. Texts that hold a special token are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(path)
        probe = ["Don", "'", "t", "stop", ",", "4", "2", "!?", "été"]
        if self._encode("Don't stop,42!? été") != sum(map(self._encode, ["Don't", *probe[3:]]), []):
            raise ValueError(f"{path} doesn't encode words separately")
        self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        vocabulary = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._words = np.zeros(SLOTS, np.uint64)
        self._sizes = np.zeros(SLOTS, np.uint8)
        self._ids = np.zeros((SLOTS, WIDTH), np.min_scalar_type(len(self._ends_word) - 1))

    def _encode(self, text: str) -> list[int]:
        return self._whole.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each word has."""
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        plain = [i for i, w in enumerate(words) if w.isalpha()]
        rest = [i for i, w in enumerate(words) if not w.isalpha()]
        for k in range(0, len(plain), 500):  # one long text costs less than many short ones
            some = plain[k : k + 500]
            ids = np.array(self._encode(" ".join(words[i] for i in some)), np.uint32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(some):
                for i, a, b in zip(some, [0, *ends.tolist()], ends.tolist()):
                    found[i] = ids[a:b]
            else:
                rest += some
        for i in rest:
            found[i] = np.array(self._encode(words[i]), np.uint32)
        return np.concatenate([*found, np.zeros(0, np.uint32)]), np.array([len(x) for x in found], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and the bounds between the texts. Null texts have no ids."""
        data, offsets = text_buffers(texts)
        kind = _KIND[data]
        first = kind != 0
        first[1:] &= (kind[:-1] == 0) | (kind[1:] == 3) & (kind[:-1] != 4) | (kind[1:] != kind[:-1]) & (kind[1:] != 4) & (kind[:-1] != 4)
        heads = offsets[:-1][offsets[:-1] < len(data)]
        first[heads] = kind[heads] != 0
        starts = np.flatnonzero(first)
        words = run_hashes(_VALUES[data], starts)
        slots = (words & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self._words[slots] == words
        new, place, at = np.unique(words[~known], return_index=True, return_inverse=True)
        stops = np.append(starts, len(data))
        chosen = np.flatnonzero(~known)[place]
        new_ids, new_sizes = self._encode_words([bytes(data[a:b]).rstrip(WHITESPACE).decode() for a, b in zip(starts[chosen], stops[chosen + 1])])
        sizes = np.where(known, self._sizes[slots], 0).astype(np.int64)
        sizes[~known] = new_sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.empty(ends[-1], np.uint32)
        for k in range(WIDTH):
            some = np.flatnonzero(known & (sizes > k))
            ids[ends[some] + k] = self._ids[slots[some], k]
        new_ends = np.concatenate([[0], np.cumsum(new_sizes)])
        missing = np.flatnonzero(~known)
        lengths = sizes[missing]
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ids[np.repeat(ends[missing], lengths) + step] = new_ids[np.repeat(new_ends[at], lengths) + step]
        fits = np.flatnonzero(new_sizes <= WIDTH)
        slots = (new[fits] & np.uint64(SLOTS - 1)).astype(np.int64)
        slots, last = np.unique(slots, return_index=True)
        fits = fits[last]
        self._words[slots], self._sizes[slots] = new[fits], new_sizes[fits]
        for k in range(WIDTH):
            some = new_sizes[fits] > k
            self._ids[slots[some], k] = new_ids[new_ends[fits[some]] + k]
        return self._with_special(texts, ids, ends[np.searchsorted(starts, offsets)])

    def _with_special(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        holds = np.zeros(len(texts), bool)
        for token in self._special:
            holds |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not holds.any():
            return ids, bounds
        parts = [np.array(self._encode(texts[i].as_py()), np.uint32) if holds[i] else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
