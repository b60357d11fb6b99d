"""Token ids of whole texts, for tokenizers that drop white space: each distinct word is encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gustline.llm.words import row_groups, text_bytes

#: A control character that is no white space and encodes to an id that no other text gives.
MARK = "\x01"
#: Punctuation that ends a word of letters, which most tokenizers split from it.
TAIL = r"([A-Za-z])([.,;:!?]+)(\s|$)"
PROBE = "Plain words, of Letters. Zebra quixotic; jumble!"


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes batches of texts exactly as the tokenizer encodes each whole text without special tokens.

    White space separates tokens and leaves none, so a text's ids are those of its words in turn. Words met before are
    looked up; after `most_words` of them the memory starts afresh. Where the tokenizer splits punctuation from letters,
    both are looked up apart, and where it only lower-cases ASCII letters, such words go straight to its model.
    """

    def __init__(self, path: str, most_words: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        if len(mark) != 1 or self.tokenizer.encode(f"a {MARK} \n b", add_special_tokens=False).ids != [x for w in ("a", MARK, "b") for x in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError(f"{path} gives tokens to white space; words can't be encoded apart")
        self.mark, self.most_words = mark[0], most_words
        apart = re.sub(TAIL, r"\1 \2\3", PROBE).split()
        whole = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        self.splits_tail = whole == [x for w in apart for x in self.tokenizer.encode(w, add_special_tokens=False).ids]
        self.folds_case = all(self._letters(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in apart if w.isalpha())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0
        self.bounds = np.zeros(1 << 16, np.int64)

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.lower())]

    def _add(self, words: list[str]) -> None:
        if self.folds_case:
            letters = [w for w in words if w.isascii() and w.isalpha()]
            found = [self._letters(w) for w in letters]
            self._store(letters, np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)))
            words = [w for w in words if not (w.isascii() and w.isalpha())]
        plain = [w for w in words if MARK not in w]
        for k in range(0, len(plain), 256):
            part = plain[k : k + 256]
            ids = np.array(self.tokenizer.encode(f" {MARK} ".join([*part, ""]), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            self._store(part, ids[ids != self.mark], np.diff(ends, prepend=-1) - 1)
        for w in words:
            if MARK in w:
                ids = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32)
                self._store([w], ids, np.array([len(ids)]))

    def _store(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n = len(self.known)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while n + len(words) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.bounds[n + 1 : n + 1 + len(words)] = self.used + np.cumsum(lengths)
        self.used += len(ids)
        self.known.update(zip(words, range(n, n + len(words))))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For runs of texts (low, high): all their ids, `end_id` after each text, and where each text begins."""
        _, offsets = text_bytes(texts)
        for start, stop in row_groups(offsets, 1 << 22):
            for low, high, ids, first in self._encode(texts.slice(start, stop - start), offsets[start : stop + 1] - offsets[start], end_id):
                yield start + low, start + high, ids, first

    def _encode(self, texts: pa.Array, offsets: np.ndarray, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, TAIL, r"\1 \2\3") if self.splits_tail else texts)
        words = split.flatten().dictionary_encode()
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(names) > self.most_words:
            self._forget()
        self._add([w for w in names if w not in self.known])
        place = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        codes = place[words.indices.to_numpy()] if len(names) else np.zeros(0, np.int64)
        for low, high in row_groups(offsets):
            own = codes[first[low] : first[high]]
            lengths = self.bounds[own + 1] - self.bounds[own]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            at = sums[first[low : high + 1] - first[low]]
            ids = self.ids[np.arange(sums[-1]) + np.repeat(self.bounds[own] - sums[:-1], lengths)]
            yield low, high, np.insert(ids, at[1:], end_id), at + np.arange(high - low + 1)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
