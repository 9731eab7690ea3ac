"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words a worker remembers before it starts afresh.
CACHED_WORDS = 400_000
#: Bytes of text handled at a time.
SLICE_BYTES = 2 << 20


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CachedEncoder:
    """The ids that a tokenizer gives whole texts, without special tokens.

    Where the tokenizer drops white space, the ids of a text are those of its
    words in turn, and running text repeats its words. Each distinct word is then
    encoded once and looked up afterwards. Where it ignores case and parts words from
    the full stop or comma behind them, so does the look-up, which leaves far fewer
    distinct words. Any other tokenizer encodes the texts as they are.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        probe = "It's  one,\ntwo A1. Three.Four,, five.\" END"
        self.by_word = self._whole(probe) == b"".join(map(self._whole, probe.split()))
        self.by_plain_word = self.by_word and self._whole(probe) == self._whole(_plain(pa.array([probe]))[0].as_py())
        #: Texts that are tokens of their own, wherever and only as they stand.
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def _learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.words]
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        ids = np.fromiter(itertools.chain.from_iterable(found), self.dtype).tobytes()
        ends = (np.cumsum([0, *map(len, found)]) * self.dtype.itemsize).tolist()
        self.words.update((word, ids[a:b]) for word, a, b in zip(new, ends, ends[1:]))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in ``texts``, as bytes of ``dtype``."""
        if not self.by_word:
            yield from map(self._whole, texts.to_pylist())
            return
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
            yield from self._slice(texts.slice(first, last - first))
            first = last

    def _slice(self, texts: pa.Array) -> Iterator[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        plain = _plain(texts) if self.by_plain_word else texts
        marked = np.zeros(len(texts), bool)
        for mark in self.marks:
            marked |= pc.match_substring(texts, mark, ignore_case=True).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.replace_substring(plain, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        ids = np.empty(len(coded.dictionary), object)
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        ids[:] = [self.words[w] for w in distinct]
        words = ids[coded.indices.to_numpy()]
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            yield self._whole(texts[i].as_py()) if marked[i] else b"".join(words[a:b].tolist())


def _plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with a space between a letter and the full stop or comma behind it."""
    return pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> CachedEncoder:
    """This worker's encoder, kept between tasks."""
    return CachedEncoder(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
