"""Encoding batches of texts word by word, each different word once.

Most words of a text recur.  A batch is cut into words and its different words
are found with vectorised Arrow functions; words that the worker has not met are
encoded, and the ids of all texts are put together with one gather.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a worker remembers before it starts anew, at about 40 bytes each.
REMEMBERED = 2_000_000
#: Characters of text that are cut into words at once, and new words that are encoded at once.
AT_ONCE, NEW_AT_ONCE = 1 << 23, 20_000


class WordMemory:
    """``encode_words`` gives the ids of words; it must not matter to them which words stand before and after.

    Texts with one of the ``special`` strings are handed to ``encode_text`` whole.
    With ``ignores_case``, A-Z count as a-z from the start, which leaves fewer words.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[Sequence[int]]],
                 encode_text: Callable[[str], Sequence[int]], special: Sequence[str],
                 ignores_case: bool = False, remembered: int = REMEMBERED, at_once: int = AT_ONCE):
        self._encode_words, self._encode_text, self._special = encode_words, encode_text, list(special)
        self._ignores_case, self._remembered, self._at_once = ignores_case, remembered, at_once
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids, self._ends = pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = [self._ids], []
        for start in range(0, len(words), NEW_AT_ONCE):
            found = self._encode_words(words.slice(start, NEW_AT_ONCE).to_pylist())
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(sizes[-1].sum())))
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(ids)
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(np.concatenate(sizes)))

    def _places(self, words: pa.Array) -> np.ndarray:
        if len(self._words) > self._remembered:
            self._forget()
        known = pc.index_in(words, value_set=self._words)
        new = known.is_null()
        first = len(self._words)
        places = known.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        if pc.any(new).as_py():
            self._learn(words.filter(new))
            new = new.to_numpy(zero_copy_only=False)
            places[new] = np.arange(first, first + int(new.sum()))
        return places

    def _encode_some(self, texts: pa.Array) -> list[np.ndarray]:
        if self._ignores_case:
            # Not before a combining mark: small letters may join with it where capitals do not.
            texts = pc.if_else(pc.match_substring_regex(texts, r"\pM"), texts, pc.ascii_lower(texts))
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        places = self._places(coded.dictionary)
        starts, sizes = self._ends[places].astype(np.int32), np.diff(self._ends)[places].astype(np.int32)
        word = coded.indices.to_numpy()
        sizes = sizes[word]
        ends = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))
        # Where each id is in the memory: its own place plus the shift of its word.
        place = np.repeat(starts[word] - ends[:-1], sizes)
        place += np.arange(len(place), dtype=np.int32)
        ids = self._ids[place]
        cuts = ends[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text as 32-bit integers; a null text counts as an empty one."""
        texts = texts.cast(pa.string()).fill_null("")
        special = np.zeros(len(texts), bool)
        for string in self._special:
            special |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + self._at_once, "right")))
            for i, ids in enumerate(self._encode_some(texts.slice(start, stop - start)), start):
                yield np.array(self._encode_text(texts[i].as_py()), np.int32) if special[i] else ids
            start = stop
        pa.default_memory_pool().release_unused()
