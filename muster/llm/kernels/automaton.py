"""Match word n-grams from test items against texts using a single Aho-Corasick automaton."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa

from muster.llm.support.arrays import run_offsets, to_structs
from muster.llm.support.texts import NON_ALPHANUMERIC, Texts, Words


@dataclass
class WindowMatcher:
    """An n-gram matcher for test items. Each process builds the automaton lazily.

    Each word is encoded as two symbols that represent its index in the items' vocabulary. Matching
    stays exact, and the automaton is a third of the size of a character-level one.
    """

    item_ids: list[str | None]
    item_texts: list[bytes]
    window: int

    def scan(self, texts: Texts) -> dict[str, object]:
        """Return each text's ``n_words``, merged match spans (``hits``) and matched ``items``."""
        automaton, lengths, pattern_items = self._patterns
        words = texts.words(NON_ALPHANUMERIC)
        matches = automaton.iter(self._spelled(words)) if pattern_items else []
        last_symbols, pattern_ids = np.fromiter(matches, (np.int64, 2)).T
        last_idx = last_symbols // 2
        first_idx = last_idx - lengths[pattern_ids] + 1
        rows = words.rows_at(last_idx)
        within_text = np.flatnonzero(first_idx >= words.offsets[rows])
        order = within_text[np.argsort(first_idx[within_text])]
        first_idx = first_idx[order]
        last_idx = np.maximum.accumulate(last_idx[order])
        rows = rows[order]

        items = [set() for _ in range(len(texts))]
        for row, pattern_id in set(zip(rows.tolist(), pattern_ids[order].tolist())):
            items[row] |= pattern_items[pattern_id]

        runs = run_offsets(rows, np.cumsum(first_idx > np.roll(last_idx, 1) + 1))
        first_idx = first_idx[runs[:-1]]
        last_idx = last_idx[runs[1:] - 1]
        rows = rows[runs[:-1]]
        hits = to_structs(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            first_word=first_idx - words.offsets[rows],
            last_word=last_idx - words.offsets[rows],
            start=texts.code_points_before(words.starts[first_idx], rows),
            end=texts.code_points_before(words.ends[last_idx], rows),
        )
        matched_ids = [sorted(ids - {None}) for ids in items]
        return {"n_words": np.diff(words.offsets), "hits": hits, "items": matched_ids}

    @cached_property
    def _item_words(self) -> Words:
        return Texts.from_arrow(pa.array(self.item_texts, pa.binary())).words(
            NON_ALPHANUMERIC
        )

    @cached_property
    def _vocabulary(self) -> pa.Array:
        return self._item_words.to_arrow().unique()

    @cached_property
    def _patterns(self) -> tuple[ahocorasick.Automaton, np.ndarray, list[set]]:
        """The automaton, plus the word count and item ids of each pattern."""
        encoded = self._spelled(self._item_words)
        pattern_items = defaultdict(set)
        bounds = pairwise(self._item_words.offsets.tolist())
        for item_id, (item_start, item_end) in zip(self.item_ids, bounds):
            if length := min(self.window, item_end - item_start):
                for start in range(item_start, item_end - length + 1):
                    pattern_items[encoded[2 * start : 2 * (start + length)]].add(
                        item_id
                    )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(pattern_items):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        return (
            automaton,
            np.fromiter(map(len, pattern_items), np.int64) // 2,
            list(pattern_items.values()),
        )

    def _spelled(self, words: Words) -> str:
        """Encode each word as two symbols from disjoint ranges, so matches are word-aligned."""
        base = isqrt(len(self._vocabulary)) + 1
        high, low = np.divmod(np.arange(len(self._vocabulary) + 1), base)
        codes = ((1 + high) | (1 + base + low) << 16).astype("<u4")
        return (
            codes.take(words.numbers_in(self._vocabulary)).tobytes().decode("utf-16-le")
        )
