"""A positional inverted index of licence templates, keyed by their rarest words."""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from muster.llm.support.arrays import lengths_to_offsets, concat_ranges
from muster.llm.support.texts import NON_ALPHANUMERIC, Texts, Words

# Notices are indexed by their rarest words. A candidate must contain enough of these words near
# their expected positions.
_N_RARE_WORDS = 10
_MIN_MATCHING_WORDS = 4
_MAX_SHIFT = 6


class Template(NamedTuple):
    """Reference text that identifies a licence.

    A template with ``key_phrases`` is a notice: the phrases must match exactly, while the rest
    allows minor edits. A template without them is a licence name, which must match in full.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


class Match(NamedTuple):
    """A matched template's index, label, word span and score (fraction of IDF weight matched)."""

    template: int
    label: str
    first_word: int
    last_word: int
    score: float


def build_vocabulary(templates: Sequence[Template]) -> pa.Array:
    """Return the distinct words in the templates and their key phrases."""
    texts = [
        text
        for template in templates
        for text in (template.text, *template.key_phrases)
    ]
    return Texts.of(texts).words(NON_ALPHANUMERIC).to_arrow().unique()


class LicenseIndex:
    """An inverted index that maps each rare word to its (template, position) postings."""

    def __init__(
        self, templates: Sequence[Template], idf: np.ndarray, min_score: float
    ) -> None:
        self.templates = templates
        self.idf = idf
        self.min_score = min_score
        self.vocabulary = build_vocabulary(templates)
        self._words = [self._numbers(template.text) for template in templates]
        if not templates or not all(self._words):
            raise ValueError("there must be templates, and each must have a word")
        self._phrases = [
            list(map(self._numbers, template.key_phrases)) for template in templates
        ]
        self._is_notice = np.array([bool(phrases) for phrases in self._phrases])

        postings = []
        for template_id, word_ids in enumerate(self._words):
            rarest = np.argsort(-idf[word_ids], kind="stable")
            n_indexed = _N_RARE_WORDS if self._is_notice[template_id] else 1
            postings += [
                (word_ids[pos], template_id, pos) for pos in rarest[:n_indexed]
            ]
        posting_words, self._posted_templates, self._posted_positions = np.array(
            sorted(postings)
        ).T
        self._n_postings = np.bincount(
            posting_words, minlength=len(self.vocabulary) + 1
        )
        self._n_needed = np.minimum(
            np.bincount(self._posted_templates), _MIN_MATCHING_WORDS
        )

    def scan(self, texts: Texts) -> dict[str, object]:
        """Return each text's ``n_words`` and matched ``licenses``, ordered by position."""
        words = texts.words(NON_ALPHANUMERIC)
        word_ids = words.numbers_in(self.vocabulary)
        matches = [[] for _ in range(len(texts))]
        for template_id, row, start in self._candidates(words, word_ids):
            text = word_ids[words.offsets[row] : words.offsets[row + 1]]
            verify = (
                self._verify_notice
                if self._is_notice[template_id]
                else self._verify_name
            )
            if match := verify(template_id, text, start):
                matches[row].append(match)
        return {
            "n_words": np.diff(words.offsets),
            "licenses": list(map(self._outermost, matches)),
        }

    def _numbers(self, text: str) -> list[int]:
        return (
            Texts.of([text])
            .words(NON_ALPHANUMERIC)
            .numbers_in(self.vocabulary)
            .tolist()
        )

    def _candidates(
        self, words: Words, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Find (template id, row, start) candidates by intersecting postings on relative position.

        Each posting votes for the position where its template would start.
        """
        n_postings = self._n_postings.take(word_ids)
        hits = np.flatnonzero(n_postings)
        postings = concat_ranges(
            lengths_to_offsets(self._n_postings)[word_ids[hits]], n_postings[hits]
        )
        positions = np.repeat(hits, n_postings[hits])
        template_ids = self._posted_templates[postings]
        rows = words.rows_at(positions)
        starts = positions - words.offsets[rows] - self._posted_positions[postings]

        votes = ((rows * len(self.templates) + template_ids) << 32) + starts
        keys, first_idx, counts = np.unique(
            votes, return_index=True, return_counts=True
        )
        max_keys = keys + _MAX_SHIFT * self._is_notice[template_ids[first_idx]]
        prefix_sums = lengths_to_offsets(counts)
        n_votes = (
            prefix_sums[np.searchsorted(keys, max_keys, "right")] - prefix_sums[:-1]
        )
        selected = first_idx[n_votes >= self._n_needed[template_ids[first_idx]]]
        return zip(
            template_ids[selected].tolist(),
            rows[selected].tolist(),
            starts[selected].tolist(),
        )

    def _verify_name(
        self, template_id: int, text: np.ndarray, start: int
    ) -> Match | None:
        name = self._words[template_id]
        if start < 0 or text[start : start + len(name)].tolist() != name:
            return None
        return Match(
            template_id,
            self.templates[template_id].label,
            start,
            start + len(name) - 1,
            1.0,
        )

    def _verify_notice(
        self, template_id: int, text: np.ndarray, start: int
    ) -> Match | None:
        notice = self._words[template_id]
        offset = max(0, start - 2 * _MAX_SHIFT)
        region = text[offset : start + len(notice) + 3 * _MAX_SHIFT].tolist()
        if not all(
            _contains_phrase(region, phrase) for phrase in self._phrases[template_id]
        ):
            return None
        *runs, _ = SequenceMatcher(
            None, notice, region, autojunk=False
        ).get_matching_blocks()
        matched_words = [
            word for run in runs for word in notice[run.a : run.a + run.size]
        ]
        score = float(self.idf[matched_words].sum() / self.idf[notice].sum())
        if score < self.min_score:
            return None
        first = offset + runs[0].b
        last = offset + runs[-1].b + runs[-1].size - 1
        return Match(template_id, self.templates[template_id].label, first, last, score)

    def _outermost(self, matches: list[Match]) -> list[Match]:
        """Drop notices nested in another, such as a 2-clause licence inside a 3-clause one."""
        filtered, max_end = [], -1
        for match in sorted(
            matches, key=lambda m: (m.first_word, -m.last_word, -m.score)
        ):
            if not self._is_notice[match.template]:
                filtered.append(match)
            elif match.last_word > max_end:
                filtered.append(match)
                max_end = match.last_word
        return filtered


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[start : start + len(phrase)] == phrase for start in range(len(words))
    )
