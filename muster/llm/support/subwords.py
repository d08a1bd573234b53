"""Subword encoding from a ``tokenizers`` file, with a per-process cache of encoded words."""

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from muster.llm.support.arrays import lengths_to_offsets, concat_ranges
from muster.llm.support.texts import WHITE_SPACE, Texts, hash_spans

WORD_BPE = "word_bpe_49k.json"

# Each process caches words in a hash table of 2**_SLOT_BITS slots, cleared once it is half full.
_SLOT_BITS = 22
_WORDS_PER_LOOKUP = 1 << (_SLOT_BITS - 2)
_MAX_REMEMBERED_IDS = 1 << 24
_TEXTS_PER_CALL = 1_024

# Byte classes: 1 for ASCII letters, 2 for punctuation that ends a word when it follows one.
_BYTE_KINDS = bytes(
    bytes([code]).isalpha() + 2 * (code in b'!"#$%&()*+,-./:;=?@[]_{}')
    for code in range(256)
)
_PROBE = (
    "It's  A test,of\tWORDS... x-ray_2\r\n(café).\v\fΣΟΦΟΣ 12,5% a.'s <|endoftext|>b"
)


def tokenizer_path(name: str = WORD_BPE, directory: str | None = None) -> str:
    """Return the path to a tokenizer file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """Produces the same token ids as tokenizing whole texts, without adding special tokens.

    Some tokenizers are case-insensitive and encode each word independently. These are detected
    with a probe text, and their words are cached by 64-bit hash, which is many times faster.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.n_ids = self._tokenizer.get_vocab_size()
        self.dtype = np.min_scalar_type(self.n_ids)
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)).encode().lower() or b"(?!)"
        )
        self._forget()
        probe = Texts.of([_PROBE])
        self._is_wordwise = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        return self._by_word(texts) if self._is_wordwise else self._by_text(texts)

    def _by_text(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self._tokenize(texts.data, texts.offsets[:-1], texts.offsets[1:])
        return ids, lengths_to_offsets(lengths)

    def _by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        kinds = np.frombuffer(texts.data.tobytes().translate(_BYTE_KINDS), np.uint8)
        words = texts.words(
            WHITE_SPACE, np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
        )
        # Special tokens are case-sensitive, so restore the original case of possible matches.
        data = words.data.copy()
        for match in self._special.finditer(words.data):
            data[slice(*match.span())] = texts.data[slice(*match.span())]
        n_batches = len(words.starts) // _WORDS_PER_LOOKUP + 1
        batches = zip(
            np.array_split(words.starts, n_batches),
            np.array_split(words.ends, n_batches),
        )
        ids, lengths = map(
            np.concatenate, zip(*(self._recall(data, *batch) for batch in batches))
        )
        return ids, lengths_to_offsets(lengths)[words.offsets]

    def _forget(self) -> None:
        self._hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._id_spans = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._ids = np.zeros(0, self.dtype)
        self._n_words = 0

    def _recall(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words using the cache, calling :meth:`_tokenize` only for cache misses."""
        if (
            2 * self._n_words > len(self._hashes)
            or len(self._ids) > _MAX_REMEMBERED_IDS
        ):
            self._forget()
        slots, misses = self._find_slots(
            np.maximum(hash_spans(data, starts, ends - starts), 1)
        )
        ids, lengths = self._tokenize(data, starts[misses], ends[misses])
        id_starts = len(self._ids) + lengths_to_offsets(lengths)[:-1]
        self._id_spans[slots[misses]] = np.column_stack([id_starts, lengths])
        self._ids = np.concatenate([self._ids, ids])
        self._n_words += len(misses)
        id_starts, lengths = self._id_spans.take(slots, axis=0).T
        return self._ids.take(concat_ranges(id_starts, lengths)), lengths

    def _find_slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot (by linear probing) and the indices of newly inserted words."""
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        pending = np.flatnonzero(self._hashes.take(slots) != hashes)
        inserted = [pending[:0]]
        while len(pending):
            insertable = pending[self._hashes[slots[pending]] == 0]
            claimed_slots, first_indices = np.unique(
                slots[insertable], return_index=True
            )
            self._hashes[claimed_slots] = hashes[insertable[first_indices]]
            inserted.append(insertable[first_indices])
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._hashes)
        return slots, np.concatenate(inserted)

    def _tokenize(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize byte spans, returning the concatenated ids and the token count per span."""
        raw = data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        texts = [raw[start:end].decode(errors="replace") for start, end in spans]
        encoded = [
            encoding.ids
            for batch_start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[batch_start : batch_start + _TEXTS_PER_CALL],
                add_special_tokens=False,
            )
        ]
        ids = np.fromiter(chain.from_iterable(encoded), self.dtype)
        return ids, np.fromiter(map(len, encoded), np.int64)


@lru_cache(maxsize=1)
def subword_encoder(path: str) -> SubwordEncoder:
    """Return this process's cached encoder. The file must exist at ``path`` on every node."""
    return SubwordEncoder(path)
