"""Vectorised tokenization and hashing of texts stored in one contiguous buffer."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from muster.llm.support.arrays import from_binary, mix64, to_binary

# Word separators: whitespace only, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_MAX_VECTORISED_SPAN = 64


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        return cls(*from_binary(column, np.uint8))

    @classmethod
    def of(cls, texts: Iterable[str]) -> "Texts":
        """Build from Python strings."""
        return cls.from_arrow(pa.array(texts, pa.string()))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_slice: slice) -> "Texts":
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        return to_binary(self.data, self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points_before(
        self, positions: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[row_indices]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - n_continuations

    def words(
        self, separators: bytes, split_positions: np.ndarray | None = None
    ) -> "Words":
        """Lowercase A-Z, then split on separators and before the bytes at ``split_positions``."""
        lowered = self.data.tobytes().lower()
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(lowered.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        if split_positions is not None:
            continues_word[split_positions] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        offsets = np.searchsorted(starts, self.offsets)
        return Words(np.frombuffer(lowered, np.uint8), starts, ends, offsets)


@dataclass(frozen=True)
class Words:
    """Words as byte spans of ``data``; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def rows_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or ``len(vocabulary)`` if out of vocabulary."""
        return (
            pc.index_in(self.to_arrow(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, deterministic across processes."""
    lengths = np.broadcast_to(lengths, starts.shape)
    chunks = sliding_uint64(data)

    def update_hash(
        state: np.ndarray, positions: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(n_remaining, 8)).astype(np.uint64)
        return mix64(state ^ (chunks[positions] << unused_bits))

    hashes = update_hash(
        lengths.astype(np.uint64) * 0x9E3779B97F4A7C15, starts, lengths
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_SPAN, 8):
        n_remaining = lengths[pending] - offset
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, n_remaining
        )
        pending = pending[n_remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
