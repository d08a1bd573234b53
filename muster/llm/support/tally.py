"""Compute corpus-wide key counts and return them to the blocks that contain each key.

This is an aggregation joined back to its input, designed for billions of small keys. Each block
pre-aggregates its keys and sends them, serialized, to buckets partitioned by hash range. Each
bucket sums the counts and responds in request order. The full key set is never collected or
broadcast.

With very many blocks, messages would shrink to single keys, and a hot key would send one bucket an
entry from every block. In that case aggregation is multi-level: each bucket combines requests from
a bounded number of senders, forwards them to the next level, and propagates the responses back.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from muster.llm.support.arrays import from_binary, run_offsets, to_binary
from muster.llm.support.corpus import Block, Corpus
from muster.llm.support.tasks import Columns, map_cogroups, map_groups

_REQUEST_SCHEMA = "bucket long, asker long, keys binary, counts binary, labels binary"
_RESPONSE_SCHEMA = "asker long, sender long, counts binary, labels binary, n_distinct long, n_counted long"
_NO_LABELS = np.zeros(0, np.uint32)


class Occurrences(NamedTuple):
    """The 64-bit hashes in a block, each with an optional weight and label."""

    hashes: np.ndarray
    weights: np.ndarray | None = None
    labels: np.ndarray = _NO_LABELS


class Totals(NamedTuple):
    """The count for each key and, if labels were provided, its minimum label."""

    counts: np.ndarray
    labels: np.ndarray

    def at(self, indices: np.ndarray) -> "Totals":
        """Return the totals at the given indices."""
        return Totals(
            self.counts[indices],
            self.labels[indices] if len(self.labels) else _NO_LABELS,
        )


@dataclass(frozen=True)
class DistributedCounter:
    """Bucket layout for a distributed count. Each level has about one bucket per block.

    Args:
        n_blocks: Number of blocks in the corpus.
        dtype: Integer type of shuffled keys and counts. With ``np.uint32``, a few keys in 10,000
            collide within their bucket, so counts may be overestimated but never underestimated,
            and equal keys still get equal totals. ``np.uint64`` preserves the full hash.
        max_fan_out: Maximum number of buckets that one block or bucket sends requests to.
    """

    n_blocks: int
    dtype: type = np.uint32
    max_fan_out: int = 65_536

    def answers(
        self, corpus: Corpus, find_occurrences: Callable[[Block], Occurrences]
    ) -> DataFrame:
        """Count keys across the corpus and return the responses for :meth:`totals` to decode.

        The ``n_distinct`` and ``n_counted`` columns sum to the number of distinct keys with a
        nonzero count and the number of occurrences counted, respectively.
        """

        def build_requests(block: Block) -> Columns:
            occurrences = find_occurrences(block)
            sender_group = block.lot() % self._fan_out ** (self._n_levels - 1)
            return self._ask(
                1,
                block.number,
                sender_group,
                occurrences._replace(hashes=self._keys(occurrences.hashes)),
            )

        levels = [corpus.map(build_requests, _REQUEST_SCHEMA)]
        for level in range(1, self._n_levels):
            levels.append(
                map_groups(
                    levels[-1], ["bucket"], partial(self._relay, level), _REQUEST_SCHEMA
                )
            )
        responses = map_groups(levels.pop(), ["bucket"], self._answer, _RESPONSE_SCHEMA)
        for requests in reversed(levels):
            bucket_responses = responses.withColumnRenamed("asker", "bucket")
            responses = map_cogroups(
                requests,
                bucket_responses,
                ["bucket"],
                self._pass_back,
                _RESPONSE_SCHEMA,
            )
        return responses.withColumnRenamed("asker", "block")

    def totals(self, hashes: np.ndarray, responses: pa.Table) -> Totals:
        """Decode a block's responses into per-hash totals. ``hashes`` must match its request."""
        _, inverse = np.unique(self._keys(hashes), return_inverse=True)
        return self._totals_in(responses.sort_by("sender")).at(inverse)

    @property
    def _n_levels(self) -> int:
        return math.ceil(math.log(max(self.n_blocks, 2), self.max_fan_out))

    @property
    def _fan_out(self) -> int:
        return math.ceil(max(self.n_blocks, 1) ** (1 / self._n_levels))

    @property
    def _n_unused_bits(self) -> int:
        """Number of low hash bits that neither select the final bucket nor are sent to it."""
        n_bucket_bits = (self._fan_out**self._n_levels).bit_length() - 1
        return max(0, 64 - n_bucket_bits - np.iinfo(self.dtype).bits)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> self._n_unused_bits << self._n_unused_bits

    def _ask(
        self, level: int, requester: int, sender_group: int, occurrences: Occurrences
    ) -> Columns:
        """Build one request per bucket. A bucket id encodes its sender group and key range."""
        keys, _, totals = self._add_up(occurrences)
        final_ranges = (keys >> 32) * self._fan_out**self._n_levels >> 32
        ranges = final_ranges.astype(np.int64) // self._fan_out ** (
            self._n_levels - level
        )
        if level == self._n_levels:
            keys = (keys >> self._n_unused_bits).astype(self.dtype)
        offsets = run_offsets(ranges)
        return {
            "bucket": sender_group * self._fan_out**level + ranges[offsets[:-1]],
            "asker": np.full(len(offsets) - 1, requester),
            "keys": to_binary(keys, offsets),
            **_serialize_totals(totals, offsets),
        }

    def _relay(self, level: int, requests: pa.Table) -> Columns:
        bucket, (keys, _) = requests["bucket"][0].as_py(), from_binary(
            requests["keys"], np.uint64
        )
        occurrences = Occurrences(keys, *self._totals_in(requests))
        return self._ask(
            level + 1, bucket, bucket // self._fan_out ** (level + 1), occurrences
        )

    def _answer(self, requests: pa.Table) -> Columns:
        keys, offsets = from_binary(requests["keys"], self.dtype)
        _, inverse, totals = self._add_up(Occurrences(keys, *self._totals_in(requests)))
        summary = np.count_nonzero(totals.counts), totals.counts.sum()
        return _build_responses(requests, totals.at(inverse), offsets, *summary)

    def _pass_back(self, requests: pa.Table, responses: pa.Table) -> Columns:
        keys, offsets = from_binary(requests["keys"], np.uint64)
        summary = (
            responses[name].to_numpy().sum() for name in ("n_distinct", "n_counted")
        )
        return _build_responses(
            requests, self.totals(keys, responses), offsets, *summary
        )

    def _add_up(
        self, occurrences: Occurrences
    ) -> tuple[np.ndarray, np.ndarray, Totals]:
        """Aggregate by key, returning the sorted distinct keys, inverse indices and totals."""
        keys, inverse = np.unique(occurrences.hashes, return_inverse=True)
        counts = np.bincount(inverse, occurrences.weights).clip(
            max=np.iinfo(self.dtype).max >> 1
        )
        labels = _NO_LABELS
        if len(occurrences.labels):
            labels = np.full(len(keys), occurrences.labels.max())
            np.minimum.at(labels, inverse, occurrences.labels)
        return keys, inverse, Totals(counts.astype(self.dtype), labels)

    def _totals_in(self, messages: pa.Table) -> Totals:
        counts, _ = from_binary(messages["counts"], self.dtype)
        return Totals(counts, from_binary(messages["labels"], np.uint32)[0])


def _build_responses(
    requests: pa.Table,
    totals: Totals,
    offsets: np.ndarray,
    n_distinct: int,
    n_counted: int,
) -> Columns:
    is_first = np.arange(len(requests)) == requests["asker"].to_numpy().argmin()
    return {
        "asker": requests["asker"].to_numpy(),
        "sender": requests["bucket"].to_numpy(),
        **_serialize_totals(totals, offsets),
        "n_distinct": is_first * int(n_distinct),
        "n_counted": is_first * int(n_counted),
    }


def _serialize_totals(totals: Totals, offsets: np.ndarray) -> Columns:
    label_offsets = offsets if len(totals.labels) else np.zeros_like(offsets)
    return {
        "counts": to_binary(totals.counts, offsets),
        "labels": to_binary(totals.labels, label_offsets),
    }
