"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer, here ``k`` bytes of UTF-8, is a closed syncmer if its ``s``-byte substring with the smallest hash is its
first or last. This depends only on the k-mer, so a passage has the same anchors in every text that contains it.
About 2 in ``k - s + 1`` k-mers are anchors and never fewer than one in ``k - s``, so any shared passage of
``2k - s - 1`` bytes contains a shared anchor.

A fingerprint is the Base64 encoding of a text's anchors in text order, each a 32-bit position and a 32-bit hash.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from bidsift.llm.arrays import RaggedArray, mix64, uint64_windows, chunk_row_ranges
from bidsift.llm.batches import SLICE_BYTES, map_texts
from bidsift.llm.corpus import or_empty
from bidsift.session import Batches

_SPAN_FIELDS = ("start", "other_start", "length")
_SPANS_TYPE = "array<struct<start: long, other_start: long, length: long>>"
_HASH_SHIFT = np.uint64(32)
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection parameters. Fingerprints are only comparable if built with the same parameters."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s <= 8 or self.k <= self.s:
            raise ValueError("s must be between 1 and 8, and k greater than s")

    def anchors(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's anchors, packed with the hash in the upper 32 bits and the position in the lower 32.

        A text too short to contain a syncmer is hashed as a single anchor, and an empty text has no anchors.
        """
        windows = uint64_windows(texts.values)
        starts = np.flatnonzero(self._is_closed(windows))
        row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        in_bounds = starts + self.k <= texts.bounds[row_indices + 1]
        starts = starts[in_bounds]
        row_indices = row_indices[in_bounds]
        anchors = _hash_windows(windows, starts, self.k) | (
            starts - texts.bounds[row_indices]
        ).view(np.uint64)

        counts = np.bincount(row_indices, minlength=len(texts))
        short_rows = np.flatnonzero((counts == 0) & (texts.lengths > 0))
        text_hashes = [
            _hash_windows(windows, texts.bounds[[row]], len(texts[row]))[0]
            for row in short_rows
        ]
        counts[short_rows] = 1
        return RaggedArray.of_lengths(
            np.insert(anchors, np.searchsorted(row_indices, short_rows), text_hashes),
            counts,
        )

    def match(self, left: np.ndarray, right: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the similarity of two texts' anchors and their shared (start, other_start, length) byte spans.

        The n-th anchor with a given hash in one text is matched with the n-th in the other. Similarity is the Jaccard
        index of the anchors, or 1 for two empty texts. Overlapping or adjacent matches with the same offset between
        the texts are merged into a span. A short text hashed as a single anchor counts as ``k`` bytes.
        """
        left, right = np.sort(left), np.sort(right)
        hashes = left & ~_POSITION_MASK
        right_indices = (
            np.searchsorted(right, hashes)
            + np.arange(len(left))
            - np.searchsorted(left, hashes)
        )
        matched = np.flatnonzero(
            right_indices < np.searchsorted(right, left | _POSITION_MASK, "right")
        )
        if not len(matched):
            return float(len(left) + len(right) == 0), np.empty((0, 3), np.int64)
        starts = (left[matched] & _POSITION_MASK).view(np.int64)
        order = np.argsort(starts)
        starts, shifts = (
            starts[order],
            ((right[right_indices[matched]] & _POSITION_MASK).view(np.int64) - starts)[
                order
            ],
        )
        breaks = np.flatnonzero(
            (shifts[1:] != shifts[:-1]) | (starts[1:] - starts[:-1] > self.k)
        )
        first_indices = np.append(0, breaks + 1)
        last_indices = np.append(breaks, len(starts) - 1)
        spans = [
            starts[first_indices],
            starts[first_indices] + shifts[first_indices],
            starts[last_indices] + self.k - starts[first_indices],
        ]
        return len(matched) / (len(left) + len(right) - len(matched)), np.array(spans).T

    def match_fingerprints(self, left: str, right: str) -> tuple[float, np.ndarray]:
        """Decode two stored fingerprints and compare them with ``match``."""
        return self.match(
            *(
                np.frombuffer(b64decode(fingerprint), "<u8")
                for fingerprint in (left, right)
            )
        )

    def _is_closed(self, windows: np.ndarray) -> np.ndarray:
        """Flag k-mers whose smallest s-mer is at either end. Sliding minima are computed by doubling the window."""
        n_kmers = len(windows) - self.k
        n_smers = self.k - self.s + 1
        if n_kmers <= 0:
            return np.zeros(0, bool)
        smer_hashes = (
            mix64(windows << np.uint64(64 - 8 * self.s)) >> _HASH_SHIFT
        ).astype(np.uint32)
        minima, width = smer_hashes, 1
        while width < n_smers:
            step = min(width, n_smers - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (
            np.minimum(smer_hashes[:n_kmers], smer_hashes[n_smers - 1 :][:n_kmers])
            == minima[:n_kmers]
        )


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Return one row per input row, with the ``keep`` columns and the ``fingerprint`` of its full ``text``.

    ``compare_with`` maps names to additional text columns. Each adds ``<name>_fingerprint``, its similarity to
    ``text`` as ``near_<name>``, and the shared spans as ``<name>_spans``; see ``Syncmers.match``. Null or empty text
    has an empty fingerprint. Rows are independent and there is no shuffle, so ids may be null or duplicated.
    A very long text is loaded in full by a single task, and empty input gives an empty result.
    """
    comparisons = dict(compare_with or {})
    comparison_columns = (
        or_empty(column).alias(f"{name}_text") for name, column in comparisons.items()
    )
    inputs = docs.select(
        struct(*keep).alias("kept"), or_empty("text"), *comparison_columns
    )
    extra_fields = (
        f", {name}_fingerprint string, near_{name} double, {name}_spans {_SPANS_TYPE}"
        for name in comparisons
    )
    schema = f"{inputs.select('kept').schema.toDDL()}, fingerprint string" + "".join(
        extra_fields
    )
    result = map_texts(
        inputs, partial(_fingerprint_batches, syncmers, list(comparisons)), schema
    )
    return result.select("kept.*", *result.columns[1:])


def _fingerprint_batches(
    syncmers: Syncmers, names: list[str], batches: Batches
) -> Batches:
    for input_batch in batches:
        for start, stop in chunk_row_ranges(
            sum(RaggedArray.of(texts).bounds for texts in input_batch.columns[1:]),
            SLICE_BYTES,
        ):
            batch = input_batch.slice(start, stop - start)
            anchors = syncmers.anchors(RaggedArray.of(batch["text"]))
            columns = {"kept": batch["kept"], "fingerprint": _encode_base64(anchors)}
            for name in names:
                other_anchors = syncmers.anchors(RaggedArray.of(batch[f"{name}_text"]))
                similarities, spans = zip(*map(syncmers.match, anchors, other_anchors))
                span_structs = pa.StructArray.from_arrays(
                    list(np.concatenate(spans).T), _SPAN_FIELDS
                )
                columns[f"{name}_fingerprint"] = _encode_base64(other_anchors)
                columns[f"near_{name}"] = pa.array(similarities, pa.float64())
                columns[f"{name}_spans"] = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, spans)]), span_structs
                )
            yield pa.record_batch(columns)


def _encode_base64(anchors: RaggedArray) -> pa.Array:
    return pa.array([b64encode(row) for row in anchors], pa.string())


def _hash_windows(windows: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of the ``length`` bytes at each start, stored in the upper half of a uint64."""
    hashes = np.full(len(starts), length, np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(hashes) + (
            windows[starts + offset] << np.uint64(8 * max(0, offset + 8 - length))
        )
    return mix64(hashes) & ~_POSITION_MASK
