"""Suffix array construction and duplicate window detection for a single shard of texts."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sagwatch.llm.batches import flatten_bytes

# Separator bytes appended to each text, so an eight-byte read never reaches the next text.
SEPARATOR_BYTES = 8

# Kasai's algorithm is vectorised over lanes of this many positions, processed in lockstep.
_LANE = 24


class Shard:
    """Texts concatenated in ``data``: text ``i`` is ``data[starts[i]:ends[i]]``, with document id ``owners[i]``."""

    def __init__(self, texts: pa.Array, owners: np.ndarray):
        text_bytes, offsets = flatten_bytes(texts)
        self.owners = owners
        self.starts = offsets[:-1] + SEPARATOR_BYTES * np.arange(len(texts))
        self.ends = self.starts + np.diff(offsets)
        self.is_text = spans_to_mask(
            self.starts, self.ends, len(text_bytes) + SEPARATOR_BYTES * len(texts)
        )
        self._padded = np.zeros(len(self.is_text) + SEPARATOR_BYTES, np.uint8)
        self.data = self._padded[:-SEPARATOR_BYTES]
        self.data[self.is_text] = text_bytes

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self._padded, strides=(1,)).copy()

    def has_window(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a ``width``-byte window fits within a single text."""
        return spans_to_mask(
            self.starts, np.maximum(self.ends - width + 1, self.starts), len(self.data)
        )

    def windows(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return the windows at ``positions`` as fixed-width byte strings that NumPy can compare and search."""
        return (
            sliding_window_view(self.data, width)[positions].view(f"S{width}").ravel()
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.starts), dtype=np.int32),
            self.ends - self.starts + SEPARATOR_BYTES,
        )[positions]


class WindowIndex:
    """A sorted index of a shard's ``width``-byte windows, tracking the minimum known owner id per distinct window."""

    def __init__(self, shard: Shard, width: int):
        self._shard, self._width = shard, width
        suffix_array = build_suffix_array(shard.data, shard.is_text)
        lcp = compute_lcp_lengths(shard, suffix_array, width)
        self.positions = suffix_array[shard.has_window(width)[suffix_array]]
        self._opens = (lcp < width)[self.positions]
        self._owners = shard.owners[shard.text_at(self.positions)]
        self._least = self._owners.copy()
        self._share_among_equals()

    def merge(self, other: "WindowIndex", position_mask: np.ndarray) -> None:
        """Update both indexes with the minimum owner id of matching windows.

        Each distinct window of ``other`` is binary-searched among this index's windows selected by ``position_mask``.
        """
        self_idx = np.flatnonzero(position_mask[self.positions])
        other_idx = np.flatnonzero(other._opens)
        if not len(self_idx):
            return
        sorted_windows = self._shard.windows(self.positions[self_idx], self._width)
        query_windows = other._shard.windows(other.positions[other_idx], self._width)
        insertion_idx = np.searchsorted(sorted_windows, query_windows).clip(
            max=len(self_idx) - 1
        )
        is_match = sorted_windows[insertion_idx] == query_windows
        self_idx = self_idx[insertion_idx[is_match]]
        other_idx = other_idx[is_match]
        self._least[self_idx] = other._least[other_idx] = np.minimum(
            self._least[self_idx], other._least[other_idx]
        )
        self._share_among_equals()
        other._share_among_equals()

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of runs of windows that also occur under a smaller owner id."""
        is_duplicate = np.zeros(len(self._shard.data), bool)
        is_duplicate[self.positions[self._least < self._owners]] = True
        starts, ends = mask_to_spans(is_duplicate)
        return starts, ends + self._width - 1

    def _share_among_equals(self) -> None:
        tied_idx = np.flatnonzero(~(self._opens & np.append(self._opens[1:], True)))
        group_starts = np.flatnonzero(self._opens[tied_idx])
        self._least[tied_idx] = np.repeat(
            np.minimum.reduceat(self._least[tied_idx], group_starts),
            np.diff(group_starts, append=len(tied_idx)),
        )


def build_suffix_array(data: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    """Return all positions sorted by suffix. Separators sort before any byte, with ties broken by position.

    Uses prefix doubling (Larsson and Sadakane, 2007): suffixes are ranked by their first few bytes, then only
    tied groups are refined by the rank of the suffix ``depth`` bytes ahead, doubling the depth each round.
    """
    size = len(data)
    position_bits = len(data).bit_length()
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
    depth = min(SEPARATOR_BYTES, (63 - position_bits) // symbol_bits)
    symbols = np.pad(alphabet[data] * is_text, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]
    keys *= is_text

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    suffixes = np.arange(size)
    slots = np.arange(size, dtype=np.int32)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, position_bits)
        is_group_start = np.append(keys == 0, True)
        is_group_start[0] = True
        is_group_start[1:-1] |= keys[1:] != keys[:-1]
        groups = np.maximum.accumulate(slots * is_group_start[:-1])
        suffix_array[slots], rank[suffixes] = suffixes, groups
        tied_idx = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = (
            groups[tied_idx].astype(np.int64) << position_bits | rank[depth:][suffixes]
        )
        depth *= 2
    return suffix_array


def compute_lcp_lengths(
    shard: Shard, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each position's longest common prefix (LCP) length with its suffix array predecessor, up to ``limit``.

    Kasai et al. (2001): the LCP drops by at most one at the next position, so comparison resumes from there.
    """
    size = len(suffix_array)
    blocks = shard.eight_bytes()
    predecessors = np.zeros(size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    ends = np.repeat(
        shard.ends.astype(np.int32), shard.ends - shard.starts + SEPARATOR_BYTES
    )
    max_lcp = (
        (ends - np.arange(size, dtype=np.int32))
        .clip(0, limit)
        .astype(np.min_scalar_type(limit))
    )
    max_lcp = np.minimum(max_lcp, max_lcp[predecessors])
    lcp = np.empty_like(max_lcp)
    match_lengths = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        positions = np.arange(step, size, _LANE)
        prev_positions = predecessors[step::_LANE]
        lane_limits = max_lcp[step::_LANE]
        match_lengths = np.maximum(match_lengths[: len(positions)] - 1, 0)
        active_lanes = slice(None)
        while len(offsets := match_lengths[active_lanes]):
            diff_bits = (
                blocks[positions[active_lanes] + offsets]
                ^ blocks[prev_positions[active_lanes] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            match_lengths[active_lanes] = offsets = offsets + equal_bytes
            still_active = np.flatnonzero(
                (equal_bytes == 8) & (offsets < lane_limits[active_lanes])
            )
            active_lanes = (
                still_active
                if isinstance(active_lanes, slice)
                else active_lanes[still_active]
            )
        lcp[step::_LANE] = match_lengths = np.minimum(match_lengths, lane_limits)
    return lcp


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert half-open spans, which may overlap, to a boolean mask of length ``size``."""
    order = np.argsort(starts)
    boundaries = np.maximum.accumulate(
        np.column_stack([starts[order], ends[order]]).ravel()
    )
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of True in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. Packing each pair into one int64, when it fits, is several times faster."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions
    keys.sort()
    return keys >> position_bits, keys & (2**position_bits - 1)
