"""Executor-side logic for the near-duplicate join: shingle sets, MinHash signatures and edges within a block."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby, islice
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sagwatch.llm.batches import (
    Words,
    to_list_array,
    mix_hashes,
    release_memory,
    run_starts,
    iter_slices,
)

_SHINGLES_PER_BATCH = 2048
_EDGES_PER_BATCH = 50_000


class BlockMember(NamedTuple):
    """A shingle set in a block.

    Its prefix ``coordinates`` are added to the inverted index (``posts``), looked up in it (``probes``), or both.
    """

    node: int
    component: int
    coordinates: list[int]
    posts: bool
    probes: bool
    shingles: np.ndarray


@dataclass(frozen=True)
class MinHashSimilarity:
    """Links texts whose shingles of ``shingle_words`` words have a Jaccard similarity of at least ``percent``.

    Signatures have ``coordinates`` MinHash values. The required number of matching values is the highest for
    which a pair exactly at ``percent`` has a false negative probability of at most ``miss_chance``. More similar
    pairs are missed far less often.
    """

    percent: int = 85
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.min_matches < 1:
            raise ValueError(
                "percent must be from 1 to 100, with enough coordinates to keep to miss_chance"
            )

    @cached_property
    def min_matches(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            for matches in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its MinHash signature."""
        shingle_sets = list(self.shingle_sets(texts))
        min_hashes = np.concatenate(
            [self.signature(shingles) for shingles in shingle_sets]
        )
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
                pa.binary(),
            ),
            to_list_array(
                min_hashes, np.arange(len(shingle_sets) + 1) * self.coordinates
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(texts)
        distinct = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[words.codes]
        shingles = _hash_shingles(word_hashes, self.shingle_words)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start >= self.shingle_words:
                text_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                yield text_shingles[run_starts(text_shingles)]
            else:
                yield _hash_shingles(word_hashes[start:end], max(end - start, 1))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(self.coordinates, np.iinfo(np.int32).max, np.int32)
        low_factors, high_factors = self._factors
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            low, high = (
                shingles[start : start + _SHINGLES_PER_BATCH]
                .view(np.int32)
                .reshape(-1, 2)
                .T.copy()
            )
            np.minimum(
                min_hashes,
                (low_factors * low + high_factors * high).min(axis=1),
                out=min_hashes,
            )
        return min_hashes

    def link_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's near-duplicate edges. Rows must be sorted by ``block``, with ``posts`` rows first."""

        def iter_members() -> Iterator[tuple[dict, BlockMember]]:
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"])
            ):
                for row, shingles in zip(
                    rows.drop_columns("text").to_pylist(),
                    self.shingle_sets(rows["text"]),
                ):
                    yield row.pop("block"), BlockMember(**row, shingles=shingles)

        blocks = (
            [member for _, member in rows]
            for _, rows in groupby(iter_members(), lambda row: row[0])
        )
        edges = (edge for block in blocks for edge in self.links(block))
        while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["node", "other"]
            )
        release_memory()

    def links(self, members: Sequence[BlockMember]) -> Iterator[tuple[int, int]]:
        """Yield verified edges that span the members' connected components, so there are fewer edges than members.

        Only the short posting lists in a member's prefix are merged. The long lists are skipped, and their
        collisions are counted from the candidates' signatures (Li, Lu and Lu, 2008). Candidates already in the
        member's component are also skipped, so a cluster of near-duplicates costs one set comparison per member.
        """
        signatures = np.array([self.signature(member.shingles) for member in members])
        sizes = np.array([len(member.shingles) for member in members])
        components = np.array([member.component for member in members])
        encoded = pa.array(
            np.concatenate([member.shingles for member in members])
        ).dictionary_encode()
        shingle_ids = np.split(
            encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
        )
        in_current_set = np.zeros(len(encoded.dictionary), bool)
        postings: dict[tuple[int, int], int] = {}
        for index, member in enumerate(members):
            candidate_mask = 0
            for token in zip(
                member.coordinates, signatures[index, member.coordinates].tolist()
            ):
                candidate_mask |= (posting_mask := postings.get(token, 0))
                postings[token] = posting_mask | member.posts << index
            if not (candidate_mask and member.probes):
                continue
            candidates = _set_bit_indices(candidate_mask)
            candidates = candidates[components[candidates] != components[index]]
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[index], axis=1
            )
            likely_matches = np.flatnonzero(collisions >= self.min_matches)
            pending = candidates[
                likely_matches[np.argsort(collisions[likely_matches])]
            ].tolist()
            in_current_set[shingle_ids[index]] = True
            while pending:
                candidate = pending.pop()
                overlap = np.count_nonzero(in_current_set[shingle_ids[candidate]])
                if 100 * overlap >= self.percent * (
                    len(shingle_ids[index]) + len(shingle_ids[candidate]) - overlap
                ):
                    yield member.node, members[candidate].node
                    components[components == components[index]] = components[candidate]
                    pending = np.compress(
                        components[pending] != components[candidate], pending
                    ).tolist()
            in_current_set[shingle_ids[index]] = False

    @cached_property
    def _factors(self) -> np.ndarray:
        """Odd multipliers for the low and high halves of a shingle hash, one pair per coordinate."""
        seeds = np.array(
            [xxh3_64_intdigest(b"%d" % index) for index in range(self.coordinates)],
            np.uint64,
        )
        return (seeds.view(np.int32) | 1).reshape(2, -1, 1)


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        mix_hashes(hashes)
    return hashes


def _set_bit_indices(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
