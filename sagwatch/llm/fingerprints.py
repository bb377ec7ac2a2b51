"""Compact document fingerprints using one-permutation MinHash, implemented as native Spark expressions.

Each shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum hash. An empty bin
is filled from the first non-empty bin in its own random probe sequence, known as optimal densification
(Shrivastava, 2017). Only the lowest bits of each bin are stored (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.llm.corpus import bind

# Probes per empty bin before falling back to ranking the non-empty bins by hash, which replaces all further probes.
_PROBES = 10


@dataclass(frozen=True)
class Fingerprinter:
    """Builds and compares fingerprints of ``bins * bits`` bits over shingles of ``shingle_words`` lowercased words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 16 bits a bin and at least 64 in all"
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column, an array of longs, without a shuffle.

        A text with fewer than ``shingle_words`` words is treated as one shingle. Null, empty and blank texts all
        get the fingerprint of the empty shingle, so they match each other and nothing else.
        """
        return docs.withColumn("fingerprint", self.of("text"))

    def of(self, text_col: str) -> Column:
        """Return the fingerprint of the column ``text_col``."""
        words = rf"regexp_extract_all(lower(coalesce(`{text_col}`, '')), r'\S+', 0)"
        min_hashes = bind(words, "words", self._least_per_bin("words"))
        return F.expr(
            bind(
                bind(min_hashes, "sparse", self._densified("sparse")),
                "dense",
                self._packed("dense"),
            )
        )

    def likeness(self, left: str, right: str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from the named fingerprint columns.

        Corrects for the bias from different minima colliding in their stored bits, with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        any_bit = " | ".join(
            f"shiftrightunsigned(diff, {bit})" for bit in range(self.bits)
        )
        diff_mask = "diff" if self.bits == 1 else f"({any_bit}) & {low_bit_mask}L"
        n_mismatches = f"aggregate(zip_with(`{left}`, `{right}`, (a, b) -> a ^ b), 0, (n, diff) -> n + bit_count({diff_mask}))"
        return F.expr(
            f"greatest(0D, 1 - {n_mismatches} / {self.bins * (1 - 0.5**self.bits)}D)"
        )

    def _least_per_bin(self, words: str) -> str:
        """Return SQL for each bin's minimum hash, or null for an empty bin.

        Appending each bin's maximum possible hash as a sentinel lets a single sort find all the minima.
        """
        shift = 64 - self.bins.bit_length()
        value_mask = f"{2**shift - 1}L"
        shingle = ", ".join(
            f"get({words}, i + {offset})" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size({words}) - {self.shingle_words}, 0))"
        hashes = f"transform({starts}, i -> shiftrightunsigned(xxhash64({shingle}), 1))"
        sentinels = ", ".join(
            f"{((bin_index + 1) << shift) - 1}L" for bin_index in range(self.bins)
        )
        first_per_bin = f"filter(sorted, (h, i) -> i = 0 OR (h ^ get(sorted, i - 1)) > {value_mask})"
        min_hashes = bind(
            f"sort_array(concat({hashes}, array({sentinels})))", "sorted", first_per_bin
        )
        return f"transform({min_hashes}, h -> if((h & {value_mask}) = {value_mask}, NULL, h))"

    def _densified(self, sparse: str) -> str:
        """Return SQL that fills the empty bins.

        A copied hash is rehashed with the bin index so that its stored bits are independent of the source bin's.
        """
        probes = ", ".join(
            f"{sparse}[hash(bin, {attempt}) & {self.bins - 1}]"
            for attempt in range(_PROBES)
        )
        ranked = f"transform({sparse}, (v, lender) -> if(v IS NULL, NULL, struct(xxhash64(bin, lender) AS r, v AS v)))"
        return f"transform({sparse}, (h, bin) -> coalesce(h, xxhash64(bin, coalesce({probes}, array_min({ranked}).v))))"

    def _packed(self, dense: str) -> str:
        bins_per_long = 64 // self.bits
        mask = 2**self.bits - 1
        packed = " | ".join(
            f"shiftleft({dense}[i + {j}] & {mask}, {j * self.bits})"
            for j in range(bins_per_long)
        )
        return (
            f"transform(sequence(0, {self.bins - 1}, {bins_per_long}), i -> {packed})"
        )


def as_hex(fingerprint_col: str) -> Column:
    """Format the column ``fingerprint_col`` as a lowercase hexadecimal string."""
    return F.expr(
        f"lower(array_join(transform(`{fingerprint_col}`, part -> lpad(hex(part), 16, '0')), ''))"
    )
