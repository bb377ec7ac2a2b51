"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same slots, and each slot
stores one bit per language, so a few reads return a bitmask of all languages that contain an n-gram. A text is
assigned to the language with the most hits, after correcting for that filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.llm.batches import (
    Words,
    mix_hashes,
    segment_sums,
    iter_slices,
    to_padded_code_points,
    make_text_udf,
)
from sagwatch.llm.corpus import sanitized_text, with_struct_fields
from sagwatch.session import make_package_importable
from sagwatch.sources.scratch import staged

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
PROBES = 2

# Maximum combined size of all language filters, which are broadcast together.
MAX_FILTER_BYTES = 128 * 2**20


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, in descending order of training n-gram count.

    Bit ``l % 8`` of ``masks[l // 8, slot]`` belongs to language ``l``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: tuple[float, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        hit_rates = np.vstack([*self.shares(texts), np.zeros(len(texts))])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letter, hit_rates.argmax(axis=0), len(self.languages))
        scores = hit_rates[best, np.arange(len(texts))] / np.maximum(
            hit_rates.sum(axis=0), np.finfo(float).tiny
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def shares(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield, per language, the fraction of each text's n-grams in its filter, corrected for false positives."""
        words = Words.of(texts).letters_only()
        code_points, offsets = to_padded_code_points(words.distinct)
        ngrams = list(_hash_ngrams(code_points, offsets))

        def sum_per_text(position_counts: np.ndarray) -> np.ndarray:
            return segment_sums(
                segment_sums(position_counts, offsets)[words.codes], words.offsets
            )

        ngram_counts = np.maximum(
            sum_per_text(sum(in_word.view(np.uint8) for _, in_word in ngrams)), 1
        )
        for group, masks in enumerate(self.masks):
            hit_masks = [
                np.bitwise_and.reduce(
                    [masks[slot] for slot in _probe_slots(hashes, len(masks))]
                )
                * in_word
                for hashes, in_word in ngrams
            ]
            for bit, fp_rate in enumerate(
                self.false_positive_rates[8 * group : 8 * group + 8]
            ):
                hit_counts = sum_per_text(
                    sum(
                        np.bitwise_count(mask & np.uint8(1 << bit))
                        for mask in hit_masks
                    )
                )
                yield np.maximum(hit_counts / ngram_counts - fp_rate, 0) / max(
                    1 - fp_rate, np.finfo(float).eps
                )


def fit_language_filters(
    docs: DataFrame, slots: int = 2**22, min_frequency_ratio: float = 0.25
) -> LanguageFilters:
    """Build a Bloom filter of ``slots`` bits for each ``lang`` from the n-grams of all its texts.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_frequency_ratio``
    times its highest in any language, so that quotations and shared notices do not add it to every filter. Its
    relative frequency must also be at least ``1 / slots``, which bounds the filter's load. Rows with a null
    ``lang`` or no letters are ignored.
    """
    if slots.bit_count() != 1 or slots < 8:
        raise ValueError("slots must be a power of two, and at least 8")
    make_package_importable(docs.sparkSession)
    labelled = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    counts = staged(partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    if totals.count() * slots > 8 * MAX_FILTER_BYTES:
        raise ValueError(
            f"the filters of so many languages would exceed {MAX_FILTER_BYTES} bytes; use fewer slots"
        )
    selected_ngrams = (
        counts.join(F.broadcast(totals), "lang")
        .withColumn("share", F.col("n") / F.col("total"))
        .filter(F.col("share") >= 1 / slots)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_frequency_ratio * F.col("top_share"))
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(slots, bool)
        for slot in _probe_slots(ngrams["gram"].to_numpy().view(np.uint64), slots):
            bits[slot] = True
        return (
            ngrams.select(["lang", "total"])
            .slice(0, 1)
            .append_column("bits", [[np.packbits(bits).tobytes()]])
        )

    by_language = selected_ngrams.select("lang", "total", "gram").groupBy("lang")
    filters = by_language.applyInArrow(
        build_filter, "lang string, total long, bits binary"
    ).collect()
    filters.sort(key=lambda row: (-row.total, row.lang))
    masks = np.zeros((-(-len(filters) // 8), slots), np.uint8)
    fp_rates = []
    for lang_index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[lang_index // 8] |= bits << (lang_index % 8)
        fp_rates.append(float(bits.mean()) ** PROBES)
    return LanguageFilters(tuple(row.lang for row in filters), masks, tuple(fp_rates))


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of all hits, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if no languages were
    fitted. Ties go to the language with more training data, with score 0 if no n-gram is recognized.
    """
    predict = make_text_udf(
        docs.sparkSession, filters.predict, "struct<lang_pred: string, score: double>"
    )
    return with_struct_fields(docs, predict(sanitized_text()), "lang_pred", "score")


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 2 up, yield the n-gram hash at each position and whether it lies within one padded word."""
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    padded = np.pad(code_points, (0, MAX_NGRAM_LENGTH))
    hashes = mix_hashes(code_points.astype(np.uint64))
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes = mix_hashes(hashes + padded[shift : shift + len(code_points)])
        yield hashes, remaining_chars > shift


def _probe_slots(hashes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    halves = hashes.view(np.uint32).reshape(-1, 2)
    return (
        (halves[:, 0] + np.uint32(probe) * halves[:, 1]) & np.uint32(slots - 1)
        for probe in range(PROBES)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                words = Words.of(texts[row_slice]).letters_only()
                code_points, offsets = to_padded_code_points(words.distinct)
                word_counts = np.repeat(
                    np.bincount(words.codes, minlength=len(words.distinct)),
                    np.diff(offsets),
                )
                for hashes, in_word in _hash_ngrams(code_points, offsets):
                    in_word &= word_counts > 0
                    ngrams = pa.array(
                        hashes[in_word].view(np.int64)
                    ).dictionary_encode()
                    counts = np.bincount(
                        ngrams.indices.to_numpy(), word_counts[in_word]
                    ).astype(np.int64)
                    columns = [
                        pa.repeat(language, len(counts)),
                        ngrams.dictionary,
                        pa.array(counts),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])
