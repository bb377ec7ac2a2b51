"""Test token ID parity with the tokenizers library and round trips through token record files."""

import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sagwatch.llm import queries, records
from sagwatch.llm.byte_pairs import TextEncoder
from tests.llm.texts import EDGE_CASE_ROWS, create_df, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'sé1.漢😀",
    *map(chr, (0x2003, 0x2029, 0x3000)),
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module", params=[queries.BYTE_PAIR_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(queries.tokenizer_file(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory, tokenizer_file):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    output_dir = tmp_path_factory.mktemp("records") / "a b"
    rows = [
        *EDGE_CASE_ROWS,
        (5000, generate_text(rng, 60_000)),
        *((n * 37 % 101, generate_text(rng, 40)) for n in range(101)),
    ]
    docs_df = create_df(
        spark, [(*row, "x") for row in rows], "doc_id long, text string, start string"
    )
    records.write_token_records(
        docs_df, str(output_dir), tokenizer_file, file_bytes=4000
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return output_dir, expected


def sort_by_start(rows):
    return sorted(map(tuple, rows), key=lambda row: row[1])


@settings(max_examples=200)
@given(st.lists(st.text(max_size=30) | EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference(encoders, texts):
    encoder, reference = encoders
    assert encoder(pa.array(texts)).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_records_round_trip_in_doc_id_order(spark, dataset):
    output_dir, expected = dataset
    assert len(list(output_dir.glob("*.records"))) > 3
    assert (
        sort_by_start(records.read_token_records(spark, str(output_dir)).collect())
        == expected
    )


def test_shuffled_read_is_deterministic_per_seed(spark, dataset):
    output_dir, expected = dataset
    shuffled, same_seed, other_seed = (
        records.read_shuffled(spark, str(output_dir), seed).collect()
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed and sort_by_start(
        shuffled
    ) == sort_by_start(other_seed) == expected != list(map(tuple, shuffled))


def test_record_framing_matches_spec_and_detects_corruption():
    def pack_masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 3)
    record = records.frame_record(b"abc")
    assert (
        record == length + pack_masked_crc(length) + b"abc" + pack_masked_crc(b"abc")
        and records.unframe_record(record) == b"abc"
    )
    # Deliberately corrupt the record by truncating it or flipping a bit at each offset.
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.unframe_record(corrupted)


def test_handles_32_bit_ids_orphan_files_and_truncation(
    spark, tmp_path, tokenizer_file
):
    records.write_token_records(
        create_df(spark, [(1, "a")]), str(tmp_path), tokenizer_file, end_id=70_000
    )
    (record_file,) = tmp_path.glob("*.records")
    (tmp_path / "left-by-a-lost-task.records").write_bytes(b"junk")
    assert records.read_token_records(spark, str(tmp_path)).collect() == [
        (1, 0, 2, struct.pack("<2I", 64, 70_000))
    ]
    record_file.write_bytes(record_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_token_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path, tokenizer_file):
    records.write_token_records(create_df(spark, []), str(tmp_path), tokenizer_file)
    assert records.read_token_records(spark, str(tmp_path)).collect() == []
