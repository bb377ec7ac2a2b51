"""Test the SentencePiece implementation against the reference sentencepiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sagwatch.llm import queries
from sagwatch.llm.pieces import SentencePieceModel, decode_documents, encode_documents
from tests.llm.texts import EDGE_CASE_ROWS, create_df, generate_text, rows_equal

# Appending this protobuf field to a model file makes it a unigram model with the same pieces and scores.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceModel(Path(model_file).read_bytes())


@settings(max_examples=200)
@given(
    st.lists(
        st.text(max_size=40) | st.text(" ▁\n\r=-.aeinst", max_size=80),
        min_size=1,
        max_size=8,
    )
)
def test_encode_and_decode_match_reference(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_unigram_model_selects_highest_scoring_segmentation(model_file):
    serialized = Path(model_file).read_bytes() + UNIGRAM_TRAINER_SPEC
    unigram = SentencePieceProcessor(model_proto=serialized)
    words = generate_text(random.Random(9), 3000).split()
    actual_ids = SentencePieceModel(serialized).encode(pa.array(words)).to_pylist()
    assert [sum(map(unigram.get_score, ids)) for ids in actual_ids] == [
        sum(map(unigram.get_score, ids)) for ids in unigram.encode(words)
    ]


def test_sample_document_encoding_matches_reference(spark, small_dir, library):
    rows = (
        queries.piece_ids(spark, small_dir)
        .join(queries.read_corpus_table(spark, small_dir), "doc_id")
        .collect()
    )
    assert rows and all(
        row.ids == library.encode(row.text) and row.lossless for row in rows
    )


def test_edge_case_and_long_texts_round_trip(spark, model_file):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(random.Random(1), 100_000)),
        (2, "漢字ab" * 50_000),
        (3, "a▁b"),
    ]
    docs_df = create_df(
        spark, [(*row, "old") for row in rows], "doc_id long, text string, ids string"
    )
    decoded_df = decode_documents(
        encode_documents(docs_df, model_file), model_file
    ).select("doc_id", "text", "lossless")
    lossless_rows = [(doc_id, text or "", True) for doc_id, text in rows[:-1]]
    assert rows_equal(decoded_df.collect(), [*lossless_rows, (3, "a b", False)])
    assert encode_documents(create_df(spark, []), model_file).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, model_file, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [(None, None), ([], ""), ([1, word_id, None, 2], "word")]
    cases += [([word_id, -1, 10**6], "word ⁇  ⁇ "), ([lead_byte_id], "�")]
    decoded_df = decode_documents(
        create_df(spark, [(ids,) for ids, _ in cases], "ids array<int>"), model_file
    )
    assert rows_equal(decoded_df.collect(), cases)
