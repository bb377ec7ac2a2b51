"""Corpus jobs as functions of ``(spark, data_dir)``, each processing the full ``documents`` table.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sagwatch.llm.boilerplate import drop_boilerplate_lines
from sagwatch.llm.corpus import held_out
from sagwatch.llm.decontamination import find_contamination
from sagwatch.llm.language import fit_language_filters, identify_language
from sagwatch.llm.near_duplicates import near_duplicate_groups
from sagwatch.llm.pieces import encode_documents
from sagwatch.llm.pii import detect_pii, fit_span_classifier
from sagwatch.llm.pii_labelers import BASE_KINDS, KINDS
from sagwatch.llm.records import read_token_records, write_token_records
from sagwatch.llm.repeats import remove_repeats
from sagwatch.llm.toxicity import fit_toxicity, score_toxicity
from sagwatch.sources.inputs import table_path
from sagwatch.sources.scratch import new_scratch_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the labels of the 80% training split."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as binary token records, then read back each record's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-records")
    write_token_records(
        read_corpus_table(spark, data_dir), output_dir, tokenizer_file(BYTE_PAIR_FILE)
    )
    return read_token_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeats(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text with a model fitted on the 80% training split."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_language(
        docs, fit_language_filters(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned = drop_boilerplate_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the base spans, and all spans formatted as text."""
    docs = read_corpus_table(spark, data_dir)
    detections = detect_pii(docs, fit_span_classifier(docs))
    detections = detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.base) AS base"
    )
    return detections.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams of benchmark items, and summarise the matching items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir), tokenizer_file(PIECE_MODEL_FILE)
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "lossless"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity on five-word shingles, and flag the one kept from each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def _format_spans(spans: str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then start."""
    kinds = ", ".join(f"'{kind}'" for kind in KINDS)
    entry = f"struct(array_position(array({kinds}), s.kind), s.start, concat_ws(':', s.kind, s.start, s.end) AS text)"
    return F.expr(f"array_join(sort_array(transform({spans}, s -> {entry})).text, ',')")
