"""Test corpus queries on the sample tables, using reference SQL or held-out accuracy."""

import duckdb
import pytest
from pyspark.sql import functions as F

from sagwatch.llm import queries, queries_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", ["boilerplate_free_texts", "benchmark_overlap", "near_duplicates"]
)
def test_query_matches_duckdb(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium_dir).toArrow(), expected)


def test_language_identification_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.languages(spark, medium_dir).join(
        queries.read_corpus_table(spark, medium_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.97
    )


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, medium_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    ranked_correctly = [
        toxic.score > clean.score
        for toxic in rows
        if toxic.toxic
        for clean in rows
        if not clean.toxic
    ]
    assert sum(ranked_correctly) / len(ranked_correctly) > 0.9
    assert sum(row.predicted == row.toxic for row in rows) / len(rows) > 0.95
