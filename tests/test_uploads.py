"""Check CSV upload parsing against Python's csv module. The malformed uploads are synthetic test data."""

import csv
import io

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sagwatch.functions.cells import MISSING_MARKERS
from sagwatch.operators.uploads import (
    check_headers,
    scan_uploads,
    find_unreadable_uploads,
)
from sagwatch.queries import cleaning, loading
from sagwatch.queries.loading_sql import accepted_readings, upsert_sql
from sagwatch.schemas import READING_COLUMNS
from tests.awkward import CSV_UPLOADS
from tests.compare import assert_same_rows
from tests.tables import (
    BOM,
    READING_HEADER,
    RECEIVED_AT,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    write_tables,
)

CSV_FRAGMENTS = st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", " ", "NA", "\\"])


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def read_csv_uploads(data_dir):
    columns = (
        pq.read_table(f"{data_dir}/csv_uploads.parquet")
        .sort_by("upload_id")
        .to_pydict()
    )
    return dict(zip(columns["upload_id"], columns["csv_text"]))


def uploads(csv_texts):
    return create_df(
        "csv_uploads",
        [(n, "sheet.csv", RECEIVED_AT, text) for n, text in enumerate(csv_texts)],
    )


def expected_records(csv_by_upload_id):
    for upload_id, text in csv_by_upload_id.items():
        # Append a sentinel line to detect unclosed quotes: it gets parsed as part of the open field.
        lines = io.StringIO(f"{(text or '').removeprefix(BOM)}\nend", newline="")
        *records, last_record = filter(None, csv.reader(lines))
        header, *data_rows = records or [[]]
        if (
            last_record != ["end"]
            or set(READING_COLUMNS) - set(header)
            or any(len(row) > len(header) for row in data_rows)
        ):
            continue
        for record_no, row in enumerate(data_rows, 1):
            fields = [
                (row + [""] * len(header))[header.index(name)]
                for name in READING_COLUMNS
            ]
            yield upload_id, record_no, *(
                None if field in MISSING_MARKERS else field for field in fields
            )


def test_scan_matches_csv_module(spark, data_dir):
    assert collect_sorted_rows(cleaning.csv_upload_scan(spark, data_dir)) == list(
        expected_records(read_csv_uploads(data_dir))
    )


@given(st.lists(st.lists(CSV_FRAGMENTS, max_size=25), min_size=30))
def test_scan_matches_csv_module_on_arbitrary_text(bodies):
    csv_texts = [f"{READING_HEADER}\n{''.join(body)}" for body in bodies]
    assert collect_sorted_rows(scan_uploads(uploads(csv_texts))) == list(
        expected_records(dict(enumerate(csv_texts)))
    )


def test_large_upload_and_long_field_are_not_truncated():
    remark = 'a""\n' * 100_000
    csv_texts = [
        f'{READING_HEADER}\nA,,,,,"{remark}"\n' + "A,2024-01-01,1,1,1,\n" * 50_000
    ]
    stats_df = scan_uploads(uploads(csv_texts)).selectExpr(
        "count(*)", "max(length(remark))"
    )
    assert collect_sorted_rows(stats_df) == [(50_001, 300_000)]


def test_header_check(spark, data_dir):
    expected = []
    for upload_id, text in read_csv_uploads(data_dir).items():
        lines = filter(
            None, (text or "").removeprefix(BOM).replace("\r\n", "\n").split("\n")
        )
        header = next(csv.reader([next(lines, "")]))
        missing_columns = [name for name in READING_COLUMNS if name not in header]
        extra_columns = [name for name in header if name not in READING_COLUMNS]
        expected.append(
            (
                upload_id,
                ",".join(missing_columns),
                ",".join(extra_columns),
                not missing_columns,
            )
        )
    assert collect_sorted_rows(cleaning.csv_header_check(spark, data_dir)) == expected


def test_header_check_is_case_and_whitespace_sensitive():
    result_df = check_headers(
        uploads(
            [READING_HEADER.replace("period", "Period").replace("remark", " remark")]
        )
    )
    assert collect_sorted_rows(result_df) == [
        (0, "period,remark", "Period, remark", False)
    ]


def test_unreadable_uploads_report_rejection_reason():
    reasons = dict(
        collect_sorted_rows(
            find_unreadable_uploads(uploads(CSV_UPLOADS)), "upload_id", "reason"
        )
    )
    empty_upload_reasons = dict.fromkeys((0, 1, 2), "no_text")
    assert reasons == {
        **empty_upload_reasons,
        6: "too_many_fields",
        7: "unclosed_quote",
        8: "missing_columns",
    }


def test_upload_import_matches_feed_import(spark, data_dir, tmp_path):
    records = enumerate(expected_records(read_csv_uploads(data_dir)))
    feed_rows = [
        (line_id, upload_id, RECEIVED_AT, *fields)
        for line_id, (upload_id, _, *fields) in records
    ]
    existing_tables = {
        name: read_table_rows(data_dir, name)
        for name in ("survey_points", "settlement_observations")
    }
    expected = run_duckdb_sql(
        write_tables(tmp_path, observation_feed=feed_rows, **existing_tables),
        f"""SELECT m.* EXCLUDE (line_id), file_id AS upload_id
            FROM ({upsert_sql(accepted_readings())}) m LEFT JOIN observation_feed USING (line_id)""",
    )
    assert_same_rows(loading.import_csv_uploads(spark, data_dir).toArrow(), expected)
