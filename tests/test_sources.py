"""Feed responses, CSV drops, page-view dumps and mixed folders. The broken text is made up for the tests."""

import csv
import gzip
import io
import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.periods import day_range, hour_range
from marquee.plans.page_views import ingest_dumps
from marquee.schemas import DELIVERIES, RAW_CHART, RESPONSES
from marquee.session import using_settings
from marquee.sources.csv_files import current_records, read_hourly_csv, split_records
from marquee.sources.mixed_layout import read_mixed_layout, write_mixed_layout
from marquee.sources.responses import (
    to_landed_chart,
    latest_usable_responses,
    validate_responses,
)
from tests.rows import (
    FIRST_DAY,
    SECOND_DAY,
    TWO_DAYS,
    at,
    to_multiset,
    make_response_body,
    list_data_files,
    make_delivery,
    make_response,
    table,
)


def test_invalid_responses_get_a_rejection_reason(spark):
    valid_body = make_response_body([{"movieCd": "A"}])
    expected_reasons = {
        (200, valid_body): None,
        (200, make_response_body([])): None,
        (None, None): "no_answer",
        (503, valid_body): "http_error",
        (200, None): "no_body",
        (200, ""): "invalid_json",
        (200, valid_body[:-1]): "invalid_json",
        (200, f"{valid_body} and more"): "invalid_json",
        (200, f"{valid_body},{valid_body}"): "invalid_json",
        (200, f"{valid_body}]"): "invalid_json",
        (200, f"[{valid_body}]"): "no_records",
        (200, '{"fault": "quota"}'): "no_records",
        (200, '{"result": {"rows": {}}}'): "no_records",
        (200, '{"result": {"rows": ""}}'): "no_records",
    }
    responses = [
        make_response(FIRST_DAY, "all", body, http_status=status)
        for status, body in expected_reasons
    ]
    validated_df = validate_responses(table(spark, RESPONSES, responses))
    assert {
        (row.http_status, row.body): row.reason for row in validated_df.collect()
    } == expected_reasons


def test_parses_custom_records_path_and_preserves_unknown_fields(spark):
    body = json.dumps(
        {
            "answer": {
                "chart": {
                    "films": [{"movieCd": "007", "audiCnt": " 7 ", "showCnt": "3"}]
                }
            }
        }
    )
    validated_df = validate_responses(
        table(spark, RESPONSES, [make_response(FIRST_DAY, "nation_F", body)]),
        "answer.chart.films",
    )
    (row,) = to_landed_chart(latest_usable_responses(validated_df)).collect()
    assert (row.slice_name, row.rep_nation_cd, row.multi_movie_yn) == (
        "nation_F",
        "F",
        None,
    )
    assert (row.movie_cd, row.audi_cnt, row.rnum, row.extra_members) == (
        "007",
        7,
        None,
        {"showCnt": "3"},
    )


def test_detects_unknown_fields_alongside_null_and_missing_fields(spark):
    records = [
        {"movieCd": "A"},
        {"movieCd": None},
        {},
        None,
        {"movieCd": None, "note": "x"},
        {"note": None},
    ]
    validated_df = validate_responses(
        table(
            spark,
            RESPONSES,
            [make_response(FIRST_DAY, "all", make_response_body(records))],
        )
    )
    extra_fields = [
        row.extra_members
        for row in to_landed_chart(latest_usable_responses(validated_df)).collect()
    ]
    assert extra_fields == [{}, {}, {}, None, {"note": "x"}, {"note": None}]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a1 ,"\n\r\\#봄', max_size=5), min_size=2, max_size=4),
        max_size=30,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_writer_output_round_trips(spark, records, quoting, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(records)
    parsed_df = split_records(
        table(
            spark, DELIVERIES, [make_delivery("2025-03-11", "a.csv", buffer.getvalue())]
        )
    )
    actual = (
        parsed_df.filter("record IS NOT NULL")
        .orderBy("record_no")
        .select("accepted", "id", "name", "value")
        .collect()
    )
    assert actual == [
        (
            (True, *(field or None for field in fields))
            if len(fields) == 3
            else (False, None, None, None)
        )
        for fields in records
    ]


def test_large_fields_and_files_are_not_truncated(spark):
    long_name = 'a""\n,' * 100_000
    csv_text = f'1,"{long_name}",1\n' + "2,b,2\n" * 50_000
    records_df = current_records(
        table(spark, DELIVERIES, [make_delivery("2025-03-11", "a.csv", csv_text)])
    )
    assert to_multiset(records_df, "name") == {
        (long_name.replace('""', '"'),): 1,
        ("b",): 50_000,
    }


def test_delivery_columns_are_mapped_by_header(spark):
    reordered = make_delivery(
        "2025-03-11", "a.csv", "", csv_text='value,id,name\r\n10,1,"a\r\nb"\r\n'
    )
    assert to_multiset(
        current_records(table(spark, DELIVERIES, [reordered])), "id", "name", "value"
    ) == {(1, "a\r\nb", 10): 1}


def test_csv_files_and_deliveries_parse_to_the_same_records(spark, tmp_path):
    edge_case_csv = 'id,name,value\r\n1,"a\r\nb",10\r\n\r\n2," ""q"",\\",\r\n,"",x\r\n3, NA ,1\r\nshort,1\r\n4,a,1,'
    for hour, text in {
        "00": edge_case_csv,
        "01": "",
        "02": "name,id,value\nmoved,2,20\n",
    }.items():
        (tmp_path / "2025/03/11" / hour).mkdir(parents=True)
        (tmp_path / "2025/03/11" / hour / "data.csv").write_bytes(
            text.encode("utf-8-sig") if text else b""
        )
    deliveries = [
        make_delivery(
            "2025-03-10 15:00", "data.csv", "", csv_text=edge_case_csv.replace("\r", "")
        )
    ]
    columns = "interval_start", "accepted", "id", "name", "value"
    csv_df = read_hourly_csv(spark, str(tmp_path), ["2025031100", "2025031101"])
    assert to_multiset(csv_df, *columns) == to_multiset(
        split_records(table(spark, DELIVERIES, deliveries)), *columns
    ) + Counter(
        (at(hour), None, None, None, None)
        for hour in ("2025-03-10 15:00", "2025-03-10 16:00")
    )
    with pytest.raises(Exception, match="header"):
        read_hourly_csv(spark, str(tmp_path)).collect()


def test_dump_lines_are_ingested_or_quarantined_and_rerun_overwrites_its_day(
    spark, tmp_path
):
    files = {
        "hour=2024030123/a.txt": b'qaa NULL 1 10\nqaa NULL 1 10\n\nqaa "x\t 2 20\nqaa short 1\n',
        "hour=2024030200/b.txt.gz": gzip.compress(b"qab y 3 30\n"),
    }
    for name, content in files.items():
        (tmp_path / "dumps" / name).parent.mkdir(parents=True)
        (tmp_path / "dumps" / name).write_bytes(content)
    dumps_dir = str(tmp_path / "dumps")
    output_dir = str(tmp_path / "out")
    views, _ = ingest_dumps(
        spark, dumps_dir, output_dir, day_range("2024-03-01", "2024-03-05")
    )
    second_day_files = list_data_files(f"{views.root}/dt=20240302")
    views, malformed = ingest_dumps(
        spark, dumps_dir, output_dir, day_range("2024-03-01")
    )

    assert to_multiset(views.read(), "dt", "dump_hour", "title", "views") == {
        ("20240301", at("2024-03-01 23:00"), "NULL", 1): 2,
        ("20240301", at("2024-03-01 23:00"), '"x\t', 2): 1,
        ("20240302", at("2024-03-02 00:00"), "y", 3): 1,
    }
    assert to_multiset(malformed.read(), "file_name", "raw_line") == Counter(
        [("a.txt", ""), ("a.txt", "qaa short 1")]
    )
    assert list_data_files(f"{views.root}/dt=20240302") == second_day_files


@pytest.mark.parametrize(("bytes_per_task", "shuffled"), [("1g", True), ("1k", False)])
def test_compacts_small_dumps_and_converts_large_dumps_without_shuffle(
    spark, tmp_path, bytes_per_task, shuffled
):
    for hour in hour_range("2024030100", "2024030200"):
        (tmp_path / f"dumps/hour={hour}").mkdir(parents=True)
        (tmp_path / f"dumps/hour={hour}/a.txt").write_text("qaa x 1 2\n" * 100)
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.minPartitionNum": "2",
    }
    with using_settings(spark, partition_conf):
        views, _ = ingest_dumps(
            spark, str(tmp_path / "dumps"), str(tmp_path / "out"), ["20240301"]
        )
    assert views.read().count() == 2400
    assert len(list_data_files(views.root)) == (1 if shuffled else 24)


def test_reads_mixed_partition_layouts_as_one_chart(spark, tmp_path):
    raw_df = table(spark, RAW_CHART, TWO_DAYS)
    root = tmp_path / "mixed"
    write_mixed_layout(raw_df, str(root))
    assert {"multiMovieYn=Y", "repNationCd=F"} < {
        path.name for path in (root / f"dt={FIRST_DAY}").iterdir()
    }
    assert to_multiset(read_mixed_layout(spark, str(root))) == to_multiset(raw_df)
    assert to_multiset(
        read_mixed_layout(spark, str(root), [SECOND_DAY, "20240103"])
    ) == to_multiset(raw_df.filter(raw_df.dt == SECOND_DAY))
    assert read_mixed_layout(spark, str(root), ["20240103"]).isEmpty()
    assert read_mixed_layout(spark, str(root), []).isEmpty()
    with pytest.raises(FileExistsError):
        write_mixed_layout(raw_df, str(root))
