"""A small set of all input tables with as many odd rows as possible. The broken text is made up for the tests."""

import random
from datetime import date, timedelta
from pathlib import Path

from marquee.functions.slices import SLICES
from marquee.periods import day_range
from marquee.sources.tables import TABLES
from tests.rows import (
    TWO_DAYS,
    make_complete_responses,
    at,
    make_step_attempt,
    make_response_body,
    make_delivery,
    make_dump_line,
    make_chart_row,
    make_marker,
    make_webhook_attempt,
    make_response,
    write_parquet_file,
)

_MOVIE_CODES = [
    None,
    "",
    " ",
    "00000001",
    "00000001 ",
    "0000000a",
    "0000000A",
    "00000002",
    "00000003",
    "99999999",
]
# Includes a title in composed and decomposed Unicode forms, and two whose code point and UTF-16 sort orders differ.
_TITLES = [
    None,
    "",
    " ",
    "Café",
    " CAFE\u0301 ",
    "Big Film",
    '"봄"',
    "～",
    "\U0001f3ac",
    "long " * 200,
]
_METRIC_VALUES = [None, -5, 0, 0, 7, 7, 7, 70, 9, 100, 3_000_000_000]
_RELEASE_DATES = [
    None,
    date(1500, 1, 1),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 3, 5),
]
_DAYS = [
    "20231231",
    *day_range("2024-02-26", "2024-03-09"),
    "20240331",
    "20240401",
    "20241231",
    "20250101",
]


def _make_chart_rows(rng: random.Random) -> list[dict]:
    rows = [
        make_chart_row(
            rng.choice(_DAYS),
            rng.choice(SLICES).name,
            rng.choice(_MOVIE_CODES),
            rng.choice(_METRIC_VALUES),
            movie_nm=rng.choice(_TITLES),
            open_dt=rng.choice(_RELEASE_DATES),
            sales_amt=rng.choice(_METRIC_VALUES),
            scrn_cnt=rng.choice([None, 0, 3]),
            sales_share=rng.choice([None, 12.5]),
        )
        for _ in range(260)
    ]
    return [
        *TWO_DAYS,
        *rows,
        *rows[:12],
        *[make_chart_row("20240301", "all", "99999999", 7)] * 120,
        make_chart_row(
            "20240302", "all", "00000002", 1, multi_movie_yn="Y", rep_nation_cd="F"
        ),
        make_chart_row("20240302", "multi_Y", "00000003", 1, multi_movie_yn=None),
        make_chart_row("20240615", "all", None, None),
        make_chart_row("20240715", "nation_K", "00000004", 5, sales_amt=5),
        make_chart_row("20240715", "all", "00000005", -5, sales_amt=-5),
        make_chart_row("20240815", "multi_N", "00000006", None),
    ]


def _make_responses() -> list[dict]:
    values = [
        "",
        "-",
        " 7 ",
        "1,200",
        "+3",
        "-0",
        "1e3",
        "2.50",
        ".5",
        "7\n",
        "٣",
        "3000000000",
        "9" * 20,
        None,
    ]
    dates = [
        "2024-02-29",
        " 2024-03-01 ",
        "2023-02-29",
        "2024-3-1",
        "20240301",
        "2024-03-01T00",
        "1582-10-10",
        " ",
    ]
    fields = (
        "rnum",
        "rank",
        "rankInten",
        "salesAmt",
        "salesShare",
        "audiCnt",
        "scrnCnt",
        "movieCd",
    )
    records = [
        *(dict.fromkeys(fields, value) for value in values),
        *(
            {"movieCd": "00000001", "openDt": day, "MovieNm": "other case", "a.b": " "}
            for day in dates
        ),
        *({"movieCd": "00000002", "movieNm": title} for title in _TITLES),
        {},
    ]
    valid_body = make_response_body(records[:2])
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        valid_body[:-1],
        valid_body + "x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    wrong_schema_bodies = [
        '{"fault":"quota"}',
        '{"result":null}',
        '{"result":{"rows":{}}}',
        '{"result":{"rows":"none"}}',
    ]
    return [
        *make_complete_responses(TWO_DAYS),
        *make_complete_responses(
            [], days=["20240229", "20240301", "20240302", "20240303", "20250101"]
        ),
        *make_complete_responses([], days=["20240304"])[:4],
        make_response("20240301", "all", make_response_body(records), page=1),
        make_response("20240301", "multi_Y", make_response_body(records[::2]), page=1),
        make_response("20240301", "multi_Y", make_response_body(records[1::2]), page=1),
        make_response(
            "20240301", "multi_Y", valid_body, minute=5, page=1, http_status=503
        ),
        make_response("20240301", "nation_F", None, page=1, http_status=None),
        make_response(
            "20240301", "nation_F", f"\n {valid_body} \r\n", minute=1, page=1
        ),
        make_response("20250101", "all", valid_body, minute=1),
        *(
            make_response("20240302", "all", body, page=page)
            for page, body in enumerate(
                [*malformed_bodies, *wrong_schema_bodies, valid_body], 1
            )
        ),
        *(
            make_response("20240303", "all", body, minute, page=1)
            for minute, body in enumerate(["<html>", "", valid_body])
        ),
    ]


def _make_labels() -> list[dict]:
    label_rows = [
        ("", "Y", None),
        ("00000001", None, "K"),
        ("00000002", "Y", "K"),
        ("C", None, None),
        ("never", "N", "F"),
    ]
    return [
        dict(zip(TABLES["movie_labels"].names, row, strict=True)) for row in label_rows
    ]


def _make_markers() -> list[dict]:
    def make_next_day_marker(day: str, time_of_day: str = "10:20") -> dict:
        return make_marker(
            day, f"{date.fromisoformat(day) + timedelta(days=1)} {time_of_day}"
        )

    return [
        *(
            make_next_day_marker(day)
            for day in ["20240102", "20240615", "20240620", *_DAYS[4::2], "20250101"]
        ),
        *(make_marker(day) for day in ["20240101", "20240101", "20240102", *_DAYS[:3]]),
        make_next_day_marker("20240301", "11:10"),
        make_next_day_marker("20240303", "11:10:00.000001"),
        make_marker("20240102", "2024-06-01", "enrich"),
        make_marker("20240301", dataset="enrich"),
        make_marker("20240715", dataset="enrich"),
        make_marker("20240815", dataset="Merge"),
    ]


def _make_dump_lines(rng: random.Random) -> list[dict]:
    titles = [
        "Big_Film",
        "Café",
        "NULL",
        '"',
        "a\\b",
        "%20",
        "a\tb",
        "～",
        "\U0001f3ac",
        " ",
        "x",
        "y",
    ]
    hours = [
        f"{date.fromisoformat(day)} {hour}"
        for day in _DAYS[4:-2]
        for hour in ("00:00", "23:00")
    ]
    malformed = [
        "",
        " ",
        "qaa x 1",
        "qaa x 1 2 3",
        "qaa  1 2",
        "qaa x -1 2",
        "qaa x 1 2 ",
        "qaa x 1234567890123 2",
    ]
    lines = [
        make_dump_line(
            rng.choice(hours),
            f"{rng.choice(['qaa', 'qaa', 'qaa.m'])} {rng.choice(titles)} {views} 0010",
        )
        for views in rng.choices([0, 1, 1, 20, 100], k=500)
    ]
    return [
        *lines,
        *lines[:20],
        *(
            make_dump_line(hour, line, "other.txt")
            for line in malformed
            for hour in ("2024-02-28 05:00", hours[3])
        ),
        make_dump_line("2024-03-08 01:00", "qab only 0 0"),
        make_dump_line("2024-03-08 01:00", "qaa burst 999999999999 999999999999"),
    ]


def _make_deliveries() -> list[dict]:
    edge_case_csv = (
        '1,"a,b",10\r\n\r\n2,"line\nbreak",-0\n3,"say ""hi""",+1\n4,back\\,1.5\n,,\n5,NA,\n"6","","7"\n'
        "7, padded ,1e3\n \nshort,1\n8,x,1,\n1,again,20\n1234567890123456789,x,-999999999999999999"
    )
    return [
        make_delivery("2025-03-31 14:00", "a.csv", edge_case_csv),
        make_delivery("2025-03-31 14:00", "b.csv", "1,replaced,1\n", minute=1),
        make_delivery("2025-03-31 14:00", "b.csv", "1,tied,2\n9,x,3\n", minute=1),
        make_delivery("2025-03-31 14:00", "b.csv", "1,older,4\n"),
        make_delivery(
            "2025-03-31 15:00",
            "a.csv",
            "",
            csv_text='\ufeffid,name,value\r\n9,,\r\n2,"x\r\n",1.0\r\n',
        ),
        make_delivery("2025-03-31 22:00", "a.csv", "3,gone,1\n"),
        make_delivery("2025-03-31 22:00", "a.csv", None, minute=2),
        make_delivery("2025-03-31 23:00", "a.csv", ""),
    ]


def _make_step_attempts(rng: random.Random) -> list[dict]:
    timestamps = [
        "2024-12-29 10:10",
        "2024-12-30 10:09:59.999999",
        "2024-12-31 14:00",
        "2024-12-31 15:00",
        "2025-01-01",
    ]
    rows = []
    for _ in range(90):
        outcome = rng.choice(
            [
                "success",
                "success",
                "success",
                "failed",
                "skipped",
                "running",
                "SUCCESS",
                None,
            ]
        )
        started_at = (
            at("2025-03-10 09:50") + timedelta(minutes=10 * rng.randrange(6))
            if outcome
            else None
        )
        ended_at = (
            started_at + timedelta(minutes=rng.choice([0, 10, 200]))
            if started_at and outcome != "running"
            else None
        )
        rows.append(
            make_step_attempt(
                rng.choice(["load", 'ETL "봄" 100%s']),
                rng.choice(["fetch", "a\\b"]),
                rng.choice(timestamps),
                outcome,
                team=rng.choice([None, None, "～", "\U0001f3ac"]),
                cadence=rng.choice(["hourly", "daily"]),
                try_number=rng.choice([1, 2]),
                started_at=started_at,
                ended_at=ended_at,
            )
        )
    return rows + rows[:10]


def _make_webhook_attempts(rng: random.Random) -> list[dict]:
    return [
        make_webhook_attempt(
            rng.choice(["load", "load", "Load", 'ETL "봄" 100%s']),
            rng.choice(["fetch", "fetch", "a\\b"]),
            rng.choice(
                [
                    "2024-12-29 10:00",
                    "2024-12-31 14:00",
                    "2024-12-31 15:00",
                    "2025-02-01",
                ]
            ),
            rng.randrange(3),
            rng.choice([204, 200, 429, 429, 500, None]),
            body=rng.choice([None, "", " sign in\n"]),
        )
        for _ in range(90)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write each table to ``output_dir`` as ``<name>.parquet``."""
    rng = random.Random(seed)
    tables = {
        "chart_raw": _make_chart_rows(rng),
        "chart_responses": _make_responses(),
        "movie_labels": _make_labels(),
        "done_markers": _make_markers(),
        "wiki_lines": _make_dump_lines(rng),
        "hourly_files": _make_deliveries(),
        "task_runs": _make_step_attempts(rng),
        "webhook_responses": _make_webhook_attempts(random.Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet_file(output_dir / f"{name}.parquet", TABLES[name], rows)
