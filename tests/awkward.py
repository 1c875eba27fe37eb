"""Edge-case rows added to the generated tables. All of the data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    HEADER_LINE,
    csv_text,
    make_event,
    numbered,
    record,
    make_record_fields,
    review,
)

EDGE_CASE_PLAYTIMES = (
    *(
        "0",
        "-0",
        "-0.0",
        "1e-400",
        ".5",
        "5.",
        "+.5e1",
        " 75.0 ",
        "0120",
        "59.99999999999999",
        "60",
        "600",
        "6000",
    ),
    *(
        "1023.9999999999999",
        "1024",
        "6e10",
        "60000000001",
        "9223372036854775808",
        "-9223372036854775808",
        "1e30",
    ),
    *(
        "-0.5",
        "-1",
        "-59",
        "-60",
        "60d",
        "0x1p4",
        "\t5",
        "5\n",
        "1_000",
        "５",
        ".",
        "e5",
        "NaN",
        "1e400",
        "",
        None,
    ),
)
EDGE_CASE_FLAGS = ("true", "TRUE", " True", "False ", "1", "", None)
EDGE_CASE_BODIES = (
    *(
        'say ""hi""',
        '"',
        '""',
        ",",
        '","',
        "ends with a comma,\nand,",
        "back\\slash\\",
        '\\"',
        "  padded  ",
        "#",
    ),
    *(
        "\n",
        "\n\n\n",
        "a\r\nb",
        "lone\rreturn",
        "ends in\r",
        "nul\x00byte",
        "\ufeffmark",
        "x\uffffy",
        "\u2028",
        "🎮",
    ),
    f"quoting a record:\n{record(9, recommends=False)}\nthat was it",
    f"quoting the header:\n{HEADER_LINE}\n",
    "one, two\nthree, four, five, six, seven, eight",
    "\n".join(f"line {number}" for number in range(120)),
)


def make_edge_case_reviews() -> list[dict]:
    day = datetime(2020, 2, 29, 23, 59, 59, 999999)
    rows = [
        review(free, free, minutes, created_at=day)
        for free, minutes in product((True, False), EDGE_CASE_PLAYTIMES)
    ]
    for flag in EDGE_CASE_FLAGS:
        rows += [
            review(free=flag),
            review(recommends=flag),
            review(store_purchase=flag, early_access=flag),
        ]
    rows += [
        review(lang=lang, author_id=5)
        for lang in ("EN", " en ", "", " ", None, "\ten", "Ü", "unknown", "all")
    ]
    # A game with no paid reviews, one with no free reviews, and one whose nearest paid neighbours are tied.
    rows += [
        review(True, app_id=2),
        review(False, app_id=3),
        review(True, minutes=20, app_id=-4),
    ]
    rows += [
        review(False, recommends, minutes, app_id=-4)
        for minutes, recommends in product((30, 10), (False, True))
    ]
    # Review versions with tied timestamps, null timestamps, or an invalid update that removes the review.
    rows += [
        review(recommends=recommends, review_id=7, updated_at=day)
        for recommends in (True, False, True)
    ]
    rows += [
        review(review_id=8, updated_at=day),
        review(review_id=8),
        review(review_id=9),
        review(None, review_id=9),
    ]
    rows += [review(created_at=datetime(2020, 1, day)) for day in (1, 30, 31)]
    rows += [
        review(created_at=datetime(2019, 12, 31, 23)),
        review(True, created_at=datetime(1969, 12, 31, 23)),
    ]
    return [
        *numbered(rows[:40], start=-1000),
        *numbered(rows[40:], start=2**62, step=1),
    ]


def make_edge_case_exports() -> dict[int, list[str]]:
    """Return the raw records of each export file, excluding the header, keyed by file id."""
    fields = make_record_fields()
    return {
        -7: [
            record(seq, body, free=seq % 3 == 0)
            for seq, body in enumerate(EDGE_CASE_BODIES)
        ],
        8: [record(minutes=minutes) for minutes in EDGE_CASE_PLAYTIMES],
        9: [
            *("", " ", '""', "," * 22, HEADER_LINE, "# a log line", ""),
            csv_text(fields, csv.QUOTE_ALL),
            csv_text(fields[:-1]),
            csv_text([*fields, ""]),
            csv_text([*make_record_fields(minutes=-0.5), "a\nb"]),
            record(app_name="two\nfields", body="that both\nspan lines"),
            csv_text(fields[:-1]) + ',"cut in the last field',
        ],
        2**40: ['1,2,"never closed', "", record()],
        11: ["", ""],
        12: [record()] * 99 + [record(body="over\nthe\ncut")],
        13: [record()] * 100,
    }


def make_edge_case_export_lines() -> list[dict]:
    """Build export lines whose line ids are sparse and interleaved across files."""
    return [
        {
            "file_id": file_id,
            "line_id": 10**6 + 1000 * line_index**2 + file_index,
            "line_text": line,
        }
        for file_index, (file_id, records) in enumerate(
            make_edge_case_exports().items()
        )
        for line_index, line in enumerate(
            "\n".join([HEADER_LINE, *records]).split("\n")
        )
    ]


def make_edge_case_events() -> list[dict]:
    tied_with_export = {"updated_at": datetime(2020, 2, 29, 23, 59, 59, 999999)}
    events = [
        make_event(-1, 7, recommends=False, **tied_with_export),
        make_event(-2, 9, None, 2, free=True),
        make_event(10**6, 20, 3, 3),
        make_event(10**6 + 1, 20, 2, 4, recommends=False),
        make_event(10**6 + 2, 20, 3, 5, app_id=2, free=True),
        make_event(10**6 + 3, 21, 1, 1, app_id=3),
        make_event(10**6 + 4, 21, 2, 2, app_id=3, minutes=-1),
        make_event(10**6 + 5, 22, received_day=2, updated_at=datetime(2021, 1, 1, 12)),
        make_event(
            10**6 + 6,
            23,
            received_day=2,
            updated_at=datetime(2021, 1, 1, 11, 59, 59, 999999),
        ),
        make_event(
            10**6 + 7,
            24,
            updated_at=datetime(2021, 3, 13, 12),
            received_at=datetime(2021, 3, 14, 12, 30),
        ),
        make_event(
            10**6 + 8,
            25,
            recommends=None,
            received_at=datetime(2021, 3, 31, 23, 59, 59),
        ),
    ]
    return events + events[2:5] * 2


def make_edge_case_study_counts() -> list[dict]:
    large_count = 4 * 10**9
    free_and_paid_counts = [
        ((1, 32), (1, 20000)),
        ((201, 800), (1, 4)),
        ((large_count - 1, 2 * large_count), (large_count, 2 * large_count)),
        (
            (3 * large_count, 4 * large_count),
            (3 * large_count + 3, 4 * large_count + 4),
        ),
        ((large_count, large_count), (0, large_count)),
        ((0, 0), (3, 7)),
        ((5, 5), (7, 7)),
        ((9, 8), (-1, 4)),
        ((None, 3), (2, None)),
    ]
    rows = [
        {
            "study_id": -study,
            "band": band,
            "received_for_free": flag,
            "positive": positive,
            "total": total,
        }
        for study, channel_counts in enumerate(free_and_paid_counts, start=1)
        for band in ("1_under1h", "4_over100h", "AGGREGATE")
        for flag, (positive, total) in zip(
            ("True", "False"), channel_counts, strict=True
        )
    ]
    return [
        {"count_id": -row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def make_edge_case_games() -> list[dict]:
    return [
        {
            "app_id": 1,
            "app_name": "Twin",
            "genres": ["Puzzle", None, "PUZZLE"],
            "release_date": date(2020, 1, 1),
        },
        {"app_id": 2, "app_name": "Twin", "genres": [None]},
        {"app_id": 3, "genres": ["Unknown", ""]},
    ]


def make_edge_case_line_items() -> list[dict]:
    numbers = (None, float("nan"), float("inf"), -1.0, 0.0, 10.0, 25.0)
    return [
        {
            "l_orderkey": 0,
            "l_returnflag": flag,
            "l_discount": discount,
            "l_quantity": quantity,
        }
        for flag, discount, quantity in product(("R", "r", None), numbers, numbers)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    edge_cases_by_table = {
        "raw_reviews": make_edge_case_reviews(),
        "export_lines": make_edge_case_export_lines(),
        "review_feed": make_edge_case_events(),
        "study_counts": make_edge_case_study_counts(),
        "games": make_edge_case_games(),
        "lineitem": make_edge_case_line_items(),
    }
    for name, edge_case_rows in edge_cases_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        rows = source_table.to_pylist() + edge_case_rows
        random.Random(0).shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], source_table.schema),
                table_dir / f"part-{part}.parquet",
            )
