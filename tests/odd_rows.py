"""Build a dataset with the edge-case rows that the jobs must handle.

All data here, including the malformed JSON, is synthetic. IDs are well outside the range used by
the base dataset to avoid collisions.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from raincheck import schemas
from raincheck.weather import FEATURE_VALUE_COLUMNS, KNOWN_CODES
from tests import builders as make
from tests.builders import at, body, event, item

NAN, INFINITY = float("nan"), float("inf")
SPECIAL_CHARS_TEXT = 'it\'s "odd",\r\n\\ ☂ 비'


def _responses() -> list[dict]:
    valid_body = body([item(day="20250309", time="0200")])
    dates = ("20250230", "2025039", "20250309 ", "２０２５０３０９", None, 20250309)
    payloads = [
        *(None, "", " ", "null", "7", "[]", "{}", '{"response": []}', "<error/>"),
        *(
            valid_body[:-1],
            valid_body + "}",
            valid_body + valid_body,
            valid_body.replace('"', "'"),
            valid_body.replace("}]", "},]"),
        ),
        *(body([]), body(""), body(item()), body([7, "text", None, [], {}, item()])),
        body([item(day=day) for day in dates], totalCount="many"),
        body([item(time=time) for time in ("200", "", None, "02000")], totalCount="12"),
        body(
            [item(None, None, note=SPECIAL_CHARS_TEXT), item(value=1.5, nx=None)]
        ).replace(", ", ",\n"),
    ]
    request_fields = {"requested_at": at(8, 17, 10), "nx": 901}
    rows = [
        make.response(n, payload, **request_fields)
        for n, payload in enumerate(payloads, 1)
    ]
    attempts = (
        (1, 1, 503),
        (1, 4, 502),
        (2, 2, 500),
        (3, 1, 404),
        (4, 1, 200),
        (4, 1, None),
    )
    rows += [
        make.response(
            n,
            valid_body,
            **request_fields,
            fetch_id=100 + fetch,
            attempt=attempt,
            http_status=status,
        )
        for n, (fetch, attempt, status) in enumerate(attempts, 100)
    ]
    return rows + make.hourly_responses(
        200, (at(9, hour) for hour in (0, 1, 2, 4)), nx=902
    )


def _staging() -> list[dict]:
    values = (
        " 7 ",
        "07.0",
        "+.5e1",
        "2.675",
        "-2.675",
        "99999999.994",
        "99999999.995",
        "1e400",
    )
    values += (
        "1e-30",
        "NaN",
        "3,5",
        "1.5mm",
        "0x10",
        "1.5f",
        "٣",
        "7\n",
        "",
        None,
        2.5,
        True,
        [1],
    )
    times = (
        "0",
        "30",
        "900",
        "2359",
        "2400",
        "0960",
        " 900",
        "09:00",
        "00900",
        "９００",
        "",
        None,
    )
    valid_json = json.dumps(item())
    payloads = (
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        valid_json.replace('"', "'"),
    )
    variants = [
        *({"value": value} for value in values),
        *({"base_time": time, "category": "REH"} for time in times),
        *({"category": code} for code in ("t1h", "T1H ", "FOG", "", None, "VVV")),
        *(
            {"raw_json": payload}
            for payload in (
                *payloads,
                SPECIAL_CHARS_TEXT,
                json.dumps(item("WSD", note=SPECIAL_CHARS_TEXT)),
            )
        ),
        *(
            {column: None}
            for column in ("nx", "ny", "base_date", "load_timestamp", "processed")
        ),
        {
            "base_date": date(2025, 3, 9),
            "base_time": "230",
            "load_timestamp": at(9, 2, 30),
        },
        {
            "base_date": date(2024, 2, 29),
            "load_timestamp": datetime(2024, 2, 28, 1, 2, 3, 456),
        },
        *(
            {
                "nx": 903,
                "base_date": date(2025, 3, 9),
                "base_time": time,
                "processed": processed,
            }
            for time, processed in product(("100", "0200", "0500"), (True, False))
        ),
    ]
    return [
        make.staged(n, **{"nx": 901, **variant})
        for n, variant in enumerate(variants, 1)
    ]


def _sites() -> list[tuple]:
    return [
        (1, None, None, None, 901, 1),
        (2, "007", "Listed second", "Pier", 901, 1),
        (3, "008", "O'Harë, ", SPECIAL_CHARS_TEXT, 902, 1),
        (4, "009", "Nowhere", None, None, 1),
        (5, None, "Dawn", None, 903, 1),
    ]


def _star() -> dict[schemas.TableSpec, list[tuple]]:
    effective_date = date(2025, 1, 1)
    dates = [
        (n, date(2025, 3, n - 900), 2025, 3, n - 900, None, None) for n in (908, 909)
    ]
    time_strings = ("2200", "100", "0200", "0230", "0300", "2460", "0100")
    times = [(n, text, None) for n, text in enumerate(time_strings, 900)]
    inactive_fields = (None, None, effective_date, None, False)
    categories = [
        (n, code, *inactive_fields) for n, code in enumerate(KNOWN_CODES, 900)
    ]
    categories += [(908, "AAA", None, None, effective_date, None, True)]
    cities = ("Dawn", "dawn", "Dawn ", None, "Twice", "Shared", "Shared")
    locations = [
        (
            n,
            n,
            1,
            None if n % 2 else f"0{n}",
            city,
            None,
            effective_date,
            None,
            n != 904,
        )
        for n, city in enumerate(cities, 903)
    ]
    category_keys = range(900, 908)
    fact_keys = [
        *product([908], [900], [903, 906], category_keys),
        *product([909], [901, 903, 904, 905], [903], category_keys[1:]),
        *product([909], [902], [903, 904], range(900, 909)),
        *product([909], [902, 904], [905], [908]),
        *product([909], [901, 906], [907], category_keys),
        *product([909], [901, 904], [908], category_keys[4:]),
        *product([909], [901, 904], [909], category_keys[:4]),
        *(
            (999, 901, 903, 900),
            (909, 999, 903, 900),
            (909, 901, 999, 900),
            (909, 901, 903, 999),
        ),
    ]
    facts = [(*key, Decimal(n * 37 % 113 - 20) / 10) for n, key in enumerate(fact_keys)]
    return dict(zip(schemas.STAR_TABLES, (facts, dates, times, locations, categories)))


def _features() -> list[dict]:
    corrupted_rows = make.feature_rows("Dawn", 14, at(8, 20))
    invalid_overrides = (
        {"pty": None},
        {"t1h": INFINITY},
        {"delay_hours": NAN},
        {"delay_hours": -0.5},
    )
    for row, override in zip(corrupted_rows[2::3], invalid_overrides):
        row.update(override)
    corrupted_rows[-1].update(dict.fromkeys(FEATURE_VALUE_COLUMNS))
    sub_hourly_rows = make.feature_rows("Dawn ", 7, at(9))
    for n, row in enumerate(sub_hourly_rows):
        row.update(
            timestamp=at(9, 2) + n * timedelta(minutes=20, microseconds=250), rn1=-0.0
        )
    return [
        *corrupted_rows,
        *sub_hourly_rows,
        *make.feature_rows("", 1),
        *make.feature_rows(SPECIAL_CHARS_TEXT, 2),
    ]


def _requests() -> list[dict]:
    rows = make.feature_rows("Dawn", 3, at(9, 1))
    column_names = list(rows[0])
    valid_body = make.request_body(rows)
    row_overrides = [
        *(
            {"timestamp": text}
            for text in ("2025-02-30 00:00:00", "2025-03-09T02:00:00", None)
        ),
        *({"timestamp": text} for text in ("2025-3-9 2:00:00", "2025-03-09 24:00:00")),
        *({"wsd": value} for value in (None, "NaN", "calm", True, [1], " 1e1 ")),
        *({"city": "dawn"}, {"city": None}, {"delay_hours": -1}),
    ]
    payloads = [
        *(
            valid_body,
            None,
            "",
            "[]",
            valid_body[:-2],
            valid_body + ",",
            valid_body.replace("]]", "],]"),
        ),
        *(
            valid_body.replace("]]", f"], {last_row}]")
            for last_row in ("5", "null", "[]")
        ),
        *(
            make.request_body(rows, columns)
            for columns in (column_names[::-1], [*column_names, "more", "more"])
        ),
        *(
            make.request_body(rows, columns)
            for columns in (column_names[1:], [*column_names, "pty"])
        ),
        *(
            make.request_body([]),
            make.request_body(
                [*({**rows[2], **override} for override in row_overrides), *rows]
            ),
        ),
    ]
    requests = [
        make.request(n, payload, "Dawn") for n, payload in enumerate(payloads, 1)
    ]
    request_overrides = ({"city": None}, {"received_at": None}, {"content_type": None})
    request_overrides += (
        {"content_type": "Application/JSON"},
        {"received_at": at(1, 3)},
    )
    requests += [
        make.request(n, valid_body, **{"city": "Dawn", **override})
        for n, override in enumerate(request_overrides, 100)
    ]
    return requests + requests[:2]


def _events() -> list[dict]:
    entries = [
        *(
            event(1, "promote"),
            event(2, rmse=0.5),
            event(3, "promote"),
            event(4, "promote"),
        ),
        *(
            event(5, rmse=NAN),
            event(6, rmse=None),
            event(7, rmse=0.5001),
            event(8, run_id=None),
        ),
        *(
            event(9, artifact_uri=None),
            event(10, "Run"),
            event(11, "promote", event_time=at(2)),
        ),
        *(
            event(12, event_time=at(2)),
            event(13, run_id="run2"),
            event(14, event_time=at(1)),
        ),
    ]
    return [{**entry, "city": "Dawn"} for entry in entries] + [
        event(20, "promote", city="dawn")
    ]


def _uploads() -> list[dict]:
    stump = [make.split(), make.leaf(), make.leaf()]
    forests = (
        (2, [[]]),
        (2, [stump]),
        (7, [stump]),
        (12, [stump, None]),
        (13, [[*stump, None]]),
    )
    return [make.upload(n, *forest) for n, forest in enumerate(forests, -9)]


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> None:
    """Copy each table to its own directory in `target_dir` and add a file of edge-case rows."""
    edge_case_rows = {
        schemas.RESPONSES: _responses(),
        schemas.STAGING: _staging(),
        schemas.SITES: _sites(),
        schemas.HOLIDAYS: [(date(2025, 3, 9), None)],
        schemas.FEATURES: _features(),
        schemas.SCORING_REQUESTS: _requests(),
        schemas.TRACKING_LOG: _events(),
        schemas.SAVED_MODELS: _uploads(),
        **_star(),
    }
    for spec, rows in edge_case_rows.items():
        table_dir = target_dir / f"{spec.name}.parquet"
        table_dir.mkdir()
        pq.write_table(
            pq.read_table(source_dir / table_dir.name), table_dir / "usual.parquet"
        )
        pq.write_table(make.arrow_table(spec, rows), table_dir / "odd.parquet")
