"""Build small test tables covering edge cases that real data may contain. All injected values are synthetic."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")

STRINGS = [
    *[
        "",
        " ",
        "  padded ",
        "NA",
        "null",
        "MISSING",
        "Group#10",
        "Group#2",
        "Zebra",
        "apple",
        "${env:HOME}",
        "it's",
    ],
    *['say "hi", twice', '"', "back\\slash\\", '\\"', "#comment", "`tick`"],
    *["two\nlines", "dos\r\nline", "bare\rreturn"],
    *["\uff5e", "\U0001f4b3", "e\u0301", "\u00e9", "\ufeffmark"],
]

TEXTS = [
    *[
        "Visit HTTPS://a.b/c NOW!",
        "Café № 5, a_b ½",
        "seehttp://glued.example x",
        "http alone",
        "ht.tp://broken",
    ],
    *["tabs\tand\u00a0odd\u2003spaces\x1c\x85", "!!!", "word " * 3000 + "finale"],
]

TIMES = [
    *[
        "2024-03-10 02:30:00",
        "2024-11-03T01:30:00",
        "02/29/2024",
        "02/30/2024",
        "2023-02-29",
        "2024",
        "",
        "2024-1-5",
    ],
    *[
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "٢٠٢٤-01-05",
    ],
]

CSV_RECORDS = [
    *[
        "1,2,3,4,5,6,7,x,1,",
        "2,,,,,,,,,,z",
        ",,,",
        '"3","1e3","+4",,,,.5,"a,""b""\nc"',
        "4, 5",
        "5,1,3000000000",
    ],
    *[
        "6,Infinity",
        "7,1d",
        '8,1,2,3,4,5,6,"",0',
        "9,1,2,3,4,5,6,ends\\,1",
        '10,1,2,3,4,5,6,"a\r\nb",1',
        "11,1,2.0",
    ],
]

JSON_RECORDS = [
    *[
        '{"application_id": 1, "age": "30"}',
        '{"application_id": 2, "age": 30.5}',
        '{"application_id": 3} x',
        "{}",
    ],
    *[
        '[{"application_id": 4}]',
        "null",
        "17",
        '{"application_id": 5, "remark": "NA", "other": [1]}',
        "{'age': 6}",
    ],
    *[
        '{"application_id": 7, "limit_bal": true}',
        '{"application_id": 8}{"application_id": 9}',
        ' {"remark": ""} ',
    ],
]


def _inject_values(
    rows: list[dict], column: str, values: list, rng: np.random.Generator
) -> None:
    for row_index, value in zip(rng.permutation(len(rows)), values):
        rows[row_index][column] = value


def _set_constant_columns(rows: list[dict], **values) -> None:
    for row in rows:
        row.update(values)


def _add_duplicates(rows: list[dict]) -> list[dict]:
    """Duplicate a few rows, and add skew by repeating one row until it makes up about a third of the table."""
    return rows + rows[5:25] + [rows[3]] * (len(rows) // 2)


def _add_payment_edge_cases(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    rows = list({row["txn_id"]: row for row in rows}.values())
    for column in ("category", "terminal", "memo"):
        _inject_values(rows, column, STRINGS, rng)
    _inject_values(
        rows,
        "txn_time",
        [
            datetime(2024, 3, 10, 2, 30, 0, 1),
            datetime(1969, 12, 31, 23, 59, 59, 999999),
        ],
        rng,
    )
    _inject_values(rows, "balance", [NAN, -0.0, 0.0, 1e-300, None], rng)
    _inject_values(rows, "feed_version", [None] * 5, rng)
    _set_constant_columns(rows[::3], merchant_id=7)
    rows.append(
        dict.fromkeys(rows[0])
        | {"txn_id": 3, "account_id": 1, "received_at": datetime(2024, 1, 1)}
    )
    return _add_duplicates(rows)


def _add_account_edge_cases(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    _set_constant_columns(rows, pay_amt6=None, pay_amt5=0.1)
    _inject_values(rows, "pay_amt5", [None, NAN], rng)
    _inject_values(rows, "limit_bal", [0.0, NAN], rng)
    return [*rows, dict.fromkeys(rows[0]) | {"account_id": -5}]


def _add_sample_edge_cases(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    _set_constant_columns(rows, feature_6=None, feature_8=0.1, feature_9=NAN)
    _inject_values(rows, "feature_8", [None] * 4, rng)
    _inject_values(rows, "feature_9", [1.0, 2.0, 4.0], rng)
    _inject_values(
        rows, "feature_2", rng.integers(-2, 3, len(rows)).astype(float).tolist(), rng
    )
    near_duplicates = [
        rows[7] | {"sample_id": -i, "feature_1": None} for i in range(1, len(rows) // 2)
    ]
    return [*rows, *near_duplicates, dict.fromkeys(rows[0]) | {"sample_id": 10**12}]


def _notes(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    _inject_values(rows, "text", TEXTS + STRINGS, rng)
    _inject_values(rows, "resolved", TIMES, rng)
    _inject_values(rows, "opened", TIMES[:3], rng)
    return [*rows, dict.fromkeys(rows[0]) | {"note_id": 1}]


def _add_score_edge_cases(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    rows = list({row["score_id"]: row for row in rows}.values())
    _set_constant_columns(rows[::3], account_id=rows[1]["account_id"])
    _inject_values(rows, "probability", [0.0, 0.5, 0.5, 1.0, NAN, None], rng)
    _inject_values(rows, "model_name", ["rarely used"], rng)
    return _add_duplicates(rows)


def _add_upload_edge_cases(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    header = next(row["raw_text"] for row in rows if row["record_no"] == 0)
    files = {
        "_odd name+1%.CsV": [header, *CSV_RECORDS],
        "only header.csv": [header],
        "a[1].json": [None, *JSON_RECORDS],
    }
    records = [
        (name, record_no, text)
        for name, texts in files.items()
        for record_no, text in enumerate(texts)
        if text
    ]
    return rows + [
        dict(record_id=-i - 1, file_name=n, record_no=r, raw_text=t)
        for i, (n, r, t) in enumerate(records)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    transforms = {
        "card_accounts": _add_account_edge_cases,
        "card_transactions": _add_payment_edge_cases,
        "incoming_transactions": _add_payment_edge_cases,
        "feature_samples": _add_sample_edge_cases,
        "case_notes": _notes,
        "score_log": _add_score_edge_cases,
        "upload_records": _add_upload_edge_cases,
    }
    rng = np.random.default_rng(0)
    for name in [*transforms, "reason_log", "saved_models", "saved_trees"]:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in transforms:
            table = pa.Table.from_pylist(
                transforms[name](table.to_pylist(), rng), table.schema
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), target_dir / f"{name}.parquet"
        )
