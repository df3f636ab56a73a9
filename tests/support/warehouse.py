"""Small test warehouses. All rows are synthetic, and the data quality issues are intentional."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.defaults import CUTOFF
from holdfast.sources.schemas import WAREHOUSE_SCHEMAS

NAN, INF = float("nan"), float("inf")

WORDS = "cancel refund bill doctor pain clinic yoga run diet film travel news home guide".split()
ANCHOR_PHRASES = [
    ("lifestyle", "Film, travel"),
    ("risk", "cancel or REFUND"),
    ("fitness", "yoga run"),
    ("medical", "doctor"),
]
PAGES = [
    ("Home", "home guide"),
    ("Home ", "home guide"),
    ("home", "home guide"),
    ("Home", "another guide to news"),
    ("Cancel", "refund, refund and cancel"),
    ("Cancel refund,", "refund and cancel"),
    (None, "cancel"),
    ("cancel", None),
    (None, None),
    ("", ""),
    ("Yoga", ""),
    ('"Quoted"\nDoctor', "pain2clinic"),
    ("\U0001f3c3 run", "diet"),
    ("Ａ wide letter", "film café travel"),
    ("Nothing known", "文字"),
    ("Long read", "filler " * 3000 + "doctor"),
]
ICD_CODES = [
    "E11.9",
    "e119",
    " I10",
    "I10",
    "z71.3 ",
    "Z00",
    "M54.5",
    "k21",
    "J00",
    "R51",
    "4019",
    "N39",
    "",
    None,
]
MALFORMED_ICD_CODES = [".5", "`x", ",1", "é1", "İ10", "'a", "E11.9,I10"]

CSV_FILES = {
    (1, "train/churn_labels.csv"): [
        '"outreach",member_id,note,signup_date,churn,churn',
        "1,10,x,2024-02-29,0,oops",
        '"0","11","a, b","NA","1",',
        "",
        "0,12",
        "0,-0013,,2023-02-29,1",
        "1,9223372036854775808,,2024-1-5,2147483648",
        "+1,14,,2024-01-05,0",
        "0, 15,,2024-01-05,0",
        "None,<NA>,,#N/A,nan",
    ],
    (1, "churn_labels.csv"): ["member_id,outreach", "20,1", "20,1"],
    (1, "train/web_visits.csv"): [
        "timestamp,title,member_id,description,url",
        '2025-07-01T23:59:59,"Say ""hi""",1,"""",NULL',
        '2025-07-01 00:00:00," NA",2,"",  ',
        "2025-07-01 24:00:00,t,3,d,u",
        "2025-07-01 10:00:60,t,3,d,u",
        "2025-07-01,t,5.0,d,u",
        '2025-07-01 10:00:00,t,4,"' + 'long "" field, ' * 4000 + '",u',
    ],
    (1, "test/test_web_visits.csv"): [
        "member_id,timestamp,title",
        '1,,"cut off',
        '2,,a"b',
        '3,,"a"b',
        "4,,ok",
    ],
    (1, "web_visits.csv"): ["member_id,timestamp"],
    (1, "app_usage.csv"): ["member_id,event_type", "1,session"],
    (1, "test_claims.csv"): [
        "member_id,icd_code,diagnosis_date",
        "1,E11.9,2025-07-01,",
        "2,007,2025-07-02",
    ],
    (2, "claims.csv"): ['member_id,"icd_code,diagnosis_date', "1,I10,2025-07-01"],
    (2, "train/claims.csv"): [
        "diagnosis_date,member_id,timestamp",
        "2025-07-03,7,never",
        "2025-13-01,x",
    ],
    (2, "test_app_usage.csv"): ["", "1", "1,session"],
    (3, "train/web_visits.csv"): [
        "member_id,title,timestamp",
        '1,"two',
        "",
        '2,lines",',
        '3,"',
        '",',
    ],
    (3, "Train/claims.csv"): ["member_id,icd_code,diagnosis_date", "8,J00,2025-07-04"],
    (4, "claims.csv.bak"): ["member_id", '"'],
}


def write_warehouse(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the given rows as Parquet tables with their declared schemas and return the folder."""
    for name, rows in tables.items():
        records = [dict(zip(WAREHOUSE_SCHEMAS[name].names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(WAREHOUSE_SCHEMAS[name])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def text_tables() -> dict[str, list[tuple]]:
    """Return a small word vector table and the four anchor phrases."""
    rng = random.Random(1)
    return {
        "word_vectors": [(word, [rng.gauss(0, 1) for _ in range(8)]) for word in WORDS],
        "anchor_phrases": ANCHOR_PHRASES,
    }


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, NaN/Inf, boundary timestamps and a hot member with a third of the events."""
    rng = random.Random(2)
    member_ids = [-7, 0, *range(2**40, 2**40 + 148)]
    microsecond = timedelta(microseconds=1)
    boundary_times = [
        None,
        CUTOFF,
        CUTOFF - microsecond,
        CUTOFF - timedelta(4),
        CUTOFF - timedelta(4) + microsecond,
    ]
    boundary_times += [
        datetime(2025, 7, 1),
        datetime(1969, 12, 31, 23),
        CUTOFF - timedelta(65),
        CUTOFF - timedelta(1),
    ]

    def generate_events(count: int, make_fields) -> list[tuple]:
        rows = []
        for _ in range(count):
            member_id = (
                member_ids[2]
                if rng.random() < 1 / 3
                else rng.choice([None, 999, *member_ids[:-10]])
            )
            random_time = CUTOFF - timedelta(hours=rng.uniform(-40, 400))
            event_time = (
                rng.choice(boundary_times) if rng.random() < 0.2 else random_time
            )
            rows.append(
                (
                    member_id,
                    *make_fields(event_time),
                    date(2025, 7, rng.choice([3, 9, 14, 15, 17])),
                )
            )
        return (
            rows + rows[:25] + [(*row[:-1], date(2025, 7, 17)) for row in rows[20:30]]
        )

    def sample_probability() -> float | None:
        edge_values = [None, NAN, INF, -INF, 0.0, 1.0, 0.5, 0.4096]
        return (
            rng.choice(edge_values) if rng.random() < 0.15 else rng.randrange(21) / 20
        )

    def sample_label() -> int | None:
        return rng.choice([None, 2]) if rng.random() < 0.1 else int(rng.random() < 0.4)

    def sample_icd_code() -> str | None:
        return rng.choice(MALFORMED_ICD_CODES if rng.random() < 0.15 else ICD_CODES)

    signup_dates = [
        None,
        date(2025, 7, 15),
        date(2025, 7, 16),
        *(date(2024, month, 1) for month in range(1, 13)),
    ]
    app_usage = generate_events(
        500, lambda ts: (rng.choice(["session", "session", "SESSION", None]), ts)
    )
    return {
        **text_tables(),
        "churn_labels": [
            (
                member_id,
                rng.choice(signup_dates),
                sample_label(),
                sample_label(),
                rng.choice(["train", "test", "pilot"]),
            )
            for member_id in member_ids
        ],
        "app_usage": app_usage,
        "web_visits": generate_events(
            900, lambda ts: (rng.choice(["/a", "/b", None]), *rng.choice(PAGES), ts)
        ),
        "claims": generate_events(
            400, lambda ts: (sample_icd_code(), ts and ts.date())
        ),
        "pilot_scores": [
            (member_id, sample_probability(), sample_probability())
            for member_id in [999, *member_ids[5:]]
        ],
        "pilot_predictions": [
            (m, model, sample_probability())
            for m in [999, *member_ids]
            for model in ("random", "a", "A")
        ]
        + [(member_id, "constant", 0.5) for member_id in member_ids]
        + [(member_ids[3], "lonely", 1.25), (member_ids[4], "unusable", NAN)],
        "csv_lines": [
            (*file_key, 3 + 2 * line_idx, line)
            for file_key, lines in CSV_FILES.items()
            for line_idx, line in reversed(list(enumerate(lines)))
        ],
        "events": [
            (n % 50, ts and ts - timedelta(533), m, event_type)
            for n, (m, event_type, ts, _) in enumerate(app_usage)
        ],
    }
