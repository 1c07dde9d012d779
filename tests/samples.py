"""Small synthetic datasets for tests."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from alsoliked.sources.tables import SCHEMAS
from tests.support import make_arrow_table

# User 5 has a single rating, and item 60 does not co-occur with any other item.
WORKED_EXAMPLE = [
    (user, item, float(rating))
    for user, history in {
        1: {10: 5, 20: 3, 40: 4},
        2: {10: 4, 20: 2, 30: 5, 50: 1},
        3: {10: 1, 30: 2, 40: 5},
        4: {20: 4, 30: 3.5, 40: 2, 50: 5},
        5: {30: 4},
        6: {60: 3},
    }.items()
    for item, rating in history.items()
]

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

# Synthetic input lines that are deliberately malformed or unusual.
EDGE_CASE_LINES = [
    "",
    "   ",
    "userId,itemId,rating",
    " userId ,x",
    "\ufeffuserId,itemId,rating",
    "7",
    "7,8",
    "7,9,",
    "7,,3",
    " 007 , +8 , 4.5e0 ,x",
    "-3,8,.5",
    "-3,9,5.",
    "9223372036854775807,8,1",
    "9223372036854775808,8,1",
    "7.0,8,1",
    "\u0667,8,1",
    '"7","8","1"',
    "7;8;1",
    "7,10,NaN",
    "7,11,Infinity",
    "7,12,1e999",
    "7,13,4d",
    "7,14,0x1p2",
    "7,15,3\r",
    "7,16,3\x0b,9",
    "7,17,3\u00a0",
    "7,18\t2,\t",
    '7,19,-1,"a,b"',
]


def skewed_ratings(seed: int = 1) -> list[tuple[int, int, float]]:
    """Generate ratings skewed on user 0 and item 0, with some identical user and item histories."""
    rng = random.Random(seed)
    values = [-1.0, 0.0, 0.5, 1.0, 2.5, 3.0, 3.5, 4.0, 4.0, 5.0]
    histories = {
        user: {0, *rng.sample(range(1, 30), rng.randint(0, 6))} for user in range(1, 50)
    }
    histories[0] = set(range(34))
    histories |= {user: {40, 41, 42, 43, 44} for user in (60, 61, 62, 2**40)}
    histories |= {63: {40, 41, 42, 43}, 64: {40, 41, 42, 43}, 65: {50}}
    return [
        (user, item, rng.choice(values))
        for user in histories
        for item in sorted(histories[user])
    ]


def make_event(event_id, user, item, rating, hour, delay_hours=0):
    """Build a feed event ``hour`` hours into 2024. A rating of "withdrawn" marks a deletion."""
    withdrawn = rating == "withdrawn"
    rated_at = None if hour is None else NEW_YEAR + timedelta(hours=hour)
    received_at = NEW_YEAR + timedelta(hours=(hour or 0) + delay_hours)
    return (
        event_id,
        user,
        item,
        None if withdrawn else rating,
        withdrawn,
        rated_at,
        received_at,
    )


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, extreme IDs and invalid values."""
    rng = random.Random(7)
    users = [None, -(2**63), 2**63 - 1, *range(-2, 22)]
    items = [None, -5, 2**40, *[3] * 8, *range(40)]
    values = [
        None,
        nan,
        inf,
        -inf,
        -1.0,
        0.0,
        0.0,
        10.0,
        *[star / 2 for star in range(1, 11)] * 2,
    ]
    timestamps = [
        None,
        *(NEW_YEAR - timedelta(days=day, seconds=1) for day in (-1, 0, 1, 365, 900)),
    ]

    def make_rows(n, *columns):
        sampled_rows = [
            tuple(rng.choice(column) for column in columns) for _ in range(n)
        ]
        return sampled_rows + sampled_rows[:3]

    def make_lines(n, separators):
        rating_rows = make_rows(n, range(1, 12), range(25), values)
        lines = [
            ",".join(map(str, row)) for row in rating_rows
        ] + EDGE_CASE_LINES * len(separators)
        lines[len(rating_rows) :] = sorted(lines[len(rating_rows) :])
        file_names = list(separators)
        file_lines = (
            (file_names[i % len(file_names)], line) for i, line in enumerate(lines)
        )
        return [
            (i, file_name, line.replace(",", separators[file_name]))
            for i, (file_name, line) in enumerate(file_lines)
        ]

    changes = make_rows(
        250,
        [*users, 100, 101],
        [*items, 200],
        [*values, *["withdrawn"] * 8],
        [None, *range(0, 200, 12)],
        [-2, 0, 0, 72, 73, 300],
    )
    feed = [make_event(event_id, *change) for event_id, change in enumerate(changes)]
    coordinated_ratings = [
        (user, item, 4.0, None)
        for user in (50, 51, 52)
        for item in range(60, 71 + user % 2)
    ]
    return {
        "ratings": make_rows(400, users, items, values, timestamps)
        + coordinated_ratings
        + [(70, 99, 2.0, NEW_YEAR)],
        "holdout_ratings": make_rows(120, [*users, 100], [*items, 200], values),
        "rating_feed": feed + feed[::9],
        "target_users": make_rows(10, [*users, 100, 50, 70]),
        "eligible_items": make_rows(40, [*items, 200]),
        "deny_pairs": make_rows(150, [*users, 100], items),
        "allow_pairs": make_rows(150, users, [*items, 200]),
        "csv_lines": make_lines(90, {"a b+c%.csv": ",", "007": ","}),
        "preference_lines": make_lines(90, {"p.csv": ",", "_p.tsv": "\t"}),
        "export_lines": make_lines(
            90, {"e.dat": "::", "x/e=1.csv": ",", "e.txt": "  "}
        ),
        "pipe_train_lines": make_lines(90, {"train": "|"}),
        "pipe_test_lines": make_lines(40, {"test": "|"}),
        "orders": [(order, rng.choice(users[:12])) for order in range(40)],
        "lineitem": make_rows(
            250, range(45), items[:25], [None, nan, -7.0, 0.0, 1.0, 5.0, 26.0, 50.0]
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
