"""Edge-case input tables. All rows defined here, including the corrupted text, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import TABLES

MIDNIGHT_S = 1_741_996_800
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

VALID_CSV = {
    "1,2,3,pv,5": (1, 2, 3, "pv", 5),
    "1,2,3,pv,5\r": (1, 2, 3, "pv", 5),
    "-1,007,-0,pv,-301": (-1, 7, 0, "pv", -301),
    f"{'0' * 30}1,2,3,pv,0": (1, 2, 3, "pv", 0),
    f"{LONG_MIN},{LONG_MAX},2147483647,pv,300": (
        LONG_MIN,
        LONG_MAX,
        2**31 - 1,
        "pv",
        300,
    ),
    "1,2,-2147483648,,5": (1, 2, -(2**31), "", 5),
    '1,2,3,"pv",5': (1, 2, 3, '"pv"', 5),
    "1,2,3, PV ,5": (1, 2, 3, " PV ", 5),
    "1,2,3,p\rv,5": (1, 2, 3, "p\rv", 5),
}
INVALID_CSV = [
    "",
    "\r",
    "user_id,item_id,category_id,behavior,ts_s",
    "1,2,3,pv",
    "1,2,3,pv,5,",
    "1,2,3,pv,5,6",
    "1;2;3;pv;5",
    "x,2,3,pv,5",
    "1,,3,pv,5",
    "1, 2,3,pv,5",
    "+1,2,3,pv,5",
    "-,2,3,pv,5",
    '1,"2",3,pv,5',
    "1,2,３,pv,5",
    "1,2,3,pv,5.0",
    "1,2,3,pv,5 ",
    "1,2,3,pv,5\r\r",
    "1,2,3,pv,5 ",
    "1,2,2147483648,pv,5",
    f"{LONG_MAX + 1},2,3,pv,5",
    f"1,2,3,pv,{LONG_MIN - 1}",
]
LINE_WORDS = {
    "a b\ta": ["a", "b", "a"],
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "a  ": ["a"],
    "": [""],
    " ": [],
    " \t\r": [],
    "A a,": ["A", "a,"],
    "a\x0bb\fc\rd\r": ["a", "b", "c", "d"],
    "a　b\xa0c\x85d ": ["a　b\xa0c\x85d "],
    "\x1fa\x1c": ["\x1fa\x1c"],
    "😀 ｚ %s (,)": ["😀", "ｚ", "%s", "(,)"],
}
JSON_ITEMS = {
    '{"k": 7}': 7,
    ' {"a": [1, {"k": 2}], "k": -7}\n': -7,
    f'{{"k": {LONG_MAX}}}': LONG_MAX,
    f'{{"k": {LONG_MAX + 1}}}': None,
    '{"k": "7"}': None,
    '{"k": 7.0}': None,
    '{"k": 1e2}': None,
    '{"k": 07}': None,
    '{"k": null}': None,
    '{"k": true}': None,
    '{"K": 7}': None,
    '{"a": {"k": 7}}': None,
    '[{"k": 7}]': None,
    "{'k': 7}": None,
    '{"k": 7': None,
    '{"k": 7} junk': None,
    '{"k": 7}]': None,
    '{"k": 7}, {"k": 8}': None,
    "": None,
    None: None,
}

_EDGE_SECONDS = (
    0,
    1,
    59,
    60,
    299,
    300,
    301,
    1800,
    1801,
    3599,
    3600,
    3601,
    3900,
    7200,
    7201,
)
_OUTLIER_TIMESTAMPS = (-86_401, -3_600, -301, -300, -1, 0, 299, 300, 4_102_444_800)


def make_edge_case_actions(rng: random.Random, count: int) -> list[tuple]:
    """Generate actions for a few users and items, clustered at window and gap boundaries."""
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, -1, LONG_MAX, None]),
            rng.choice([10, 10, 10, 20, 30, 40, -1, 0, LONG_MIN, LONG_MAX, None]),
            rng.choice([1, 1, 2, -1, None]),
            rng.choice(
                ["pv"] * 8 + ["cart", "cart", "buy", "buy", "fav", "PV", "", None]
            ),
            MIDNIGHT_S + rng.choice([-1, 1]) * rng.choice(_EDGE_SECONDS),
        )
        for _ in range(count)
    ]
    return rows + rows[:40] + [(1, 10, 1, "pv", None), (None,) * 5]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> str:
    rng = random.Random(7)
    extra_rows = {
        "user_behavior": _archive_rows(rng),
        "behavior_feed": _feed_rows(rng),
        "behavior_csv": _csv_rows(rng),
        "text_lines": _text_rows(rng),
        "events": _event_rows(),
    }
    extra_rows["csv_corrections"] = _correction_rows(extra_rows["behavior_csv"])
    for name in TABLES:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True)) for row in extra_rows[name]
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        shuffled = combined.take(
            rng.sample(range(combined.num_rows), combined.num_rows)
        )
        pq.write_table(shuffled, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(sample_dir: Path, output_dir: Path) -> str:
    for name in TABLES:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _archive_rows(rng: random.Random) -> list[tuple]:
    timestamp_outliers = [(1, 10, 1, "pv", ts_s) for ts_s in _OUTLIER_TIMESTAMPS] * 5
    at_crawler_threshold = [(4, 50, 3, "pv", MIDNIGHT_S + 20_000)] * 30
    above_crawler_threshold = [(5, 60, 3, "pv", MIDNIGHT_S + 20_000)] * 31
    null_user_burst = [(None, 70, 3, "pv", MIDNIGHT_S + 20_000)] * 40
    burst_rows = at_crawler_threshold + above_crawler_threshold + null_user_burst
    return make_edge_case_actions(rng, 600) + timestamp_outliers + burst_rows


def _feed_rows(rng: random.Random) -> list[tuple]:
    delays_us = [
        -20_000_000,
        -1,
        0,
        0,
        1,
        999_999,
        60_000_000,
        600_000_000,
        4_000_000_000,
    ]
    rows = [
        (
            (action[-1] or MIDNIGHT_S) * 10**6 + rng.choice(delays_us),
            rng.choice("xX"),
            *action,
        )
        for action in make_edge_case_actions(rng, 600)
    ]
    pre_epoch_actions = [
        (1, 10, 1, behavior, -3_601) for behavior in ("pv", "cart")
    ] + [(1, 10, 1, "buy", -1)]
    rows += [(-500_000, "x", *action) for action in pre_epoch_actions]
    rows += [(MIDNIGHT_S * 10**6, "no clock", 1, 10, 1, "pv", None)]
    rows += [
        (
            (MIDNIGHT_S + 150_000) * 10**6,
            "fast clock",
            2,
            20,
            2,
            "pv",
            MIDNIGHT_S + 160_000,
        )
    ]
    return [(-index, *row) for index, row in enumerate(rows)]


def _csv_rows(rng: random.Random) -> list[tuple]:
    mixed_lines = rng.sample(
        [*VALID_CSV, *INVALID_CSV], len(VALID_CSV) + len(INVALID_CSV)
    )
    files = {
        "clean": [*VALID_CSV] * 2,
        "mixed": [*VALID_CSV, *mixed_lines],
        "bad": INVALID_CSV,
    }
    # Line IDs are non-contiguous and interleaved across files.
    return [
        (-(10**15) + line_index * 1_000 + file_index, name, line)
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]


def _correction_rows(lines: list[tuple]) -> list[tuple]:
    """Generate three corrections for every seventh line: one malformed, then two that conflict."""
    texts = ["1,2,3,pv", f"1,77,3,pv,{MIDNIGHT_S + 864_000 - 1}\r", "1,78,3,pv,-90000"]
    corrections = [(line_id, text) for line_id, _, _ in lines[::7] for text in texts]
    return [(index - 10**6, *row) for index, row in enumerate(corrections)]


def _text_rows(rng: random.Random) -> list[tuple]:
    timestamps_us = [
        -5_000_001,
        -1,
        0,
        4_999_999,
        5_000_000,
        59_999_999,
        60_000_000,
        180_000_000,
    ]
    return [
        (-n, rng.choice(timestamps_us), line)
        for n, line in enumerate([*LINE_WORDS] * 6)
    ]


def _event_rows() -> list[tuple]:
    # Read as local time, the second timestamp falls in a DST gap of the tests' session time zone.
    timestamps_us = [-1, 1_741_487_400_000_000, 1_741_487_699_999_999, None]
    return [
        (0, ts_us, 1, "view", 0.0, props)
        for props in JSON_ITEMS
        for ts_us in timestamps_us
    ]
