"""Generate a small snapshot of edge-case rows. All data, including corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
NUMBER = pa.float64()
ID = pa.int64()
TIME = pa.timestamp("us")
ROUTE_FIELDS = {"origin": TEXT, "destination": TEXT}
ARTIFACT_FIELDS = {**ROUTE_FIELDS, "run_id": ID, "saved_at": TIME}
RAW_METRIC_FIELDS = dict.fromkeys(["distance", "duration", "duration_in_traffic"], TEXT)
PARSED_METRIC_FIELDS = dict.fromkeys(
    ["duration_mins", "traffic_duration_mins", "distance_kms"], NUMBER
)
MODEL_FIELDS = {"hidden_size": pa.int32(), "weights": pa.list_(pa.float32())}
SCHEMAS = {
    "route_catalog": ROUTE_FIELDS,
    "direction_responses": {
        "seq": ID,
        **ROUTE_FIELDS,
        "fetched_at": TIME,
        "body": TEXT,
    },
    "raw_observations": {
        "seq": ID,
        "observed_at": TEXT,
        **ROUTE_FIELDS,
        **RAW_METRIC_FIELDS,
    },
    "travel_history": {
        "seq": ID,
        "observed_at": TIME,
        **ROUTE_FIELDS,
        **PARSED_METRIC_FIELDS,
    },
    "saved_scalers": {
        "scaler_id": ID,
        **ARTIFACT_FIELDS,
        "mins": pa.list_(NUMBER),
        "maxs": pa.list_(NUMBER),
    },
    "saved_models": {"model_id": ID, **ARTIFACT_FIELDS, **MODEL_FIELDS},
    "forecast_requests": {"request_id": ID, "requested_at": TIME, "route_label": TEXT},
}

# Four hours before the US daylight saving time transition from 02:00 to 03:00.
START_TIME = datetime(2024, 3, 9, 22)

BUSY = ("Busy Gate, Town", "Busy Quay, Town")
CONSTANT_ROUTE = ("Flat", "Road")
NO_DISTANCE_ROUTE = ("Never", "Measured")
# Poll counts per route. At least 37 clean polls are needed to produce a sample.
DIRTY_POLL_COUNTS = {
    BUSY: 260,
    ("Busy Gate Town", "Busy_Quay Town"): 70,
    ("busy gate, town", "BUSY QUAY, TOWN"): 60,
    (' "Old" Mill\\ ', "#1 & Co+ (100% *new*~?)"): 90,
    ("Line\nbreak\r\nand\ttab", "🚉 Éx ツ"): 60,
    ("", " "): 50,
    ("Exit 7 → North", "South"): 45,
    ("Exit 7 →", "South"): 5,
    NO_DISTANCE_ROUTE: 60,
}
CLEAN_POLL_COUNTS = {
    CONSTANT_ROUTE: 50,
    ("One", "Sample"): 37,
    ("No", "Sample"): 36,
    ("Few", "Rows"): 9,
}
CLEAN_POLL_COUNTS |= {("Only", "Warm-up"): 3}
ROUTES = [*DIRTY_POLL_COUNTS, *CLEAN_POLL_COUNTS]
UNPOLLED_ROUTE = ("Not", "Polled")

# Synthetic edge-case and malformed strings.
DURATIONS = [
    *[
        "1 hour 20 mins",
        "1 hour",
        "2 hours 5 mins",
        "25 MINS",
        "+1 min",
        "-5 mins",
        "0 mins",
    ],
    *[
        "15 minutes",
        "1 hr 5 min",
        "1.5 hours",
        "1 day 2 hours",
        "1 day 1 hour 5 mins",
        "45",
    ],
    *[
        "1\xa0hour 2\xa0mins\n",
        "1hour2mins",
        "1 hour -60 mins",
        "hour 5 min hour 3 min",
    ],
    *[
        "1min2",
        "7 mminsin",
        "٣ mins",
        "1_0 mins",
        "007 mins",
        "9" * 12 + " mins",
        "",
        " ",
        None,
    ],
]
DISTANCES = [
    *[
        "3 km",
        "0 km",
        "7",
        "850 m",
        "1,234 km",
        "1,234.5 m",
        "12,5 km",
        "3 mi",
        "12.5 KM",
        "5d",
    ],
    *[
        " 4.5\xa0km\t",
        "km1km.5",
        ".5",
        "5.",
        "-1.5E+2 km",
        "1e999",
        "NaN km",
        "Infinity",
        "",
        None,
    ],
]
TIMES = [
    *[
        "2024-02-30 00:00:00",
        "2024-03-09 24:00:00",
        "2024-03-09 23:59:60",
        "0000-01-01 00:00:00",
    ],
    *[
        "2024-03-09T22:00:00",
        "2024-03-09 22:00:00\n",
        " 2024-03-09 22:00:00",
        "2024-3-9 22:00:00",
    ],
    *["1582-10-10 00:00:00", "2024-03-10 02:30:00", "########", "timestamp", "", None],
]


def make_leg(distance="8.4 km", duration="19 mins", traffic="1 hour 2 mins") -> dict:
    texts = {"distance": distance, "duration": duration, "duration_in_traffic": traffic}
    return {name: {"text": text} for name, text in texts.items()}


def body(*legs, status="OK", later_routes=()) -> str:
    return json.dumps({"status": status, "routes": [{"legs": legs}, *later_routes]})


# Synthetic failed, truncated and malformed responses.
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html></html>",
        '{"status": "OK"}',
        f"[{body(make_leg())}]",
    ],
    *[
        body(make_leg())[:-1],
        body(make_leg()) + "}",
        body(make_leg()) + " junk",
        body(make_leg()) * 2,
    ],
    *[
        body(make_leg()) + "," + body(make_leg()),
        body(make_leg()) + "]",
        body(make_leg()).replace('"', "'"),
    ],
    *[
        body(make_leg(), status=status)
        for status in ("ok", "OK ", "", None, "ZERO_RESULTS")
    ],
    *[
        body(),
        body(None, make_leg()),
        body({}, make_leg()),
        body(later_routes=[{"legs": [make_leg()]}]),
    ],
    *[
        body(make_leg(traffic=None)),
        body(make_leg(distance="")),
        body(make_leg(traffic='a "b",\nc')),
    ],
    *[body(make_leg(), 5, later_routes=["junk"]), '{"status": "OK", "routes": "none"}'],
    "\n " + json.dumps(json.loads(body(make_leg())), indent=2) + "\r\n",
]


def _generate_timestamps(
    rng: random.Random, count: int, start: datetime = START_TIME
) -> list[datetime]:
    intervals = [600] * 8 + [0, 1, 300, 599, 900, 901, 1200, 1500, 2100, 7200, 86400]
    timestamps = [start]
    for _ in range(count - 1):
        timestamps.append(timestamps[-1] + timedelta(seconds=rng.choice(intervals)))
    return timestamps


def _shuffle_with_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Shuffle the rows to simulate out-of-order arrival and prepend non-contiguous IDs."""
    return [(7 * n - 100, *row) for n, row in enumerate(rng.sample(rows, len(rows)))]


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_duration_text(rng: random.Random) -> str:
    return f"{rng.randint(1, 59)} mins"


def _history(rng: random.Random) -> list[tuple]:
    rows = []
    for route, poll_count in (DIRTY_POLL_COUNTS | CLEAN_POLL_COUNTS).items():
        for time in _generate_timestamps(rng, poll_count):
            minutes = 25.0 if route == CONSTANT_ROUTE else float(rng.randint(-2, 60))
            row = (
                time,
                *route,
                20.0,
                minutes,
                None if route == NO_DISTANCE_ROUTE else 8.5,
            )
            null_rate = 0.02 if route in DIRTY_POLL_COUNTS else 0
            rows.append(
                tuple(
                    _maybe_inject_edge_case(rng, value, [None], null_rate)
                    for value in row
                )
            )
    tied_time = START_TIME + timedelta(hours=11)
    rows += [(tied_time, *BUSY, 20.0, float(30 + n % 3), 8.5) for n in range(90)]
    rows += [
        (tied_time + timedelta(seconds=1), *BUSY, 20.0, float(n), None)
        for n in range(50)
    ]
    return rows + [(None, *BUSY, 20.0, float(n), 8.5) for n in range(45)]


def _raw(rng: random.Random, history: list[tuple]) -> list[tuple]:
    polls = [(row[0] or START_TIME, row[1], row[2]) for row in rng.sample(history, 120)]
    for route in [*ROUTES[::2], UNPOLLED_ROUTE]:
        polls += [
            (time, *route)
            for time in _generate_timestamps(rng, 12, START_TIME + timedelta(days=40))
        ]
    polls += [(START_TIME - timedelta(hours=1), *route) for route in ROUTES[::3]]
    rows = [
        (str(time), *route, "8.5 km", "20 mins", _random_duration_text(rng))
        for time, *route in polls
    ]
    rows += [(time, *BUSY, "8.5 km", "20 mins", "9 hours") for time in TIMES]
    rows += [(str(START_TIME), *BUSY, text, "20 mins", "30 mins") for text in DISTANCES]
    rows += [(str(START_TIME), *BUSY, "8.5 km", text, "30 mins") for text in DURATIONS]
    return [
        *rows,
        *rows[:5],
        (None,) * 6,
        ("",) * 6,
        ("timestamp", *ROUTE_FIELDS, *RAW_METRIC_FIELDS),
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = [
        (*BUSY, time, text)
        for time, text in zip(_generate_timestamps(rng, 99), EDGE_CASE_BODIES)
    ]
    for route in [BUSY, BUSY, *ROUTES[:7], UNPOLLED_ROUTE]:
        for time in _generate_timestamps(rng, 20):
            ok_body = body(
                make_leg(
                    traffic=_maybe_inject_edge_case(
                        rng, _random_duration_text(rng), DURATIONS[:9], 0.2
                    )
                )
            )
            jitter = timedelta(microseconds=rng.choice([0, 1, 999_999]))
            rows.append(
                (
                    *route,
                    time + jitter,
                    _maybe_inject_edge_case(rng, ok_body, EDGE_CASE_BODIES, 0.3),
                )
            )
    return rows + [
        (*BUSY, START_TIME + timedelta(hours=4, minutes=30), body(make_leg()))
    ]


def _generate_artifact_metadata(rng: random.Random, routes: list[tuple]) -> list[tuple]:
    metadata = [(*route, 1, START_TIME + timedelta(days=2)) for route in routes]
    return metadata + [
        (*route, rng.randint(1, 3), START_TIME) for route in routes[:5] * 2
    ]


def _generate_scalers(rng: random.Random) -> list[tuple]:
    def generate_bounds():
        low = rng.randint(0, 20)
        high = rng.randint(20, 50)
        return [low, 0, 0, 0, 1, low, low - 1, low - 2], [
            high,
            23,
            6,
            1,
            1,
            high,
            high + 3,
            high,
        ]

    return [
        (*metadata, *generate_bounds())
        for metadata in _generate_artifact_metadata(
            rng, [BUSY, *ROUTES[2:], UNPOLLED_ROUTE]
        )
    ]


def _generate_models(rng: random.Random) -> list[tuple]:
    def generate_network():
        hidden_size = rng.choice([1, 3, 4])
        return hidden_size, [
            rng.uniform(-0.4, 0.4)
            for _ in range(32 * hidden_size**2 + 224 * hidden_size + 2177)
        ]

    return [
        (*metadata, *generate_network())
        for metadata in _generate_artifact_metadata(rng, [*ROUTES[:2], *ROUTES[3:]])
    ]


def _generate_requests(rng: random.Random, history: list[tuple]) -> list[tuple]:
    bad_labels = [
        None,
        "",
        " → ",
        "no separator",
        " Flat → Road",
        "FLAT → ROAD",
        "Road → Flat",
    ]
    rows = []
    for time, origin, destination, *_ in rng.sample(history, 300):
        offset = timedelta(
            seconds=rng.choice([0, 0, 0.5, -1, -1500, -1800, -2100, 300, 5000])
        )
        label = _maybe_inject_edge_case(
            rng, f"{origin} → {destination}", bad_labels, 0.2
        )
        rows.append(((time or START_TIME) + offset, label))
    rows = _shuffle_with_ids(
        rng, rows + [(START_TIME + timedelta(days=99), " → ".join(BUSY))] * 50
    )
    return rows + rows[:20]


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    history = _history(rng)
    return {
        "route_catalog": [BUSY, *ROUTES[:4], *ROUTES[5:], UNPOLLED_ROUTE],
        "direction_responses": _shuffle_with_ids(rng, _generate_responses(rng)),
        "raw_observations": _shuffle_with_ids(rng, _raw(rng, history)),
        "travel_history": _shuffle_with_ids(rng, history),
        "saved_scalers": _shuffle_with_ids(rng, _generate_scalers(rng)),
        "saved_models": _shuffle_with_ids(rng, _generate_models(rng)),
        "forecast_requests": _generate_requests(rng, history),
    }


def write_snapshot(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write a snapshot folder. Tables missing from `rows_by_table` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)
