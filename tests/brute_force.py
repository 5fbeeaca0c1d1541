"""Plain Python reference for features, scaling and inference, one route and one input at a time."""

from collections import defaultdict
from datetime import datetime
from functools import cache

import numpy as np
import pyarrow.parquet as pq


def route_of(row: dict) -> tuple:
    return row["origin"], row["destination"]


def make_route_row(route: tuple, **columns) -> dict:
    return {"origin": route[0], "destination": route[1], **columns}


def vector(smoothed: float, time: datetime, lags: list[float]) -> list[float]:
    is_peak = 8 <= time.hour <= 10 or 17 <= time.hour <= 20
    return [
        smoothed,
        time.hour,
        time.weekday(),
        int(time.weekday() >= 5),
        int(is_peak),
        *lags,
    ]


def feature_rows(history: list[dict]) -> dict[tuple, list[dict]]:
    """Return the feature rows for each route in `history`, or an empty list if a route has none."""
    by_route = defaultdict(list)
    for row in history:
        if None not in route_of(row):
            by_route[route_of(row)].append(row)
    features = {route: [] for route in by_route}
    for route, rows in by_route.items():
        rows = [
            r
            for r in rows
            if None not in (r["observed_at"], r["traffic_duration_mins"])
        ]
        rows.sort(key=lambda r: (r["observed_at"], r.get("source"), r["seq"]))
        minutes = [row["traffic_duration_mins"] for row in rows]
        for i, row in enumerate(rows):
            if i >= 3 and None not in row.values():
                smoothed = sum(minutes[i - 2 : i + 1]) / 3
                lags = minutes[i - 3 : i][::-1]
                feature_vector = vector(smoothed, row["observed_at"], lags)
                features[route].append({**row, "vector": feature_vector})
    return features


def samples(rows: list[dict]) -> list[tuple[list[dict], dict]]:
    return [(rows[i : i + 30], rows[i + 32]) for i in range(len(rows) - 33)]


def run_reference_network(weights, hidden_size: int, sequence: np.ndarray) -> float:
    remaining = np.asarray(weights, float)

    def take_weights(*shape):
        nonlocal remaining
        chunk, remaining = np.split(remaining, [np.prod(shape)])
        return chunk.reshape(shape)

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.maximum(z, -700)))

    def run_lstm(inputs):
        w = take_weights(4 * hidden_size, inputs.shape[1])
        u = take_weights(4 * hidden_size, hidden_size)
        b_ih = take_weights(4 * hidden_size)
        b_hh = take_weights(4 * hidden_size)
        h = np.zeros(hidden_size)
        c = np.zeros(hidden_size)
        outputs = []
        for x in inputs:
            i, f, g, o = (w @ x + b_ih + u @ h + b_hh).reshape(4, hidden_size)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        return np.array(outputs)

    for _ in range(2):
        sequence = np.hstack([run_lstm(sequence), run_lstm(sequence[::-1])[::-1]])
    z = np.maximum(
        take_weights(64, 2 * hidden_size) @ sequence[-1] + take_weights(64), 0
    )
    z = np.maximum(take_weights(32, 64) @ z + take_weights(32), 0)
    output = take_weights(1, 32) @ z + take_weights(1)
    assert not remaining.size
    return output.item()


def bounds(rows: list[dict]) -> dict:
    vectors = np.array([row["vector"] for row in rows], float)
    return {"mins": vectors.min(axis=0).tolist(), "maxs": vectors.max(axis=0).tolist()}


def spans(scaler: dict) -> np.ndarray:
    return np.array(
        [high - low or 1 for low, high in zip(scaler["mins"], scaler["maxs"])]
    )


def scaled(rows: list[dict], scaler: dict) -> np.ndarray:
    return (np.array([row["vector"] for row in rows]) - scaler["mins"]) / spans(scaler)


def predict(rows: list[dict], scaler: dict, model: dict) -> float:
    sequence = np.pad(scaled(rows, scaler), [(30 - len(rows), 0), (0, 0)])
    sequence = sequence[-(model.get("input_rows") or 30) :]
    output = run_reference_network(model["weights"], model["hidden_size"], sequence)
    return output * spans(scaler)[0] + scaler["mins"][0]


def backtest(rows: list[dict], scaler: dict, model: dict) -> list[dict]:
    return [
        {
            "sample_idx": i,
            "label_at": label["observed_at"],
            "actual": label["vector"][0],
            "predicted": predict(inputs, scaler, model),
            "unchanged": inputs[-1]["vector"][0],
        }
        for i, (inputs, label) in enumerate(samples(rows))
    ]


def absolute_errors(
    predictions: list[dict], prediction_column: str = "predicted"
) -> np.ndarray:
    return np.abs(
        [sample[prediction_column] - sample["actual"] for sample in predictions]
    )


def rmse(predictions: list[dict], prediction_column: str = "predicted") -> float:
    return np.sqrt(np.mean(absolute_errors(predictions, prediction_column) ** 2))


def get_latest_by_route(rows: list[dict], id_column: str) -> dict[tuple, dict]:
    return {route_of(row): row for row in sorted(rows, key=lambda row: row[id_column])}


class ReferenceService:
    """In-memory reference implementation of the service, loaded from a snapshot folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.features = feature_rows(self.table("travel_history"))
        scalers = get_latest_by_route(self.table("saved_scalers"), "scaler_id")
        models = get_latest_by_route(self.table("saved_models"), "model_id")
        self.pairs = {
            route: (scalers[route], models[route]) for route in scalers.keys() & models
        }
        self.catalog = set(map(route_of, self.table("route_catalog")))
        self.backtests = {
            route: backtest(rows, *self.pairs[route])
            for route, rows in self.features.items()
            if route in self.pairs and samples(rows)
        }

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def requests(self):
        """Yield each distinct request with its parsed route (None if the label is malformed)."""
        for request in {
            r["request_id"]: r for r in self.table("forecast_requests")
        }.values():
            parts = tuple((request["route_label"] or "").split(" → "))
            yield request, parts if len(parts) == 2 else None

    def hourly(self, route: tuple, hour: int, rows: list[dict] | None = None) -> dict:
        rows = self.features.get(route, []) if rows is None else rows
        rows = [row for row in rows if row["observed_at"].hour == hour][:30]
        result = {"hour": hour, "real_rows": len(rows), "predicted_mins": None}
        if not rows:
            return {**result, "status": "not_enough_data"}
        if route not in self.pairs:
            return {**result, "status": "missing_artifact"}
        return {
            **result,
            "status": "ok",
            "predicted_mins": predict(rows, *self.pairs[route]),
        }


load_reference_service = cache(ReferenceService)
