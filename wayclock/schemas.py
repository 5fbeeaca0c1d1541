"""Table schemas. Every read specifies one explicitly instead of using schema inference."""

# A route is a directed pair of place names, compared exactly.
ROUTE = ["origin", "destination"]

LAGS = ["lag_1", "lag_2", "lag_3"]
CALENDAR = ["hour", "day_of_week", "is_weekend", "is_peak_hour"]

# The model's inputs, in the order that scalers and networks expect. The first is the target.
FEATURES = ["smoothed", *CALENDAR, *LAGS]

# The numeric measures of a cleaned observation.
MEASURES = ["duration_mins", "traffic_duration_mins", "distance_kms"]

CATALOG = "origin string, destination string"
RESPONSES = f"seq bigint, {CATALOG}, fetched_at timestamp_ntz, body string"
REJECTS = f"{RESPONSES}, status string, reason string"
RAW = (
    f"seq bigint, observed_at string, {CATALOG}, "
    "distance string, duration string, duration_in_traffic string"
)
HISTORY = (
    f"seq bigint, observed_at timestamp_ntz, {CATALOG}, "
    "duration_mins double, traffic_duration_mins double, distance_kms double"
)
LAGGED = f"{HISTORY}, lag_1 double, lag_2 double, lag_3 double"
REQUESTS = "request_id bigint, requested_at timestamp_ntz, route_label string"
ANSWERS = (
    f"request_id bigint, {CATALOG}, hour int, status string, predicted_mins double, "
    "shown_mins string"
)
TRENDS = (
    f"{CATALOG}, point_no int, seq bigint, observed_at timestamp_ntz, smoothed double"
)
SCALERS = (
    f"scaler_id bigint, {CATALOG}, run_id bigint, saved_at timestamp_ntz, "
    "mins array<double>, maxs array<double>"
)
# The last four columns are optional. A model without `input_rows` defaults to 30 input rows.
MODELS = (
    f"model_id bigint, {CATALOG}, run_id bigint, saved_at timestamp_ntz, "
    "hidden_size int, weights array<float>, "
    "input_rows int, train_samples bigint, losses array<double>, final_loss double"
)


def get_column_names(schema: str) -> list[str]:
    """Return the column names from a flat DDL schema string like those above."""
    return [field.split()[0] for field in schema.split(",")]
