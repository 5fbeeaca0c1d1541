"""Building blocks of the DuckDB statements that the queries are tested against.

The statements favour the plainest wording, such as whole-route windows and self-joins.
"""

# Unicode's white space, as a character class.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]*"

HAS_ROUTE = "origin IS NOT NULL AND destination IS NOT NULL"
IS_READING = (
    f"{HAS_ROUTE} AND observed_at IS NOT NULL AND traffic_duration_mins IS NOT NULL"
)
ROUTE_ID = "replace(replace(origin || '_to_' || destination, ' ', '_'), ',', '')"
MATCHES_TIMESTAMP_FORMAT = (
    r"regexp_full_match(observed_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')"
)

CALENDAR = """
    hour(observed_at)::INT AS hour,
    (isodow(observed_at) - 1)::INT AS day_of_week,
    CASE WHEN isodow(observed_at) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour(observed_at) BETWEEN 8 AND 10 OR hour(observed_at) BETWEEN 17 AND 20
        THEN 1 ELSE 0 END AS is_peak_hour"""

PARSED_TIME = f"""CASE WHEN {MATCHES_TIMESTAMP_FORMAT} AND observed_at >= '0001'
    AND TRY_CAST(observed_at AS TIMESTAMP)::VARCHAR = observed_at
    THEN TRY_CAST(observed_at AS TIMESTAMP) END"""


def _extract_group(text: str, pattern: str, group: int = 1) -> str:
    return f"regexp_extract({text}, '^{WHITESPACE_PATTERN}{pattern}{WHITESPACE_PATTERN}$', {group})"


def _extract_integer(text: str, pattern: str = r"([+-]?\d+)", group: int = 1) -> str:
    return f"coalesce(TRY_CAST({_extract_group(text, pattern, group)} AS DOUBLE), 0)"


def legacy_minutes(text: str) -> str:
    pieces = f"string_split(lower({text}), 'hour')"
    rest = f"{pieces}[least(len({pieces}), 2)]"
    bare = f"replace(replace({rest}, 'mins', ''), 'min', '')"
    return f"""nullif(if(len({pieces}) > 1, 60 * {_extract_integer(f"{pieces}[1]")}, 0)
        + if(contains({rest}, 'min'), {_extract_integer(bare)}, 0), 0)"""


def corrected_minutes(text: str) -> str:
    pattern = "".join(
        rf"(?:([+-]?\d+){WHITESPACE_PATTERN}{unit}s?{WHITESPACE_PATTERN})?"
        for unit in ("day", "hour", "min")
    )
    days, hours, minutes = (
        _extract_integer(f"lower({text})", pattern, group) for group in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match(lower({text}), '{WHITESPACE_PATTERN}{pattern}')
        THEN nullif(1440 * {days} + 60 * {hours} + {minutes}, 0) ELSE {legacy_minutes(text)} END"""


def legacy_kilometres(text: str) -> str:
    decimal = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
    number = f"""TRY_CAST({_extract_group(f"replace({text}, 'km', '')", decimal)} AS DOUBLE)"""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def corrected_kilometres(text: str) -> str:
    pattern = rf"((?:\d+|\d{{1,3}}(?:,\d{{3}})+)(?:\.\d+)?){WHITESPACE_PATTERN}(km|m)"
    amount = f"TRY_CAST(replace({_extract_group(text, pattern)}, ',', '') AS DOUBLE)"
    return f"""CASE {_extract_group(text, pattern, 2)} WHEN 'km' THEN {amount}
        WHEN 'm' THEN {amount} / 1000 ELSE {legacy_kilometres(text)} END"""


def cleaned(raw: str) -> str:
    return f"""
    SELECT seq, {PARSED_TIME} AS observed_at, origin, destination,
        {legacy_minutes("duration")} AS duration_mins,
        {legacy_minutes("duration_in_traffic")} AS traffic_duration_mins,
        {legacy_kilometres("distance")} AS distance_kms
    FROM {raw}"""


def feature_rows(history: str, order: str = "observed_at, seq") -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY {order}) - 1 AS row_idx,
        count(*) OVER (PARTITION BY origin, destination) AS n,
        [smoothed, hour, day_of_week, is_weekend, is_peak_hour, lag_1, lag_2, lag_3] AS vector
    FROM (
        SELECT *, {CALENDAR},
            lag(traffic_duration_mins, 1) OVER w AS lag_1,
            lag(traffic_duration_mins, 2) OVER w AS lag_2,
            lag(traffic_duration_mins, 3) OVER w AS lag_3,
            sum(traffic_duration_mins) OVER (w ROWS 2 PRECEDING) / 3 AS smoothed
        FROM {history} WHERE {IS_READING}
        WINDOW w AS (PARTITION BY origin, destination ORDER BY {order}))
    WHERE lag_3 IS NOT NULL AND duration_mins IS NOT NULL AND distance_kms IS NOT NULL"""


FEATURES = f"features AS ({feature_rows('travel_history')})"

READINGS = f"""readings AS (
    SELECT *, traffic_duration_mins AS minutes, {CALENDAR}
    FROM travel_history WHERE {IS_READING})"""

SAMPLES = f"""{FEATURES}, samples AS (
    SELECT origin, destination, e.row_idx - 29 AS sample_idx, e.observed_at AS end_at,
        l.observed_at AS label_at, e.smoothed AS last_input, l.smoothed AS actual
    FROM features e JOIN features l USING (origin, destination)
    WHERE l.row_idx = e.row_idx + 3 AND e.row_idx - 29 BETWEEN 0 AND e.n - 34)"""

SCALERS = """scalers AS (SELECT * FROM saved_scalers
    QUALIFY scaler_id = max(scaler_id) OVER (PARTITION BY origin, destination))"""

MODELS = """models AS (SELECT * FROM saved_models
    QUALIFY model_id = max(model_id) OVER (PARTITION BY origin, destination))"""

CHECKED_RESPONSES = """checked AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'bad_body'
        WHEN status IS DISTINCT FROM 'OK' THEN 'bad_status'
        WHEN (doc ->> '$.routes[0].legs[0]') IS NULL THEN 'no_leg'
        WHEN distance IS NULL OR duration IS NULL OR duration_in_traffic IS NULL THEN 'missing_text'
        END AS reason
    FROM (
        SELECT *, doc ->> '$.status' AS status,
            doc ->> '$.routes[0].legs[0].distance.text' AS distance,
            doc ->> '$.routes[0].legs[0].duration.text' AS duration,
            doc ->> '$.routes[0].legs[0].duration_in_traffic.text' AS duration_in_traffic
        FROM (
            SELECT *, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', body, NULL) AS doc
            FROM direction_responses)))"""
