"""Parse landed directions responses into raw observations, rejects and polling health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wayclock.functions.times import POLL_INTERVAL, floor_time, format_time
from wayclock.operators.ordered import OrderedGroups, running_sum
from wayclock.runtime import materialize
from wayclock.schemas import REJECTS, ROUTE, get_column_names

# The leg fields whose `text` values make up an observation.
LEG_FIELDS = ["distance", "duration", "duration_in_traffic"]

# Spark's JSON parsers ignore anything after the first value, so wrap the body in an array ending
# with a marker. Trailing text then causes a syntax error or displaces the marker. The marker is
# the body's hash, which the body itself cannot contain.
_END_MARKER = "sha2(body, 256)"
_WRAPPED_BODY = """concat('[', body, ',"', _marker, '"]')"""

# The variant parser rejects duplicate keys. Bodies it rejects fall back to `from_json`, which keeps
# the last value of each key, and are re-serialized with only the required fields.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_LEG_SCHEMA = ", ".join(f"{field} struct<text: string>" for field in LEG_FIELDS)
_TOP_LEVEL_JSON = "from_json(body, 'status string, routes array<string>')"
_LEGS = f"from_json(get({_TOP_LEVEL_JSON}.routes, 0), 'legs array<string>').legs"
_NORMALIZED_BODY = f"""to_json(struct({_TOP_LEVEL_JSON}.status AS status,
    array(struct(array(from_json(get({_LEGS}, 0), '{_LEG_SCHEMA}')) AS legs)) AS routes))"""
_WRAPPED_NORMALIZED_BODY = f"""if(get(from_json({_WRAPPED_BODY}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) = _marker,
    concat('[', {_NORMALIZED_BODY}, ',"', _marker, '"]'), NULL)"""

_PARSED_BODY = f"coalesce(try_parse_json({_WRAPPED_BODY}), try_parse_json({_WRAPPED_NORMALIZED_BODY}))"
_FIRST_LEG_PATH = "$[0].routes[0].legs[0]"
_IS_OBJECT = """ifnull(startswith(btrim(body, ' \\t\\r\\n'), '{')
    AND try_variant_get(_json, '$[1]', 'string') = _marker, false)"""
_STATUS = "if(_is_object, try_variant_get(_json, '$[0].status', 'string'), NULL)"
_REJECT_REASON = f"""CASE
    WHEN NOT _is_object THEN 'bad_body'
    WHEN NOT status <=> 'OK' THEN 'bad_status'
    WHEN {" AND ".join(f"{field} IS NOT NULL" for field in LEG_FIELDS)} THEN NULL
    WHEN try_variant_get(_json, '{_FIRST_LEG_PATH}', 'string') IS NULL THEN 'no_leg'
    ELSE 'missing_text' END"""


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `status`, the text fields of its first leg, and a reject `reason`.

    `reason` is null for an accepted response: a single complete JSON object with status `OK` whose
    first route's first leg has all three text fields. Malformed bodies never fail the job.
    """
    text_exprs = (
        f"try_variant_get(_json, '{_FIRST_LEG_PATH}.{f}.text', 'string') AS {f}"
        for f in LEG_FIELDS
    )
    return (
        responses.selectExpr("*", f"{_END_MARKER} AS _marker")
        # `explode` blocks predicate pushdown, so each body is parsed only once.
        .selectExpr("*", f"explode(array({_PARSED_BODY})) AS _json")
        .selectExpr("*", f"{_IS_OBJECT} AS _is_object", *text_exprs)
        .selectExpr("*", f"{_STATUS} AS status")
        .selectExpr(
            "* EXCEPT (_marker, _json, _is_object)", f"{_REJECT_REASON} AS reason"
        )
    )


def extract_accepted_observations(validated: DataFrame) -> DataFrame:
    """Return one raw observation per accepted response, with a second-precision timestamp."""
    observed_at = format_time(col("fetched_at")).alias("observed_at")
    return validated.filter("reason IS NULL").select(
        "seq", observed_at, *ROUTE, *LEG_FIELDS
    )


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their body, status and reason."""
    return validated.filter("reason IS NOT NULL").select(get_column_names(REJECTS))


def aggregate_poll_health(validated: DataFrame) -> DataFrame:
    """Count polls per ten-minute window: total, accepted, refused by the service, and malformed."""
    window_start = floor_time(col("fetched_at"), POLL_INTERVAL).alias("window_start")
    return validated.groupBy(window_start).agg(
        expr("count(*) AS polls"),
        expr("count_if(reason IS NULL) AS accepted"),
        expr("count_if(reason = 'bad_status') AS refused"),
        expr("count_if(reason != 'bad_status') AS malformed"),
    )


def find_failure_streaks(validated: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls per route, with the first status and recovery time."""
    outcomes = validated.selectExpr(
        *ROUTE, "fetched_at", "seq", "status", "reason IS NULL AS ok"
    )
    polls = OrderedGroups.of(
        materialize(outcomes, "outcomes"), ROUTE, ["fetched_at", "seq"]
    )
    # Gaps and islands: a streak and the success that ends it share a count of prior successes.
    return (
        polls.running(successes=running_sum(expr("int(ok)")))
        .rows.groupBy(*ROUTE, expr("successes - int(ok) AS streak"))
        .agg(
            expr(
                "min(struct(fetched_at, seq, status)) FILTER (WHERE NOT ok) AS opening"
            ),
            expr("max(fetched_at) FILTER (WHERE NOT ok) AS ended_at"),
            expr("count_if(NOT ok) AS failed_polls"),
            expr("max(fetched_at) FILTER (WHERE ok) AS recovered_at"),
        )
        .filter("failed_polls > 0")
        .selectExpr(
            *ROUTE,
            "opening.seq AS first_seq",
            "opening.fetched_at AS started_at",
            "ended_at",
            "failed_polls",
            "opening.status AS first_status",
            "recovered_at",
        )
    )
