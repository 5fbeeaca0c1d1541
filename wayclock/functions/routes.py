"""Names derived from a route's `origin` and `destination` columns.

IDs and labels are for display only. They can collide across routes, so jobs key on both columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    lit,
    size,
    split,
    url_encode,
    when,
)

LABEL_SEPARATOR = " → "


def route_label() -> Column:
    """Return the user-facing label: `origin → destination`."""
    return concat("origin", lit(LABEL_SEPARATOR), "destination")


def split_label(label: Column | str) -> dict[str, Column]:
    """Split a label into `origin` and `destination`, both null unless it has exactly two parts."""
    parts = split(label, LABEL_SEPARATOR)
    pair = when(size(parts) == 2, parts)
    return {"origin": pair[0], "destination": pair[1]}


def route_id() -> Column:
    """Return `origin_to_destination`, with spaces replaced by underscores and commas removed."""
    return expr(
        "replace(replace(concat_ws('_to_', origin, destination), ' ', '_'), ',')"
    )


def artifact_names() -> dict[str, Column]:
    """Return a route's scaler and model file names for the file-per-route layout."""
    return {
        "scaler_name": format_string("scaler_%s.save", route_id()),
        "model_name": format_string("model_%s.pt", route_id()),
    }


def directions_url(service_url: str) -> Column:
    """Build the request URL for a route's current travel time. The collector adds its API key."""
    return format_string(
        "%s?origin=%s&destination=%s&departure_time=now",
        lit(service_url),
        url_encode("origin"),
        url_encode("destination"),
    )
