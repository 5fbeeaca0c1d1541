"""Test that splitting large groups into segments reduces skew without changing results."""

from itertools import accumulate

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, expr

from tests.support import (
    assert_same_rows,
    group_rows,
    rows_of,
    use_small_partitions,
    create_df,
)
from wayclock.operators import ordered
from wayclock.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from wayclock.operators.ranking import add_global_row_number, add_global_rank_desc

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "cold", None]),
        st.integers(0, 5),
        st.integers(-9, 9),
    ),
    min_size=20,
    max_size=120,
)


@settings(max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate])
@given(rows=ROWS_STRATEGY, segment_rows=st.integers(1, 12))
def test_window_functions_match_python_reference(spark, rows, segment_rows):
    rows = [(seq, *row) for seq, row in enumerate(rows)]
    expected = []
    for group in group_rows(
        sorted(rows, key=lambda r: (r[2], r[0])), lambda r: r[1]
    ).values():
        values = [row[3] for row in group]
        for i, (row, running_total) in enumerate(zip(group, accumulate(values))):
            aggregates = {
                "sum": running_total,
                "top": max(values[: i + 1]),
                "least_ahead": min(values[i:]),
            }
            expected.append(
                {
                    "seq": row[0],
                    "place": i,
                    "lag": ([None] * 3 + values)[i],
                    **aggregates,
                }
            )

    df = create_df(spark, rows, "seq bigint, key string, time int, value int")
    value_col = col("value")
    with use_small_partitions(spark, segment_rows):
        groups = OrderedGroups.of(df, ["key"], ["time", "seq"], {"lag": ("value", 3)})
    suffix_min = running_min(value_col).from_the_end()
    groups = groups.running(
        sum=running_sum(value_col), top=running_max(value_col), least_ahead=suffix_min
    )
    groups = groups.numbered("place")
    assert_same_rows(groups.rows.select(*expected[0]), expected)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows share the same key and time."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 300) AS key", "if(id % 3 = 0, 0, id) AS time"
    )


def test_hot_key_is_split_into_balanced_segments_by_default(spark):
    skewed_df = make_skewed_df(spark, 1_500_000)
    groups = OrderedGroups.of(
        skewed_df, ["key"], ["time", "id"], {"lag": ("id", 3)}
    ).numbered("place")
    mismatch_count = expr(
        "count_if(place != id div 3 OR NOT lag <=> if(id < 9, NULL, id - 9)) AS wrong"
    )
    segment_stats_df = (
        groups.rows.filter("key = -1")
        .groupBy("segment")
        .agg(count("*").alias("rows"), mismatch_count)
    )
    segments = rows_of(segment_stats_df)
    assert sum(segment["rows"] for segment in segments) == 500_000
    assert max(segment["rows"] for segment in segments) < 2 * ordered.MIN_SEGMENT_ROWS
    assert not any(segment["wrong"] for segment in segments)


def test_segment_boundaries_are_deterministic(spark):
    skewed_df = make_skewed_df(spark, 30_000)
    with use_small_partitions(spark, 200):
        first, second = (
            OrderedGroups.of(skewed_df, ["key"], ["id"]).cuts.collect()
            for _ in range(2)
        )
    assert first == second


def test_small_groups_are_not_segmented(spark):
    assert OrderedGroups.of(make_skewed_df(spark, 3000), ["key"], ["id"]).partition == [
        "key"
    ]


def test_segmented_joins_match_plain_joins_when_boundaries_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_BROADCAST_BYTES", 0)
    skewed_df = make_skewed_df(spark, 900)
    tags_df = create_df(
        spark, [(-1, "a"), (-1, "b"), (1, "c"), (99, "d")], "key bigint, tag string"
    )
    with use_small_partitions(spark, 250):
        groups = OrderedGroups.of(skewed_df, ["key"], ["id"])
    assert groups.cuts is not None
    for how in ("inner", "left", "left_semi"):
        assert_same_rows(
            groups.join(tags_df, how).rows.drop("segment"),
            skewed_df.join(tags_df, "key", how),
        )


def test_global_row_number_and_rank(spark):
    scores_df = spark.range(1000).selectExpr(
        "id", "if(id < 400, 50, id % 100) AS score"
    )
    assert (
        add_global_row_number(scores_df, [desc("id")], "n")
        .filter("n != 1000 - id")
        .isEmpty()
    )
    with use_small_partitions(spark):
        ranked_rows = rows_of(add_global_rank_desc(scores_df, "score", ["id"], "rank"))
    assert len(ranked_rows) == 1000
    for row in ranked_rows:
        assert row["rank"] == 1 + sum(
            other["score"] > row["score"] for other in ranked_rows
        )
