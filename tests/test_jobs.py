"""Test batch job output, reporting, and behavior on interruption or rerun."""

import csv
from itertools import pairwise
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    rows_of,
    session_settings,
    create_df,
)
from wayclock.operators.features import build_features
from wayclock.operators.responses import validate_responses
from wayclock.schemas import CATALOG, HISTORY, RAW
from wayclock.sources.feature_store import FeatureStore
from wayclock.sources.history_store import HistoryStore

RAW_HEADER = "timestamp,origin,destination,distance,duration,duration_in_traffic"
CLEANED_HEADER = (
    "timestamp,origin,destination,duration_mins,traffic_duration_mins,distance_kms"
)


def read_csv_headers(folder) -> set[str]:
    return {
        path.read_text("utf-8").split("\n")[0] for path in Path(folder).rglob("*.csv")
    }


@pytest.mark.parametrize("repeats_allowed", ["false", "true"])
def test_response_validation_is_independent_of_duplicate_keys_config(
    spark, repeats_allowed
):
    # Synthetic response bodies with duplicate keys or trailing text.
    valid_body = awkward.body(awkward.make_leg())
    duplicate_key_body = '{"note": 1, "note": 2, ' + valid_body[1:]
    expected_reasons = {
        duplicate_key_body: None,
        duplicate_key_body[:-2] + ', "junk"]}': None,
        '{"status": "NOT_FOUND", ' + valid_body[1:]: None,
        valid_body[:-1] + ', "status": "NOT_FOUND"}': "bad_status",
        duplicate_key_body.replace('"legs"', '"other"'): "no_leg",
        duplicate_key_body.replace('"distance"', '"other"'): "missing_text",
        duplicate_key_body[:-1]: "bad_body",
        duplicate_key_body + " junk": "bad_body",
        duplicate_key_body.replace('"', "'"): "bad_body",
        valid_body + ',"end of body"] <html>': "bad_body",
    }
    with session_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": repeats_allowed}
    ):
        validated_df = validate_responses(
            create_df(spark, zip(expected_reasons), "body string")
        )
        assert dict(validated_df.select("body", "reason").collect()) == expected_reasons


def test_writes_one_file_per_date_partition_regardless_of_task_count(
    spark, snapshot, tmp_path
):
    HistoryStore(spark, tmp_path).add(snapshot.history.repartition(16), "history")
    date_partitions = list(tmp_path.glob("*/observed_date=*"))
    assert len(list(tmp_path.rglob("part-*"))) == len(date_partitions) > 1


def test_in_order_feature_merges_match_full_rebuild_across_compactions(
    spark, snapshot, tmp_path
):
    store = FeatureStore(spark, tmp_path)
    boundaries = [
        "2000-01-01",
        "2024-03-09 22:10:00",
        "2024-03-10 09:00:00",
        "2100-01-01",
    ]
    for start, end in pairwise(boundaries):
        batch_df = snapshot.history.filter(
            f"observed_at > '{start}' AND observed_at <= '{end}'"
        )
        assert store.merge(batch_df, "history").filter("change != 'insert'").isEmpty()
        store.compact()
    assert len(store.live_batches()) == 1
    rebuilt_df = build_features(snapshot.history).rows.drop("segment")
    assert_same_rows(store.read().drop("source"), rebuilt_df)
