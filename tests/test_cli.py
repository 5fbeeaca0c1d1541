"""End-to-end CLI tests, from landed responses to a forecast."""

import pytest

from tests import awkward
from tests.support import rows_of, create_df
from wayclock import cli
from wayclock.functions.times import POLL_INTERVAL
from wayclock.schemas import HISTORY, RESPONSES
from wayclock.sources.formats import RESPONSES_JSON
from wayclock.sources.store import read_published


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str) -> str:
        cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_responses_to_forecast(spark, run, tmp_path):
    # Synthetic directions API responses.
    bodies = (
        awkward.body(awkward.make_leg(traffic=f"{20 + n % 7} mins")) for n in range(50)
    )
    polls = [
        (n, "A", "B", awkward.START_TIME + n * POLL_INTERVAL, body)
        for n, body in enumerate(bodies)
    ]
    RESPONSES_JSON.write(create_df(spark, polls, RESPONSES), f"{tmp_path}/landing")
    (tmp_path / "catalog.json").write_text('{"origin": "A", "destination": "B"}')

    assert "accepted=50" in run(
        "collect --landing ~/landing --raw ~/raw --rejects ~/rejects"
    )
    run("stream-clean --raw ~/raw --cleaned ~/cleaned --checkpoint-folder ~/checkpoint")
    input_args = "--history ~/cleaned --models ~/models"
    with pytest.raises(SystemExit, match="holds no models"):
        run(f"forecast {input_args} --origin A --destination B --hour 23")
    run(f"train {input_args} --hidden-size 2 --epochs 10")
    run(f"evaluate {input_args} --catalog ~/catalog.json --output ~/evaluation")
    (report,) = rows_of(read_published(spark, f"{tmp_path}/evaluation/report"))
    assert (report["status"], report["samples"]) == ("ok", 14)

    assert "rows_appended=50" in run(
        "load-history --cleaned ~/cleaned --history ~/history"
    )
    forecast_args = "--origin A --destination B --hour 23"
    output = run(f"forecast --history ~/history --models ~/models {forecast_args}")
    assert "ok|" in output and "2024-03-10 06:10:00" in output


def test_jobs_run_with_imported_models(spark, run, tmp_path, awkward_folder):
    def get_table_path(name):
        return f"{awkward_folder}/{name}.parquet"

    artifact_args = f"--saved-scalers {get_table_path('saved_scalers')} --saved-models {get_table_path('saved_models')}"
    run(f"import-models {artifact_args} --models ~/models")
    run("compact-models --models ~/models")
    input_args = f"--history {get_table_path('travel_history')} --models ~/models"
    ingest_args = f"--landing {get_table_path('direction_responses')} --raw {get_table_path('raw_observations')}"
    for command in (
        f"answer --requests {get_table_path('forecast_requests')}",
        "forecast-hours",
        f"run-all {ingest_args} --hour 23",
    ):
        run(f"{command} {input_args} --output ~/{command.split()[0]}")
    for folder in ("answer", "forecast-hours", "run-all/forecasts"):
        assert (
            not read_published(spark, f"{tmp_path}/{folder}")
            .filter("status = 'ok'")
            .isEmpty()
        )
