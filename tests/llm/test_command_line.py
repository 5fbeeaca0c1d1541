import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, rows_of
from wayclock.llm import queries
from wayclock.llm.__main__ import main


def test_writes_report_and_fails_if_output_exists(
    spark, sample_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("wayclock.llm.__main__.build_session", lambda name: spark)
    output = str(tmp_path / "chats")
    arguments = ["formatted_chats", "--corpus", sample_folder, "--output", output]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    expected = rows_of(queries.formatted_chats(spark, sample_folder))
    assert_same_rows(spark.read.parquet(output), expected)
