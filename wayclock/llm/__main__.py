"""Run a built-in report on a corpus directory and write the result as a Parquet table."""

import argparse
from collections.abc import Sequence

from wayclock.llm import queries
from wayclock.runtime import build_session, scratch_scope

REPORTS = {
    report.__name__: report
    for report in (
        queries.secret_spans,
        queries.embedding_groups,
        queries.quality_scores,
        queries.source_mix,
        queries.benchmark_overlap,
        queries.formatted_chats,
        queries.simhash_groups,
        queries.personal_data_spans,
        queries.url_verdicts,
        queries.sentence_token_counts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m wayclock.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--corpus", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    options = parser.parse_args(argv)
    spark = build_session(options.report)
    with scratch_scope():
        REPORTS[options.report](spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
