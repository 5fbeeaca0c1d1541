"""Contract tests for every operator: empty input, extra columns and the physical plan."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import get_physical_plan
from tests.support import precompute_test_results, rows_of, create_df
from wayclock.llm import (
    chat,
    decontamination,
    embedding_dedup,
    mixing,
    personal_data,
    quality,
    queries,
    secret_scan,
    simhash,
    token_counts,
    url_filter,
)

# One synthetic row covering the input columns of all operators, and one all-null row.
SCHEMA = (
    "doc_id long, vec_id long, page_id long, conv_id long, item_id long, turn long, quality int, "
    "role string, source string, text string, url string, embedding array<float>"
)
ROWS = [
    (*[1] * 7, "user", "web", "a@b.c token=abcdefg", "http://a.org/", [1.0]),
    (None,) * 12,
]
# Names that collide with the operators' intermediate columns.
EXTRA_COLUMNS = """node root count digest term token parent high low first_id position tile weight draw
    part earlier place domain _doc_id _vec_id _source _url _salt _plan _overlap _OVERLAP_ _secrets
    _digest _ENTITIES _terms _bounds a.b""".split()


def judge_urls(rows):
    rule_list = rows.sparkSession.sql(queries.URL_RULES)
    labelled = url_filter.apply_rule_list(rows, rule_list)
    return url_filter.judge_urls(rows, rule_list, url_filter.mine_block_rules(labelled))


def count_tokens(rows):
    sections = token_counts.sentence_sections("text")
    return token_counts.count_tokens(rows, sections, token_counts.Vocabulary.read())


# Each operator and the columns it adds.
OPERATORS = {
    "find_secrets": (secret_scan.find_secrets, "secrets"),
    "mask_secrets": (secret_scan.mask_secrets, ""),
    "drop_similar_vectors": (embedding_dedup.drop_similar_vectors, ""),
    "drop_similar_texts": (simhash.drop_similar_texts, ""),
    "score_quality": (
        lambda rows: quality.score_quality(rows, quality.fit_quality_model(rows, rows)),
        "score lines",
    ),
    "plan_mix": (
        lambda rows: mixing.plan_mix(rows, queries.default_mix_config(rows)),
        "size source_size target rate copies",
    ),
    "find_contamination": (
        lambda rows: decontamination.find_contamination(rows, rows),
        "matches n_words n_hit item_ids contaminated",
    ),
    "sanitise": (personal_data.sanitise, "spans"),
    "judge_urls": (judge_urls, "host path rule verdict mined_rule"),
    "count_tokens": (count_tokens, "n_tokens n_crossing n_outside section_tokens"),
    "format_conversations": (
        chat.format_conversations,
        "n_parts n_messages loss_spans",
    ),
}
JVM_ONLY_OPERATORS = "plan_mix sanitise judge_urls format_conversations".split()
SINGLE_PASS_OPERATORS = (
    "find_secrets mask_secrets score_quality find_contamination count_tokens".split()
)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    def run_operator(name, rows):
        operator, added_columns = OPERATORS[name]
        colliding_columns = dict.fromkeys(
            [*EXTRA_COLUMNS, *added_columns.split()], lit("mine")
        )
        df = create_df(spark, rows, SCHEMA).withColumns(colliding_columns)
        result = operator(df)
        return df.columns, result.columns, get_physical_plan(result), rows_of(result)

    return precompute_test_results(request, run_operator)


@pytest.mark.parametrize("rows", [[], ROWS], ids=["empty", "filled"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_column_name_collisions(outcomes, request, name, rows):
    input_columns, output_columns, plan, result = outcomes[request.node.nodeid].result()
    assert len(result) == len(rows)
    assert all(
        row[column] != "mine" for row in result for column in OPERATORS[name][1].split()
    )
    if name != "format_conversations":
        assert sorted(output_columns) == sorted(input_columns)
        assert all(row[column] == "mine" for row in result for column in EXTRA_COLUMNS)

    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
    if name in JVM_ONLY_OPERATORS:
        assert "Python" not in plan and "InArrow" not in plan
    if name in SINGLE_PASS_OPERATORS and rows:
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
