import math
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows, split_on_whitespace
from tests.support import group_rows, rows_of, create_df
from wayclock.llm import queries
from wayclock.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    plan_mix,
    source_rates,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # With a 1000-word budget, "tiny" is capped first; "small" hits its cap only on redistribution.
    sizes = {
        "tiny": 10,
        "small": 90,
        "large": 500,
        None: 300,
        "unlisted": 100,
        "empty": 0,
    }
    docs = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    weights = [(source, 1.0) for source in ("tiny", "small", "empty", "absent", None)]
    weights += [
        ("large", 0.5),
        ("large", 0.5),
        ("unlisted", None),
        ("unlisted", math.nan),
    ]
    rates = source_rates(
        create_df(spark, docs, SOURCE_DOCUMENTS_SCHEMA),
        MixConfig(create_df(spark, weights, WEIGHTS_SCHEMA)),
    )
    assert {row["source"]: (row["target"], row["rate"]) for row in rows_of(rates)} == {
        "tiny": (30, 3),
        "small": (270, 3),
        "large": (350, 0.7),
        None: (350, 350 / 300),
        **dict.fromkeys(("unlisted", "empty", "absent"), (0, 0)),
    }


def test_copy_counts_use_seeded_stochastic_rounding(spark):
    docs = spark.range(8000).selectExpr(
        "id doc_id", "'a b' text", "if(id < 6000, 'a', 'b') source"
    )
    config = MixConfig(create_df(spark, [("a", 3.0), ("b", 5.0)], WEIGHTS_SCHEMA))
    plan = rows_of(plan_mix(docs, config))
    for source, rate in (("a", 0.5), ("b", 2.5)):
        copies = [row["copies"] for row in plan if row["source"] == source]
        assert set(copies) == {math.floor(rate), math.ceil(rate)}
        assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.04)

    def collect_copies(df, config):
        return sorted(mix_sources(df, config).select("doc_id", "copy").collect())

    expected = sorted(
        (row["doc_id"], copy) for row in plan for copy in range(row["copies"])
    )
    assert collect_copies(docs.repartition(3), config) == expected
    assert collect_copies(docs, MixConfig(config.weights, seed=1)) != expected


def test_small_sources_with_varied_document_sizes_approximate_targets(
    spark, data_folder
):
    by_source = queries.source_mix(spark, f"{data_folder}/sf0.01").groupBy(
        "source", "target"
    )
    for _, target, n_words in by_source.sum("taken").collect():
        assert n_words == pytest.approx(target, rel=0.05)


def test_budget_exceeding_all_caps_upsamples_every_row_to_cap(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 300_000]
    docs = create_df(
        spark, [(None, text, None) for text in texts * 2], SOURCE_DOCUMENTS_SCHEMA
    )
    plan = rows_of(plan_mix(docs, MixConfig(cyclic_weights(docs, [1]), budget=10**9)))
    expected = Counter((text, len(split_on_whitespace(text)), 3) for text in texts * 2)
    assert (
        Counter((row["text"], row["size"], row["copies"]) for row in plan) == expected
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uff21", "😀", None]
    docs = create_df(
        spark,
        [(0, "", source) for source in sources[::-1] * 2],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    weights = dict(cyclic_weights(docs, (1, 2, 3)).collect())
    assert [weights[source] for source in sources] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_source_mix_matches_reference_redistribution(spark, sample_folder):
    docs = read_sample_rows(sample_folder, "documents")
    sizes = {doc["doc_id"]: len(split_on_whitespace(doc["text"])) for doc in docs}
    sources = sorted(group_rows(docs, lambda doc: doc["source"]).items())
    totals = {
        source: sum(sizes[doc["doc_id"]] for doc in group) for source, group in sources
    }
    pending_weights = {source: n % 3 + 1 for n, source in enumerate(totals)}
    targets = {}
    while pending_weights:
        words_per_weight = (sum(totals.values()) - sum(targets.values())) / sum(
            pending_weights.values()
        )
        over_cap = [
            source
            for source, weight in pending_weights.items()
            if words_per_weight * weight > 3 * totals[source]
        ]
        for source in over_cap or list(pending_weights):
            targets[source] = min(
                words_per_weight * pending_weights.pop(source), 3 * totals[source]
            )

    report = rows_of(queries.source_mix(spark, sample_folder))
    assert {row["doc_id"]: row["size"] for row in report} == sizes
    for row in report:
        assert row["source_size"] == totals[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs = spark.range(1000).selectExpr(
        "bigint(NULL) doc_id", "'web' source", "string(id) text"
    )
    weights = spark.sql("SELECT 'web' AS source, 1 AS weight")
    assert 390 <= mix_sources(docs, MixConfig(weights, budget=400)).count() <= 410
