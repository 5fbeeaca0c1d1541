import random
import re
from itertools import combinations

import pytest

from tests.llm.support import lower_ascii, read_sample_rows
from tests.support import rows_of, create_df
from wayclock.llm import queries
from wayclock.llm.url_filter import RuleMiningConfig, judge_urls, mine_block_rules

# All URLs in this file are synthetic.
PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, verdict string"
RULE_LIST_SCHEMA = "host string, path string, verdict string"
BLOCK_RULES_SCHEMA = (
    "tokens array<string>, token string, support double, confidence double"
)


def test_applies_longest_matching_rule_and_falls_back_to_mined_rules(spark):
    rule_list = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("a.example.org", "/e", "allow"),
        ("test", None, "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    block_rules = [
        (["host:bets", "path:win"], "host:bets", 0.1, 0.96),
        (["query:spam"], "query:spam", 0.1, 0.99),
    ]
    expected = {
        "https://WWW.Example.ORG/es/x?q#f": ("example.org/es/", "block", None),
        "http://example.org/ES/": ("org/", "allow", None),
        "http://notexample.org/es/": ("org/", "allow", None),
        "http://a.example.org/es/": ("example.org/es/", "block", None),
        "http://a.example.org/en": ("a.example.org/e", "allow", None),
        "http://example.org?/es/": (None, "allow", None),
        "http://example.org:80/es/": (None, "allow", None),
        f"http://{'x.' * 50_000}test": ("test", "block", None),
        "http://bets.example.org/win": ("org/", "allow", None),
        "http://bets.example.net/win2": (None, "block", "host:bets path:win"),
        "http://bets.example.net/win?spam": (None, "block", "query:spam"),
        "http://bets.example.net/lose#win": (None, "allow", None),
        "example.org/es/": (None, "allow", None),
        "": (None, "allow", None),
        None: (None, "allow", None),
    }
    pages_df = create_df(spark, [*enumerate(expected)] * 2, PAGES_SCHEMA)
    rule_dfs = create_df(spark, rule_list * 2, RULE_LIST_SCHEMA), create_df(
        spark, block_rules, BLOCK_RULES_SCHEMA
    )
    actual = rows_of(judge_urls(pages_df, *rule_dfs))
    assert len(actual) == 2 * len(expected)
    assert {
        r["url"]: (r["rule"], r["verdict"], r["mined_rule"]) for r in actual
    } == expected
    parsed_urls = {row["url"]: (row["host"], row["path"]) for row in actual}
    assert parsed_urls["https://WWW.Example.ORG/es/x?q#f"] == (
        "www.example.org",
        "/es/x",
    )
    assert parsed_urls[None] == parsed_urls["example.org/es/"] == ("", "")


@pytest.mark.parametrize("max_tokens", [12, 1])
def test_mined_rules_match_brute_force(spark, max_tokens):
    rng = random.Random(0)
    baskets = {frozenset(rng.sample("abcdefghij", 4)) for _ in range(300)}
    blocked = {basket for basket in baskets if "a" in basket or {"b", "c"} <= basket}
    rule_metrics = {}
    for tokens in (
        set(itemset) for n in range(1, 5) for itemset in combinations("abcdefghij", n)
    ):
        blocked_count, match_count = (
            sum(tokens <= basket for basket in urls) for urls in (blocked, baskets)
        )
        if blocked_count >= 5 and blocked_count / match_count >= 0.95:
            rule_metrics[frozenset(tokens)] = (
                blocked_count / len(baskets),
                blocked_count / match_count,
            )
    expected = {
        tuple(f"path:{token}" for token in sorted(tokens)): metrics
        for tokens, metrics in rule_metrics.items()
        if not any(other_tokens < tokens for other_tokens in rule_metrics)
    }
    assert {("path:a",), ("path:b", "path:c")} <= expected.keys()

    labelled_urls = [
        (f"x:///{'/'.join(b)}", "block" if b in blocked else "allow") for b in baskets
    ]
    labelled_urls += [labelled_urls[0]] * 100 + [(None, "block"), ("x:///a", None)]
    config = RuleMiningConfig(max_tokens=max_tokens)
    rules = rows_of(
        mine_block_rules(create_df(spark, labelled_urls, LABELLED_URLS_SCHEMA), config)
    )
    assert {
        tuple(r["tokens"]): (r["support"], r["confidence"]) for r in rules
    } == expected


def test_long_url_template_does_not_cause_combinatorial_explosion(spark):
    template = "/".join(map(str, range(100, 160)))
    labelled_urls = [
        (f"http://{host}.example/{template}/{n}", verdict)
        for host, verdict in (("bets", "block"), ("news", "allow"))
        for n in range(10)
    ]
    rules_df = mine_block_rules(
        create_df(spark, labelled_urls, LABELLED_URLS_SCHEMA),
        RuleMiningConfig(max_tokens=6),
    )
    assert [rule.tokens for rule in rules_df.collect()] == [["host:bets"]]


def test_mines_rule_combining_low_confidence_tokens_in_long_urls(spark):
    template = "/".join(map(str, range(100, 115)))
    paths = [(f"{template}/a/b/c", "block", 10), (template, "allow", 2)]
    paths += [(pair, "allow", 10) for pair in ("a/b", "a/c", "b/c")]
    labelled_urls = [
        (f"x:///{path}#{n}", label)
        for path, label, url_count in paths
        for n in range(url_count)
    ]
    rules_df = mine_block_rules(create_df(spark, labelled_urls, LABELLED_URLS_SCHEMA))
    pairs = [
        [f"path:{n}", f"path:{letter}"] for n in range(100, 115) for letter in "abc"
    ]
    triple = ["path:a", "path:b", "path:c"]
    assert sorted(rule.tokens for rule in rules_df.collect()) == [*pairs, triple]


def test_report_verdicts_match_rule_list(spark, sample_folder):
    rules = spark.sql(queries.URL_RULES).collect()
    report = {
        row["page_id"]: row
        for row in rows_of(queries.url_verdicts(spark, sample_folder))
    }
    pages = read_sample_rows(sample_folder, "pages")
    assert len(report) == len(pages)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        row, host = report[page["page_id"]], lower_ascii(host)
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback = None, "block" if row["mined_rule"] else "allow"
        decision = max(matching_rules, key=lambda rule: len(rule[0]), default=fallback)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            *decision,
        )
