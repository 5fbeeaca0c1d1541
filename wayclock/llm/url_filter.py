"""Allow or block URLs using a rule list and association rules mined from labelled URLs.

The rule list takes precedence whenever one of its rules matches. For all other URLs, FP-growth
mines itemsets of URL tokens that predict blocking (Liu, Hsu and Ma, 1998), and an inverted index
from tokens to itemsets finds the ones that a URL contains. Everything runs in the JVM, once per
distinct URL.
"""

import math
import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    ifnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from wayclock.llm.joins import skew_join
from wayclock.llm.spans import let
from wayclock.runtime import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return ifnull(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first `://` to the next `/`, `?` or `#`.

    The result is an empty string if the URL has no `://`.
    """
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path, from the end of the host to the next `?` or `#`."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct runs of letters or of digits, prefixed by URL part, e.g. `host:shop`."""

    def tokenize_part(part: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}++|\p{N}++"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def apply_rule_list(pages: DataFrame, rule_list: DataFrame) -> DataFrame:
    """Return each distinct `url` that matches a rule, with the winning `rule` and its `verdict`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule wins; ties go to block rules, then to the first by name.
    A null path matches all paths. Rules without a host, or with a verdict other than allow or
    block, are ignored.
    """
    rules = rule_list.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _lower_ascii("host").alias("domain"),
        ifnull("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    def domain_suffixes(host: Column) -> Column:
        suffixes = (
            substring_index(host, ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
        return array_distinct(array(*suffixes))

    urls = pages.select("url").distinct()
    urls = urls.withColumn("domain", explode(let(extract_host("url"), domain_suffixes)))
    matches = skew_join(urls, rules, ["domain"], "url", "inner")
    matches = matches.filter(extract_path("url").startswith(col("prefix")))
    matches = matches.withColumn("rule", concat("domain", "prefix"))
    best_rule = F.min(
        struct(-length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    )
    return (
        matches.groupBy("url")
        .agg(best_rule.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds that determine which token itemsets become rules.

    At least `min_confidence` of the labelled URLs containing an itemset must be blocked. Those
    blocked URLs must make up at least `min_support` of all labelled URLs and number at least
    `min_urls`.

    A URL with n frequent tokens has 2^n itemsets, so FP-growth uses only its top `max_tokens`
    tokens by confidence, and a pruned search adds the missed itemsets. The resulting rules do not
    depend on `max_tokens`.
    """

    min_support: float = 0.01
    min_confidence: float = 0.95
    min_urls: int = 5
    max_tokens: int = 12


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose `tokens` it contains, using `token` as the join key."""
    exploded = urls.withColumn("token", explode("url_tokens"))
    candidates = skew_join(exploded, rules, ["token"], "url", "inner")
    return candidates.filter(
        forall("tokens", lambda token: array_contains("url_tokens", token))
    )


def _count_aggregates() -> tuple[Column, Column]:
    return count_if("blocked").alias("n_blocked"), count("*").alias("n_urls")


class _RuleMiner:
    """Mines rules from `examples`: distinct URLs with their `url_tokens` and a `blocked` label.

    An *itemset* row has sorted `tokens`, the rarest of them as `token`, `n_blocked` and `n_urls`.
    It is frequent if `n_blocked` reaches the minimum support count, `least`.
    """

    def __init__(self, examples: DataFrame, config: RuleMiningConfig):
        self.examples, self.mining = examples, config
        self.n_blocked, self.n_urls = examples.agg(*_count_aggregates()).first()
        self.least = max(
            config.min_urls, math.ceil(config.min_support * self.n_urls), 1
        )
        self.is_frequent = col("n_blocked") >= self.least
        self.is_confident = col("n_blocked") / col("n_urls") >= config.min_confidence
        self.held = examples.select(
            "url", "blocked", explode("url_tokens").alias("token")
        )
        frequent_tokens = (
            self.held.groupBy("token")
            .agg(*_count_aggregates())
            .filter(self.is_frequent)
        )
        self.tokens = materialize(frequent_tokens, "url-tokens")

    def rules(self) -> DataFrame:
        """Return the minimal itemsets that meet the support and confidence thresholds."""
        baskets = materialize(self._baskets(self.held.filter("blocked")), "baskets")
        itemsets = materialize(self._indexed(self._fp_growth(baskets)), "combinations")
        counts = (
            _join_matching_rules(self.examples, itemsets)
            .groupBy("tokens", "token")
            .agg(*_count_aggregates())
        )
        counts = materialize(counts, "counted")
        if not baskets.filter(size("url_tokens") > self.mining.max_tokens).isEmpty():
            counts = self._completed(counts)
        rules = materialize(
            self._pruned(counts.filter(self.is_confident), counts), "url-rules"
        )
        rules_as_urls = rules.selectExpr("tokens AS url", "tokens AS url_tokens")
        redundant = (
            _join_matching_rules(rules_as_urls, rules)
            .filter("tokens != url")
            .selectExpr("url AS tokens")
        )
        return rules.join(redundant, "tokens", "anti")

    def _baskets(self, token_rows: DataFrame) -> DataFrame:
        """Collect each URL's frequent tokens into `url_tokens`, highest confidence first."""
        token_rows = skew_join(token_rows, self.tokens, ["token"], "url", "inner")
        ranked = sort_array(collect_list(struct(expr("n_urls / n_blocked"), "token")))
        return token_rows.groupBy("url", "blocked").agg(
            ranked["token"].alias("url_tokens")
        )

    def _fp_growth(self, baskets: DataFrame) -> DataFrame:
        n_partitions = int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # FP-growth rounds its minimum support up to a count. Subtract 0.5 to keep that at `least`.
        min_support = (self.least - 0.5) / max(baskets.count(), self.least)
        items = baskets.select(
            F.slice("url_tokens", 1, self.mining.max_tokens).alias("items")
        )
        model = FPGrowth(minSupport=min_support, numPartitions=n_partitions).fit(items)
        return model.freqItemsets.selectExpr("sort_array(items) AS tokens")

    def _indexed(self, itemsets: DataFrame) -> DataFrame:
        """Add each itemset's rarest token as its index key, `token`."""
        postings = itemsets.withColumn("token", explode("tokens"))
        token_counts = self.tokens.selectExpr("token", "n_urls AS with_token")
        postings = skew_join(postings, token_counts, ["token"], "tokens", "inner")
        rarest_token = F.min(struct("with_token", "token"))["token"].alias("token")
        return postings.groupBy(itemsets.columns).agg(rarest_token)

    def _pruned(self, itemsets: DataFrame, known_itemsets: DataFrame) -> DataFrame:
        """Drop itemsets with a parent that is already confident or matches the same allowed URLs.

        A parent is the itemset with one token removed. No minimal rule can contain a dropped
        itemset.
        """
        n_allowed = col("n_urls") - col("n_blocked")
        parent_tokens = explode(
            transform("tokens", lambda token: array_remove("tokens", token))
        )
        children = itemsets.select(
            "tokens", n_allowed.alias("allowed"), parent_tokens.alias("parent")
        )
        parents = known_itemsets.select("tokens", n_allowed, self.is_confident)
        parents = parents.toDF("parent", "parent_allowed", "parent_confident")
        redundant = skew_join(children, parents, ["parent"], "tokens", "inner")
        redundant = redundant.filter(
            "parent_confident OR parent_allowed = allowed"
        ).select("tokens")
        return itemsets.join(redundant, "tokens", "anti")

    def _completed(self, known_itemsets: DataFrame) -> DataFrame:
        """Add the itemsets that FP-growth missed and that a minimal rule could contain.

        Each candidate extends its prefix by one token, as in Apriori (Agrawal and Srikant, 1994).
        """
        baskets = materialize(self._baskets(self.held), "all-baskets")
        singletons = self.tokens.withColumn("tokens", array("token"))
        known_itemsets = frontier = known_itemsets.filter(
            size("tokens") > 1
        ).unionByName(singletons)
        excludes_some_allowed = (
            col("n_urls") - col("n_blocked") < self.n_urls - self.n_blocked
        )
        next_tokens = F.filter("url_tokens", lambda token: token > array_max("tokens"))
        while not frontier.isEmpty():
            prefixes = self._pruned(
                frontier.filter(~self.is_confident & excludes_some_allowed),
                known_itemsets,
            )
            matches = _join_matching_rules(
                baskets, materialize(prefixes.select("tokens", "token"), "stems")
            )
            candidates = matches.select(
                "blocked", "tokens", explode(next_tokens).alias("last")
            )
            candidates = candidates.groupBy(
                array_append("tokens", col("last")).alias("tokens")
            )
            candidates = (
                candidates.agg(*_count_aggregates())
                .filter(self.is_frequent)
                .join(known_itemsets, "tokens", "anti")
            )
            frontier = materialize(
                self._indexed(materialize(candidates, "longer")), "counted"
            )
            known_itemsets = known_itemsets.unionByName(frontier)
        return known_itemsets


def mine_block_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine all minimal itemsets of `tokens` that predict a block from URLs with a `verdict`.

    Each rule has its `support` and `confidence`, computed over all tokens of all labelled URLs,
    and its index key, `token`. URLs are deduplicated, and count as blocked if any of their labels
    is a block. Rows with a null URL or an unknown verdict are ignored.
    """
    labelled = labelled.filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    examples = labelled.groupBy("url").agg(
        bool_or(col("verdict") == BLOCK).alias("blocked")
    )
    examples = materialize(
        examples.withColumn("url_tokens", tokenize_url("url")), "labelled-urls"
    )
    miner = _RuleMiner(examples, config)
    metric_exprs = (
        f"n_blocked / {max(miner.n_urls, 1)} AS support",
        "n_blocked / n_urls AS confidence",
    )
    return materialize(
        miner.rules().selectExpr("tokens", "token", *metric_exprs), "block-rules"
    )


def judge_urls(
    pages: DataFrame, rule_list: DataFrame, block_rules: DataFrame
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its `verdict`, and the rule that determined it.

    `rule` is the winning rule from `apply_rule_list`. If there is none, `mined_rule` holds the
    tokens of the highest-confidence match in `block_rules`, with ties broken by higher support and
    then by tokens. URLs that match neither are allowed, as are null or malformed ones.
    """
    list_matches = apply_rule_list(pages, rule_list)
    urls = pages.select("url").distinct().withColumn("url_tokens", tokenize_url("url"))
    best_tokens = F.min(struct(-col("confidence"), -col("support"), "tokens"))["tokens"]
    mined_matches = (
        _join_matching_rules(urls, block_rules)
        .groupBy("url")
        .agg(array_join(best_tokens, " ").alias("mined"))
    )
    verdicts = list_matches.join(mined_matches, "url", "full").selectExpr(
        "url",
        "rule",
        f"ifnull(verdict, '{BLOCK}') AS verdict",
        "if(rule IS NULL, mined, NULL) AS mined_rule",
    )
    pages = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    joined = skew_join(pages, verdicts, ["url"], "page_id")
    return joined.withColumn("verdict", ifnull("verdict", lit(ALLOW)))
