"""Predefined reports on a corpus folder. Each takes `(spark, folder)` and returns a DataFrame.

The folder contains the Parquet tables `documents`, `labels`, `benchmark`, `embeddings`, `pages` and
`conversations`, each named `<table>.parquet`. Reports return digests instead of full texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wayclock.llm import chat, personal_data, quality, token_counts, url_filter
from wayclock.llm.crf import LinearChainCRF
from wayclock.llm.decontamination import find_contamination
from wayclock.llm.embedding_dedup import group_similar_vectors
from wayclock.llm.mixing import MixConfig, cyclic_weights, plan_mix, word_count
from wayclock.llm.secret_scan import find_secrets
from wayclock.llm.simhash import group_similar_texts
from wayclock.runtime import materialize

# Weights assigned to sources round-robin, and manually defined URL rules.
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = """VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
    AS rules(host, path, verdict)"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(docs: DataFrame, folder: str) -> LinearChainCRF:
    """Train the classifier on `docs` using the folder's labels, excluding the holdout split."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out()))


def default_mix_config(docs: DataFrame) -> MixConfig:
    return MixConfig(cyclic_weights(docs, SOURCE_WEIGHTS))


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span counts and digest for `base_kinds`, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    counts = (
        size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(format_spans(filter_spans(*base_kinds)), 256)
    return docs.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report spans of secret assignments, access keys, long hex strings and other keys."""
    scanned = find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(scanned, "secrets", ["assign", "access", "hex"])


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's edge count (cosine similarity >= 0.9), component and `kept` flag."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, train_quality_model(docs, folder))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("lines").alias("n_lines"),
        size(array_remove("lines.good", True)).alias("n_bad_lines"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count, along with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    return plan_mix(sizes, default_mix_config(sizes), col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap in words, and whether it is contaminated."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "zeroifnull(array_max(matches.length)) AS longest_match",
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format `turns`, then hash the turns and loss text parsed back from the output.

    Spark cannot compute SHA-256 incrementally, so multi-part conversations are concatenated before
    hashing. Single-part conversations are hashed before that shuffle.
    """
    text = col("text")
    parsed = chat.parse_turns(text, col("continued_role"))
    parts = chat.format_conversations(turns).withColumn("parsed", parsed)
    lines = transform(
        "parsed", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    loss_texts = chat.extract_loss_texts(text, col("loss_spans"))
    parts = parts.withColumns(
        {"turns": array_join(lines, ""), "loss": array_join(loss_texts, "")}
    )

    def aggregate_digest(name: str) -> Column:
        is_single_part = col("n_parts") == 1
        part_value = (
            when(is_single_part, sha2(name, 256)).otherwise(col(name)).alias("piece")
        )
        joined = array_join(
            sort_array(collect_list(struct("part", part_value)))["piece"], ""
        )
        return (
            when(is_single_part, joined)
            .otherwise(sha2(joined, 256))
            .alias(f"{name}_sha256")
        )

    digests = parts.groupBy("conv_id", "n_parts").agg(
        F.sum(size("parsed")).alias("n_turns"),
        aggregate_digest("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest("loss"),
        F.sum(length(text)).alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )
    return digests.drop("n_parts")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's fingerprint, near-duplicate group and `kept` flag."""
    groups = group_similar_texts(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's spans of personal data and of terms that disclose it."""
    sanitised = personal_data.sanitise(read_table(spark, folder, "documents"))
    return _build_span_report(
        sanitised, "spans", [kind.name for kind in personal_data.ENTITY_TYPES]
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed by `URL_RULES`, falling back to mined rules.

    The folder has no URL labels, so the `URL_RULES` verdicts are used as labels for rule mining.
    """
    pages = read_table(spark, folder, "pages")
    rule_list = spark.sql(URL_RULES)
    block_rules = url_filter.mine_block_rules(
        url_filter.apply_rule_list(pages, rule_list)
    )
    verdicts = url_filter.judge_urls(pages, rule_list, block_rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report token counts per document and per sentence, using the default vocabulary."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"),
        token_counts.sentence_sections("text"),
        token_counts.Vocabulary.read(),
    )
    return counts.select(
        "doc_id", "n_tokens", "n_crossing", "n_outside", "section_tokens"
    )
