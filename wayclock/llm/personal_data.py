"""Redact personal data (PII) and the terms that disclose it, using only Spark expressions.

Regular expressions detect the protected *entities*: email and IP addresses, and card and phone
numbers. Masking them is not enough if, for example, a rare name next to an address still identifies
it. Following Sánchez and Batet (2016), corpus statistics are used to estimate how much a
term t discloses about an entity c:

    disclosure = PMI(c, t) / IC(c) = log(P(c | t) / P(c)) / -log P(c)

This is 1 if every document containing the term also contains the entity, and 0 if the two are
independent. Probabilities are fractions of all documents, regardless of the distance between the
term and the entity within a document. A *term* is a lowercased sequence of letters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    bit_or,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    explode,
    expr,
    forall,
    ifnull,
    inline,
    least,
    left,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from wayclock.llm.joins import HotKeys, skew_join, unique_column_name
from wayclock.llm.spans import let, find_regex_spans, replace_spans, span
from wayclock.runtime import materialize

TERM_PATTERN = r"[\p{L}\p{M}]++"
SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"
# Approximate block size for the entity-term join, so no single task generates all of a text's pairs.
ENTITIES_PER_BLOCK = 64
# Maximum size of a broadcast Bloom filter, in 64-bit words. A saturated filter produces more false
# positives, but never false negatives.
BLOOM_FILTER_WORDS = 2**20


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def validate_digits(digits: Column) -> Column:
        values = transform(reverse(digits), luhn_value)
        checksum = aggregate(values, lit(0), lambda acc, x: acc + x)
        return size(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), validate_digits)


class EntityType(NamedTuple):
    """A PII type, detected as leftmost non-overlapping `pattern` matches that pass `is_valid`."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long sequences of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    EntityType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: size(_extract_digits(value)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that determine which terms are risky and how they are redacted.

    A term is risky if its disclosure score for an entity is at least `threshold` and the two
    co-occur in at least `min_texts` distinct texts. The default is 1, since most people appear in
    only one text. A risky term is generalised to its first `stem_chars` letters if they are also
    the prefix of a term too common to reach the threshold. Otherwise it is removed.

    In texts without entities, a term is replaced only if it co-occurs with an entity it discloses
    in at least `min_texts_alone` distinct texts, since any rare word may co-occur once by chance.
    """

    threshold: float = 0.9
    min_texts: int = 1
    stem_chars: int = 3
    min_texts_alone: int = 2


def find_entities(text: Column) -> Column:
    """Return the `start`, `end`, `kind` and `value` of each entity in `text`.

    Entities are sorted by start offset, then in `ENTITY_TYPES` order.
    """

    def find_by_type(rank: int, kind: EntityType) -> Column:
        def tag_match(match: Column) -> Column:
            tags = lit(rank).alias("rank"), lit(kind.name).alias("kind")
            start, end, value = (
                match[name].alias(name) for name in ("start", "end", "value")
            )
            return struct(start, *tags, end, value)

        matches = F.filter(
            find_regex_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        return transform(matches, tag_match)

    entities = sort_array(
        concat(*(find_by_type(rank, kind) for rank, kind in enumerate(ENTITY_TYPES)))
    )
    return when(text.rlike("[0-9@]"), entities).otherwise(array())


def _digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def _distinct_terms(text: Column) -> Column:
    terms = array_distinct(regexp_extract_all(text, lit(TERM_PATTERN), 0))
    return array_distinct(transform(terms, lambda term: lower(term)))


def _mask_entity_texts(docs: DataFrame) -> DataFrame:
    """Return distinct texts containing entities, masking each entity and keeping only its hash."""
    text = col("text")
    texts = docs.filter(size(find_entities(text)) > 0).groupBy("text").count()
    texts = texts.withColumn("entities", find_entities(text))

    def hash_entity(entity: Column) -> Column:
        is_number = entity["kind"].isin("card", "phone")
        value = when(is_number, array_join(_extract_digits(entity["value"]), ""))
        return xxhash64(entity["kind"], coalesce(value, lower(entity["value"])))

    masked = replace_spans(
        text, col("entities"), lambda _, width: repeat(lit(" "), width)
    )
    return texts.select(
        _digest(text).alias("digest"),
        col("count").alias("copies"),
        masked.alias("text"),
        array_distinct(transform("entities", hash_entity)).alias("entities"),
    )


def _entity_occurrences(texts: DataFrame) -> DataFrame:
    """Return `digest`, `copies`, `entity` and document frequency `n_entity` per text and entity.

    Entities that occur in exactly the same texts have identical disclosure scores, so they are
    deduplicated to a single representative.
    """
    occurrences = texts.select("digest", "copies", explode("entities").alias("entity"))
    set_hash = struct(*(bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2)))
    entities = occurrences.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), set_hash.alias("set")
    )
    entities = (
        entities.groupBy("set", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("set")
    )
    return materialize(
        skew_join(occurrences, entities, ["entity"], "digest", "inner"), "held-entities"
    )


def _count_co_occurrences(
    texts: DataFrame, term_counts: DataFrame, n_docs: int, threshold: float
) -> DataFrame:
    """Count the documents (`n_both`) and distinct texts (`n_texts`) for each entity-term pair.

    Since `n_both` is at most `n_entity`, a term in more than `n_entity * (n_docs / n_entity) **
    (1 - threshold)` documents cannot reach the threshold, so those pairs are pruned.
    """
    n_entity = col("n_entity")
    limit = ceil(n_entity * F.pow(n_docs / n_entity, 1 - threshold)).alias("limit")
    entities = _entity_occurrences(texts).filter(n_entity < n_docs).select("*", limit)
    n_blocks = ceil(count("*") / ENTITIES_PER_BLOCK).alias("n_blocks")
    text_stats = entities.groupBy("digest").agg(
        F.max("limit").alias("text_limit"), n_blocks
    )

    term = explode(_distinct_terms(col("text"))).alias("term")
    terms = texts.join(text_stats, "digest").select(*text_stats.columns, term)
    terms = skew_join(
        terms,
        term_counts,
        ["term"],
        "digest",
        "inner",
        HotKeys(texts.select(term), ["term"]),
    )
    terms = terms.filter("n_term <= text_limit").selectExpr(
        "digest", "term", "n_term", "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    entities = entities.join(text_stats, "digest").withColumn(
        "block", pmod("entity", "n_blocks")
    )
    # Force a sort-merge join: a broadcast join would leave all of a text's blocks in one task.
    pairs = terms.join(entities.hint("merge"), ["digest", "block"]).filter(
        "n_term <= limit"
    )
    pairs = pairs.groupBy("entity", "n_entity", "term", "n_term")
    return pairs.agg(F.sum("copies").alias("n_both"), count("*").alias("n_texts"))


def _find_risky_terms(
    docs: DataFrame, texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each risky `term` with its `replacement` and maximum `disclosure` and `n_texts`."""
    n_docs = docs.count()
    terms = docs.select(explode(_distinct_terms(col("text"))).alias("term"))
    terms = materialize(
        terms.groupBy("term").agg(count("*").alias("n_term")), "term-counts"
    )
    stem = left("term", lit(policy.stem_chars)).alias("stem")
    stems = terms.groupBy(stem).agg(F.max("n_term").alias("n_stem"))
    pairs = _count_co_occurrences(texts, terms, n_docs, policy.threshold)
    pairs = materialize(
        pairs.filter(col("n_texts") >= policy.min_texts), "co-occurrences"
    )
    pair_stats = skew_join(pairs.select("*", stem), stems, ["stem"], "entity", "inner")

    entity_ic = log(n_docs / col("n_entity"))
    p_entity_given_term = least(col("n_both") / col("n_term"), lit(1.0))
    disclosure = 1 + try_divide(log(p_entity_given_term), entity_ic)
    # A stem discloses at most its own information content (IC), and is at least as frequent as
    # any term that starts with it.
    stem_is_safe = log(n_docs / col("n_stem")) < policy.threshold * entity_ic
    risky_df = pair_stats.filter(disclosure >= policy.threshold).groupBy("term", "stem")
    risky_df = risky_df.agg(
        F.max(disclosure).alias("disclosure"),
        F.max("n_texts").alias("n_texts"),
        every(stem_is_safe).alias("safe"),
    )
    replacement = (
        "if(safe AND stem != term, concat(stem, '…'), '[REMOVED]') AS replacement"
    )
    return materialize(
        risky_df.selectExpr("term", "disclosure", "n_texts", replacement), "risky-terms"
    )


def risky_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """List for review each `term` that `sanitise` replaces, with `disclosure` and `replacement`."""
    texts = materialize(_mask_entity_texts(docs), "protected-texts")
    return _find_risky_terms(docs, texts, policy).drop("n_texts")


def _with_bloom_match(
    df: DataFrame, lookup_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add `output_col`, true if the row's `key` may be in `lookup_df`, without shuffling `df`.

    False positives are possible. The Bloom filter is broadcast as a table of 64-bit words, so
    executors can probe it without Python.
    """
    slot_col, word_col = (
        unique_column_name(df, column) for column in ("place", "word")
    )
    slot = pmod(xxhash64(key), BLOOM_FILTER_WORDS)
    bitmask = expr(" | ".join(f"shiftleft(1L, hash({key}, {n}))" for n in range(4)))
    bloom_filter = lookup_df.groupBy(slot.alias(slot_col)).agg(
        bit_or(bitmask).alias(word_col)
    )
    df = df.join(broadcast(bloom_filter), slot == col(slot_col), "left")
    might_contain = col(word_col).isNotNull() & (
        col(word_col).bitwiseAND(bitmask) == bitmask
    )
    return df.withColumn(output_col, might_contain).drop(slot_col, word_col)


def _entity_free_texts(docs: DataFrame, risky_df: DataFrame) -> DataFrame:
    """Return each distinct entity-free `text` that may contain a risky term, with its `digest`."""
    text = col("text")
    texts = docs.select(_digest(text).alias("digest"), text)
    terms = texts.select(
        "digest", explode(regexp_extract_all(text, lit(TERM_PATTERN), 0))
    )
    terms = terms.select("digest", lower("col").alias("term"))
    terms = materialize(
        _with_bloom_match(terms, risky_df, "term", "passes").filter("passes"),
        "suspect-terms",
    )
    terms = skew_join(terms, risky_df.select("term"), ["term"], "digest", "semi")
    texts = (
        _with_bloom_match(texts, terms, "digest", "passes")
        .filter("passes")
        .drop("passes")
    )
    return materialize(texts.distinct(), "suspect-texts").filter(
        size(find_entities(text)) == 0
    )


def _find_risky_term_spans(texts: DataFrame, risky_df: DataFrame) -> DataFrame:
    """Return the spans of all risky terms, grouped by text `digest`."""
    matches = texts.select(
        "digest", inline(find_regex_spans(col("text"), TERM_PATTERN))
    )
    matches = matches.withColumn("term", lower("value")).drop("value")
    terms = texts.select(
        explode(regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0))
    )
    matches = skew_join(
        matches, risky_df, ["term"], "start", "inner", HotKeys(terms, ["col"])
    )
    spans = collect_list(
        struct("start", "end", lit("term").alias("kind"), "replacement")
    )
    return matches.groupBy("digest").agg(spans.alias("spans"))


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact entities and risky terms in `text`, and record the redactions in a `spans` column.

    Each span has `start` and `end` offsets into the original text, a `kind` (an `ENTITY_TYPES`
    name or `term`) and a `replacement`. Spans are sorted by start offset, and entities of
    different types may overlap.

    Texts with nothing to redact, including null and empty ones, are unchanged and are shuffled
    only on a Bloom filter false positive. `RedactionPolicy` controls which terms are redacted from
    texts without entities. Duplicate rows count as separate documents, and each produces an output
    row. An entity present in every document carries no information, so no term discloses it.
    """
    texts = materialize(_mask_entity_texts(docs), "protected-texts")
    risky_df = _find_risky_terms(docs, texts, policy)
    standalone_terms = materialize(
        risky_df.filter(col("n_texts") >= policy.min_texts_alone), "telling-terms"
    )
    standalone_spans = _find_risky_term_spans(
        _entity_free_texts(docs, standalone_terms), standalone_terms
    )
    digest_col, match_col, terms_col = (
        unique_column_name(docs, name) for name in ("digest", "listed", "terms")
    )
    term_spans = _find_risky_term_spans(texts, risky_df).union(standalone_spans)
    term_spans = materialize(term_spans.toDF(digest_col, terms_col), "term-spans")

    docs = docs.withColumn(digest_col, _digest("text"))
    hot_keys = HotKeys(docs, [digest_col])
    docs = _with_bloom_match(docs, term_spans, digest_col, match_col)
    candidates = skew_join(
        docs.filter(match_col), term_spans, [digest_col], "doc_id", hot=hot_keys
    )
    docs = (
        docs.filter(~col(match_col))
        .withColumn(terms_col, array().cast(SPANS_SCHEMA))
        .union(candidates)
    )

    def to_mask_span(entity: Column) -> Column:
        mask = concat(lit("["), upper(entity["kind"]), lit("]"))
        entity_span = span(entity["start"], entity["end"])
        return entity_span.withField("kind", entity["kind"]).withField(
            "replacement", mask
        )

    spans = concat(
        transform(find_entities(col("text")), to_mask_span), ifnull(terms_col, array())
    )
    docs = docs.withColumn(
        "spans", array_sort(spans, lambda a, b: a["start"] - b["start"])
    )
    text = replace_spans(
        col("text"), col("spans"), lambda match, _: match["replacement"]
    )
    return docs.withColumn("text", text).drop(digest_col, match_col, terms_col)
