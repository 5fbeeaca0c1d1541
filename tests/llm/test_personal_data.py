import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of, session_settings
from wayclock.llm import queries
from wayclock.llm.personal_data import (
    RedactionPolicy,
    find_entities,
    risky_terms,
    sanitise,
)

# All names, addresses and numbers in this file are synthetic.


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_ENTITY_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_entities(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_ENTITY_TYPES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_entities(spark, texts) -> list[list[tuple]]:
    entities_df = documents(spark, texts).withColumn(
        "found", find_entities(col("text"))
    )
    return [
        [(e["kind"], e["start"], e["end"]) for e in entities]
        for entities in collect_column(entities_df, "found")
    ]


def corpus() -> list[str]:
    """Return three texts with an email address and two rare names, plus duplicate and PII-free texts."""
    pii_texts = [
        f"😀 {generate_text(n, 2)} Ask Zyxelda Marwick at zm@example.com today"
        for n in range(3)
    ]
    duplicates = ["Quillon at 192.0.2.1"] * 5
    clean_texts = [
        f"ask at the market today {generate_text(n, 2)}" for n in range(10, 98)
    ]
    return [
        *pii_texts,
        "Marwick",
        *duplicates,
        *clean_texts,
        None,
        "",
        "zm@example.com",
    ]


def test_entities_match_reference_regexes(spark):
    fragments = [
        *(
            "a",
            "_",
            "@",
            ".",
            "-",
            " ",
            "+",
            "(",
            ")",
            "😀",
            "\n",
            "0",
            "1",
            "255",
            "256",
        ),
        *(
            "b@c.d",
            "1.2.3",
            "4111 1111 1111 1111",
            "+1 (555) 010-",
            "000000000000",
            "9" * 12,
        ),
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    expected = [reference_entities(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        REFERENCE_ENTITY_TYPES
    )
    assert collect_entities(spark, texts) == expected


def test_handles_very_long_runs_and_many_entities(spark):
    texts = [
        "a" * 500_000 + "@",
        "7" * 300_000,
        "1 " * 200_000,
        "a@" + "b." * 200_000 + "c",
    ]
    assert collect_entities(spark, [*texts, "a@b.c " * 20_000]) == [
        [],
        [],
        [],
        [("email", 0, 400_003)],
        [("email", 6 * n, 6 * n + 5) for n in range(20_000)],
    ]


def test_disclosure_is_pointwise_mutual_information_over_information_content(spark):
    # The email address is in 4 of 100 documents, and in 3 of the 4 that contain "marwick".
    disclosure = math.log((3 / 4) / (4 / 100)) / -math.log(4 / 100)
    assert_same_rows(
        risky_terms(documents(spark, corpus()), RedactionPolicy(min_texts=3)),
        [
            {"term": "zyxelda", "disclosure": 1.0, "replacement": "[REMOVED]"},
            {"term": "marwick", "disclosure": disclosure, "replacement": "mar…"},
        ],
    )


def test_redacts_name_far_from_its_entity(spark):
    body = "see you at the market today " * 50
    pii_texts = [f"Zyxelda {body}zm@example.com", f"{body}Quillon 192.0.2.1"]
    pii_texts += [f"Quillon {body * n}192.0.2.1" for n in range(1, 10)]
    actual = collect_column(
        sanitise(documents(spark, [*pii_texts, *[body] * 89])), "text"
    )
    assert actual[:2] == [f"[REMOVED] {body}[EMAIL]", f"{body}[REMOVED] [IP]"]
    assert actual[2:] == [
        *(f"[REMOVED] {body * n}[IP]" for n in range(1, 10)),
        *[body] * 89,
    ]


@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(threshold=0.6, min_texts=2)]
)
def test_risky_terms_match_brute_force(spark, policy):
    rng = random.Random(0)
    words = generate_text(0, 400).split()
    addresses = [f"192.0.2.{n}" for n in range(200)]
    weights = [1 / rank for rank in range(1, 401)]
    docs = [
        (rng.sample(addresses, rng.randrange(4)), rng.choices(words, weights, k=12))
        for _ in range(300)
    ]
    # Add duplicates and one document with enough entities to span several blocks.
    docs += [*docs[:20], (addresses, words[200:])]
    entity_counts = Counter(entity for entities, _ in docs for entity in entities)
    term_counts = Counter(term for _, terms in docs for term in set(terms))
    texts = [", ".join(terms + entities) for entities, terms in docs]
    texts_by_pair = defaultdict(list)
    for text, (entities, terms) in zip(texts, docs):
        for pair in itertools.product(entities, set(terms)):
            texts_by_pair[pair].append(text)
    expected = {}
    for (entity, term), pair_texts in texts_by_pair.items():
        prior = entity_counts[entity] / len(docs)
        disclosure = math.log(len(pair_texts) / term_counts[term] / prior) / -math.log(
            prior
        )
        if disclosure >= policy.threshold and len(set(pair_texts)) >= policy.min_texts:
            expected[term] = max(disclosure, expected.get(term, 0))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = risky_terms(documents(spark, texts), policy).collect()
    assert 0 < len(expected) < len(term_counts)
    assert {row.term: row.disclosure for row in actual} == pytest.approx(expected)


def test_redacts_entities_and_risky_terms_and_preserves_clean_texts(spark):
    texts = corpus()
    actual = sorted(
        rows_of(sanitise(documents(spark, texts))), key=lambda row: row["doc_id"]
    )
    assert (
        actual[0]["text"]
        == "😀 [REMOVED] [REMOVED] Ask [REMOVED] mar… at [EMAIL] today"
    )
    redacted = [
        (span["kind"], texts[0][span["start"] : span["end"]])
        for span in actual[0]["spans"]
    ]
    assert redacted[2:] == [
        ("term", "Zyxelda"),
        ("term", "Marwick"),
        ("email", "zm@example.com"),
    ]
    expected_texts = ["mar…", *["[REMOVED] at [IP]"] * 5, *texts[9:-1], "[EMAIL]"]
    assert [row["text"] for row in actual[3:]] == expected_texts


def test_redacts_standalone_name_linked_to_entity_in_distinct_texts(spark):
    pii_texts = [f"{verb} Zyxelda at zm@example.com" for verb in ("ask", "see", "meet")]
    pii_texts += ["Quillon at 192.0.2.1"] * 5
    name_only_texts = ["😀 ask ZYXELDA", "😀 ask ZYXELDA", "ask Quillon"]
    docs_df = documents(
        spark, [*name_only_texts, *pii_texts, *["ask see meet at"] * 989]
    )
    actual = sorted(rows_of(sanitise(docs_df)), key=lambda row: row["doc_id"])
    name_span = {"start": 6, "end": 13, "kind": "term", "replacement": "[REMOVED]"}
    expected = [*[("😀 ask [REMOVED]", [name_span])] * 2, ("ask Quillon", [])]
    assert [(row["text"], row["spans"]) for row in actual[:3]] == expected
    assert [(row["text"], row["spans"]) for row in actual[11:]] == [
        ("ask see meet at", [])
    ] * 989


def test_report_matches_reference_regexes(spark, sample_folder):
    expected = []
    for doc in read_sample_rows(sample_folder, "documents"):
        spans = reference_entities(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in REFERENCE_ENTITY_TYPES
        }
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append({"doc_id": doc["doc_id"], **counts, "base_sha256": digest})
    assert any(row["n_email"] for row in expected)
    assert_same_rows(
        queries.personal_data_spans(spark, sample_folder).drop("spans"), expected
    )
