import hashlib
import random
import re
import zlib

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    read_sample_rows,
)
from tests.support import assert_same_rows
from wayclock.llm import queries
from wayclock.llm.secret_scan import BASE58, BASE62, find_secrets, mask_secrets

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def brute_force_scan(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts) -> list[list[tuple]]:
    spans_per_doc = collect_column(find_secrets(documents(spark, texts)), "secrets")
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** n % len(alphabet)]
        for n in reversed(range(width))
    )


def test_prefilter_has_no_false_negatives(spark):
    # Synthetic credential fragments, concatenated at random.
    fragments = [
        *(
            "password",
            "PassWD",
            "secre",
            "secret",
            "token",
            "to\u212aen",
            "api_key",
            "APIKEY",
        ),
        *("=", ":", " = ", '"', "'", " ", "\n", "😀", "abc", "x.y-z_1", "AKIA", "akia"),
        *("ZZZZ9999", "0123456789ab", "ABCDEF012345", "f" * 23),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 24,
        "a" * 23,
        "token=token: abcdefgh",
        "é" * 3_000_000 + "b" * 99,
    ]
    expected = [brute_force_scan(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(BASE_PATTERNS)
    assert collect_secret_spans(spark, texts) == expected


def test_checksummed_keys_are_detected_only_with_valid_checksum(spark):
    # Synthetic test keys: each contains repeated letters or bytes and a valid checksum.
    body = "Zy" * 15
    token = f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}"
    payload = bytes.fromhex("0488ade4") + bytes(9) + b"\x07" * 65
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    wallet_key = encode_base_n(int.from_bytes(payload), BASE58, 111)
    age_key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    keys = {"service_token": token, "wallet_key": wallet_key, "age_key": age_key}

    actual = collect_secret_spans(spark, [f"😀 {key}." for key in keys.values()])
    assert actual == [[(kind, 2, 2 + len(key))] for kind, key in keys.items()]
    assert collect_secret_spans(
        spark, [f"{key[:20]}X{key[21:]}" for key in keys.values()]
    ) == [[], [], []]


def test_masks_only_secret_values(spark):
    # Synthetic credentials.
    texts = [
        f'😀 token = "{"ab" * 20}" and AKIA{"Z" * 16}.',
        f"secret: x-{'0' * 30}-y z",
    ]
    masked = collect_column(
        mask_secrets(documents(spark, texts + EDGE_CASE_TEXTS)), "text"
    )
    assert masked == [
        '😀 token = "[SECRET]" and [SECRET].',
        "secret: [SECRET] z",
        *EDGE_CASE_TEXTS,
    ]


def test_report_matches_brute_force(spark, data_folder):
    folder, expected = f"{data_folder}/sf0.01", []
    for doc in read_sample_rows(folder, "documents"):
        spans = brute_force_scan(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in BASE_PATTERNS
        }
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": serialised_spans,
            }
        )
    assert any(row["spans"] for row in expected)
    assert_same_rows(queries.secret_spans(spark, folder), expected)
