"""Detect and mask credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regular expression is
evaluated only at offsets where one of its keywords starts, and matches that include a checksum
must pass validation. No shuffle is required.
"""

import functools
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    sort_array,
    transform,
)

from wayclock.llm.batches import pieces
from wayclock.llm.joins import unique_column_name
from wayclock.llm.spans import replace_spans, span

# Encoding alphabets used by checksummed credentials, and the Bech32 generator coefficients.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return functools.reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _passes_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _passes_base58check(match: re.Match) -> bool:
    number = _decode_base_n(match[0], BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _passes_bech32(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits = [ord(c) >> 5 for c in prefix]
    low_bits = [ord(c) & 31 for c in prefix]
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            if top_bits >> bit & 1:
                checksum ^= coefficient
    return checksum == 1


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Every match of `pattern` must start with one of `keywords`, and no keyword may contain another.
    Matches are leftmost and non-overlapping within a kind. A match that fails `is_valid` is
    discarded but still consumes its input. If the pattern has a `value` group, only that group is
    masked.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda match: len(match["value"]) >= 6,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})",
        _passes_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        _passes_base58check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        _passes_bech32,
    ),
)

SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(("start", "end", "value_start"), pa.int32()),
        }
    )
)
_PREFILTER_NORMALIZATION = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


def _normalize_for_prefilter(text: str) -> str:
    """Convert text to lowercase ASCII, one character per code point, with hex digits mapped to 0.

    Hex strings have no keyword of their own, so the prefilter matches them as sequences of zeros.
    """
    return (
        text.encode("ascii", "replace")
        .translate(_PREFILTER_NORMALIZATION)
        .decode("ascii")
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_normalize_for_prefilter, rule.keywords):
                existing = self.keywords.get(keyword, ())
                self.keywords.add_word(keyword, (*existing, (rule_idx, len(keyword))))
        self.keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        matches, last_end = [], [0] * len(self.rules)
        for end_idx, hits in self.keywords.iter(_normalize_for_prefilter(text)):
            for rule_idx, length in hits:
                start = end_idx + 1 - length
                if start >= last_end[rule_idx] and (
                    match := self.patterns[rule_idx].match(text, start)
                ):
                    last_end[rule_idx] = match.end()
                    if self.rules[rule_idx].is_valid(match):
                        value_start = match.start(match.re.groupindex.get("value", 0))
                        matches.append((start, rule_idx, match.end(), value_start))
        return [
            (self.rules[rule_idx].kind, start, *rest)
            for start, rule_idx, *rest in sorted(matches)
        ]


def _secret_spans_column(rules: Sequence[SecretRule]) -> Column:
    @arrow_udf(SECRETS_SCHEMA)
    def scan_for_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(rules)
        for batch in batches:
            for chunk in pieces(batch):
                texts = batch[chunk].fill_null("").to_pylist()
                yield pa.array(
                    [scanner.scan(text) for text in texts], _SECRETS_ARROW_TYPE
                )

    return scan_for_secrets(make_valid_utf8("text"))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column of spans in `text` matching `rules`, sorted by start, then rule order.

    Offsets are in code points, and spans of different kinds may overlap. Null and empty texts have
    no spans. Texts are never truncated, and each duplicate row produces its own output row.
    """
    return docs.withColumn("secrets", _secret_spans_column(rules))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Mask the value of each secret that `find_secrets` detects in `text`, preserving nulls."""
    secrets_col = unique_column_name(docs, "secrets")
    spans = transform(
        secrets_col, lambda secret: span(secret["value_start"], secret["end"])
    )
    masked = replace_spans(col("text"), sort_array(spans), lambda *_: lit(mask))
    return (
        docs.withColumn(secrets_col, _secret_spans_column(rules))
        .withColumn("text", masked)
        .drop(secrets_col)
    )
