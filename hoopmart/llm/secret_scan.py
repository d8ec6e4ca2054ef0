"""Detect and redact credentials in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. Each rule's regex is
evaluated only where one of its keywords starts, and a match is reported only if it passes the
rule's validation check. For most token formats, this verifies an embedded checksum.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hoopmart.llm.arrays import apply_text_kernel

# Keywords are matched against a translated copy of the text that preserves character offsets. Hex
# strings have no fixed keyword, so their translation table only marks which characters are hex.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = bytes(
    ord("x" if chr(code) in "0123456789abcdef" else " ") for code in range(256)
)

# Alphabets of the token encodings, and the generator of the Bech32 checksum (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of `pattern` must start with one of `keywords` after the `view` translation table
    is applied. No keyword may be a substring of another keyword in the same rule.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    check: Callable[[re.Match], bool] = lambda match: True
    view: bytes = LOWERCASE_TABLE


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _passes_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], _BASE62
    )


def _passes_base58check(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _passes_bech32(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix), strict=True)
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32.index, data)):
        top_bits, checksum = divmod(checksum, 1 << 25)
        checksum = checksum << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (top_bits >> bit & 1)
    return checksum == 1


def _passes_luhn(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match["number"]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Secrets detected by pattern and length alone.
SHAPE_RULES = (
    SecretRule(
        "assign",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ["akia"], r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule("hex", ["x" * 24], r"[0-9a-f]+", view=HEX_MASK_TABLE),
)
# Secrets with a published format. All but the last have an embedded checksum.
FORMAT_RULES = (
    SecretRule(
        "github_token",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
        r"gh[pousr]_(?P<body>[A-Za-z0-9]{30,245})(?P<checksum>[A-Za-z0-9]{6})",
        _passes_crc32,
    ),
    SecretRule(
        "npm_token",
        ["npm_"],
        r"npm_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})",
        _passes_crc32,
    ),
    SecretRule(
        "wallet_key",
        ["xprv", "yprv", "zprv"],
        f"[xyz]prv[{_BASE58}]{{107}}",
        _passes_base58check,
    ),
    SecretRule(
        "age_key",
        ["age-secret-key-1"],
        f"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        _passes_bech32,
    ),
    SecretRule(
        "card_number",
        ["card", "visa", "amex"],
        r"(?i)(?:card|visa|amex)[^\d\n]{0,20}(?P<number>\d(?:[ -]?\d){12,18})(?!\d)",
        _passes_luhn,
    ),
    SecretRule(
        "private_key",
        ["-----begin "],
        r"-{5}BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-{5}(?:[^-]++|-(?!----))*+-{5}END \1-{5}",
    ),
)
RULES = SHAPE_RULES + FORMAT_RULES


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, (*automaton.get(keyword, ()), (rule_idx, len(keyword)))
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        ascii_bytes = text.encode("ascii", "replace")
        last_match_ends = [0] * len(self._rules)
        matches = []
        for view, automaton in self._automata.items():
            for end_idx, hits in automaton.iter(
                ascii_bytes.translate(view).decode("latin-1")
            ):
                for rule_idx, keyword_length in hits:
                    start = end_idx + 1 - keyword_length
                    if start < last_match_ends[rule_idx]:
                        continue
                    if match := self._patterns[rule_idx].match(text, start):
                        last_match_ends[rule_idx] = match.end()
                        if self._rules[rule_idx].check(match):
                            matches.append((start, rule_idx, match.end()))
        return [
            (self._rules[idx].kind, start, end) for start, idx, end in sorted(matches)
        ]

    def redacted(self, text: str, placeholder: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each detected secret.

    Offsets are in code points, and `end` is exclusive. Each rule yields its leftmost
    non-overlapping matches, excluding those that fail validation. Matches of different kinds may
    overlap, and ties on `start` follow the order of `rules`.

    Null or empty text has no matches. Each row is scanned in full and independently, without a
    shuffle, so ids, duplicate rows and other columns have no effect. Empty input gives empty output.
    """
    scanner = _Scanner(rules)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _ARROW_SPANS_TYPE
        )

    return docs.withColumn("secrets", apply_text_kernel(scan, _SPANS_TYPE))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects in `text` with `placeholder`.

    Overlapping spans are merged into one placeholder. Null text is preserved.
    """
    scanner = _Scanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redacted(text, placeholder) for text in texts.to_pylist()]
        )

    redacted = apply_text_kernel(redact, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
