"""Secret detection and redaction using a keyword prefilter, regexes and checksum validation.

A single Aho-Corasick pass finds the keywords for all rules. Each rule's regex is tried only where
one of its keywords starts, and matches must pass checksum validation if the format has one.
The scan is linear in the text length and requires no shuffle.

Null and empty texts produce no findings and are unchanged by redaction. Rows are scanned
independently and without truncation, so duplicate rows get identical results and empty input
yields empty output.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from orderlake.functions.columns import as_column
from orderlake.llm import checksums
from orderlake.llm.workers import apply_arrow_udf

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every ``pattern`` match must start with one of the ``keywords``.

    The secret is the named group ``secret`` if defined, otherwise the whole match. A rule's
    matches are leftmost and non-overlapping. A match is dropped if its secret is shorter than
    ``min_length`` or fails ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    is_valid: Callable[[str], bool] | None = None


# Provider-agnostic rules. The prefilter normalizes every hex digit to 0, so a run of zeros works
# as the keyword for hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]+", min_length=16),
)

# Published credential formats.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36,251}\b",
        is_valid=checksums.ends_in_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), r"npm_[A-Za-z0-9]{36}\b", is_valid=checksums.ends_in_crc32
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        is_valid=checksums.is_base58check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[A-Z0-9]{58}\b",
        is_valid=checksums.is_bech32,
    ),
    SecretRule(
        "nostr", ("nsec1",), r"nsec1[a-z0-9]{58}\b", is_valid=checksums.is_bech32
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{4,}+\.[\w-]{16,}",
        is_valid=checksums.has_signed_header,
    ),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))*+"
        r"(?:-----END \1-----)",
        is_valid=checksums.holds_key_material,
    ),
    SecretRule(
        "login", ("://",), r"://[\w.%+-]++:(?P<secret>[^\s/@\[\]<>{}$*]{6,}+)@[\w\[]"
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES

_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)
_FINDING_SCHEMA = (
    "struct<kind: string, start: int, end: int, secret_start: int, secret_end: int>"
)


class Finding(NamedTuple):
    """Spans of a match and its secret, as code point offsets (end-exclusive)."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


def find_secrets(text: Column | str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return an array of ``Finding`` structs per text, sorted by start offset, then rule order."""
    rules = tuple(rules)
    fields = [
        ("kind", pa.string()),
        *((name, pa.int32()) for name in Finding._fields[1:]),
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [scan(text or "", rules) for text in texts.to_pylist()]
        return pa.array(findings, pa.list_(pa.struct(fields)))

    return apply_arrow_udf(scan_batch, f"array<{_FINDING_SCHEMA}>", as_column(text))


def redact_secrets(
    text: Column | str, rules: Sequence[SecretRule] = RULES, placeholder: str = REDACTED
) -> Column:
    """Replace each secret with ``placeholder``, merging overlapping or adjacent spans."""
    rules = tuple(rules)

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (f.secret_start, f.secret_end) for f in scan(text, rules)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact_text(text) for text in texts.to_pylist()], pa.string()
        )

    return apply_arrow_udf(redact_batch, "string", as_column(text))


def scan(text: str, rules: tuple[SecretRule, ...] = RULES) -> list[Finding]:
    """Scan a single string for secrets and return the findings."""
    automaton, patterns = _compile_rules(rules)
    findings, resume_at = [], [0] * len(rules)
    for last_char_idx, (keyword_length, rule_indices) in automaton.iter(
        _normalize_text(text)
    ):
        start = last_char_idx + 1 - keyword_length
        for idx in rule_indices:
            if start < resume_at[idx] or not (
                match := patterns[idx].match(text, start)
            ):
                continue
            resume_at[idx] = match.end()
            rule = rules[idx]
            group = match.re.groupindex.get("secret", 0)
            secret = match[group]
            if len(secret) >= rule.min_length and (
                not rule.is_valid or rule.is_valid(secret)
            ):
                findings.append(
                    (start, idx, Finding(rule.kind, *match.span(), *match.span(group)))
                )
    return [finding for *_, finding in sorted(findings)]


def _normalize_text(text: str) -> str:
    """Lowercase ASCII and map hex digits to 0 and non-ASCII to ?, preserving code point offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


@cache
def _compile_rules(
    rules: tuple[SecretRule, ...],
) -> tuple[ahocorasick.Automaton, list[re.Pattern]]:
    rule_indices_by_keyword = defaultdict(set)
    for idx, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_indices_by_keyword[_normalize_text(keyword)].add(idx)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rule_indices_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), sorted(rule_indices)))
    automaton.make_automaton()
    return automaton, [re.compile(rule.pattern, re.ASCII) for rule in rules]
