"""Tests for PII pseudonymization. All personal data and keys in this file are synthetic."""

import hmac
import ipaddress
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from orderlake.llm import queries
from orderlake.llm.feistel import hmac_sha256, permute
from orderlake.llm.pseudonyms import pseudonymize, restore
from orderlake.session import create_literal_df
from tests.comparing import get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_text,
    load_sample_texts,
)

KEY = b"made up for the tests"

# Different formats of the same value are listed consecutively.
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "667-01-0001"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "ipv4": ["192.0.2.17", "198.51.100.255"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"],
    "email": [
        "ann.lee7@mail.example.com",
        "ANN.LEE7@MAIL.EXAMPLE.COM",
        "éloïse+x@example.org",
    ],
}
ALL_PII_VALUES = [value for values in PII_VALUES.values() for value in values]
NON_PII = (
    "4111111111111112 0.4111111111111111 x4111111111111111 DE88370400440532013000 666-12-3456 "
    "256.1.1.1 1.2.3.4.5 01.2.3.4 2023-02-29 31.04.2020 1066-10-14 12345 v2.0 a@b user@host"
)


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


@pytest.fixture(scope="module")
def results(spark):
    pseudonymized = evaluate_on_texts(
        spark, pseudonymize("text", KEY), [f"é ({v}), {v}." for v in ALL_PII_VALUES]
    )
    return dict(zip(ALL_PII_VALUES, pseudonymized))


@pytest.fixture(scope="module")
def new(results):
    return {
        kind: [results[v]["findings"][0]["pseudonym"] for v in values]
        for kind, values in PII_VALUES.items()
    }


def test_hmac_matches_standard_library(spark):
    for key in (KEY, KEY * 9):
        expected = hmac.new(key, "é".encode(), "sha256").hexdigest()
        assert evaluate_on_texts(spark, hmac_sha256(key, col("text")), ["é"]) == [
            expected
        ]


def test_feistel_network_permutes_full_domain_and_is_invertible(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    domain_df = create_literal_df(spark, zip(domain), "old array<long>")
    radices = lit([3, 10, 7])

    def permute_column(column, tweak="a", key=KEY, inverse=False):
        return permute(col(column), radices, lit(tweak), key, inverse)

    variants = (
        permute_column("new", inverse=True),
        permute_column("old", tweak="b"),
        permute_column("old", key=KEY + b"!"),
    )
    permuted, restored, *variants = zip(
        *collect_rows(
            domain_df.withColumn("new", permute_column("old")).select("new", *variants)
        )
    )
    assert sorted(permuted) == domain == list(restored)
    for unrelated in (domain, *variants):
        assert sum(a == b for a, b in zip(permuted, unrelated)) < 8


def test_pseudonyms_preserve_format(results):
    def get_format(value):
        return [
            "9" if c.isdigit() else c.isupper() if c.isalpha() else c for c in value
        ]

    for kind, values in PII_VALUES.items():
        for value in values:
            first, second = results[value]["findings"]
            pseudonym = first["pseudonym"]
            assert first == second and first["kind"] == kind
            assert pseudonym != value and get_format(pseudonym) == get_format(value)
            assert results[value]["text"] == f"é ({pseudonym}), {pseudonym}."


def test_pseudonyms_are_valid_values(new):
    assert all(map(passes_luhn, new["card"]))
    for iban in (iban.replace(" ", "") for iban in new["iban"]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(map(ipaddress.ip_address, new["ipv4"]))
    assert not any(re.search("^(000|666|9)|-00-|-0000", ssn) for ssn in new["ssn"])
    assert all(1900 <= date.fromisoformat(day).year < 2100 for day in new["date"][3:])


def test_pseudonyms_are_consistent_across_formats(new):
    assert extract_digits(new["card"][0]) == extract_digits(new["card"][1])
    assert extract_digits(new["iban"][0]) == extract_digits(new["iban"][1])
    assert len({extract_digits(phone)[-10:] for phone in new["phone"][:3]}) == 1
    assert (
        len(
            set(
                map(
                    datetime.strptime, new["date"], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
                )
            )
        )
        == 1
    )
    assert new["email"][0] == new["email"][1].lower() and new["email"][0].endswith(
        ".com"
    )


def test_detects_grouped_numbers_despite_adjacent_tokens(spark):
    cases = [
        ("since 2024 ", "4111 1111 1111 1111", ""),
        ("since 2024 ", "2223 0031 2200 3222", " 2031"),
        ("pay to ", "BE68 5390 0754 7034", " BANK"),
        ("pay to ", "AT61 1904 3002 3457 3201", " 250 euros"),
    ]
    texts = ["".join(case) for case in cases]
    pseudonymized = evaluate_on_texts(spark, pseudonymize("text", KEY), texts)
    for (prefix, value, suffix), result in zip(cases, pseudonymized, strict=True):
        (finding,) = result["findings"]
        assert finding["pseudonym"] != value
        assert result["text"] == prefix + finding["pseudonym"] + suffix
    assert (
        evaluate_on_texts(
            spark, restore("text", KEY), [result["text"] for result in pseudonymized]
        )
        == texts
    )


def test_textual_and_numeric_dates_get_consistent_pseudonyms(spark):
    def format_date_variants(day):
        return f"{day}; {day:%Y/%m/%d}; {day.day} {day:%B %Y}; {day:%B} {day.day}, {day.year}."

    texts = [
        format_date_variants(date.fromordinal(700_000 + 1_009 * n)) for n in range(40)
    ]
    invalid_dates = "30 February 1984; May 5, 1066; March 1984; 112 June 2001"
    *pseudonymized, unchanged = evaluate_on_texts(
        spark, pseudonymize("text", KEY).text, [*texts, invalid_dates]
    )
    assert pseudonymized == [
        format_date_variants(date.fromisoformat(text[:10])) for text in pseudonymized
    ]
    assert not set(pseudonymized) & set(texts) and unchanged == invalid_dates
    assert evaluate_on_texts(spark, restore("text", KEY), pseudonymized) == texts


def test_invalid_values_and_edge_case_texts_are_unchanged(spark):
    texts = [NON_PII, "7" * 100_000, "a" * 100_000 + "@", *EDGE_CASE_TEXTS]
    expected = [{"text": text, "findings": []} for text in texts]
    assert evaluate_on_texts(spark, pseudonymize("text", KEY), texts) == expected
    assert evaluate_on_texts(spark, pseudonymize("text", KEY), []) == []


def test_long_text_round_trips_with_same_key(spark):
    dates = [date.fromordinal(700_000 + 211 * n).isoformat() for n in range(300)]
    text = "; ".join(
        [
            generate_text(1, 50_000),
            *ALL_PII_VALUES,
            NON_PII,
            *dates,
            "2025-03-16T10:00:00",
        ]
    )
    (pseudonymized,) = evaluate_on_texts(spark, pseudonymize("text", KEY), [text])
    assert len(pseudonymized["findings"]) == len(ALL_PII_VALUES) + 301
    assert evaluate_on_texts(spark, restore("text", KEY), [pseudonymized["text"]]) == [
        text
    ]


def test_rejects_short_key(spark):
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonymize("text", b"short")


def test_query_pseudonymizes_only_pii_in_sample(spark, sample_tables):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+", re.I
    )
    result_df = queries.pseudonymized_documents(spark, sample_tables)
    texts = load_sample_texts(sample_tables)
    assert not re.search("Python|Arrow", get_query_plan(result_df))
    rows = collect_rows(result_df.select("doc_id", "text", "n_replaced"))
    assert len(rows) == len(texts) and any(count for *_, count in rows)
    for doc_id, text, count in rows:
        candidates = pii_pattern.findall(texts[doc_id])
        invalid_cards = [
            value for value in candidates if value.isdigit() and not passes_luhn(value)
        ]
        assert count == len(candidates) - len(invalid_cards)
        assert [value for value in candidates if value in text] == invalid_cards
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])
