"""All personal data and credentials here are made up for the tests, or published test values."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from gridlapse.llm.feistel import FeistelCipher
from gridlapse.llm.pii import pseudonymize, restore
from tests.llm.samples import make_documents_df, edge_case_documents, collect_row_counts

KEY = "made up for the tests"
VALID_PII_BY_TYPE = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "6" + "0" * 17 + "4",
    ],
    "phone": [
        "+1 (212) 555-0147",
        "212-555-0147",
        "(212)555.0147",
        "+12125550147",
        "+44 20 7946 0958",
    ],
    "ssn": ["123-45-6789", "001-01-0001", "899-99-9999", "667-01-0001"],
    "ipv4": ["192.0.2.14", "255.255.255.255", "10.0.99.100"],
    "date": ["2020-02-29", "02/29/2020", "29.02.2020", "1900/01/01", "2099-12-31"],
    "email": [
        "ann.lee+7@example.com",
        "ANN.Lee+7@Example.com",
        f"añil_{'x' * 59}@example.org",
    ],
    "credential": [
        "password=made4test",
        f'Token = "{"ab1-" * 40}',
        "AKIA" + "MADEUPFORTHETEST",
    ],
}
VALID_PII_VALUES = [value for values in VALID_PII_BY_TYPE.values() for value in values]
NEAR_MISSES = (
    "4111111111111112 x4111111111111111 41111111111111111111 0.4111111111111111 "
    "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000 256.1.1.1 01.2.3.4 1.2.3.4.5 "
    "2021-02-29 2020-13-01 1899-12-31 0000-00-00 31/12/2020 version 2.0. +12 @example.com a@b "
    "password: forgotten token=12345678 AKIASHORT"
)


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.sub(r"\D", "", number)[::-1]]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def rows():
    multi_pii_texts = [
        " ".join(VALID_PII_VALUES),
        "!!\n".join(VALID_PII_VALUES * 20) + ".",
        "2020-02-29T10:00, é192.0.2.14",
    ]
    return [
        *enumerate([*VALID_PII_VALUES, *multi_pii_texts, NEAR_MISSES]),
        *edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def rewritten(spark, rows):
    return pseudonymize(make_documents_df(spark, rows), KEY).toArrow().to_pylist()


@pytest.fixture(scope="module")
def pseudonym(rows, rewritten):
    return {text: row["text"] for (_, text), row in zip(rows, rewritten, strict=True)}


def test_replaces_every_valid_value_and_preserves_format(rewritten):
    def to_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    kinds = [kind for kind, values in VALID_PII_BY_TYPE.items() for _ in values]
    for kind, value, row in zip(kinds, VALID_PII_VALUES, rewritten):
        assert row["pii"] == [{"kind": kind, "value": row["text"]}]
        assert row["text"] != value and to_format_mask(row["text"]) == to_format_mask(
            value
        )


def test_pseudonyms_pass_validation(pseudonym):
    assert all(_passes_luhn(pseudonym[card]) for card in VALID_PII_BY_TYPE["card"])
    assert all(
        ipaddress.ip_address(pseudonym[address])
        for address in VALID_PII_BY_TYPE["ipv4"]
    )
    for number in VALID_PII_BY_TYPE["ssn"]:
        assert re.fullmatch(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonym[number]
        )


def test_pseudonyms_are_consistent_across_formats_and_documents(pseudonym):
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonym[card])
                for card in VALID_PII_BY_TYPE["card"][:2]
            }
        )
        == 1
    )
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonym[phone])[-10:]
                for phone in VALID_PII_BY_TYPE["phone"][:4]
            }
        )
        == 1
    )
    assert (
        len({pseudonym[address].lower() for address in VALID_PII_BY_TYPE["email"][:2]})
        == 1
    )
    dates_with_formats = zip(
        VALID_PII_BY_TYPE["date"], ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"]
    )
    assert (
        len(
            {
                datetime.strptime(pseudonym[date_str], fmt)
                for date_str, fmt in dates_with_formats
            }
        )
        == 1
    )
    assert pseudonym[" ".join(VALID_PII_VALUES)] == " ".join(
        pseudonym[value] for value in VALID_PII_VALUES
    )


def test_near_misses_and_non_pii_text_are_unchanged(rows, rewritten):
    non_pii_start = len(VALID_PII_VALUES) + 3
    assert len(rewritten[non_pii_start - 1]["pii"]) == 2
    assert [tuple(row.values()) for row in rewritten[non_pii_start:]] == [
        (*row, []) for row in rows[non_pii_start:]
    ]


def test_restore_requires_original_key(spark, rows, rewritten):
    pseudonymized = make_documents_df(
        spark, [(row["doc_id"], row["text"]) for row in rewritten]
    )
    assert collect_row_counts(restore(pseudonymized, KEY).drop("pii")) == Counter(rows)
    wrong_key_result = restore(
        pseudonymized.where(col("doc_id").between(0, len(VALID_PII_VALUES) - 1)),
        "another key",
    )
    assert not {row.text for row in wrong_key_result.collect()} & set(VALID_PII_VALUES)


def test_feistel_cipher_permutes_entire_domain(spark):
    n_days = (date(2099, 12, 31) + timedelta(1) - date(1900, 1, 1)).days
    encrypted_col = FeistelCipher(KEY).number(col("id"), 17, 4297, lit("days"))
    encrypted_days = (
        spark.range(n_days).select(encrypted_col).toArrow().column(0).to_pylist()
    )
    assert sorted(encrypted_days) == list(range(n_days))
    assert (
        sum(encrypted_day == day for day, encrypted_day in enumerate(encrypted_days))
        < 10
    )


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize(make_documents_df(spark, []), "")
