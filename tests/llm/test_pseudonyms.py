"""All numbers, addresses and keys here are made up for the tests."""

import hashlib
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from faremart.llm.pseudonyms import pseudonymize, restore
from faremart.llm.queries import pseudonymized_texts


def passes_luhn(card):
    digits = [int(digit) for digit in re.sub(r"\D", "", card)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account):
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


VALID_IDENTIFIERS = {
    "4111111111111111": passes_luhn,
    "4111-1111-1111-1111": passes_luhn,
    "3782 822463 10005": passes_luhn,
    "GB82WEST12345698765432": passes_mod_97,
    "GB82 WEST 1234 5698 7654 32": passes_mod_97,
    "+1 (202) 555-0143": lambda phone: phone.startswith("+1 "),
    "202.555.0143": bool,
    "+44 20 7946 0958": lambda phone: phone.startswith("+44 "),
    "899-45-6789": re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match,
    "192.0.2.17": IPv4Address,
    "Ann.lee7@mail.example.org": lambda email: email.endswith("@mail.example.org"),
    "2024-02-29": date.fromisoformat,
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
]
INVALID_IDENTIFIERS += [
    "x4111111111111111",
    "0.4111111111111111",
    "version 2.0.",
    "a@b",
    "1" * 100_000,
    "é@" * 50_000,
    "",
    None,
]


@pytest.fixture(scope="module")
def rewrite(documents):
    def rewrite_texts(texts, key="one", transform=pseudonymize, **options):
        return [
            row.text
            for row in transform(documents(enumerate(texts)), key, **options).collect()
        ]

    return rewrite_texts


def test_pseudonyms_preserve_format_and_validity(rewrite):
    for (value, is_valid), pseudonym in zip(
        VALID_IDENTIFIERS.items(), rewrite(VALID_IDENTIFIERS), strict=True
    ):
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        ), value


def test_invalid_identifiers_are_unchanged(rewrite):
    assert rewrite(INVALID_IDENTIFIERS) == INVALID_IDENTIFIERS


def test_pseudonyms_are_consistent_across_contexts_and_formats(rewrite):
    *pseudonyms, combined_text = rewrite(
        [*VALID_IDENTIFIERS, "é, ".join(VALID_IDENTIFIERS) + "!"]
    )
    assert combined_text == "é, ".join(pseudonyms) + "!"
    digits = [re.sub(r"\D", "", pseudonym)[-10:] for pseudonym in pseudonyms]
    assert (digits[0], digits[3], digits[5]) == (digits[1], digits[4], digits[6])

    date_formats = [
        "%Y-%m-%dT08:00",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    date_strings = rewrite(
        [date(1987, 3, 25).strftime(fmt) for fmt in date_formats], day_first=True
    )
    [pseudonymized_date] = {
        datetime.strptime(*pair).date()
        for pair in zip(date_strings, date_formats, strict=True)
    }
    assert (
        pseudonymized_date != date(1987, 3, 25) and pseudonymized_date.year // 100 == 19
    )


def test_dates_are_permuted_within_their_century(rewrite):
    dates = [str(date(2000, 1, 1) + timedelta(offset)) for offset in range(36525)]
    permuted_dates = " ".join(
        rewrite(" ".join(dates[offset::6]) for offset in range(6))
    ).split()
    assert sorted(permuted_dates) == dates


def test_pseudonymization_is_reversible_and_key_dependent(rewrite):
    texts = [
        *VALID_IDENTIFIERS,
        "Born March 5, 1961 or 12/31/1899, card 4111111111111112.",
    ]
    pseudonymized = rewrite(texts)
    assert rewrite(pseudonymized, transform=restore) == texts
    assert not set(pseudonymized) & set(rewrite(texts, key="it's another"))


def test_preserves_rows_and_columns(documents):
    docs_df = documents([(None, None), (1, "clean"), (1, "clean")])
    assert pseudonymize(docs_df, "one").collect() == docs_df.collect()
    assert pseudonymize(documents([]), "one").collect() == []


def test_job_runs_in_jvm_without_shuffle(spark, sample_dir):
    result_df = pseudonymized_texts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert {row.has_pii for row in result_df.collect()} == {True, False}


def test_query_plans_do_not_leak_key(documents, capsys):
    key = "made up for the test"
    result_df = pseudonymize(documents([(1, "4111111111111111")]), key)
    assert result_df.collect()[0].text != "4111111111111111"
    for mode in ("extended", "formatted", "cost"):
        result_df.explain(mode)
    plans = capsys.readouterr().out
    assert (
        "sha2" in plans
        and key not in plans
        and hashlib.sha256(key.encode()).hexdigest()[:16] not in plans
    )
