"""Test that pseudonyms preserve format, validity and referential integrity. All PII is synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address, IPv6Address

import pytest

from staylift.frames import checkpointed
from staylift.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan

KEY = "a key made up for the test"

PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["078-05-1120", "665-01-0001", "667-99-9999", "899-12-3456"],
    "ip_address": ["192.0.2.17", "10.100.255.0"],
    "date": [
        "2000-02-29",
        "2000/02/29",
        "29.02.2000",
        "02/29/2000",
        "29 February 2000",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202.555.0143",
        "(202) 555-0143",
        "+44 20 7946 0958",
    ],
    "email": [
        "jo.doe+42@mail.example.com",
        "JO.DOE+42@MAIL.EXAMPLE.COM",
        "rené.ü@example.org",
    ],
}
INVALID_VALUES = [
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-12-3456",
        "078-00-1120",
        "900-12-3456",
    ),
    *(
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
        "2001-02-29",
        "13/13/2000",
        "31 April 2000",
        "a@b",
    ),
    *("version 4.0.", "f4111111111111111", "12345", "7" * 50_000, "a." * 50_000 + "@"),
]
PII_CASES = [(kind, value) for kind, values in PII_VALUES.items() for value in values]


def pseudonymize_values(
    spark, values: list[str], key: str = KEY, **options
) -> list[str]:
    pseudonymised_df = pseudonymise(
        documents(spark, list(enumerate(values))), key, **options
    )
    return [
        text for _, text in sorted(pseudonymised_df.select("doc_id", "text").collect())
    ]


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    results = iter(pseudonymize_values(spark, [value for _, value in PII_CASES]))
    return {
        kind: [next(results) for _ in values] for kind, values in PII_VALUES.items()
    }


def test_pseudonyms_change_values_but_preserve_format(pseudonyms):
    def get_char_classes(value: str) -> list:
        return [
            (c.isdigit(), c.islower(), c.isupper()) if c.isalnum() else c for c in value
        ]

    for kind, values in PII_VALUES.items():
        for value, pseudonym in zip(values, pseudonyms[kind]):
            assert pseudonym != value and (
                get_char_classes(pseudonym) == get_char_classes(value) or "Feb" in value
            )


def test_pseudonyms_pass_checksum_and_format_validation(pseudonyms):
    for card in map(digits, pseudonyms["card"]):
        assert (
            sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(card[::-1])) % 10
            == 0
        )
    for iban in pseudonyms["iban"]:
        rearranged = (iban[4:] + iban[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    for ssn in pseudonyms["ssn"]:
        assert re.fullmatch(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", ssn)
    assert all(map(IPv4Address, pseudonyms["ip_address"]))


def test_pseudonyms_are_consistent_across_input_formats(pseudonyms):
    date_formats = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y")
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1
    assert len({digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert pseudonyms["email"][0] == pseudonyms["email"][1].lower()
    for kind in ("card", "iban"):
        assert digits(pseudonyms[kind][0]) == digits(pseudonyms[kind][1])


def test_pseudonymisation_is_a_keyed_permutation(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    actual = pseudonymize_values(spark, addresses, kinds=["ip_address"])
    assert sorted(actual) == addresses and sum(map(str.__eq__, actual, addresses)) < 10
    assert (
        sum(
            map(
                str.__eq__,
                actual,
                pseudonymize_values(spark, addresses[:200], "another key"),
            )
        )
        < 3
    )


def test_depseudonymise_restores_original_documents(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in (*range(0, 73_049, 997), 73_048)
    ]
    pii_text = (
        ", ".join([value for _, value in PII_CASES] + dates)
        + " at 2020-01-31T12:00:00Z."
    )
    rows = [
        *make_edge_case_rows(),
        (1, pii_text),
        (2, "word " * 100_000 + "192.0.2.17"),
    ]
    pseudonymised_df = checkpointed(
        pseudonymise(documents(spark, rows), KEY, found_as="found")
    )
    expected_kinds = [kind for kind, _ in PII_CASES] + ["date"] * (len(dates) + 1)
    detected_df = pseudonymised_df.filter("size(found) > 0").select("doc_id", "found")
    assert sorted(detected_df.collect()) == [(1, expected_kinds), (2, ["ip_address"])]
    assert_rows_equal(
        pseudonymised_df.filter("size(found) = 0").select("doc_id", "text"),
        make_edge_case_rows(),
    )
    assert_rows_equal(
        depseudonymise(pseudonymised_df, KEY).select("doc_id", "text"), rows
    )


def test_detects_pii_adjacent_to_other_numbers(spark):
    values = [*PII_VALUES["card"][1:], "BE68 5390 0754 7034"]
    templates = [
        "order 2024 {0} paid",
        "1999 2000 {1} 0427",
        "{0} {1} {0}",
        "{0} {2}",
        "{3} 2024",
        "2018 2019 2020 2021 2022 2023 2024 2025 2026",
        "1000 " * 5000 + "{0}",
    ]
    actual = pseudonymize_values(
        spark, values + [template.format(*values) for template in templates]
    )
    standalone = actual[: len(values)]
    in_context = actual[len(values) :]
    assert not set(standalone) & set(values)
    assert in_context == [template.format(*standalone) for template in templates]


def test_day_first_dates_and_ipv6_addresses_preserve_format_and_round_trip(spark):
    days = (date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 97))
    dates = {f"{day:%d/%m/%Y}" for day in days if day.day > 12}
    dates = sorted(dates | {f"29/02/{year}" for year in range(1904, 2100, 4)})
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:85A3:0000:0000:8A2E:0370:7334"]
    invalid = [
        "29/02/1900",
        "31/04/2020",
        "2001:db8:1:2:3::4:5:6:7:8",
        "12:30:45",
        "abc::def",
    ]
    texts = [" ".join(values) for values in (dates, addresses, ["25-12-2020"], invalid)]
    pseudonymised = pseudonymize_values(spark, texts)
    new_dates, new_addresses, (dashed_date,), unchanged = map(str.split, pseudonymised)
    assert len({datetime.strptime(day, "%d/%m/%Y") for day in new_dates}) == len(dates)
    assert sum(map(str.__eq__, new_dates, dates)) < 6 and unchanged == invalid
    assert all(map(IPv6Address, new_addresses)) and not set(new_addresses) & set(
        addresses
    )
    assert datetime.strptime(dashed_date, "%d-%m-%Y") != datetime(2020, 12, 25)
    restored_df = depseudonymise(documents(spark, list(enumerate(pseudonymised))), KEY)
    assert_rows_equal(restored_df.select("doc_id", "text"), enumerate(texts))


def test_invalid_values_and_unselected_kinds_are_unchanged(spark):
    assert pseudonymize_values(spark, INVALID_VALUES) == INVALID_VALUES
    assert (
        pseudonymize_values(spark, PII_VALUES["card"], kinds=["email"])
        == PII_VALUES["card"]
    )
    assert pseudonymize_values(spark, []) == []


def test_plan_has_no_python_udf_or_shuffle_and_empty_key_is_rejected(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Exchange", get_physical_plan(pseudonymise(docs_df, KEY))
    )
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs_df, "")
