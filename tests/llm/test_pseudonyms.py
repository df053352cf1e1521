"""Tests for PII detection and pseudonymization. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from stockflow.llm.personal_data import (
    GIVEN_NAMES,
    find_identifiers,
    find_names,
    iban_remainder,
    luhn_remainder,
)
from stockflow.llm.pseudonyms import pseudonymize
from stockflow.llm.surrogates import generate_surrogate, format_surrogate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_conflicting_columns,
)

SECRET_KEY = b"made up for the tests"


def replaced(row):
    return [row.text[span.start : span.end] for span in row.replacements]


def shape(text):
    return re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "0", text)))


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "Jo.Lee42@mail.example.org"),
        ("phone", "+1 (415) 555-0132"),
        ("phone", "415.555.0132"),
        ("phone", "+49 30 5550 1234"),
        ("phone", "020 7946 0958"),
        ("phone", "(030) 5550123"),
        ("phone", "01 99 00 12 34"),
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
        ("ssn", "078-05-1120"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ipv4", "192.0.2.44"),
    ],
)
def test_detects_identifiers_and_preserves_format_in_surrogates(kind, written):
    [match] = find_identifiers(f"see: {written}. Next")
    assert (match.start, match.end, match.kind) == (5, 5 + len(written), kind)
    surrogate = format_surrogate(
        kind, written, generate_surrogate(SECRET_KEY, kind, match.value, 0)
    )
    assert surrogate != written and shape(surrogate) == shape(written)
    assert [
        surrogate_match.kind for surrogate_match in find_identifiers(surrogate)
    ] == [kind]


@pytest.mark.parametrize(
    ("before", "written", "after", "kind"),
    [
        ("", "ES91 2100 0418 4502 0005 1332", " EUR", "iban"),
        ("IBAN ", "BE68 5390 0754 7034", " 2500 EUR", "iban"),
        ("", "BE68539007547034", " BIC", "iban"),
        ("REF AB12 ", "4111 1111 1111 1111", "", "card"),
    ],
)
def test_detects_identifiers_adjacent_to_other_codes(before, written, after, kind):
    [match] = find_identifiers(before + written + after)
    assert (match.start, match.end, match.kind) == (
        len(before),
        len(before + written),
        kind,
    )


@pytest.mark.parametrize("attempt", [0, 5, 13, 40])
def test_surrogates_preserve_validity(attempt):
    assert (
        luhn_remainder(
            generate_surrogate(SECRET_KEY, "card", "4111111111111111", attempt)
        )
        == 0
    )
    assert (
        luhn_remainder(
            generate_surrogate(SECRET_KEY, "card", "4111111111111112", attempt)
        )
        != 0
    )
    assert (
        iban_remainder(
            generate_surrogate(SECRET_KEY, "iban", "GB82WEST12345698765432", attempt)
        )
        == 1
    )
    assert ipaddress.IPv4Address(
        generate_surrogate(SECRET_KEY, "ipv4", "192.0.2.44", attempt)
    )
    assert ipaddress.IPv6Address(
        generate_surrogate(
            SECRET_KEY,
            "ipv6",
            next(find_identifiers("at 2001:DB8::8a2e:7334")).value,
            attempt,
        )
    )


@pytest.mark.parametrize(
    "text",
    [
        "on 2024-01-15 at 12:30:45",
        "v1.2.3.4.5",
        "999.1.1.1",
        "1700000000000 ms",
        "a @ b",
    ],
)
def test_ignores_non_pii_values(text):
    assert not [*find_identifiers(text), *find_names(text)]


@pytest.mark.parametrize(
    "text",
    [
        "on 01.02.2024 12:30",
        "01/02/2024 1230",
        "Marianas Trench, Johnson City",
        "Mr. and",
    ],
)
def test_ignores_dates_and_partial_name_matches(text):
    assert not [*find_identifiers(text), *find_names(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("John F. Keller spoke", {"John": "male_name", "Keller": "family_name"}),
        ("ask Mr. J. R. Keller", {"Keller": "family_name"}),
        (
            "Juan de la Torre y Frau von Berg",
            {"Juan": "male_name", "Torre": "family_name", "Berg": "family_name"},
        ),
        (
            "Frau Prof. Dr. Wiebke Keller",
            {"Wiebke": "female_name", "Keller": "family_name"},
        ),
        (
            "Jean-Pierre DUBOIS-ROUX",
            {"Jean-Pierre": "male_name", "DUBOIS-ROUX": "family_name"},
        ),
        ("MARIA KELLER WENT HOME", {"MARIA": "female_name", "KELLER": "family_name"}),
        ("Thanks to Maria and ИВАН.", {"Maria": "female_name", "ИВАН": "male_name"}),
    ],
)
def test_detects_names_in_different_formats(text, expected):
    assert {
        text[match.start : match.end]: match.kind for match in find_names(text)
    } == expected


def test_standalone_given_name_reuses_surrogate_and_compound_name_keeps_hyphen(spark):
    docs_df = documents(
        spark, ["Maria F. Keller", "Thanks, Maria!", "Marie-Claire de Roux"]
    )
    full_name, given_name, compound_name = map(
        replaced, sorted(pseudonymize(docs_df, SECRET_KEY).collect())
    )
    assert given_name == full_name[:1] != ["Maria"]
    assert (
        re.fullmatch(r"[A-Z][a-z]+-[A-Z][a-z]+", compound_name[0])
        and compound_name[0] != "Marie-Claire"
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Keller met John Doe. Later Ms. Keller and MARIA left.",
        "Ольга Петрова и Иван Петров",
        "Dr. Keller, Ελένη Παππά, 王先生",
    ]
    latin, cyrillic, mixed = map(
        replaced, sorted(pseudonymize(documents(spark, texts), SECRET_KEY).collect())
    )
    assert (
        latin[0].lower() in GIVEN_NAMES["LATIN", "female"].split()
        and latin[0] != "Maria"
    )
    assert (
        latin[2].lower() in GIVEN_NAMES["LATIN", "male"].split() and latin[2] != "John"
    )
    assert latin[1] == latin[4] == mixed[0] != "Keller" and latin[5] == latin[0].upper()
    assert cyrillic[0].lower() in GIVEN_NAMES["CYRILLIC", "female"].split()
    assert cyrillic[1].endswith("ина") and cyrillic[3].endswith("ин")
    assert mixed[1].lower() in GIVEN_NAMES["GREEK", "female"].split() and mixed[
        2
    ].endswith("ίδου")
    assert "一" <= mixed[3] <= "龥" and mixed[3] != "王"


def test_surrogate_is_consistent_across_formats_and_depends_on_secret_key(spark):
    docs_df = documents(spark, ["4111-1111-1111-1111", "4111111111111111"])
    dashed, plain = column(pseudonymize(docs_df, SECRET_KEY), "text")
    assert dashed.replace("-", "") == plain
    assert column(pseudonymize(docs_df.repartition(3), SECRET_KEY), "text") == [
        dashed,
        plain,
    ]
    assert column(pseudonymize(docs_df, b"another"), "text")[1] != plain


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_spaces(spark):
    addresses = [
        f"{1 + n % 9}.{1 + n // 9 % 9}.{1 + n // 81 % 9}.{1 + n // 729}"
        for n in range(4000)
    ]
    names = [name.title() for name in GIVEN_NAMES["LATIN", "female"].split()]
    texts = [" ".join(addresses[n : n + 50]) for n in range(0, 4000, 50)] + [
        ", ".join(f"Ms {name}" for name in names)
    ]
    surrogates = [
        surrogate
        for row in sorted(
            pseudonymize(documents(spark, texts * 2), SECRET_KEY).collect()
        )
        for surrogate in replaced(row)
    ]
    originals = addresses + names
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates) - set(originals)) == len(originals)


def test_handles_edge_case_rows(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1).capitalize(),
        "@" * 50_000,
        "1" * 50_000,
    ]
    result = pseudonymize(
        with_conflicting_columns(
            documents(spark, clean_texts), "kind", "value", "replacements"
        ),
        SECRET_KEY,
    )
    actual = [
        (row.text, row.replacements, row.kind) for row in sorted(result.collect())
    ]
    assert actual == [(text, [], "mine") for text in clean_texts]
    rows = [
        (None, "a@b.org"),
        (None, "a@b.org"),
        (1, "a@b.org"),
        (1, "long road " * 40_000 + "a@b.org"),
    ]
    result = pseudonymize(
        spark.createDataFrame(rows, "doc_id long, text string"), SECRET_KEY
    ).collect()
    assert (
        len(result) == 4
        and len({replaced(row)[0] for row in result} - {"a@b.org"}) == 1
    )
    assert pseudonymize(documents(spark, []), SECRET_KEY).isEmpty()
