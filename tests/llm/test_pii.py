"""Tests for PII replacement. All names, numbers, addresses and credentials are synthetic."""

import re

import pytest

from cartage.llm import queries
from cartage.llm.pii import replace_pii
from cartage.llm.pii_patterns import GIVEN_NAMES
from tests.llm import plain_surrogates
from tests.llm.corpus import make_edge_case_rows, collect_rows, make_df
from tests.support.tables import assert_same_rows, read_rows

KEY = "made-up key"

# Maps each mention to the regex its surrogate must match.
SURROGATE_PATTERNS = {
    "élan.42@mail7.example.com": r"[aeiou][^aeiou][aeiou][^aeiou]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
    "ANN@SITE.ORG": r"[A-Z]{3}@[A-Z]{4}\.ORG",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "+49 30 1234567": r"\+49 \d\d \d{7}",
    "4111 1111 1111 1112": r"4\d{3} \d{4} \d{4} \d{4}",
    "078-05-1120": r"\d{3}-\d\d-\d{4}",
    "192.0.2.44": r"(1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.[1-9]\d",
    "2001:db8::8a2e:370": r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}",
    'token = "0123456789abcdef0123"': r'token = "[0-9a-f]{20}"',
    "ghp_" + "Ak1" * 12: r"ghp_([AEIOU][a-z]\d){12}",
    "DE00 1234 5678 9012 3456 78": r"DE\d\d( \d{4}){4} \d\d",
    "GB00MADE12345612345678": r"GB\d\d[A-Z]{4}\d{14}",
    "Dr. Okafor": r"Dr\. [AEIOU][a-z]{5}",
    "Maria Lopez": rf"({'|'.join(GIVEN_NAMES['Latin', 'female'])}) [A-Z][a-z]{{4}}",
    "Иван Петров": rf"({'|'.join(GIVEN_NAMES['Cyrillic', 'male'])}) [А-Я][а-я]{{3}}ов",
    "fe80::1": r"[0-9a-f]{4}::[0-9a-f]",
    "Mr. McDonald": r"Mr\. [A-Z][a-z][A-Z][a-z]{5}",
    "Dr. O'Brien": r"Dr\. [A-Z]'[A-Z][a-z]{4}",
    "JOHN SMITH": rf"(?!JOHN)({'|'.join(GIVEN_NAMES['Latin', 'male']).upper()}) (?!SMITH)[A-Z]+",
    "Kevin Miller": rf"({'|'.join(GIVEN_NAMES['Latin', 'male'])}) (?!Miller)[A-Z][a-z]{{5}}",
    "Dr. Smith The talk. The end": r"Dr\. [A-Z][a-z]{4} The talk\. The end",
    "Dr. Արամ": r"Dr\. [Ա-Ֆ][ՠ-ֆ]{3}",
    "Dr. 김민준": r"Dr\. [가-힣]{3}",
    "Dr. כהן": r"Dr\. [א-ת]{3}",
}


def run_replace_pii(spark, texts, key=KEY, partitions=3):
    docs = make_df(spark, list(enumerate(texts)), partitions=partitions)
    return [
        text
        for _, text in sorted(
            collect_rows(replace_pii(docs, key).select("doc_id", "text"))
        )
    ]


def test_surrogates_preserve_type_format_gender_and_script(spark):
    texts = [f"see {mention}, then." for mention in SURROGATE_PATTERNS]
    actual = run_replace_pii(spark, texts)
    for original, replaced, pattern in zip(texts, actual, SURROGATE_PATTERNS.values()):
        assert replaced != original and re.fullmatch(
            rf"see {pattern}, then\.", replaced
        ), replaced
    digits = [int(digit) for digit in re.findall(r"\d", actual[4])][::-1]
    assert (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )
    assert run_replace_pii(spark, texts, partitions=1) == actual
    assert sum(
        a != b for a, b in zip(run_replace_pii(spark, texts, "another key"), actual)
    ) == len(texts)


def test_entity_gets_same_surrogate_across_formats(spark):
    first, second = run_replace_pii(
        spark,
        [
            "+1 (202) 555-0143; 4111111111111111; Bo@x.org; Maria Lopez; Lopez; Maria",
            "202.555.0143; 4111-1111-1111-1111; bo@X.org; Ms. Lopez; Lopezville",
        ],
    )
    a, b = first.split("; "), second.split("; ")
    for number_a, number_b in zip(a[:2], b[:2]):
        assert re.sub(r"\D", "", number_a)[-10:] == re.sub(r"\D", "", number_b)[-10:]
    assert (
        a[2] == b[2]
        and a[3] == f"{a[5]} {a[4]}"
        and b[3:] == [f"Ms. {a[4]}", "Lopezville"]
    )
    assert not re.search("Maria|Lopez", first)


def test_iban_surrogates_have_valid_check_digits_and_preserve_trailing_text(spark):
    nl_spaced, nl_compact, fr_compact = run_replace_pii(
        spark,
        [
            "NL00 MADE 0123 4567 89 BIC",
            "NL00MADE0123456789",
            "FR0012345678901234567890A12",
        ],
    )
    assert (
        nl_spaced.replace(" ", "") == f"{nl_compact}BIC"
        and "0123456789" not in nl_compact
    )
    for iban in (nl_compact, fr_compact):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_supports_custom_given_names(spark):
    names = {
        ("Latin", "female"): ["Adaeze", "Ngozi"],
        ("Latin", "male"): ["Chidi", "Emeka"],
    }
    docs = make_df(spark, [(1, "Adaeze Okafor met Chidi Okafor, and Adaeze left.")])
    text = replace_pii(docs, KEY, given_names=names).first()["text"]
    assert re.fullmatch(
        r"Ngozi (?!Okafor)(\w+) met Emeka \1, and Ngozi left\.", text
    ), text
    with pytest.raises(ValueError, match="two or more given names"):
        replace_pii(docs, KEY, given_names={("Latin", "female"): ["Adaeze"]})


def test_infers_gender_of_unlisted_name_from_title_across_documents(spark):
    patterns_by_text = {
        "Mrs. Ingrid Okafor": r"Mrs\. [A-Z][a-z]{4}a \w{6}",
        "Herr Prof. Dr. Detlef Okafor": r"Herr Prof\. Dr\. [A-Z][a-z]{4}o \w{6}",
        "MR. KNUT OKAFOR": r"MR\. [A-Z]{3}O [A-Z]{6}",
        "Ms Любовь Ким": r"Ms [А-Я][а-я]{4}а \w{3}",
        "Mr. Ανδρέας Okafor": r"Mr\. [Α-Ω][α-ω]{4}ος \w{6}",
        "Mr. Robin Okafor, Ms. Robin Okafor": r"Mr\. (\w{4}[^ao] \w{6}), Ms\. \1",
        "Mrs. Okafor The end": r"Mrs\. \w{5}[^a] The end",
        "Dr. Ingrid Okafor": r"Dr\. \w{5}a \w{6}",
    }
    actual = run_replace_pii(spark, list(patterns_by_text))
    for replaced, pattern in zip(actual, patterns_by_text.values()):
        assert re.fullmatch(pattern, replaced), replaced
    assert actual[0].split()[1:] == actual[-1].split()[1:]


def test_surrogates_do_not_collide_in_small_value_space(spark, no_broadcasts):
    names = [
        f"Mr. {first}{second}" for first in "BCDFGHJKLMNPRSTVWZ" for second in "aeio"
    ]
    actual = run_replace_pii(spark, names * 2)
    assert actual[: len(names)] == actual[len(names) :]
    assert len(set(actual) - set(names)) == len(names)


def test_edge_case_rows_and_non_pii_numbers_are_unchanged(spark):
    non_pii_text = (
        "Version 2.0.1 of 2025-01-31 at 12:30:45 costs 3.141592653589793. "
        "The token: ring. Maria sang."
    )
    docs = make_df(
        spark, [*make_edge_case_rows(), (1, non_pii_text), (2, "a" * 300_000 + "@")]
    )
    result = replace_pii(docs, KEY)
    assert result.columns == docs.columns
    assert not re.search(
        "Python|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(result, docs)
    assert replace_pii(make_df(spark, []), KEY).count() == 0


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    text = "to a@b.org and " * 20_000
    result = replace_pii(
        make_df(spark, [(None, text), (1, text), (1, text)]), KEY, count_column="count"
    )
    (replaced, count), *other_rows = collect_rows(result.select("text", "count"))
    assert other_rows == [(replaced, count)] * 2 and count == 20_000
    assert (
        len(replaced) == len(text)
        and len(set(replaced.split())) == 3
        and "a@b.org" not in replaced
    )


def test_pseudonymization_matches_reference_on_sample_data(spark, sample_dir):
    pii_pattern = re.compile(
        r"(?i)@mail\d\.example\.com|\d{3}\) 555-\d{4}|\d{16}|(?:\d+\.){3}\d+|[0-9a-f]{40}"
    )
    originals = {
        doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")
    }
    actual = collect_rows(queries.pseudonymize_texts(spark, sample_dir))
    assert sorted(doc_id for doc_id, _, _ in actual) == sorted(originals)
    expected = plain_surrogates.reference_replace_pii(
        originals, queries.get_surrogate_key(spark)
    )
    assert {doc_id: text for doc_id, text, _ in actual} == expected
    for doc_id, text, count in actual:
        pii_values = pii_pattern.findall(originals[doc_id])
        assert count == len(pii_values) and (pii_values or text == originals[doc_id])
        assert not set(pii_values) & set(pii_pattern.findall(text))
