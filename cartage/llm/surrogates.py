"""Generate keyed surrogates for PII that preserve its type, script, gender and format.

Surrogates are column expressions over a *canonical* value, which normalizes the different ways of
writing an entity: separators are stripped from numbers, and addresses and surnames are lowercased.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    size,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from cartage.llm.expressions import (
    collection_literal,
    interleave,
    let,
    find_matches,
    total,
)
from cartage.llm.pii_patterns import GENDERED_ENDINGS, GIVEN_NAME_ENDINGS, GivenNames

DIGIT_KINDS = ("card", "phone", "ssn")

# After this many collisions, assume the format's values are exhausted and lengthen the surrogate.
FORMAT_PRESERVING_ATTEMPTS = 8

# Each character is replaced from the first alphabet whose pattern matches it. Vowels map to vowels
# to keep names pronounceable. Letters in other scripts map to a nearby code point.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华伟芳静"),
    (r"\p{IsArabic}", "بتجحدرسصعفقكلمن"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
)
_HEX_ALPHABETS = ((r"\p{XDigit}", "0123456789abcdef"),)


def canonicalize(kind: Column, mention: Column) -> Column:
    return (
        when(kind.isin(*DIGIT_KINDS), regexp_replace(mention, r"\D", ""))
        .when(kind == "iban", replace(mention, lit(" ")))
        .when(kind == "secret", mention)
        .otherwise(F.lower(mention))
    )


def generate_surrogate(
    kind: Column, value: Column, gender: Column, key: str, attempt: int
) -> Column:
    """Generate a canonical surrogate of the same kind, independently for each ``attempt``.

    Names get a female given-name ending if ``gender`` is positive, and a male one if negative.
    """
    seed = sha2(
        concat_ws("\x1f", lit(_derive_key(key, f"attempt {attempt}")), kind, value), 256
    )
    pad_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    padded = concat(repeat(left(value, lit(1)), pad_length), value)
    ending_pattern = "|".join(GENDERED_ENDINGS)

    def build_surrogate(seed: Column) -> Column:
        suffix = (
            when(kind == "email", regexp_extract(value, r"\.[^.]+\z", 0))
            .when(gender != 0, _given_name_ending(value, gender))
            .when(
                kind == "surname",
                regexp_extract(value, rf"(?<=..)(?:{ending_pattern})\z", 0),
            )
            .otherwise("")
        )
        randomized_stem = _randomize_characters(
            left(padded, length(padded) - length(suffix)), seed, _ALPHABETS
        )
        is_hex = (kind == "ipv6") | (kind == "secret") & value.rlike(r"\A\p{XDigit}+\z")
        randomized_hex = _randomize_characters(
            when(kind == "ipv6", value).otherwise(padded), seed, _HEX_ALPHABETS
        )
        return (
            when(kind == "ipv4", _ipv4_surrogate(value, seed, any_width=pad_length > 0))
            .when(kind == "card", _card_surrogate(padded, seed))
            .when(kind == "iban", _iban_surrogate(value, seed))
            .when(
                is_hex,
                when(value.rlike("[a-f]"), randomized_hex).otherwise(
                    upper(randomized_hex)
                ),
            )
            .otherwise(concat(randomized_stem, suffix))
        )

    return let(
        let(seed, build_surrogate),
        lambda result: when(kind == "ipv6", F.lower(result)).otherwise(result),
    )


def _given_name_ending(name: Column, gender: Column) -> Column:
    endings = (
        when(
            name.rlike(rf"\p{{Is{script}}}\z"), when(gender > 0, female).otherwise(male)
        )
        for script, (female, male) in GIVEN_NAME_ENDINGS.items()
    )
    return coalesce(*endings, lit(""))


def given_name_surrogate(name: Column, key: str, given_names: GivenNames) -> Column:
    """Map a known given name to another of the same script and gender; return null if unknown.

    The mapping is a keyed cyclic permutation: no name maps to itself and no two names share a
    surrogate, so no collision check is needed.
    """
    mapping = {}
    for group, names in given_names.items():
        cycle = sorted(set(names), key=lambda given_name: _derive_key(key, given_name))
        if len(cycle) < 2 or not mapping.keys().isdisjoint(cycle):
            raise ValueError(
                f"{group} needs two or more given names that no other group has"
            )
        mapping |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    mapping |= {old.upper(): new.upper() for old, new in mapping.items()}
    return try_element_at(collection_literal(mapping, "map<string,string>"), name)


def apply_original_format(kind: Column, mention: Column, value: Column) -> Column:
    """Apply the separators or letter case of the original ``mention`` to a canonical value."""
    separators = split(mention, r"[A-Z\d]", -1)
    # If the value is longer than the mention, group the extra characters with the first one.
    prefix_length = length(value) - size(separators) + 2
    parts = concat(
        array(left(value, prefix_length)),
        find_matches(substr(value, prefix_length + 1), "."),
    )
    is_upper_case = (mention != F.lower(mention)) & (mention == upper(mention))

    def restore_case(letter: Column, index: Column) -> Column:
        is_capital = substring(mention, index + 1, 1).rlike(r"\p{Lu}")
        return when(is_capital | is_upper_case, upper(letter)).otherwise(letter)

    return (
        when(kind.isin(*DIGIT_KINDS, "iban"), interleave(separators, parts))
        .when(
            kind == "surname",
            array_join(transform(find_matches(value, "."), restore_case), ""),
        )
        .when((kind != "secret") & is_upper_case, upper(value))
        .otherwise(value)
    )


def _derive_key(key: str, purpose: str) -> str:
    return hmac.new(key.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def _seeded_index(seed: Column, position: Column, n_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _randomize_characters(value: Column, seed: Column, alphabets: tuple) -> Column:
    """Replace each letter and digit with a seeded sample from its alphabet, preserving case."""

    def replace_character(character: Column, index: Column) -> Column:
        lower = F.lower(character)
        alphabet = coalesce(
            *(when(lower.rlike(pattern), letters) for pattern, letters in alphabets),
            when(lower.rlike(r"[\p{L}&&\P{IsLatin}]"), _nearby_letters(lower)),
        )
        sampled = let(
            alphabet,
            lambda chars: substring(
                chars, _seeded_index(seed, index, length(chars)) + 1, 1
            ),
        )
        return coalesce(
            when(lower == character, sampled).otherwise(upper(sampled)), character
        )

    return array_join(transform(find_matches(value, "(?s)."), replace_character), "")


def _nearby_letters(letter: Column) -> Column:
    """Return ``letter`` plus the lowercase or caseless letters in its range of 16 code points.

    The range is aligned, so it always lies within one Unicode block.
    """
    hex_prefix = regexp_replace(F.hex(letter), r".\z", "")
    candidates = transform(
        find_matches(lit("0123456789ABCDEF"), "."),
        lambda digit: unhex(concat(hex_prefix, digit)).cast("string"),
    )
    valid_letters = F.filter(
        candidates, lambda c: concat(c, upper(c)).rlike(r"\p{Lo}|\p{Ll}\p{Lu}\z")
    )
    return concat(letter, array_join(valid_letters, ""))


def _ipv4_surrogate(value: Column, seed: Column, any_width: bool) -> Column:
    def randomize_octet(original: Column, index: Column) -> Column:
        if any_width:
            return _seeded_index(seed, index, 256)
        min_value, n_values = (
            lit(by_width)[length(original) - 1]
            for by_width in ([0, 10, 100], [10, 90, 156])
        )
        return min_value + _seeded_index(seed, index, n_values)

    return array_join(
        transform(split(value, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _card_surrogate(value: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, keeping the first digit, which identifies the network."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def with_check_digit(digits: Column) -> Column:
        reversed_digits = reverse(find_matches(digits, r"\d")).cast("array<int>")
        return concat(
            digits,
            pmod(-total(transform(reversed_digits, apply_luhn_weight)), 10).cast(
                "string"
            ),
        )

    middle = _randomize_characters(
        substring(value, 2, length(value) - 2), seed, _ALPHABETS[:1]
    )
    return let(concat(left(value, lit(1)), middle), with_check_digit)


def _iban_surrogate(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country, a new account and valid ISO 13616 check digits."""
    country = left(value, lit(2))

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    def with_check_digits(account: Column) -> Column:
        characters = find_matches(concat(account, country, lit("00")), ".")
        check_digits = 98 - aggregate(characters, lit(0), update_mod97)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    return let(
        _randomize_characters(substr(value, lit(5)), seed, _ALPHABETS),
        with_check_digits,
    )
