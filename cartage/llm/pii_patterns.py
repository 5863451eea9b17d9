"""Java regular expressions for detecting PII."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"


class EntityPattern(NamedTuple):
    """One format of an entity ``kind``: a preserved prefix (``lead``) and a sensitive ``body``."""

    kind: str
    lead: str
    body: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# If two patterns match at the same position, the first takes precedence. Check digits of card and
# account numbers are not validated, because a mistyped number is still sensitive.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        r"(?i:(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
        r"[\"']? {0,3}[=:] {0,3}[\"']?|bearer )",
        r"(?=[A-Za-z_+/-]{0,64}+\d)[\w+/-]{8,}+",
    ),
    EntityPattern(
        "secret", r"(?:AKIA|gh[pousr]_|sk-|sk_live_|xox[bp]-)", r"[A-Za-z0-9]{16,}+"
    ),
    EntityPattern("iban", "", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})"),
    EntityPattern(
        "card",
        "",
        r"(?=\d)(?<!\d[.,])(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone",
        r"\+(?:[17]|\d{2,3}(?=\D)|\d{2})[ .-]?",
        r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,10}",
    ),
    EntityPattern("ipv4", "", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}{_HEXTET}"
        rf"|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}})",
    ),
    EntityPattern(
        "ipv6", "", rf"(?=[A-Fa-f]{{0,3}}+\d)\p{{XDigit}}{{4}}:(?::{_HEXTET}){{1,6}}"
    ),
)

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Angela Ashley Barbara Betty Brenda Camille Carmen Catherine
        Charlotte Christine Claudia Cynthia Deborah Dorothy Elizabeth Emily Emma Fatima Isabel Jane
        Jennifer Jessica Julia Karen Kathleen Kimberly Laura Linda Lisa Lucia Margaret Maria Marie
        Mary Melissa Michelle Monika Nancy Nicole Olivia Pamela Patricia Priya Rachel Rebecca Sabine
        Samantha Sandra Sarah Sharon Sophie Stephanie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles
        Christopher Daniel David Donald Edward Eric François Gary George Hans Jacob James Jason
        Javier Jeffrey John Jonathan José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Luis Matthew
        Michael Miguel Mohammed Nicholas Pablo Patrick Paul Peter Philippe Pierre Richard Robert
        Ronald Ryan Samuel Stefan Stephen Steven Thomas Timothy William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Honorifics. A capitalized word that follows one is treated as a name.
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Madame Señora Sra".split()
MALE_TITLES = "Mr Herr Monsieur Señor".split()
ACADEMIC_TITLES = ["Dr", "Prof"]
TITLES = FEMALE_TITLES + MALE_TITLES + ACADEMIC_TITLES

# Typical (female, male) given name suffixes by script.
GIVEN_NAME_ENDINGS = {"Latin": ("a", "o"), "Cyrillic": ("а", "н"), "Greek": ("α", "ος")}

# Gendered surname suffixes, which are preserved in surrogates.
GENDERED_ENDINGS = "ова ева ина ская ский ов ев ин ου ος ης ska ski ová dóttir".split()

# These words are capitalized only because they start a sentence, so they terminate a name match.
FUNCTION_WORDS = (
    """The This That These Those There Then And But Or If When While After Before As At
    By For From In Of On To With It Its He She His Her We Our You They Their Is Was Der Die Das Ein
    Eine Und Les Une Et Los Las Una""".split()
)

# Matches a capitalized word (including forms like McDonald and O'Brien) or an all-caps word.
_CASED_WORD = (
    r"(?:\p{Lu}['’])?+\p{Lu}(?:\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?+|\p{Lu}{1,30}+)"
)
_CASELESS_WORD = r"\p{Lo}[\p{Lo}\p{M}]{1,15}+"
NAME_WORD = f"{_CASED_WORD}|{_CASELESS_WORD}"

ANY_ENTITY_PATTERN = "|".join(
    pattern.lead + pattern.body for pattern in ENTITY_PATTERNS
)


def person_pattern(given_names: GivenNames) -> str:
    """Build a regex that captures a person's name as group 1.

    A name is up to three capitalized words that follow a title or start with a given name.
    Caseless scripts do not mark where a name ends, so up to two words after a title are captured.
    """
    escaped_names = (
        re.escape(name) for names in given_names.values() for name in names
    )
    given_name = _alternation_with_uppercase(escaped_names)
    next_word = _next_name_word_pattern()
    return (
        rf"(?={_CASED_WORD}\.? [\p{{Lu}}\p{{Lo}}])"
        rf"(?:{_title_pattern(TITLES)}{{1,3}}+|(?={given_name} {next_word}))"
        rf"({_CASED_WORD}(?:[ -]{next_word}){{0,2}}|{_CASELESS_WORD}(?: {_CASELESS_WORD})?)"
    )


def titled_given_name_pattern(titles: Sequence[str]) -> str:
    """Build a regex whose group 1 is the first word of a multiword name after one of ``titles``."""
    title_prefix = (
        f"{START}{_title_pattern(titles)}{_title_pattern(ACADEMIC_TITLES)}{{0,2}}+"
    )
    return f"{title_prefix}({_CASED_WORD}) {_next_name_word_pattern()}"


def _title_pattern(titles: Sequence[str]) -> str:
    return rf"(?:(?:{'|'.join(titles)}) |{_alternation_with_uppercase(titles)}\. )"


def _next_name_word_pattern() -> str:
    return f"(?!{_alternation_with_uppercase(FUNCTION_WORDS)}{END}){_CASED_WORD}"


def _alternation_with_uppercase(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(f'{word}|{word.upper()}' for word in words)})"
