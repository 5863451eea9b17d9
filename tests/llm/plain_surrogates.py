"""Pure-Python reference for pseudonymizing Latin-script addresses, numbers and credentials."""

import hashlib
import hmac
from itertools import count

import regex

from cartage.llm.pii_patterns import ANY_ENTITY_PATTERN, END, ENTITY_PATTERNS, START
from tests.llm.corpus import spark_hash

MENTION_PATTERN = regex.compile(f"{START}(?:{ANY_ENTITY_PATTERN}){END}")
NUMERIC_ENTITY_TYPES = ("card", "phone", "ssn")
REPLACEMENT_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def parse_mention(mention):
    """Parse a mention into ``((entity_type, normalized_value), prefix, body)``."""
    for entity_type, prefix, body in ENTITY_PATTERNS:
        if match := regex.fullmatch(f"({prefix})({body})", mention):
            value = (
                regex.sub(r"\D", "", match[2])
                if entity_type in NUMERIC_ENTITY_TYPES
                else match[2]
            )
            return (
                (entity_type, value if entity_type == "secret" else value.lower()),
                match[1],
                match[2],
            )


def passes_luhn(number):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def generate_surrogate(entity_type, value, key, attempt):
    secret = hmac.new(
        key.encode(), f"attempt {attempt}".encode(), hashlib.sha256
    ).hexdigest()
    seed = (
        hashlib.sha256("\x1f".join([secret, entity_type, value]).encode())
        .hexdigest()
        .encode()
    )

    def choose(choices, position):
        return choices[spark_hash(seed, position.to_bytes(4, "little")) % len(choices)]

    def substitute_chars(text, alphabets=REPLACEMENT_ALPHABETS):
        result = ""
        for position, char in enumerate(text):
            matches = [
                chars
                for pattern, chars in alphabets.items()
                if regex.match(pattern, char.lower())
            ]
            replacement = choose(matches[0], position) if matches else char
            result += replacement.upper() if char.isupper() else replacement
        return result

    if entity_type == "ipv4":
        return ".".join(
            str(choose(OCTET_RANGES[len(octet)], i))
            for i, octet in enumerate(value.split("."))
        )
    if entity_type == "card":
        payload = value[0] + substitute_chars(value[1:-1])
        return next(
            filter(
                passes_luhn, (f"{payload}{check_digit}" for check_digit in range(10))
            )
        )
    if entity_type == "email":
        rest, _, tld = value.rpartition(".")
        return f"{substitute_chars(rest)}.{tld}"
    if entity_type == "secret" and regex.fullmatch("[0-9a-fA-F]+", value):
        surrogate = substitute_chars(value, {".": "0123456789abcdef"})
        return surrogate if regex.search("[a-f]", value) else surrogate.upper()
    return substitute_chars(value)


def reference_replace_pii(texts, key):
    """Return a copy of the ``{doc_id: text}`` mapping with PII replaced by surrogates."""
    entities = {
        parse_mention(mention)[0]
        for text in texts.values()
        for mention in MENTION_PATTERN.findall(text)
    }
    reserved, surrogates = set(entities), {}
    for attempt in count():
        if len(surrogates) == len(entities):
            break
        for entity_type, value in sorted(entities - surrogates.keys()):
            if (
                entity_type,
                candidate := generate_surrogate(entity_type, value, key, attempt),
            ) not in reserved:
                reserved.add((entity_type, candidate))
                surrogates[entity_type, value] = candidate

    def replace_mention(match):
        (entity_type, value), prefix, body = parse_mention(match[0])
        surrogate = surrogates[entity_type, value]
        if entity_type in NUMERIC_ENTITY_TYPES:
            digits = iter(surrogate)
            return prefix + regex.sub(r"\d", lambda _: next(digits), body)
        return prefix + (
            surrogate.upper()
            if entity_type != "secret" and body.isupper()
            else surrogate
        )

    return {
        doc_id: MENTION_PATTERN.sub(replace_mention, text)
        for doc_id, text in texts.items()
    }
