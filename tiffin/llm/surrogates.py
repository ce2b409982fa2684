"""Column expressions that generate keyed, format-preserving surrogates for PII entities."""

from __future__ import annotations

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.llm.entities import (
    GIVEN_NAMES,
    KEY_PREFIX,
    NAME_SUFFIX_PATTERN,
    strip_punctuation,
)


def _char_range(first: str, count: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(count))


# Each character is replaced from the alphabet of the first matching character class, which
# preserves the script and keeps words pronounceable.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωά-ίό-ώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ا", 20),
    r"\p{IsHebrew}": _char_range("א", 27),
    r"\p{IsDevanagari}": _char_range("क", 37),
    r"\p{IsHiragana}": _char_range("あ", 80),
    r"\p{IsKatakana}": _char_range("ア", 80),
    r"\p{IsHan}": _char_range("一", 200),
    r"\p{IsHangul}": _char_range("가", 200),
    r"\p{L}": "bcdfghklmnprstvz",
}
# Short words have few possible surrogates, so add a syllable each time this many attempts collide.
_ATTEMPTS_PER_LENGTH = 4
_HMAC_BLOCK_BYTES = 64


def derive_seed(secret: str, *parts: Column) -> Column:
    """Compute the HMAC-SHA-256 of the colon-joined parts, keyed by the SHA-256 of the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(_HMAC_BLOCK_BYTES, b"\0")
    digest = F.concat_ws(":", *parts).cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), digest), 256)
        )
    return digest


def substitute_given_name(secret: str, name: Column) -> Column:
    """Map a given name to another of the same script and gender.

    The mapping is a keyed cyclic permutation, so it is collision-free.
    """
    pairs = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names,
            key=lambda given_name: hmac.digest(
                secret.encode(), given_name.encode(), "sha256"
            ),
        )
        pairs += zip(permuted, permuted[1:] + permuted[:1])
    return F.str_to_map(F.lit(",".join(map(":".join, pairs))))[name]


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, attempt: int
) -> Column:
    """Generate a candidate surrogate in the form returned by ``entities.normalise_mention``.

    Top-level domains, key prefixes, card network digits and IBAN country codes are preserved, and
    check digits are valid.
    """
    padding = F.lit("ba" * (attempt // _ATTEMPTS_PER_LENGTH))

    def extract(pattern: str) -> Column:
        return F.regexp_extract(entity, pattern, 1)

    def generate_octet(position: int, min_value: int, n_values: int) -> Column:
        return (
            min_value + _seeded_random_index(seed, F.lit(position), F.lit(n_values))
        ).cast("string")

    email = F.concat(
        _scramble(F.concat(padding, extract(r"(.*)\.")), seed), extract(r"(\.[^.]*)$")
    )
    ipv4 = F.concat_ws(
        ".",
        generate_octet(0, 1, 223),
        generate_octet(1, 0, 256),
        generate_octet(2, 0, 256),
        generate_octet(3, 1, 254),
    )
    card = F.concat(extract("(.)"), _scramble(extract(".(.*)."), seed))
    key = F.concat(
        extract(f"^({KEY_PREFIX}?)"),
        _scramble(extract(f"(?s)^{KEY_PREFIX}?(.*)"), seed),
    )
    return (
        F.when(kind == "email", email)
        .when(kind == "ipv4", ipv4)
        .when(kind == "card", F.concat(card, _luhn_check_digit(card)))
        .when(
            kind == "iban",
            _build_iban(extract("(..)"), _scramble(extract("....(.*)"), seed)),
        )
        .when(kind == "surname", _scramble(F.concat(padding, entity), seed))
        .when(
            entity.rlike(r"^[\p{XDigit}:]+$"), _scramble(entity, seed, hexadecimal=True)
        )
        .otherwise(key)
    )


def apply_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's case, punctuation, country code and suffix to the surrogate."""
    original = strip_punctuation(mention)
    country_code = F.left(original, F.length(original) - F.length(surrogate))
    number = F.concat(country_code, F.upper(surrogate))
    punctuated = interleave(F.split(mention, r"\p{Alnum}"), F.split(number, ""))
    capitalised = F.concat(
        F.upper(F.left(surrogate, F.lit(1))), F.substr(surrogate, F.lit(2))
    )
    return (
        F.when(kind.isin("phone", "card", "ssn", "iban"), punctuated)
        .when(
            kind == "surname",
            F.concat(capitalised, F.regexp_extract(mention, NAME_SUFFIX_PATTERN, 0)),
        )
        .when(~kind.isin("email", "ipv6"), surrogate)
        .when(~mention.rlike(r"\p{Ll}"), F.upper(surrogate))
        .when(mention.rlike(r"^\p{Lu}"), capitalised)
        .otherwise(surrogate)
    )


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate ``n + 1`` segments with ``n`` insertions between them."""
    parts = F.zip_with(
        segments,
        insertions,
        lambda segment, insertion: F.concat_ws("", segment, insertion),
    )
    return F.concat_ws("", parts)


def _seeded_random_index(seed: Column, position: Column, n_values: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_values).cast("int")


def _scramble(text: Column, seed: Column, hexadecimal: bool = False) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same class and case."""
    alphabets = {r"\d": string.digits, "[a-f]": "abcdef"} if hexadecimal else _ALPHABETS

    def replace(character: Column, position: Column) -> Column:
        lower = F.lower(character)
        candidates = (
            F.when(lower.rlike(pattern), chars) for pattern, chars in alphabets.items()
        )
        alphabet = F.coalesce(*candidates)
        replacement = F.substr(
            alphabet,
            _seeded_random_index(seed, position, F.length(alphabet)) + 1,
            F.lit(1),
        )
        return F.coalesce(
            F.when(character == lower, replacement).otherwise(F.upper(replacement)),
            character,
        )

    return F.concat_ws("", F.transform(F.split(text, ""), replace))


def _luhn_check_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (2 - position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), apply_weight)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _build_iban(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
