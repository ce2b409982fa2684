"""Detect PII in text with regular expressions that run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah "
        "Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia "
        "Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David Francisco George Hans Henry Jacques James "
        "Javier John Joseph Juan Klaus Louis Matthew Michael Miguel Nicolas Paul Peter Pierre "
        "Richard Robert Thomas William"
    ).split(),
    ("cyrillic", "female"): (
        "Александра Анастасия Анна Дарья Екатерина Елена Ирина Ксения Марина Мария Наталья Ольга "
        "Светлана Татьяна Юлия"
    ).split(),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай Олег "
        "Павел Пётр Сергей"
    ).split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Honorifics that precede a name.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Madame Monsieur Sr Sra Señor Señora г-н г-жа"
).split()
# Self-introduction phrases that precede a name.
_INTRODUCTIONS = (
    "my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|меня зовут"
)
# Optional surname particles, which are left unchanged in the text.
_PARTICLE = r"(?:(?:von|van|de|del|der|den|da|di|du|la|le) ){0,2}(?:[ODd]['’])?"
# Russian surname and patronymic suffixes, which mark gender and grammatical case.
NAME_SUFFIX_PATTERN = (
    "(?<=..)(?:[оеё]в(?:ич|н)?|[иы]н|[сц]к)(?:ий|ая|ого|ому|ую|ой|[ыие]м|[ауеы])?$"
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NUMBER_START = r"(?=[\d+(])(?<!\d\.)"
_NUMBER_END = r"(?![\p{L}\p{N}]|\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_NAME = r"\p{Lu}(?:(?<=M)a?c\p{Lu})?\p{Ll}++"
_SURNAME = _PARTICLE + _NAME
_INITIALS = r"(?:\p{Lu}\. ?){0,3}"
_PATRONYMIC = r"\p{Lu}\p{Ll}++(?<=вич|вна)"

# Identifier patterns, in order of precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,253}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "phone": (
        rf"{_NUMBER_START}(?:(?:\+\d{{1,3}}[ .-]?|[18][ -])?(?:\(\d{{3}}\) ?|\d{{3}}[.-])"
        r"\d{3}[ .-]\d\d-?\d\d"
        rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d)(?:[ .-]?\d){{6,11}}){_NUMBER_END}"
    ),
    "ipv4": rf"{_NUMBER_START}{_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}",
    "card": (
        rf"{_NUMBER_START}(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})"
        rf"{_NUMBER_END}"
    ),
    "ssn": rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4} ?\d{4}(?: ?[A-Z\d]{4}){1,5}(?: ?\d{1,3})?"
    + _END,
    "ipv6": (
        rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}{_HEXTET}"
        rf"|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}}){_END}"
    ),
}
# Secrets are keys with a known prefix, or values assigned to a sensitive name such as "password".
KEY_PREFIX = "(?:AKIA|gh[opsu]_|sk-)"
_SECRET = (
    rf"{KEY_PREFIX}[\w-]{{16,}}+"
    r"""|(?<=[=:"']|[=:] )(?<=(?i:token|secret|passw(?:or)?d|[_-]key|apikey)["']? ?[=:] ?["']?)"""
    r"""(?=\p{Alnum})[^\s"',;]{8,}+"""
)
_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_NAME_CUE_LOOKBEHIND = (
    rf"(?<={_START}(?:(?:{'|'.join(_TITLES)})\.?|(?iu:{_INTRODUCTIONS})) )"
)
_FULL_NAMES = (
    rf"{_NAME} {_PATRONYMIC}(?: {_NAME})?",
    rf"(?={_NAME} {_PARTICLE}\p{{Lu}})(?:{_GIVEN_NAME} ){{1,3}}{_INITIALS}{_SURNAME}",
    rf"{_NAME_CUE_LOOKBEHIND}{_INITIALS}{_SURNAME}(?: {_INITIALS}{_SURNAME})?",
)
_PERSON = rf"(?=\p{{Lu}}){_START}(?:{'|'.join(_FULL_NAMES)})(?:-{_NAME})?{_END}"


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all PII mentions in ``text``.

    A person is recognised by a title, an introduction, a patronymic, or a known given name before
    a surname. Each word of a detected name then matches anywhere in the text, even on its own.
    Initials and particles such as "van" are not treated as mentions.
    """
    full_names = F.regexp_extract_all(text, F.lit(_PERSON), 0)
    name_words = F.regexp_extract_all(F.array_join(full_names, " "), F.lit(_NAME), 0)
    names = F.array_except(name_words, F.lit(_TITLES))
    identifier_pattern = "|".join([*PII_PATTERNS.values(), _SECRET])
    pattern_prefix = F.lit(f"{_START}(?:{identifier_pattern}|(?=\\p{{Lu}})(?:(?!)")
    return F.concat(F.concat_ws("|", pattern_prefix, names), F.lit(f"){_END})"))


def classify_mention(mention: Column) -> Column:
    entity_type = F.when(mention.isin(ALL_GIVEN_NAMES), "given_name")
    for label, pattern in {**PII_PATTERNS, "surname": _NAME}.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), label)
    return entity_type.otherwise("secret")


def strip_punctuation(identifier: Column) -> Column:
    """Remove non-alphanumeric characters from an identifier."""
    return F.regexp_replace(identifier, r"\P{Alnum}", "")


def normalise_mention(entity_type: Column, mention: Column) -> Column:
    """Return the canonical form shared by all spellings of an entity.

    Depending on the entity type, this lowercases the mention and strips punctuation, the country
    code or the name suffix.
    """
    national_number = F.regexp_replace(mention, r"^\+(?:\d{1,3}(?=\D)|\d)", "")
    return (
        F.when(
            entity_type == "phone",
            F.right(strip_punctuation(national_number), F.lit(10)),
        )
        .when(
            entity_type.isin("card", "ssn", "iban"), F.lower(strip_punctuation(mention))
        )
        .when(
            entity_type == "surname",
            F.regexp_replace(F.lower(mention), NAME_SUFFIX_PATTERN, ""),
        )
        .when(entity_type.isin("email", "ipv6"), F.lower(mention))
        .otherwise(mention)
    )
