"""Regex-based detection of PII and secrets in text. Uses only DataFrame functions.

A mention is a single regex match. It consists of fields, each either a typed entity or literal
text to preserve, such as a title or the label before a secret.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    split,
    struct,
    substr,
    transform,
    when,
)

# Common given names, by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Anna Barbara Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma "
        "Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret "
        "Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Edward François George Hans "
        "Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew "
        "Michael Miguel Nicolas Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas "
        "William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Honorifics in English, French, German and Spanish.
_TITLES = "Mr Mrs Ms Miss Dr Prof Madame Mme Mlle Monsieur Frau Herr Herrn Señor Señora Sr Sra"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_TITLE = rf"(?:{'|'.join(_TITLES.split())})\.?"
_GIVEN_NAME = f"(?iu:{'|'.join(' '.join(GIVEN_NAMES.values()).split())})"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]{1,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_SECRET_LABEL = (
    r"(?i:(?:api|access|secret|private)[_-]?key|secret|token|passw(?:or)?d)"
    r"""["']? {0,3}[=:] {0,3}"""
)
# API key prefixes of some well-known services.
_SECRET_PREFIX = r"(?:AKIA|gh[oprsu]_|sk-|xox[abprs]-)"

# If two patterns match at the same position, the earlier one takes precedence.
_MENTION_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "secret": (
        rf"""{_SECRET_LABEL}(?:["'](?=[^\s"']{{0,64}}\p{{Alnum}})[^\s"']{{6,}}+["']"""
        rf"|(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+)|{_SECRET_PREFIX}\p{{Alnum}}[\w-]{{15,}}+"
    ),
    "card": r"(?<!\d\.)(?:(?:\d{4}[ -]?){3}\d{4}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){8,13}|0\d(?:[ .]\d\d){4}"
    ),
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "person": (
        r"(?=\p{Lu}\p{L}{1,12}+\.? \p{Lu})"
        rf"(?:(?:{_TITLE} ){{1,3}}|{_GIVEN_NAME} ){_NAME}(?: {_NAME})?"
    ),
}
_NUMERIC_KINDS = "card", "ipv4", "ssn", "phone"
# A lookahead on the first character skips all numeric patterns for ordinary words.
_ANY_MENTION = "|".join(
    [
        *(
            pattern
            for kind, pattern in _MENTION_PATTERNS.items()
            if kind not in _NUMERIC_KINDS
        ),
        rf"(?=[\d+(])(?:{'|'.join(_MENTION_PATTERNS[kind] for kind in _NUMERIC_KINDS)})",
    ]
)


def mention_pattern(names: Column | None = None) -> Column:
    """Build a regex that matches any mention, plus whole-word occurrences of `names`."""
    alternatives = (
        lit(_ANY_MENTION) if names is None else concat_ws("|", lit(_ANY_MENTION), names)
    )
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def extract_names(mentions: Column) -> Column:
    """Return the distinct given names and surnames in an array of mentions, unnormalized."""
    person_mentions = F.filter(
        mentions, lambda mention: _is_full_match(mention, _MENTION_PATTERNS["person"])
    )
    words = flatten(transform(person_mentions, lambda mention: split(mention, " ")))
    return array_distinct(F.filter(words, lambda word: ~_is_full_match(word, _TITLE)))


def mention_kind(mention: Column) -> Column:
    """Classify a mention as email, secret, card, ipv4, ssn, phone, ipv6, iban or person."""

    def add_case(cases, kind: str) -> Column:
        return cases.when(_is_full_match(mention, _MENTION_PATTERNS[kind]), kind)

    return reduce(add_case, _MENTION_PATTERNS, F).otherwise("person")


def split_mention(mention: Column, kind: Column) -> Column:
    """Split a mention into (`kind`, `written`) structs. Text to preserve has a null kind."""

    def make_field(kind: Column, raw_text: Column) -> Column:
        return struct(kind.cast("string").alias("kind"), raw_text.alias("written"))

    def make_name_field(word: Column) -> Column:
        is_literal = _is_full_match(word, f" |{_TITLE}")
        is_given_name = _is_full_match(word, _GIVEN_NAME)
        return make_field(
            when(is_literal, None).when(is_given_name, "given").otherwise("surname"),
            word,
        )

    label = regexp_extract(
        mention, rf"""\A(?:{_SECRET_LABEL}["']?|{_SECRET_PREFIX})""", 0
    )
    quote = regexp_extract(mention, r"""["']?\z""", 0)
    secret = substr(left(mention, length(mention) - length(quote)), length(label) + 1)
    secret_fields = array(
        make_field(lit(None), label),
        make_field(kind, secret),
        make_field(lit(None), quote),
    )
    return (
        when(
            kind == "person", transform(split(mention, "(?<= )|(?= )"), make_name_field)
        )
        .when(kind == "secret", secret_fields)
        .otherwise(array(make_field(kind, mention)))
    )


def normalize_entity(kind: Column, raw_text: Column) -> Column:
    """Return the canonical form of an entity, independent of its formatting.

    Phone numbers are reduced to their last nine digits to ignore any country or trunk prefix.
    """
    alphanumeric = regexp_replace(raw_text, r"\P{Alnum}", "")
    return (
        when(kind == "phone", right(alphanumeric, lit(9)))
        .when(kind.isin("card", "ssn", "iban"), alphanumeric)
        .when(kind == "secret", raw_text)
        .otherwise(lower(raw_text))
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
