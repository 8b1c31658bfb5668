"""Seeded generation of format-preserving surrogate values. Uses only DataFrame functions."""

import string
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    least,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_substr,
    repeat,
    reverse,
    split,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

# Each mapping pairs a character class with its replacement alphabet. The first match applies.
_DIGITS = {r"\d": string.digits}
_HEX = {r"\p{XDigit}": "0123456789abcdef"}
_CODE_ALPHABETS = _DIGITS | {
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
_PHONETIC_ALPHABETS = _DIGITS | {
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": "بتجدرسعفكلمن",
    r"\p{IsHebrew}": "בגדהזלסערשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{L}": "bcdfghklmnprstvz",
}
# Suffixes that indicate gender in Slavic, Greek, Icelandic and Romance names.
_GENDERED_SUFFIX = (
    r"(?<=..)(?:[ое]ва?|ина?|ская|ский|[oe]va?|ová|sk[ai]|ος|ου|ης|dóttir|sson|a|o)\z"
)
# After this many consecutive collisions, a format is considered exhausted and is widened.
_ATTEMPTS_PER_FORMAT = 4


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a surrogate with the kind, length and script of `value`, and valid check digits."""
    num_widenings = attempt // _ATTEMPTS_PER_FORMAT
    padded = concat(
        repeat(regexp_extract(value, r"[\p{L}\p{N}]{1,2}", 0), num_widenings), value
    )
    suffix_pattern = when(kind == "email", r"\.[^.]+\z").otherwise(_GENDERED_SUFFIX)
    suffix = coalesce(regexp_substr(value, suffix_pattern), lit(""))
    stem = left(padded, length(padded) - length(suffix))
    return (
        when(
            kind.isin("email", "surname"),
            concat(_scramble(stem, seed, _PHONETIC_ALPHABETS), suffix),
        )
        .when(kind.isin("phone", "ssn"), _scramble(value, seed, _DIGITS))
        .when(kind == "card", _generate_card_number(value, seed))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(kind == "ipv4", _generate_ipv4(value, seed, any_length=num_widenings > 0))
        .when(kind == "ipv6", _scramble(value, seed, _HEX))
        .when(value.rlike(r"\A[0-9a-f]+\z"), _scramble(padded, seed, _HEX))
        .when(value.rlike(r"\A[0-9A-F]+\z"), F.upper(_scramble(padded, seed, _HEX)))
        .otherwise(_scramble(padded, seed, _CODE_ALPHABETS))
    )


def apply_original_format(kind: Column, original: Column, surrogate: Column) -> Column:
    """Format `surrogate` with the separators, prefix and letter case of `original`."""

    def substitute_char(char: Column, index: Column) -> Column:
        offset_from_end = regexp_count(substr(original, index + 1), lit(r"\p{Alnum}"))
        should_replace = char.rlike(r"\p{Alnum}") & (
            offset_from_end <= length(surrogate)
        )
        return when(
            should_replace, substring(surrogate, -offset_from_end, 1)
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        original_char = substring(original, least(index + 1, length(original)), 1)
        return when(original_char.rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)

    return (
        when(
            kind.isin("phone", "card", "ssn", "iban"),
            _map_chars(original, substitute_char),
        )
        .when(kind == "secret", surrogate)
        .otherwise(_map_chars(surrogate, match_case))
    )


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _scramble(text: Column, seed: Column, alphabets: Mapping[str, str]) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        cases = reduce(
            lambda acc, pattern: acc.when(char.rlike(pattern), alphabets[pattern]),
            alphabets,
            F,
        )
        alphabet = cases.otherwise(char)
        return substring(alphabet, _random_index(seed, index, length(alphabet)) + 1, 1)

    return _map_chars(text, replace_char)


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same network (first digit) and a valid Luhn check digit."""

    def apply_luhn_weight(char: Column, index: Column) -> Column:
        weighted = char.cast("int") * (2 - index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    account = _scramble(substring(value, 2, length(value) - 2), seed, _DIGITS)
    payload = concat(substring(value, 1, 1), account)
    digits = transform(split(reverse(payload), ""), apply_luhn_weight)
    total = aggregate(digits, lit(0), lambda acc, digit: acc + digit)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits (ISO 13616)."""

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    country = substring(value, 1, 2)
    account = _scramble(substr(value, lit(5)), seed, _CODE_ALPHABETS)
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(value: Column, seed: Column, any_length: bool) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        bounds = lit([1, 10, 100, 255])
        num_digits = length(original)
        lower, upper = (
            bounds[i] for i in ((0, 3) if any_length else (num_digits - 1, num_digits))
        )
        return (lower + _random_index(seed, index, upper - lower)).cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")
