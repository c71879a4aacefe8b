"""Generate format-preserving surrogates with the same kind, script and gender as the original.

All randomness derives from a `seed` column, so the output is deterministic for a given seed.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.llm.frames import let
from peerlake.llm.persons import NAME_KINDS
from peerlake.llm.scripts import (
    LETTERS,
    NAME_POOLS,
    STREET_AFTER_NAME,
    STREET_BEFORE_NAME,
    STREET_SUFFIXES,
    NamePool,
    build_alternation,
)

# After this many collisions, given names are synthesized instead of sampled from the name pool.
LISTED_NAME_ATTEMPTS = 2
# After this many collisions, each retry adds a character so an unused value is eventually found.
SAME_LENGTH_ATTEMPTS = 8

_DIGITS = "0123456789"
_GROUPED_KINDS = ("card", "iban", "national_id", "phone")
_CASELESS_KINDS = ("email", "ipv6", "mac_address")
_SEPARATOR = r"[^\p{Alnum}]"


def canonicalize(kind: Column, spelling: Column) -> Column:
    """Normalize separators or case so that all spellings of an entity map to one value."""
    return (
        F.when(kind.isin(*_GROUPED_KINDS), F.regexp_replace(spelling, _SEPARATOR, ""))
        .when(kind.isin(*_CASELESS_KINDS), F.lower(spelling))
        .when(kind.isin(*NAME_KINDS), F.initcap(spelling))
        .otherwise(spelling)
    )


def match_format(kind: Column, spelling: Column, value: Column) -> Column:
    """Apply the separators and capitalization of `spelling` to the canonical `value`."""

    def count_alnum(prefix: Column) -> Column:
        return F.length(F.regexp_replace(prefix, _SEPARATOR, ""))

    def replace_alnum(old_char: Column, position: Column) -> Column:
        new_char = value.substr(count_alnum(F.left(spelling, position + 1)), F.lit(1))
        return F.when(old_char.rlike(_SEPARATOR), old_char).otherwise(new_char)

    def match_case(new_char: Column, position: Column) -> Column:
        old_char = spelling.substr(position + 1, F.lit(1))
        return F.when(old_char != F.lower(old_char), F.upper(new_char)).otherwise(
            new_char
        )

    overflow = F.substr(value, count_alnum(spelling) + 1)
    return (
        F.when(
            kind.isin(*_GROUPED_KINDS),
            F.concat(_map_characters(spelling, replace_alnum), overflow),
        )
        .when(kind.isin(*_CASELESS_KINDS), _map_characters(value, match_case))
        .when(kind.isin(*NAME_KINDS) & (spelling == F.upper(spelling)), F.upper(value))
        .otherwise(value)
    )


def draw(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    """Generate a canonical surrogate for the canonical `value` after `attempt` collisions."""
    extra_chars = max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS)
    padded = F.concat(value, F.lit("0" * extra_chars))
    return (
        F.when(kind.isin(*NAME_KINDS), _name(kind, value, seed, attempt))
        .when(kind == "ipv4", _fake_ipv4(value, seed, extra_chars))
        .when(kind == "street_address", _fake_street_address(value, seed, attempt))
        .when(
            kind == "email",
            _fake_email(F.concat(F.lit("0" * extra_chars), value), seed),
        )
        .otherwise(
            let(
                _randomize_characters(padded, seed),
                lambda candidate: _with_check_digits(kind, value, candidate),
            )
        )
    )


def rotate_initial(initial: Column, shift: int) -> Column:
    """Caesar-shift an initial. This keeps initials distinct without needing unused letters."""
    alphabets = [LETTERS[script].upper() for script in NAME_POOLS]
    offsets = [1 + shift % (len(letters) - 1) for letters in alphabets]
    rotated = [
        letters[offset:] + letters[:offset]
        for letters, offset in zip(alphabets, offsets)
    ]
    return F.translate(initial, "".join(alphabets), "".join(rotated))


def _random_int(limit: Column | int, seed: Column, salt: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(limit)).cast("int")


def _random_char(alphabet: Column | str, seed: Column, salt: Column | int) -> Column:
    letters = F.lit(alphabet)
    return letters.substr(_random_int(F.length(letters), seed, salt) + 1, F.lit(1))


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(_characters(text), func), "")


def _select_by_script(text: Column, choices: dict[str, Column]) -> Column:
    """Select from `choices` by the script of the first character of `text`, defaulting to Latin."""
    return reduce(
        lambda fallback, script: F.when(
            text.rlike(rf"^\p{{Is{script}}}"), choices[script]
        ).otherwise(fallback),
        [script for script in choices if script != "Latin"],
        choices["Latin"],
    )


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Randomize each digit and letter, preserving script and case. Hex values remain valid hex."""
    alphabets = {script: F.lit(letters) for script, letters in LETTERS.items()}

    def randomize(is_hex: Column) -> Column:
        def replace_char(old_char: Column, position: Column) -> Column:
            alphabet = (
                F.when(old_char.rlike(r"\p{N}"), _DIGITS)
                .when(is_hex, "abcdef")
                .otherwise(_select_by_script(old_char, alphabets))
            )
            new_char = let(
                alphabet, lambda letters: _random_char(letters, seed, position)
            )
            cased = let(
                new_char,
                lambda c: F.when(old_char.rlike(r"\p{Lu}"), F.upper(c)).otherwise(c),
            )
            return F.when(old_char.rlike(r"[\p{L}\p{N}]"), cased).otherwise(old_char)

        return _map_characters(value, replace_char)

    return let(value.rlike(r"^[\p{XDigit}:]+$"), randomize)


def _fake_email(address: Column, seed: Column) -> Column:
    """Randomize an email address, preserving only the top-level domain."""
    tld = F.regexp_extract(address, r"\.[^.]+$", 0)
    prefix = F.left(address, F.length(address) - F.length(tld))
    return F.concat(_randomize_characters(prefix, seed), tld)


def _fake_ipv4(address: Column, seed: Column, extra_attempts: int) -> Column:
    """Generate an IPv4 address with the same number of digits in each octet.

    After repeated collisions, fall back to any IPv4 address and finally to an IPv6 address.
    """
    if extra_attempts > SAME_LENGTH_ATTEMPTS:
        return F.concat(
            F.lit("2001:db8"), F.regexp_replace(F.left(seed, F.lit(24)), "....", ":$0")
        )

    def randomize_octet(octet: Column, position: Column) -> Column:
        range_starts = F.lit([0, 10, 100])
        range_sizes = F.lit([10, 90, 156])
        width_index = F.length(octet) - 1
        same_width = range_starts[width_index] + _random_int(
            range_sizes[width_index], seed, position
        )
        return _random_int(256, seed, position) if extra_attempts else same_width

    return F.array_join(
        F.transform(F.split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _fake_street_address(address: Column, seed: Column, attempt: int) -> Column:
    """Replace the house number and street name, preserving the street type and name particles."""
    name_lookbehind = r"(?<=\p{Lu}\p{Ll}{1,30})"
    street_type_pattern = f"^{build_alternation([STREET_BEFORE_NAME])} |{name_lookbehind} {build_alternation([STREET_AFTER_NAME])}$"

    def replace_part(part: Column, position: Column) -> Column:
        part_seed = F.concat_ws(" ", seed, position)
        number = F.overlay(
            _randomize_characters(part, part_seed),
            _random_char(_DIGITS[1:], part_seed, 0),
            1,
        )
        name = _name(F.lit("surname"), part, part_seed, attempt)
        suffix = F.regexp_extract(part, build_alternation([STREET_SUFFIXES]) + "$", 0)
        return (
            F.when(part.rlike(r"^\d"), number)
            .when(part.rlike(r"^\p{Lu}\p{Ll}+$"), F.concat(name, suffix))
            .otherwise(part)
        )

    parts = F.regexp_extract_all(
        address, F.lit(rf"{street_type_pattern}|[\p{{L}}\d]+|."), 0
    )
    return F.array_join(F.transform(parts, replace_part), "")


def _with_check_digits(kind: Column, value: Column, candidate: Column) -> Column:
    """Set valid check digits on cards and IBANs, preserving the network digit or country code."""
    card = F.concat(F.left(value, F.lit(1)), F.substr(candidate, F.lit(3)))
    country = F.left(value, F.lit(2))
    account = F.substr(candidate, F.lit(5))
    iban_check = 98 - _modulo_97(F.concat(account, country, F.lit("00")))
    return (
        F.when(kind == "card", F.concat(card, _luhn_digit(card).cast("string")))
        .when(
            kind == "iban",
            F.concat(country, F.format_string("%02d", iban_check), account),
        )
        .otherwise(candidate)
    )


def _luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = F.translate(digit, _DIGITS, "0246813579")
        return F.when(index_from_right % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.reverse(_characters(digits)), weight_digit)
    return F.pmod(
        -F.aggregate(terms, F.lit(0), lambda acc, term: acc + term), F.lit(10)
    )


def _modulo_97(text: Column) -> Column:
    """Interpret `text` as a number, mapping A-Z to 10-35, and return it modulo 97."""
    return F.aggregate(
        _characters(text),
        F.lit(0),
        lambda acc, c: F.concat(acc.cast("string"), F.conv(c, 36, 10)).cast("int") % 97,
    )


def _name(kind: Column, name: Column, seed: Column, attempt: int) -> Column:
    def generate_name(pool: NamePool) -> Column:
        def generate_syllable(index: Column) -> Column:
            consonant = _random_char(pool.consonants, seed, index)
            return F.concat(consonant, _random_char(pool.vowels, seed, -index))

        def sample_name(names: str) -> Column:
            return F.split(F.lit(names), " ")[_random_int(len(names.split()), seed, 0)]

        suffix_pattern = "(?:" + "|".join(pool.surname_endings.split()) + ")$"
        suffix = (
            F.when(kind == "female_name", pool.female_ending)
            .when(kind == "male_name", pool.male_ending)
            .otherwise(
                F.concat(
                    _random_char(pool.consonants, seed, 0),
                    F.regexp_extract(name, suffix_pattern, 0),
                )
            )
        )
        syllables = F.transform(
            F.sequence(F.lit(1), F.lit(2 + attempt // 3)), generate_syllable
        )
        synthetic_name = F.initcap(F.concat(F.array_join(syllables, ""), suffix))
        if attempt >= LISTED_NAME_ATTEMPTS:
            return synthetic_name
        return (
            F.when(kind == "female_name", sample_name(pool.female))
            .when(kind == "male_name", sample_name(pool.male))
            .otherwise(synthetic_name)
        )

    return _select_by_script(
        name, {script: generate_name(pool) for script, pool in NAME_POOLS.items()}
    )
