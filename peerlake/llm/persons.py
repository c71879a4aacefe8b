"""Detect person names by dictionary match, word shape or surrounding context."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.llm import scripts
from peerlake.llm.scripts import CLOSES, NAME_POOLS, OPENS, build_alternation

NAME_KINDS = ("female_name", "male_name", "surname")
INITIAL = "initial"

_CAPITALISED = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_IN_CAPITALS = r"(?:\p{Lu}['’])?\p{Lu}{2,30}(?:-\p{Lu}{2,30})?"
_INITIALS = r"(?:\p{Lu}\. ?){0,2}\p{Lu}\. "
_FEMALE = [pool.female for pool in NAME_POOLS.values()]
_MALE = [pool.male for pool in NAME_POOLS.values()]
_TITLES = [scripts.FEMALE_TITLES, scripts.MALE_TITLES, scripts.NEUTRAL_TITLES]
_TITLE = build_alternation([*_TITLES, *map(str.upper, _TITLES)]) + r"\.? "


def _build_name_patterns(
    word: str, convert_case: Callable[[str], str], max_extra_words: int
) -> dict[str, str]:
    """Build regexes for names whose words match the `word` pattern, keyed by detection cue."""

    def any_of(*word_lists: str) -> str:
        return build_alternation(map(convert_case, word_lists)) + CLOSES

    given_name = any_of(*_FEMALE, *_MALE)
    surname = any_of(scripts.SURNAMES)
    name = f"(?!{_TITLE}|{any_of(scripts.FUNCTION_WORDS)}){word}{CLOSES}"
    extra_word = f"(?: (?:{_INITIALS}|(?:{any_of(scripts.PARTICLES)} ){{1,2}})?{name})"
    # Without a title or a known given name, a match could also be a place or an organisation.
    non_person_guard = f"(?!(?:{word} ){{0,3}}{any_of(scripts.NON_PERSON_WORDS)}|{word} {given_name} {word})"
    full_name = f"{non_person_guard}{name}{extra_word}{{1,{max_extra_words}}}"
    return {
        "title": f"(?:{_TITLE}){{1,3}}(?:{_INITIALS})?{name}{extra_word}{{0,{max_extra_words}}}",
        "given name": f"{given_name}{extra_word}{{1,{max_extra_words}}}",
        "before": rf"(?<={OPENS}(?iu:{scripts.NAME_LEFT_CONTEXT})\s){full_name}",
        "surname": f"{non_person_guard}(?:{name} ){{1,{max_extra_words}}}{surname}",
        "after": f"{full_name}(?={scripts.NAME_RIGHT_CONTEXT})",
        # A single vowel may be the last word of a sentence rather than an initial.
        "initials": f"{non_person_guard}(?:{name} {_INITIALS}{name}|(?![AEIOUY]){_INITIALS}{surname})",
    }


def _build_person_pattern() -> str:
    """Build the combined person name regex.

    In all-caps text any two words look like a name, so a dictionary match is required there.
    """
    uppercase_patterns = _build_name_patterns(_IN_CAPITALS, str.upper, 1)
    patterns = [*_build_name_patterns(_CAPITALISED, str, 2).values()]
    patterns += [uppercase_patterns[cue] for cue in ("title", "given name", "surname")]
    # The lookahead rejects nearly every word before the long alternations are tried.
    continuation = rf"\.? ?\p{{Lu}}| {build_alternation([scripts.PARTICLES])} (?:\w{{2,3}} )?\p{{Lu}}"
    return (
        rf"(?=\p{{Lu}}[\p{{L}}'’-]{{0,64}}+(?:{continuation}))(?:{'|'.join(patterns)})"
    )


PERSON_PATTERN = _build_person_pattern()


def extract_name_words(text: Column) -> Column:
    """Extract (word, kind) entries for the distinct person names in a text.

    Each word is listed as written, capitalised and in upper case. Entries are sorted in descending
    order, so a word comes before its prefixes.
    """

    def split_name(person: Column) -> Column:
        without_titles = F.regexp_replace(person, f"^(?:{_TITLE})+", "")
        words = F.regexp_extract_all(without_titles, F.lit(r"\p{Lu}[\p{L}'’-]++"), 0)

        def classify_word(word: Column, position: Column) -> Column:
            kind = (
                F.when(position == F.size(words) - 1, "surname")
                .when(word.rlike(f"(?iu)^{build_alternation(_FEMALE)}$"), "female_name")
                .when(word.rlike(f"(?iu)^{build_alternation(_MALE)}$"), "male_name")
                .when(
                    person.rlike(
                        rf"(?iu)^{build_alternation([scripts.FEMALE_TITLES])}\.? "
                    ),
                    "female_name",
                )
                .when(
                    person.rlike(
                        rf"(?iu)^{build_alternation([scripts.MALE_TITLES])}\.? "
                    ),
                    "male_name",
                )
                .otherwise("surname")
            )
            case_variants = F.array(word, F.initcap(word), F.upper(word))
            return F.transform(
                case_variants, lambda w: F.struct(w.alias("word"), kind.alias("kind"))
            )

        return F.flatten(F.transform(words, classify_word))

    persons = F.regexp_extract_all(text, F.lit(f"{OPENS}{PERSON_PATTERN}{CLOSES}"), 0)
    entries = F.flatten(F.transform(F.array_distinct(persons), split_name))
    return F.sort_array(entries, asc=False)
