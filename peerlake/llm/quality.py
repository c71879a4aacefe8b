"""Document quality filtering with thresholds on length, symbol, stop-word and line ratios.

The rules compile to one projection of built-in functions, with no shuffle or Python UDF. The rule
types follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.frames import column, let, with_fields


class Rule(NamedTuple):
    """A rule that passes if `low <= count / per <= high`. `count` and `per` are keys of `COUNTS`.

    Without `per`, the bounds apply to the count itself. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float = float("-inf")
    high: float = float("inf")


DEFAULT_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("word_length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("exclamations", "n_exclamations", "n_words", high=0.2),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.05),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_exclamations": "exclamation marks",
    "n_stop_words": "stop words, in lower case or capitalised",
    "n_repeat_words": "words in a three-word phrase that the text holds more than once",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_ellipsis_lines": "such lines that end in an ellipsis",
}

# The most common function words in each language.
_FUNCTION_WORDS = {
    "en": "the of and to a in is that for it as was with be by on this are from at have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas",
    "es": "de la que el en y a los del se las por un con no una su para es al lo",
}
STOP_WORDS = frozenset(" ".join(_FUNCTION_WORDS.values()).split())

_WORD = r"[^\x20\x09-\x0D]+"
_PHRASE_WORDS = 3
_POSITION_BITS = 31


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` columns, `failed_rules` and `kept`, which is true if no rule failed.

    Null text is treated as empty, so all its counts are 0. Rows are evaluated independently:
    duplicates are preserved and empty input gives empty output. Thresholds are inclusive. Existing
    columns with the same names are replaced. Long texts are not truncated, so all of a text's words
    and phrases are on the heap at once.
    """
    referenced_counts = {
        name for rule in rules for name in (rule.count, rule.per) if name
    }
    if unknown := referenced_counts - COUNTS.keys():
        raise ValueError(f"rules name unknown counts: {sorted(unknown)}")

    def evaluate_rules(counts: Column) -> Column:
        violations = [F.when(_violates_rule(rule, counts), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text_or_empty = F.coalesce(column(text), F.lit(""))
    return with_fields(docs, let(_counts(text_or_empty, stop_words), evaluate_rules))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass all rules, with their original columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
    return apply_rules(wrapped, rules).where("kept").select("row.*")


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return ~value.between(rule.low, rule.high)


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_in_ellipsis(line: Column) -> Column:
            return line.endswith("...") | line.endswith("…")

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_words_in_repeated_phrases(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_in_ellipsis)),
        }
        return F.struct(*[counts[name].cast("bigint").alias(name) for name in COUNTS])

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting by hash finds the few candidates cheaply, and sorting those by text verifies them.
    """

    def pack_hash_and_position(start: Column) -> Column:
        phrase_hash = F.xxhash64(*[words[start + n] for n in range(_PHRASE_WORDS)])
        return F.shiftleft(phrase_hash, _POSITION_BITS).bitwiseOR(start)

    def resolve_phrase(candidate: Column) -> Column:
        start = candidate.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        phrase = F.concat_ws(" ", *[words[start + n] for n in range(_PHRASE_WORDS)])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    starts = F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS)
    candidates = _find_duplicate_entries(
        F.transform(starts, pack_hash_and_position),
        lambda key: F.shiftright(key, _POSITION_BITS),
    )
    repeats = _find_duplicate_entries(
        F.transform(candidates, resolve_phrase), lambda entry: entry["phrase"]
    )
    covered_positions = F.transform(
        repeats["start"], lambda pos: F.sequence(pos, pos + _PHRASE_WORDS - 1)
    )
    num_covered = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > _PHRASE_WORDS, num_covered).otherwise(0)


def _find_duplicate_entries(entries: Column, key) -> Column:
    """Return the entries with a duplicate `key`. Sorting the entries must also sort their keys."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
