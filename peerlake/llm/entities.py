"""Detect PII and secrets in text, using regular expressions that run in the JVM."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.llm.frames import let
from peerlake.llm.persons import INITIAL, NAME_KINDS, PERSON_PATTERN, extract_name_words
from peerlake.llm.scripts import (
    CLOSES,
    IBAN_COUNTRIES_BY_LENGTH,
    OPENS,
    STREET_AFTER_NAME,
    STREET_AFTER_NUMBER,
    STREET_BEFORE_NAME,
    STREET_SUFFIXES,
    build_alternation,
)


class Detector(NamedTuple):
    """Patterns for one entity kind.

    `body` matches the entity. `lead` matches a required prefix, which is left unchanged.
    """

    kind: str
    body: str
    lead: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_NUMBER_END = r"(?!\.\d)"
_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)"
_SECRET_ASSIGNMENT = _SECRET_NAME + r"""["']? {0,3}[:=] {0,3}"""
# Match up to the closing quote Q, unless the text looks like code following a string literal.
# Mentions must not contain tabs.
_QUOTED = r"(?![ ,;)])(?:[^Q\\\t\r\n]|\\\S){6,}+(?=Q)"
_KNOWN_COUNTRY_IBAN = "|".join(
    rf"{build_alternation([countries])}(?: ?[A-Z\d]){{{length - 2}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
# For other countries or lengths, keep matching as long as each group contains a digit.
_OTHER_IBAN = r"\w{4} ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}+){2,7}"
_IBAN = (
    r"(?=[A-Z]{2}\d{2}(?:[A-Z ]{0,9}\d){5})"
    + f"(?:{_KNOWN_COUNTRY_IBAN}|{_OTHER_IBAN})"
)
_KEY_PREFIX = r"AKIA|gh[pousr]_|sk-|[sp]k_live_"
_HOUSE_NUMBER = r"(?<!\d[.,:-])[1-9]\d{0,4}[A-Za-z]?"
_PLACE_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:[ -]\p{Lu}\p{Ll}{1,30}+){0,2}"
_STREET_NAME_PARTICLE = r"(?:d(?:e|u|es|el) (?:l(?:a|as|os) )?)?"
# English, French, Spanish and German address formats.
_STREET_ADDRESS = (
    rf"{_HOUSE_NUMBER} {_PLACE_NAME} {build_alternation([STREET_AFTER_NAME])}"
    rf"|{_HOUSE_NUMBER},? {build_alternation([STREET_AFTER_NUMBER])} {_STREET_NAME_PARTICLE}{_PLACE_NAME}"
    rf"|{build_alternation([STREET_BEFORE_NAME])} {_STREET_NAME_PARTICLE}{_PLACE_NAME},? {_HOUSE_NUMBER}(?![.-]\d)"
    rf"|\p{{Lu}}\p{{Ll}}{{3,30}}{build_alternation([STREET_SUFFIXES])} {_HOUSE_NUMBER}(?![.-]\d)"
)

# If several detectors match at the same position, the first one takes precedence.
DETECTORS = (
    Detector(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}._%+'-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    *(
        Detector("secret", _QUOTED.replace("Q", quote), lead=_SECRET_ASSIGNMENT + quote)
        for quote in "\"'"
    ),
    Detector(
        "secret",
        r"(?=\S{0,200}\d)\S{8,}(?<![.,;\"')])",
        lead=_SECRET_ASSIGNMENT + "[\"']?",
    ),
    Detector("secret", r"(?=[\w-]{0,16}\p{Alnum}{16})[\w-]++", lead=_KEY_PREFIX),
    Detector("secret", r"(?=\d*+[a-fA-F])(?=[a-fA-F]*+\d)\p{XDigit}{32,}+"),
    Detector("secret", r"[\w-]{8,}+(?:\.[\w-]{8,}+){2}", lead="eyJ"),
    Detector(
        "secret",
        r"[\p{Alnum}+/\r\n]{32,}+(?=[=\r\n]*+-----END)",
        lead=r"(?<=PRIVATE )KEY-----\r?\n",
    ),
    Detector("iban", _IBAN),
    Detector(
        "card",
        r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
        + _NUMBER_END,
    ),
    Detector("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{_NUMBER_END}"),
    Detector(
        "ipv6",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?=\p{{XDigit}}{{4}})(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
    ),
    Detector(
        "mac_address", r"(?<!\p{XDigit}{2}:)(?:\p{XDigit}{2}:){5}\p{XDigit}{2}(?!:\w)"
    ),
    Detector("national_id", r"\d{3}-\d{2}-\d{4}"),
    Detector(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", lead=r"(?:\+1[ .-]?)?"
    ),
    Detector(
        "phone",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}" + _NUMBER_END,
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
    ),
    Detector("street_address", _STREET_ADDRESS),
)

# Only addresses and AKIA key ids can start with an all-letter word, so this lookahead skips the
# detectors at most positions.
_NOT_PROSE = rf"(?!\s|(?!AKIA|{build_alternation([STREET_BEFORE_NAME])} )\p{{L}}++[.,]?\s++(?![:=\d]))"


def has_mentions(text: Column) -> Column:
    """Return whether `split_at_mentions` would find a mention, or false for null text."""
    detector_pattern = "|".join(
        f"(?:{detector.lead})(?:{detector.body})" for detector in DETECTORS
    )
    mention_pattern = (
        f"{OPENS}(?:{_NOT_PROSE}(?:{detector_pattern})|{PERSON_PATTERN}){CLOSES}"
    )
    return F.coalesce(text.rlike(mention_pattern), F.lit(False))


def split_at_mentions(text: Column, marker: str) -> Column:
    """Split text into a struct of `mentions`, as (kind, spelling), and the `gaps` around them.

    There is always one more gap than mentions. `marker` is a delimiter word that must not occur in
    any text. Each word of a person's name is matched throughout the text, even on its own.
    """
    kinds = [*(detector.kind for detector in DETECTORS), *NAME_KINDS, INITIAL]
    detector_pattern = "|".join(
        f"(?<lead{i}>{d.lead})(?<body{i}>{d.body})" for i, d in enumerate(DETECTORS)
    )
    lead_refs = "".join(f"${{lead{i}}}" for i in range(len(DETECTORS)))
    body_refs = "\t".join(f"${{body{i}}}" for i in range(len(kinds)))

    def build_pattern(names: Column) -> Column:
        bodies = {kind: [_build_name_pattern(names, [kind])] for kind in NAME_KINDS}
        initial_prefix = F.lit(r"\p{Lu}(?=\.(?: ?\p{Lu}\.){0,2} (?:")
        bodies[INITIAL] = [
            initial_prefix,
            _build_name_pattern(names, NAME_KINDS),
            F.lit(f"){CLOSES})"),
        ]
        name_groups = [
            F.concat(F.lit(f"(?<body{kinds.index(kind)}>"), *body, F.lit(")"))
            for kind, body in bodies.items()
        ]
        alternatives = F.concat_ws(
            "|", F.lit(f"{_NOT_PROSE}(?:{detector_pattern})"), *name_groups
        )
        return F.concat(F.lit(f"{OPENS}(?:"), alternatives, F.lit(f"){CLOSES}"))

    def parse_mention(groups: Column) -> Column:
        # Only one capture group matched, so the number of leading tabs gives its index.
        kind_index = F.regexp_instr(groups, F.lit(r"[^\t]")) - 1
        spelling = F.btrim(groups, F.lit("\t"))
        return F.struct(
            F.lit(kinds)[kind_index].alias("kind"), spelling.alias("spelling")
        )

    def parse_segments(segments: Column) -> Column:
        gaps = F.filter(segments, lambda _, i: i % 2 == 0)
        mentions = F.transform(
            F.filter(segments, lambda _, i: i % 2 == 1), parse_mention
        )
        return F.struct(gaps.alias("gaps"), mentions.alias("mentions"))

    replacement = F.lit(f"{lead_refs}{marker}{body_refs}{marker}")
    marked_text = F.regexp_replace(
        text, let(extract_name_words(text), build_pattern), replacement
    )
    return let(F.split(marked_text, marker), parse_segments)


def _build_name_pattern(names: Column, kinds: Sequence[str]) -> Column:
    words = F.filter(names, lambda entry: entry["kind"].isin(*kinds))["word"]
    return F.concat_ws("|", F.array_distinct(words), F.lit("(?!)"))
