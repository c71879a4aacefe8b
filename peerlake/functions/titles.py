"""Parse task titles, which usually have the form `<block><number>_<name>`, e.g. `K3_number_mill`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern that must follow the block name in a title.
BLOCK_SUFFIX_PATTERN = "[0-9]+_."

# Characters in a block name that need escaping in a regular expression.
REGEX_SPECIALS = r"\p{Punct}"


def extract_task_code(title_col: str) -> Column:
    """Return the title up to its first underscore, or the whole title if it has none."""
    return F.substring_index(title_col, "_", 1)


def extract_block(title_col: str) -> Column:
    """Return the uppercase block name, or null if the title doesn't match the expected format."""
    block_name = F.regexp_extract(
        title_col, f"(?s)^([A-Za-z]+){BLOCK_SUFFIX_PATTERN}", 1
    )
    return F.nullif(F.upper(block_name), F.lit(""))


def is_in_block(title_col: str, block: str) -> Column:
    """Check whether the title is in the block, ignoring ASCII case. `KX1_a` is not in block `K`."""
    escaped_block = F.regexp_replace(F.lit(block), REGEX_SPECIALS, r"\\$0")
    return F.regexp_like(
        title_col, F.concat(F.lit("(?is)^"), escaped_block, F.lit(BLOCK_SUFFIX_PATTERN))
    )


def contains_pattern(text_col: str, pattern_col: str) -> Column:
    """Check whether the text contains the pattern, treating `_` and `%` as LIKE wildcards.

    A backslash escapes any following character. Spark's LIKE only allows escaping a wildcard or
    another backslash, so redundant escapes are removed.
    """
    like_pattern = F.concat(F.lit("%"), pattern_col, F.lit("%"))
    return F.like(
        text_col, F.regexp_replace(like_pattern, r"(?s)(\\[_%\\])|\\(.)", "$1$2")
    )
