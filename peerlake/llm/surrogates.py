"""Replacing personal data by keyed surrogates that read like the real thing.

One entity gets one surrogate throughout the corpus, however it is spelled. No two entities get the
same one, and no surrogate but an initial is a real value of the corpus. If a format runs out of
free values, surrogates grow beyond it. Only built-in functions are used.
"""

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.entities import has_mentions, split_at_mentions
from peerlake.llm.frames import column, let, unwrap, with_fields
from peerlake.llm.persons import INITIAL, NAME_KINDS
from peerlake.llm.surrogate_forms import (
    canonicalize,
    draw,
    rotate_initial,
    match_format,
)
from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize, materialize_counted

_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame, secret: str, *, text: str = "text"
) -> DataFrame:
    """The rows with surrogates in their text, and `replaced_kinds`: each mention's kind, in order.

    Names, street, e-mail, IP and MAC addresses, phone, card, account and identity numbers and
    credentials are replaced. The same corpus and `secret` give the same result. Without the secret,
    a surrogate can't be traced back by trying out values.

    A text without mentions, also a null or empty one, is returned as it is and never shuffled.
    Repeated rows stay and are rewritten alike. No rows give no rows. An input column named
    `replaced_kinds` is replaced. A very long text is handled whole, in a few times its size of
    heap, and in time that grows with its length times the number of persons that it names.
    """
    row = F.struct("*").alias("row")
    untouched = docs.where(~has_mentions(column(text))).select(
        row,
        column(text).alias("rewritten"),
        F.array().cast("array<string>").alias("kinds"),
    )
    parts = split_at_mentions(F.col("row")[text], marker=_derive_key(secret, "marker"))
    affected = materialize(
        with_fields(docs.where(has_mentions(column(text))).select(row), parts)
        .withColumn(
            "row", F.col("row").withField(f"`{text}`", F.lit(None).cast("string"))
        )
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    mentions = (
        affected.select("row_no", F.posexplode("mentions").alias("position", "mention"))
        .select("row_no", "position", "mention.*")
        .withColumn("value", canonicalize(F.col("kind"), F.col("spelling")))
        .withColumn("family", _entity_family())
    )
    written = match_format(F.col("kind"), F.col("spelling"), F.col("surrogate")).alias(
        "written"
    )
    replacements = (
        lookup(
            mentions,
            _build_surrogate_mapping(mentions, secret),
            ["family", "value"],
            "inner",
        )
        .groupBy("row_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", written))).alias(
                "replacements"
            )
        )
    )
    rewritten = affected.join(replacements, "row_no").select(
        "row",
        _interleave(F.col("gaps"), F.col("replacements.written")).alias("rewritten"),
        F.col("mentions.kind").alias("kinds"),
    )
    changed = {text: F.col("rewritten"), "replaced_kinds": F.col("kinds")}
    return unwrap(untouched.union(rewritten), "row", **changed)


def _build_surrogate_mapping(mentions: DataFrame, secret: str) -> DataFrame:
    """(family, value, surrogate). A word of a name is one entity, wherever in a name it stands.

    If it is ever a given name, it has the gender that most of those mentions show.
    """
    lead = F.expr(
        "sum(CASE kind WHEN 'female_name' THEN 1 WHEN 'male_name' THEN -1 END)"
    )
    kind = (
        F.when(F.col("family") != "name", F.col("family"))
        .when(lead >= 0, "female_name")
        .when(lead < 0, "male_name")
        .otherwise("surname")
    )
    entities = mentions.groupBy("family", "value").agg(kind.alias("kind"))
    is_initial = F.col("family") == INITIAL
    drawn = assign_surrogates(entities.where(~is_initial), secret)
    rotated = rotate_initial(F.col("value"), int(_derive_key(secret, "initials"), 16))
    return drawn.select(_entity_family(), "value", "surrogate").union(
        entities.where(is_initial).select("family", "value", rotated)
    )


def _entity_family() -> Column:
    return (
        F.when(F.col("kind").isin(*NAME_KINDS), "name")
        .otherwise(F.col("kind"))
        .alias("family")
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, value, surrogate) for the distinct entities, whose values are canonical.

    Every entity draws a candidate. One that is a real value or already given away is refused, and
    of several that draw the same, the lowest keeps it. The others draw again.
    """
    entities, waiting = materialize_counted(entities.select(_ENTITY_KEY).distinct())
    assigned = entities.withColumn("surrogate", F.col("value")).limit(0)
    attempt = 0
    while waiting:
        seed = F.sha2(
            F.concat_ws(
                "\t", F.lit(_derive_key(secret, f"draw {attempt}")), *_ENTITY_KEY
            ),
            256,
        )
        taken = assigned.select("surrogate").union(entities.select("value"))
        winners, count = materialize_counted(
            with_fields(
                entities.join(assigned, _ENTITY_KEY, "left_anti"),
                _generate_candidate(seed, attempt),
            )
            .groupBy("surrogate")
            .agg(F.min(F.struct(*_ENTITY_KEY)).alias("entity"))
            .join(taken, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        assigned = assigned.union(winners)
        waiting = waiting - count
        attempt = attempt + 1
    return assigned


def _derive_key(secret: str, purpose: str) -> str:
    """A key for one purpose, so that the secret itself is in no query plan."""
    if not secret:
        raise ValueError("surrogates need a secret")
    return hmac.new(secret.encode(), purpose.encode(), "sha256").hexdigest()


def _generate_candidate(seed: Column, attempt: int) -> Column:
    drawn = let(seed, lambda bound: draw(F.col("kind"), F.col("value"), bound, attempt))
    return F.struct(drawn.alias("surrogate"))


def _interleave(gaps: Column, fillers: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillers, lambda gap, new: F.concat_ws("", gap, new)), ""
    )
