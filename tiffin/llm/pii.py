"""Replace PII with keyed surrogates, using only built-in DataFrame functions.

Each entity maps to the same surrogate across the corpus, regardless of formatting, and distinct
entities map to distinct surrogates. Only mentions are shuffled to build this mapping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.entities import (
    ALL_GIVEN_NAMES,
    normalise_mention,
    classify_mention,
    build_mention_pattern,
)
from tiffin.llm.frames import broadcast_if_small, with_lookup_columns
from tiffin.llm.surrogates import (
    interleave,
    derive_seed,
    substitute_given_name,
    generate_surrogate,
    apply_mention_format,
)
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import checkpoint

_MAX_ATTEMPTS = 40


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, preserving all rows and the surrounding text.

    Replaces names, email and IP addresses, phone, card, social security and bank account numbers,
    and access keys. Adds or overwrites ``n_entities`` and ``entity_kinds`` (one per mention, in
    order). The result is deterministic for a given ``secret`` and corpus. A key derived from the
    secret appears in query plans, so treat event logs as being as sensitive as the secret itself.

    Null and empty texts are unchanged, and long texts are scanned in full. Only ``text`` is read,
    so null ids, duplicate rows and other columns pass through. Empty input produces an empty result.
    """
    mentions = checkpoint(find_mentions(docs))
    with_surrogates = lookup_join(
        mentions, assign_surrogates(mentions, secret), ["kind", "entity"], "inner"
    )
    replacement = apply_mention_format(
        F.col("kind"), F.col("mention"), F.col("surrogate")
    )
    sorted_replacements = F.sort_array(
        F.collect_set(F.struct("place", "kind", replacement.alias("spelled")))
    )
    replacements_by_digest = checkpoint(
        with_surrogates.groupBy("digest").agg(sorted_replacements.alias("found"))
    )

    def build_columns(match: Column) -> dict[str, Column]:
        text, replacements = F.col("text"), match["found"]
        rewritten = interleave(
            F.split(text, build_mention_pattern(text)), replacements["spelled"]
        )
        kinds = F.coalesce(replacements["kind"], F.array())
        return {
            "text": F.when(replacements.isNull(), text).otherwise(rewritten),
            "n_entities": F.size(kinds),
            "entity_kinds": kinds,
        }

    replacements_by_digest = broadcast_if_small(
        replacements_by_digest, F.octet_length(F.to_json("found"))
    )
    return with_lookup_columns(
        docs, replacements_by_digest, {"digest": _digest(F.col("text"))}, build_columns
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract one row per PII mention.

    Columns are the text's ``digest``, ``place`` (mention index), ``mention``, ``kind`` and ``entity``.
    """
    text = F.col("text")
    matches = F.posexplode(F.regexp_extract_all(text, build_mention_pattern(text), 0))
    return (
        docs.select(_digest(text).alias("digest"), "text")
        .select("digest", matches.alias("place", "mention"))
        .withColumn("kind", classify_mention(F.col("mention")))
        .withColumn("entity", normalise_mention(F.col("kind"), F.col("mention")))
    )


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a ``surrogate`` to each ``kind`` and ``entity``.

    The returned mapping is sensitive because it can reverse the pseudonymisation.

    A candidate is rejected if it matches a real entity in the corpus or is already assigned. When
    entities collide on a candidate, the first in sort order gets it and the others retry. Given
    names are permuted among themselves, so they need no collision check.
    """
    kind, entity = F.col("kind"), F.col("entity")
    entities = checkpoint(mentions.select("kind", "entity").distinct())
    given_names = entities.filter(kind == "given_name")
    assignments = [
        given_names.withColumn("surrogate", substitute_given_name(secret, entity))
    ]
    pending = entities.filter(kind != "given_name")
    reserved = entities.toDF("kind", "surrogate")
    for attempt in range(_MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", derive_seed(secret, kind, F.lit(str(attempt)), entity)
        )
        surrogate = generate_surrogate(kind, entity, F.col("seed"), attempt)
        candidates = checkpoint(
            seeded.select("kind", "entity", surrogate.alias("surrogate"))
        )
        available = candidates.filter(~F.initcap("surrogate").isin(ALL_GIVEN_NAMES))
        available = available.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = checkpoint(
            available.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        )
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = checkpoint(pending.join(accepted, ["kind", "entity"], "left_anti"))
        if not pending.count():
            return reduce(DataFrame.unionByName, assignments)
    raise RuntimeError(
        "The corpus uses so many values of one format that no surrogates are left"
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
