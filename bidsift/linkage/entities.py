"""Resolve winner names to legal entities and allocate award shares to them.

1. Split winner strings that list multiple firms.
2. Normalise names that differ only in case, accents, spacing, legal form or scraping artefacts to one firm key.
3. Score pairs of firm keys one or two edits apart on edit distance, a shared address or small buyer, and whether
   the higher-priority firm is a registered company. Conflicting addresses or initials reduce the score.
4. Merge each firm key into its single best match that meets the score threshold. A registered name is never merged
   into another, so a chain of typos cannot merge two registered companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    max_by,
    md5,
    min_by,
    negative,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from bidsift.functions.evaluation import with_pushdown_barrier
from bidsift.functions.parsing import AMOUNT_TYPE
from bidsift.functions.text import MALFORMED_ENTITY_PATTERN, normalize_whitespace
from bidsift.linkage.clusters import normalize_address
from bidsift.linkage.components import with_component
from bidsift.linkage.firm_names import (
    firm_key,
    initials_and_numbers,
    split_winner_firms,
)
from bidsift.linkage.similar import edit_pairs
from bidsift.operators.ranking import first_per_group
from bidsift.operators.skew import find_hot_keys, count_by_key, salted_join
from bidsift.plans.tables import Tables
from bidsift.session import materialize

NO_WINNER_KEYS = ("na", "nil", "none", "null", "notapplicable", "notavailable")
# Markup left in names after cleaning: uppercase malformed HTML entities and non-breaking spaces.
RESIDUAL_MARKUP_PATTERN = rf"(?i){MALFORMED_ENTITY_PATTERN}|\xA0"

MAX_EDITS = 2
CHARS_PER_EDIT = 6
# No single signal reaches the merge threshold, however similar the names, and either penalty blocks a merge.
EVIDENCE_POINTS = {
    "one_edit": 2,
    "two_edits": 1,
    "same_address": 2,
    "same_buyer": 1,
    "registered": 1,
    "other_address": -2,
    "other_initials": -4,
}
MIN_MERGE_POINTS = 3
# A shared buyer counts as evidence only if it buys from few firms, both in number and as a share of all firms.
SMALL_BUYER_FIRMS, SMALL_BUYER_SHARE = 200, 0.25


def vendor_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per award and winning legal entity. Awards without a named winner are excluded.

    Joint awards are split equally: ``award_share`` sums to 1 and ``value_share_inr`` sums exactly to
    the disclosed value. ``cin`` is set when exactly one registered company matches the entity name,
    and ``evidence`` lists why a firm with a different spelling was matched to the entity.
    """
    tables = Tables.open(spark, source_dir)
    registered = materialize(registered_firms(tables.companies), "registered-firms")
    mentions = materialize(
        firm_mentions(tables.fact_award, registered), "firm-mentions"
    )
    firms = resolve_firms(mentions, registered)
    return allocate_award_shares(
        salted_join(mentions, firms, "firm_key", row_id="internal_id")
    )


def entity_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate awards and disclosed value per legal entity. ``n_vendors`` counts vendor IDs on non-joint awards."""
    is_sole_winner = col("n_entities") == 1
    return (
        vendor_entity_resolution(spark, source_dir)
        .groupBy("entity_id", "entity_name", "cin")
        .agg(
            count("*").alias("n_awards"),
            count_if(~is_sole_winner).alias("n_joint_awards"),
            F.sum("value_share_inr").alias("total_value"),
            count_distinct(when(is_sole_winner, col("vendor_id"))).alias("n_vendors"),
        )
    )


def registered_firms(companies: DataFrame) -> DataFrame:
    """Return each ``firm_key`` in the company register, with its ``cin`` if the key matches only one company."""
    return companies.groupBy(firm_key("company_name").alias("firm_key")).agg(
        lit(True).alias("registered"),
        when(F.min("cin") == F.max("cin"), F.min("cin")).alias("cin"),
    )


def firm_mentions(awards: DataFrame, registered: DataFrame) -> DataFrame:
    """Explode awards into one row per named firm, with ``firm_name`` and ``firm_key``."""
    winners = awards.select(
        "internal_id",
        "vendor_id",
        "org_id",
        normalize_whitespace(
            regexp_replace("winner_name_raw", RESIDUAL_MARKUP_PATTERN, " ")
        ).alias("winner"),
        normalize_address("winner_addr_raw").alias("address"),
        when(~col("value_is_suspect"), col("contract_value_inr")).alias(
            "disclosed_value"
        ),
    )
    winners = materialize(winners, "winners")
    firm_lists = split_winner_firms(winners, registered.select("firm_key"))
    return (
        salted_join(winners, firm_lists, "winner", row_id="internal_id", how="left")
        .select(
            "*",
            posexplode(coalesce("firms", array("winner"))).alias(
                "position", "firm_name"
            ),
        )
        .select(
            "internal_id",
            "vendor_id",
            "org_id",
            "position",
            "firm_name",
            with_pushdown_barrier(firm_key("firm_name")).alias("firm_key"),
            # Assume the address on a joint award belongs to the first firm listed.
            when(col("position") == 0, col("address")).alias("address"),
            "disclosed_value",
        )
        .where(~col("firm_key").isin(*NO_WINNER_KEYS))
    )


def resolve_firms(mentions: DataFrame, registered: DataFrame) -> DataFrame:
    """Map each ``firm_key`` in materialised mentions to ``entity_id``, ``entity_name``, ``cin`` and ``evidence``."""
    name_counts = mentions.groupBy("firm_key", "firm_name").agg(
        count("*").alias("count"), count("address").alias("addresses")
    )
    firms = name_counts.groupBy("firm_key").agg(
        F.sum("count").alias("mentions"),
        (F.sum("addresses") > 0).alias("has_address"),
        min_by("firm_name", struct(negative("count"), "firm_name")).alias("usual_name"),
    )
    firms = firms.join(registered, "firm_key", "left").fillna({"registered": False})
    firms = materialize(firms.withColumn("firm_id", md5("firm_key")), "firms")

    merges = materialize(_find_merges(firms, mentions), "firm-merges")
    members = with_component(
        firms, "firm_id", merges.select(md5("firm_key"), md5("partner_key"))
    )
    entity = struct(
        col("firm_id").alias("entity_id"), col("usual_name").alias("entity_name"), "cin"
    )
    canonical_entities = members.groupBy("component").agg(
        max_by(entity, _firm_priority()).alias("head")
    )
    return (
        salted_join(
            members.select("firm_key", "component"),
            canonical_entities,
            "component",
            row_id="firm_key",
        )
        .join(merges, "firm_key", "left")
        .select("firm_key", "head.*", "evidence")
    )


def allocate_award_shares(resolved_mentions: DataFrame) -> DataFrame:
    """Split each award equally among its distinct entities. The rounding remainder goes to the first one listed."""
    award_window = Window.partitionBy("internal_id")
    winners = first_per_group(
        resolved_mentions.repartition("internal_id"),
        ["internal_id", "entity_id"],
        ["position"],
    )
    winners = winners.withColumns(
        {
            "n_entities": count("*").over(award_window),
            "is_lead": col("position") == F.min("position").over(award_window),
        }
    )
    value = col("disclosed_value")
    n_entities = col("n_entities")
    base_share = floor(value / n_entities, 2).cast(AMOUNT_TYPE)
    value_share = when(col("is_lead"), value - base_share * (n_entities - 1)).otherwise(
        base_share
    )
    return winners.select(
        "internal_id",
        "entity_id",
        "entity_name",
        "cin",
        "firm_name",
        "evidence",
        "vendor_id",
        "org_id",
        "n_entities",
        (1 / n_entities).alias("award_share"),
        value_share.cast(AMOUNT_TYPE).alias("value_share_inr"),
    )


def _firm_priority() -> Column:
    """Return a sort key that ranks firms by registration, then mention count. Larger values take priority."""
    return struct("registered", "mentions", "firm_key")


def _distinctive_traits(mentions: DataFrame, n_firms: int) -> DataFrame:
    """Return each firm's addresses and small buyers as ``kind`` and ``trait``. Large buyers are not selective."""
    traits = (
        mentions.unpivot("firm_key", ["address", "org_id"], "kind", "trait")
        .dropna()
        .distinct()
    )
    buyers = traits.where(col("kind") == "org_id")
    small_buyers = count_by_key(buyers, "trait").where(
        col("n_rows") <= min(SMALL_BUYER_FIRMS, SMALL_BUYER_SHARE * n_firms)
    )
    small_buyer_traits = salted_join(
        buyers, small_buyers.select("trait"), "trait", row_id="firm_key"
    )
    return traits.where(col("kind") == "address").unionByName(small_buyer_traits)


def _find_merges(firms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each ``firm_key`` to merge, with its best higher-priority match (``partner_key``) and ``evidence``."""
    names = firms.select(
        col("firm_key").alias("text"),
        (~col("registered")).alias("is_left"),
        lit(True).alias("is_right"),
    )
    # Of two unregistered names, treat the less frequent as the typo. If it has an address, never merge it into a
    # name without one, which could transitively link it to a firm at a different address.
    initials = initials_and_numbers("usual_name").alias("initials")
    profiles = firms.select(
        "firm_key",
        struct("registered", "has_address", "mentions", "firm_key", initials),
    )
    candidates = (
        edit_pairs(names, MAX_EDITS, CHARS_PER_EDIT)
        .toDF("firm_key", "partner_key", "distance")
        .join(profiles.toDF("firm_key", "own"), "firm_key")
        .join(profiles.toDF("partner_key", "partner"), "partner_key")
        .where(col("own") < col("partner"))
        .where(
            col("partner.registered") | (col("own.mentions") <= col("partner.mentions"))
        )
    )
    traits = materialize(_distinctive_traits(mentions, firms.count()), "firm-traits")
    partner_traits = traits.toDF("partner_key", "kind", "trait").withColumn(
        "shared", col("kind")
    )
    trait_counts = firms.select("firm_key", col("mentions").alias("n_rows"))
    compared_pairs = (
        salted_join(
            traits,
            candidates,
            "firm_key",
            row_id="trait",
            hot=find_hot_keys(trait_counts),
        )
        .join(partner_traits, ["partner_key", "kind", "trait"], "left")
        .groupBy("firm_key", "partner_key", "distance", "own", "partner")
        .agg(collect_set("shared").alias("shared"))
    )
    same_address = array_contains("shared", "address")
    own_initials = col("own.initials")
    partner_initials = col("partner.initials")
    signals = {
        "one_edit": col("distance") == 1,
        "two_edits": col("distance") == 2,
        "same_address": same_address,
        "same_buyer": array_contains("shared", "org_id"),
        "registered": col("partner.registered"),
        "other_address": col("own.has_address")
        & col("partner.has_address")
        & ~same_address,
        "other_initials": (own_initials != partner_initials)
        & (own_initials != "")
        & (partner_initials != ""),
    }
    scored_pairs = compared_pairs.withColumns(
        {
            "points": sum(
                when(condition, EVIDENCE_POINTS[name]).otherwise(0)
                for name, condition in signals.items()
            ),
            "evidence": concat_ws(
                ", ", *(when(condition, name) for name, condition in signals.items())
            ),
        }
    )
    matches = scored_pairs.where(col("points") >= MIN_MERGE_POINTS)
    best_matches = first_per_group(
        matches, ["firm_key"], [desc("points"), desc("partner")]
    )
    return best_matches.select("firm_key", "partner_key", "evidence")
