"""Repost detection: cluster listings that advertise the same property under different ids."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.text import (
    normalize_name,
    normalize_text,
    apply_regex_replacements,
)
from starprep.limits import GROUP_ROWS
from starprep.listings import inputs, rules
from starprep.listings.schema import ID
from starprep.operators.components import link_exact_matches, with_clusters
from starprep.operators.groups import split_by_size
from starprep.operators.joins import apply_aliases, lookup
from starprep.operators.ordering import (
    RangeBounds,
    RunningAggregate,
    with_running_aggregates_in_ranges,
    sample_range_bounds,
)
from starprep.plans.cleaning import apply_row_rules, standardize_cities
from starprep.plans.spellings import build_alias_suggestions
from starprep.runtime import materialize, materialize_with_count, get_shuffle_partitions

# Columns that must match exactly between two listings of the same property.
PROPERTY_MATCH_KEYS = (
    "ville",
    "quartier",
    "type_bien",
    "transaction",
    "surface",
    "etage",
    "annee_construction",
)

# Identifying attributes, weighted by the evidence lost when a repost is missing them.
# Among these attributes and the area, a repost may be missing any two fields.
ATTRIBUTE_WEIGHTS = {"city": 1, "rooms": 1, "floor": 2, "year": 3, "district": 3}
MAX_MISSING_FIELDS = 2
SLIGHT_LOSS, MODERATE_LOSS = 1, 3

# Log-scale tolerances for price with nearly complete evidence, price with less evidence, and
# area when the price is unchanged.
WIDE_PRICE_MOVE = 0.10
NARROW_PRICE_MOVE = 0.06
AREA_MOVE = 0.03
# Area tolerance when the price also changes, in steps of 1 m² (or 1% above 100 m²).
AREA_STEPS = 2

_MATCH_FIELDS = (*ATTRIBUTE_WEIGHTS, "area", "price", "title", "file_number")
_REFERENCE_NUMBER_PATTERN = r"r[ée]f\.? *+([0-9]{4,}+)"

# Within a market, each rule uses the first blocking key whose fields it requires to match exactly.
# The empty key is the fallback for rules that fit no other key.
_BLOCKING_KEYS = (
    ("file_number",),
    ("district", "floor", "year"),
    ("title", "price"),
    ("area", "price"),
    ("district", "year", "area"),
    ("city", "rooms", "floor", "area"),
    (),
)
# Blocks are hashed into buckets whose average size is this fraction of the per-task sort limit.
_BUCKET_FRACTION = 0.05
_CELL = ("cell", "market", "bundle")
_CELL_ORDER = ("value", ID)


class MatchRule(NamedTuple):
    """A rule for matching two listings when one of them is missing every field in ``gaps``.

    The ``equal`` fields must match exactly, and the ``close`` field may differ by at most
    ``tolerance``. If ``grid`` is set, both areas must also fall in the same bin, with the bin
    boundaries offset by ``grid`` steps.
    """

    gaps: tuple[str, ...]
    equal: tuple[str, ...]
    close: str
    tolerance: float = 0.0
    grid: int | None = None

    @property
    def blocking(self) -> tuple[str, ...]:
        """The blocking key used to group candidate listings for this rule."""
        exact_fields = {*self.equal, *([] if self.tolerance else [self.close])}
        return next(key for key in _BLOCKING_KEYS if exact_fields.issuperset(key))


def generate_match_rules() -> Iterator[MatchRule]:
    """Yield all match rules. Pairs with less shared evidence get tighter numeric tolerances."""
    for gaps, location_fields in (((), ("city",)), (("city",), ())):
        yield MatchRule(
            gaps, (*location_fields, "file_number"), "price", WIDE_PRICE_MOVE
        )
        yield MatchRule(gaps, (*location_fields, "file_number"), "area", AREA_MOVE)
    for num_missing in range(MAX_MISSING_FIELDS + 1):
        for gaps in combinations([*ATTRIBUTE_WEIGHTS, "area"], num_missing):
            yield from _generate_rules_for_missing_fields(gaps)


def _generate_rules_for_missing_fields(gaps: tuple[str, ...]) -> Iterator[MatchRule]:
    shared = tuple(
        attribute for attribute in ATTRIBUTE_WEIGHTS if attribute not in gaps
    )
    evidence_loss = sum(ATTRIBUTE_WEIGHTS.get(field, 0) for field in gaps)
    if "area" in gaps:
        yield MatchRule(
            gaps,
            shared if evidence_loss <= SLIGHT_LOSS else (*shared, "title"),
            "price",
        )
    elif evidence_loss <= SLIGHT_LOSS:
        yield MatchRule(gaps, (*shared, "area"), "price", WIDE_PRICE_MOVE)
        yield MatchRule(gaps, (*shared, "price"), "area", AREA_MOVE)
        yield MatchRule(gaps, (*shared, "title"), "area")
        for grid in range(AREA_STEPS + 1):
            yield MatchRule(gaps, shared, "price", NARROW_PRICE_MOVE, grid)
    elif evidence_loss <= MODERATE_LOSS:
        yield MatchRule(gaps, (*shared, "area"), "price", NARROW_PRICE_MOVE)
    else:
        # Fall back to exact area and price, only if the incomplete listing has no reference number.
        yield MatchRule((*gaps, "file_number"), (*shared, "area"), "price")


def cluster_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clean listings of the same property to avoid double-counting supply.

    Two listings are linked if they match on all `PROPERTY_MATCH_KEYS` and share a price or a title.
    Clusters are the connected components of these links. Returns every listing with its
    ``cluster_id`` (the smallest id in its cluster) and ``cluster_size``.
    """
    listings = inputs.clean(spark, data_dir)
    keyed = listings.filter(all_not_null(*PROPERTY_MATCH_KEYS)).withColumn(
        "block", F.xxhash64(*PROPERTY_MATCH_KEYS)
    )
    # Most match keys are unique. Counting their hashes filters those out without shuffling full rows.
    duplicate_keys = materialize(
        keyed.groupBy("block").count().filter(F.col("count") > 1)
    )
    price = F.concat(F.lit("price "), F.col("prix").cast("string"))
    title = F.concat(F.lit("title "), F.nullif(normalize_text("titre"), F.lit("")))
    candidates = (
        lookup(
            keyed.select(ID, "block", *PROPERTY_MATCH_KEYS, "prix", "titre"),
            duplicate_keys,
            ["block"],
        )
        .filter(all_not_null("count"))
        .select(
            ID,
            "block",
            *PROPERTY_MATCH_KEYS,
            F.explode(F.array(price, title)).alias("clue"),
        )
        .filter(all_not_null("clue"))
    )
    links = link_exact_matches(
        materialize(candidates), ID, ["block", *PROPERTY_MATCH_KEYS, "clue"]
    )
    return with_clusters(
        listings.select(ID), ID, links.select(ID, "linked_to", "block")
    )


def _consonant_key(name: str) -> Column:
    """Build a match key that ignores case, accents, punctuation, non-initial vowels and repeats."""
    return apply_regex_replacements(
        normalize_name(name), {"(?<=.)[aeiouy]": "", r"(\p{L})\1++": "$1"}
    )


def _places(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each raw ``ville`` and ``quartier`` pair to its ``city`` and ``district`` match keys."""
    locations = materialize(staged.select("ville", "quartier").distinct())
    suggestions = build_alias_suggestions(locations, aliases).select(
        "spelling", "suggested_ville"
    )
    standardized = standardize_cities(
        locations.withColumn("spelled", F.col("ville")), aliases
    )
    return apply_aliases(standardized, "ville", materialize(suggestions)).select(
        _consonant_key("ville").alias("city"),
        _consonant_key("quartier").alias("district"),
        F.col("spelled").alias("ville"),
        "quartier",
    )


def extract_match_fields(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extract each listing's market, attributes, area, price, title and reference number."""
    location_keys = materialize(_places(staged, aliases))
    listings = lookup(apply_row_rules(staged), location_keys, ["ville", "quartier"])
    listings = listings.withColumn("titre", normalize_text("titre"))
    room_columns = ("nb_chambres", "nb_salles_bain")
    market = F.xxhash64(*map(normalize_text, ("type_bien", "transaction")))
    return listings.select(
        ID,
        market.alias("market"),
        "city",
        "district",
        F.col("etage").alias("floor"),
        F.col("annee_construction").alias("year"),
        F.when(all_not_null(*room_columns), F.xxhash64(*room_columns)).alias("rooms"),
        F.ln(F.rint("surface")).alias("area"),
        F.when(F.col("prix") > rules.MAX_PLACEHOLDER_PRICE, F.ln("prix")).alias(
            "price"
        ),
        F.when(F.col("titre") != "", F.xxhash64("titre")).alias("title"),
        F.nullif(
            F.regexp_extract("titre", _REFERENCE_NUMBER_PATTERN, 1), F.lit("")
        ).alias("file_number"),
    )


def _to_bitmask(fields: Iterable[str]) -> int:
    return sum(1 << _MATCH_FIELDS.index(field) for field in set(fields))


def _assign_blocks(listings: DataFrame, num_buckets: int) -> DataFrame:
    """Explode each listing into one row per blocking key whose fields are all non-null.

    Rows with the same key values form a block and hash to the same bucket, stored in ``bundle``.
    """
    used_keys = {rule.blocking for rule in generate_match_rules()}
    block_hashes = [
        F.when(all_not_null(*key) & F.lit(key in used_keys), F.xxhash64("market", *key))
        for key in _BLOCKING_KEYS
    ]
    bucket_ids = F.array(
        *[F.pmod(block_hash, F.lit(num_buckets)) for block_hash in block_hashes]
    )
    exploded = listings.select(
        "*", F.posexplode(bucket_ids).alias("blocking", "bundle")
    )
    return exploded.filter(all_not_null("bundle"))


def _assign_match_groups(blocks: DataFrame) -> DataFrame:
    """Assign each row to one match group (``cell``) per applicable rule of its blocking key.

    A rule applies if the row has all its required fields. An ``anchor`` is missing every field in
    the rule's ``gaps``, so it cannot conflict with any other row in its group.
    """
    rule_specs = [
        [
            {
                "number": rule_id,
                "needed": _to_bitmask(
                    [*rule.equal, rule.close, *([] if rule.grid is None else ["area"])]
                ),
                **rule._replace(
                    gaps=_to_bitmask(rule.gaps), equal=_to_bitmask(rule.equal)
                )._asdict(),
            }
            for rule_id, rule in enumerate(generate_match_rules())
            if rule.blocking == key
        ]
        for key in _BLOCKING_KEYS
    ]
    rule_schema = "number int, needed int, gaps int, equal int, close string, tolerance double, grid int"
    rules_by_key = F.from_json(
        F.lit(json.dumps(rule_specs)), f"array<array<struct<{rule_schema}>>>"
    )
    null_mask = sum(
        F.col(field).isNull().cast("int") * _to_bitmask([field])
        for field in _MATCH_FIELDS
    )
    area_m2 = F.rint(F.exp("area"))
    area_step = F.when(area_m2 <= 100, area_m2).otherwise(
        100 + F.rint(100 * F.ln(area_m2 / 100))
    )
    exact_values = [
        F.when(F.getbit("equal", F.lit(bit)) == 1, F.col(c))
        for bit, c in enumerate(_MATCH_FIELDS)
    ]
    area_bin = F.floor((F.col("step") + F.col("grid")) / (AREA_STEPS + 1))
    compared_value = F.when(F.col("close") == "area", F.col("area")).otherwise(
        F.col("price")
    )
    return (
        blocks.withColumns({"lacking": null_mask, "step": area_step})
        .select("*", F.inline(F.get(rules_by_key, "blocking")))
        .filter(F.col("lacking").bitwiseAND(F.col("needed")) == 0)
        .select(
            ID,
            "market",
            "bundle",
            F.xxhash64("number", "market", *exact_values, area_bin).alias("cell"),
            (F.col("lacking").bitwiseAND(F.col("gaps")) == F.col("gaps")).alias(
                "anchor"
            ),
            compared_value.alias("value"),
            "tolerance",
        )
    )


def _link_nearest_anchors(
    match_groups: DataFrame, bounds: RangeBounds | None = None
) -> DataFrame:
    """Link each listing to the previous and next anchor in its match group, if within tolerance."""
    anchor = F.when(F.col("anchor"), F.struct(*_CELL_ORDER))
    nearest_anchors = {
        "below": RunningAggregate("max", anchor, "before"),
        "above": RunningAggregate("min", anchor, "after"),
    }
    return (
        with_running_aggregates_in_ranges(
            match_groups, nearest_anchors, _CELL_ORDER, _CELL, bounds
        )
        .withColumn("other", F.explode(F.array("below", "above")))
        .filter(F.abs(F.col("other.value") - F.col("value")) <= F.col("tolerance"))
        .select(
            F.greatest(ID, F.col("other")[ID]),
            F.least(ID, F.col("other")[ID]),
            "market",
        )
    )


def _link_within_partitions(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Link listings in buckets that fit in one task, building match groups after the only shuffle."""
    group_window = Window.partitionBy(*_CELL)
    can_match = (F.count("*").over(group_window) > 1) & F.bool_or("anchor").over(
        group_window
    )
    match_groups = _assign_match_groups(blocks.repartition(num_partitions, "bundle"))
    return _link_nearest_anchors(
        match_groups.withColumn("can_match", can_match).filter("can_match")
    )


def _link_across_ranges(blocks: DataFrame) -> DataFrame:
    """Link listings in buckets of any size, range-partitioning skewed match groups across tasks."""
    match_groups, row_count = materialize_with_count(_assign_match_groups(blocks))
    return _link_nearest_anchors(
        match_groups, sample_range_bounds(match_groups, _CELL_ORDER, _CELL, row_count)
    )


def match_listings(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Assign each listing a ``cluster_id`` shared with its reposts, and a ``cluster_size``.

    Each listing is linked only to the previous and next anchor in sort order. More distant anchors
    within tolerance are reached transitively, so the clusters equal those of an all-pairs
    comparison. A match depends only on the two listings involved, so adding listings never splits
    a cluster.

    A listing is shuffled once per blocking key, and there are far fewer keys than rules.
    """
    listings, row_count = materialize_with_count(extract_match_fields(staged, aliases))
    estimated_partitions = row_count * len(_BLOCKING_KEYS) / GROUP_ROWS.of(listings)
    blocks = _assign_blocks(listings, 1 + int(estimated_partitions / _BUCKET_FRACTION))
    small, oversized = split_by_size(
        blocks, row_count * len(_BLOCKING_KEYS), ["bundle"], GROUP_ROWS
    )
    links = _link_within_partitions(
        small,
        max(int(estimated_partitions), get_shuffle_partitions(staged.sparkSession)),
    )
    if oversized is not None:
        links = links.union(_link_across_ranges(oversized))
    return with_clusters(listings.select(ID), ID, links.distinct())


def match_reworded_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match staged reposts despite new titles, typos, missing fields and numeric drift.

    Unlike `cluster_reposts`, which requires exact matches, this compares locations by consonant
    key, and one listing of a pair may be missing any two of city, district, floor, build year,
    rooms and area. Price and area may differ within fixed tolerances, which tighten as more is
    missing. Returns every listing with its ``cluster_id`` (the smallest id in its cluster) and
    ``cluster_size``.
    """
    return match_listings(
        inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir)
    )
