"""Exact co-occurrence counts for items sharing at least two baskets, without enumerating pairs in huge baskets.

An ordinary basket has a bounded number of items, so enumerating its pairs has a bounded cost per item. A bulk
basket can contain a third of all items and is handled with two optimizations:

* Items that occur in exactly the same bulk baskets are grouped into a *profile* and processed as one. The items
  of a huge basket form a single profile no matter how many times the basket is duplicated.
* If two profiles share two baskets, at least one of those is not the largest basket of either profile. Each
  profile's largest basket is therefore excluded from pair generation and counted afterwards with a lookup. This
  is the prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Links between profiles are not expanded to item pairs; top partners, link counts and groups are derived directly.

Many baskets just above the bulk threshold can fragment the items of two huge baskets into single-item profiles.
Profile pairs are therefore counted before they are generated, and the threshold is chosen to minimize the total
number of item pairs and profile pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import or_zero, set_digest
from tallyhouse.operators.frames import alias_columns, explode_records
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import Ranking, top_n_per_group
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

BULK_SIZES = (32, 64, 128, 256, 512, 1024)
ITEMS_PER_SALT = 1024

# Columns whose values are the same for every item in a profile.
ITEM_ATTRIBUTES = ("profile", "bulk_baskets", "largest")


@dataclass(frozen=True)
class Links:
    """All item pairs that co-occur in two or more baskets. The `together` column is the co-occurrence count.

    Attributes:
        held: Distinct (`basket`, `item`) rows.
        items: One row per `item` that occurs in multiple baskets, with its `baskets` and `bulk_baskets` counts
            and its `profile`, if any.
        pairs: Linked (`item`, `partner`) pairs that share an ordinary basket, in both directions. `in_bulk` is
            the number of bulk baskets they share.
        blocks: (`profile`, `partner_profile`) pairs whose items are all linked by bulk baskets alone, in both
            directions. A profile with at least two bulk baskets is paired with itself.
    """

    held: DataFrame
    items: DataFrame
    pairs: DataFrame
    blocks: DataFrame

    def computed(self) -> "Links":
        """Return a copy with `pairs` and `blocks` materialized, so that several results can reuse them."""
        pairs, blocks = run_concurrently(
            self.items.sparkSession, materialize, [self.pairs, self.blocks]
        )
        return replace(self, pairs=pairs, blocks=blocks)

    def top_partners(self, n: int) -> DataFrame:
        """Return each `item`'s top `n` partners with their `rank`, ordered by `together` descending, then by name.

        Items in a profile rank their bulk partners identically, so they share one candidate list. The list has
        one extra entry because it may include the item itself.
        """
        order_by = [F.desc("together"), "partner"]
        members = (
            self.items.dropna(subset="profile")
            .select("profile", "item")
            .toDF("partner_profile", "partner")
        )
        top_members = top_n_per_group(
            members, n + 1, Ranking(["partner"], ["partner_profile"])
        )
        bulk_partners = skew_join(self.blocks, top_members, "partner_profile")
        top_bulk_partners = top_n_per_group(
            bulk_partners, n + 1, Ranking(order_by, ["profile"])
        )
        candidates = (
            skew_join(self.items, top_bulk_partners, "profile")
            .select("item", "partner", "together")
            .where(F.col("item") != F.col("partner"))
            .unionByName(self.pairs.drop("in_bulk"))
            .groupBy("item", "partner")
            .agg(F.max("together").alias("together"))
        )
        return top_n_per_group(candidates, n, Ranking(order_by, ["item"]))

    def counts(self) -> DataFrame:
        """Return the number of `links` per `item`, omitting items with none."""
        profile_sizes = self.items.groupBy(
            F.col("profile").alias("partner_profile")
        ).count()
        profile_link_counts = (
            skew_join(self.blocks, profile_sizes, "partner_profile")
            .groupBy("profile")
            .agg((F.sum("count") - 1).alias("links"))
        )
        return (
            skew_join(self.items, profile_link_counts, "profile")
            .select("item", "links")
            .union(self._outside_blocks().select("item", F.lit(1)))
            .groupBy("item")
            .agg(F.sum("links").alias("links"))
            .where(F.col("links") > 0)
        )

    def spanning_edges(self) -> DataFrame:
        """Return (`node`, `neighbour`) edges that preserve item connectivity, using profiles as auxiliary nodes."""
        return (
            self._outside_blocks()
            .where(F.col("item") < F.col("partner"))
            .select("item", "partner")
            .union(
                self.items.where(F.col("bulk_baskets") >= 2).select("item", "profile")
            )
            .union(self.blocks.select("profile", "partner_profile"))
            .toDF("node", "neighbour")
        )

    def _outside_blocks(self) -> DataFrame:
        return self.pairs.where(F.col("in_bulk") < 2)


class _BasketSplit(NamedTuple):
    """The items with their profiles, the items in each ordinary basket, and the profiles in each bulk basket."""

    items: DataFrame
    in_ordinary: DataFrame
    in_bulk: DataFrame


def find_links(df: DataFrame, bulk_threshold: int | None = None) -> Links:
    """Find the item pairs that share at least two baskets, given string columns `basket` and `item`.

    Items that occur in only one basket have no links, so they are filtered out before basket sizes are computed.
    `bulk_threshold` affects only performance and defaults to the cheapest of `BULK_SIZES`.
    """
    thresholds = BULK_SIZES if bulk_threshold is None else (bulk_threshold,)
    basket_items = materialize(df.select("basket", "item").distinct())
    recurring_items = skew_join(
        basket_items,
        basket_items.groupBy("item").count().where("count >= 2"),
        "item",
        "left_semi",
    )
    bulk_baskets = (
        recurring_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > thresholds[0])
    )
    items, ordinary_items, bulk_profiles = _find_cheapest_split(
        materialize(skew_join(recurring_items, bulk_baskets, "basket", "left")),
        thresholds,
    )
    profile_pairs = materialize(_count_profile_cooccurrences(bulk_profiles))
    ordinary_pairs = _count_ordinary_pairs(ordinary_items)
    return Links(
        basket_items,
        items,
        _build_item_pairs(ordinary_pairs, profile_pairs, bulk_profiles),
        _build_profile_blocks(items, profile_pairs, bulk_profiles),
    )


def _find_cheapest_split(
    basket_items: DataFrame, thresholds: Sequence[int]
) -> _BasketSplit:
    """Return the split with the fewest pairs, skipping thresholds whose ordinary pairs alone cannot improve on it."""
    size = F.col("size")
    ordinary_costs = basket_items.agg(
        *(or_zero(F.sum(F.when(size <= threshold, size))) for threshold in thresholds)
    ).first()
    best_split = None
    min_cost = float("inf")
    seen_costs = set()
    for threshold, ordinary_cost in zip(thresholds, ordinary_costs):
        if ordinary_cost < min_cost and ordinary_cost not in seen_costs:
            seen_costs.add(ordinary_cost)
            split = _split_baskets(basket_items, threshold)
            profile_counts = (
                _exclude_largest_basket(split.in_bulk).groupBy("basket").count()
            )
            total_cost = ordinary_cost + (
                profile_counts.agg(F.sum(F.pow("count", 2))).first()[0] or 0
            )
            if total_cost < min_cost:
                best_split, min_cost = split, total_cost
    return best_split


def _split_baskets(basket_items: DataFrame, bulk_threshold: int) -> _BasketSplit:
    basket_items = basket_items.withColumn(
        "size", F.when(F.col("size") > bulk_threshold, F.col("size"))
    )
    items = materialize(_build_item_profiles(basket_items))
    enriched_items = skew_join(basket_items, items, "item")
    bulk_profiles = materialize(
        enriched_items.where(F.isnotnull("size"))
        .select("basket", "size", *ITEM_ATTRIBUTES)
        .distinct()
    )
    return _BasketSplit(items, enriched_items.where(F.isnull("size")), bulk_profiles)


def _exclude_largest_basket(bulk_profiles: DataFrame) -> DataFrame:
    return bulk_profiles.where(F.col("basket") != F.col("largest.basket"))


def _build_item_profiles(basket_items: DataFrame) -> DataFrame:
    is_bulk = F.isnotnull("size")
    return basket_items.groupBy("item").agg(
        *alias_columns(
            baskets=F.count("*"),
            bulk_baskets=F.count("size"),
            profile=set_digest(F.when(is_bulk, F.col("basket"))),
            largest=F.max(F.when(is_bulk, F.struct("size", "basket"))),
        )
    )


def _count_profile_cooccurrences(bulk_profiles: DataFrame) -> DataFrame:
    """Count the shared baskets per profile pair as `met`, excluding each profile's largest basket.

    The self-join is salted to spread large baskets across tasks.
    """
    prefix = _exclude_largest_basket(bulk_profiles)
    num_salts = F.ceil(F.col("size") / ITEMS_PER_SALT)
    left = prefix.select(
        "basket",
        *alias_columns(
            a=F.struct(*ITEM_ATTRIBUTES), salt=F.pmod(F.xxhash64("profile"), num_salts)
        )
    )
    right = prefix.select(
        "basket",
        *alias_columns(
            b=F.struct(*ITEM_ATTRIBUTES),
            salt=F.explode(F.sequence(F.lit(0), num_salts - 1)),
        )
    )
    return (
        skew_join(left, right, ["basket", "salt"])
        .where(F.col("a.profile") < F.col("b.profile"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )


def _count_ordinary_pairs(ordinary_items: DataFrame) -> DataFrame:
    """Count the shared ordinary baskets per item pair. The bulk threshold bounds the size of the collected arrays."""
    baskets = ordinary_items.groupBy("basket").agg(
        F.sort_array(F.collect_list(F.struct("item", *ITEM_ATTRIBUTES))).alias(
            "members"
        )
    )
    return (
        baskets.select("members", F.posexplode("members").alias("index", "a"))
        .select(
            "a",
            F.explode(F.slice("members", F.col("index") + 2, F.size("members"))).alias(
                "b"
            ),
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("in_ordinary"))
    )


def _with_bulk_count(candidates: DataFrame, bulk_profiles: DataFrame) -> DataFrame:
    """Add `in_bulk`, the number of shared bulk baskets, by correcting `met` for the prefix filter.

    Of the two excluded baskets, only the smaller can contain both profiles, so one lookup is enough.
    """
    a_is_smaller = F.col("a.largest") <= F.col("b.largest")
    probes = candidates.withColumns(
        {
            "basket": F.when(a_is_smaller, F.col("a.largest.basket")).when(
                ~a_is_smaller, F.col("b.largest.basket")
            ),
            "profile": F.when(a_is_smaller, F.col("b.profile")).otherwise(
                F.col("a.profile")
            ),
        }
    )
    memberships = bulk_profiles.select("basket", "profile", F.lit(1).alias("present"))
    shared_count = F.when(
        F.col("a.profile") == F.col("b.profile"), F.col("a.bulk_baskets")
    )
    shared_count = shared_count.otherwise(or_zero("met") + or_zero("present"))
    return skew_join(probes, memberships, ["basket", "profile"], "left").withColumn(
        "in_bulk", shared_count
    )


def _build_item_pairs(
    ordinary_pairs: DataFrame, profile_pairs: DataFrame, bulk_profiles: DataFrame
) -> DataFrame:
    join_keys = alias_columns(
        low=F.least("a.profile", "b.profile"), high=F.greatest("a.profile", "b.profile")
    )
    both_in_bulk = F.isnotnull("a.profile") & F.isnotnull("b.profile")
    candidates = ordinary_pairs.where(
        (F.col("in_ordinary") >= 2) | both_in_bulk
    ).select("*", *join_keys)
    pair_counts = _with_bulk_count(
        skew_join(
            candidates, profile_pairs.select(*join_keys, "met"), ["low", "high"], "left"
        ),
        bulk_profiles,
    )
    a, b = F.col("a.item"), F.col("b.item")
    return pair_counts.select(
        explode_records(
            alias_columns(item=a, partner=b), alias_columns(item=b, partner=a)
        ),
        (F.col("in_ordinary") + F.col("in_bulk")).alias("together"),
        "in_bulk",
    ).where(F.col("together") >= 2)


def _build_profile_blocks(
    items: DataFrame, profile_pairs: DataFrame, bulk_profiles: DataFrame
) -> DataFrame:
    a, b = F.col("a.profile"), F.col("b.profile")
    cross_profile_pairs = _with_bulk_count(profile_pairs, bulk_profiles).select(
        explode_records(
            alias_columns(profile=a, partner_profile=b),
            alias_columns(profile=b, partner_profile=a),
        ),
        F.col("in_bulk").alias("together"),
    )
    self_pairs = items.select(
        "profile", F.col("profile").alias("partner_profile"), "bulk_baskets"
    ).distinct()
    return cross_profile_pairs.union(self_pairs).where(F.col("together") >= 2)
