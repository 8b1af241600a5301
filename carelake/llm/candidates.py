"""From shared hash buckets to components of similar items."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.operators.graph import connected_components


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def compared(pairs: DataFrame, sets: DataFrame, min_percent: int, likely: Column | None = None,
             as_set: Callable[[Column], Column] | None = None) -> DataFrame:
    """Those pairs (a, b) whose full sets have a Jaccard similarity of at least ``min_percent`` percent.

    ``likely`` is a condition on the two sets, ``of_a`` and ``of_b``, that every such pair meets; it is tested first.
    With ``as_set`` the items are held in a shorter form, and it returns the set.
    """
    side = lambda name: sets.select(F.col("node").alias(name), F.col("items").alias(f"of_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    if as_set:
        alike = lambda x: F.size(F.array_intersect(x["a"], x["b"])) * (100 + min_percent) >= (F.size(x["a"]) + F.size(x["b"])) * min_percent
        return both.filter(once(F.struct(as_set(F.col("of_a")).alias("a"), as_set(F.col("of_b")).alias("b")), alike)).select("a", "b")
    common = F.when(F.lit(True) if likely is None else likely, F.size(F.array_intersect("of_a", "of_b"))).cast("long")
    counted = both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return counted.filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * min_percent).select("a", "b")


def rare_items(placed: DataFrame, min_percent: int) -> DataFrame:
    """The items by which sets of different parts can meet: item, node, part, n, own and left.

    Two sets of m and n items need at least min_percent * (m + n) / (100 + min_percent) common ones. With the items of each set in
    one order, those of a single part first and then the rarest, the first common item then has at least that many
    left in both sets. So only the first items of ``placed`` (node, part, items) are kept. ``own`` counts the items of a set that
    no other part has: copies with many changes of their own begin with them, and meet nobody.
    """
    items = placed.select("node", "part", F.explode("items").alias("item"))
    known = items.groupBy("item").agg(F.count(F.lit(1)).alias("sets"), F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    order = F.sort_array(F.collect_list(F.struct("sets", "item")))
    ranked = items.drop("part").join(known.select("item", "sets"), "item").groupBy("node").agg(order.alias("order"))
    sized = ranked.join(placed.select("node", "part", F.size("items").alias("n")), "node").withColumn("own", F.col("n") - F.size("order"))
    return sized.select("node", "part", "n", "own", F.posexplode("order").alias("place", "at")) \
        .select(F.col("at.item").alias("item"), "node", "part", "n", "own", (F.col("n") - F.col("own") - F.col("place")).alias("left")) \
        .filter(F.col("left") * 100 >= F.col("n") * min_percent)


def links_between_parts(placed: DataFrame, sets: DataFrame, links: DataFrame | None, min_percent: int, likely: Column | None = None,
                        as_set: Callable[[Column], Column] | None = None) -> DataFrame:
    """``links`` and enough further ones (a, b) to join all sets of ``placed`` (node, part, items) that are connected.

    Sets that share a rare item are first compared with one of them, the one with the fewest items of its own: of a
    group of copies it is the closest to all others. Only sets that are then still apart are compared with the others of their item.
    """
    rare = stored(rare_items(placed, min_percent), "rare-items")
    if rare.isEmpty():
        return links
    enough = lambda a, b: F.least(f"{a}.left", f"{b}.left") * (100 + min_percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * min_percent
    row = F.struct("own", "node", "part", "n", "left")
    chosen = rare.groupBy("item").agg(F.min(row).alias("x"))
    near = rare.select("item", row.alias("y")).join(chosen, "item").filter((F.col("x.part") != F.col("y.part")) & enough("x", "y"))
    found = compared(near.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, min_percent, likely, as_set)
    links = stored(found if links is None else links.union(found), "links")

    parts = connected_components(links, "a", "b")
    now = stored(rare.join(parts, "node", "left").withColumn("part", F.coalesce("component", "part")).drop("component"), "parts-of-items")
    split = now.groupBy("item").agg(F.min(row).alias("x"), F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    open_ = now.select("item", row.alias("y")).join(split.select("item", F.col("x.part").alias("main")), "item")
    apart = open_.filter("y.part <> main").select("item", F.col("y").alias("x"))
    once = (F.col("y.part") == F.col("main")) | (F.col("x.node") < F.col("y.node"))
    rest = open_.join(apart, "item").filter((F.col("x.part") != F.col("y.part")) & once & enough("x", "y"))
    pairs = stored(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "pairs-apart")
    return links if pairs.isEmpty() else links.union(stored(compared(pairs, sets, min_percent, likely, as_set), "links-apart"))


def linked_components(buckets: DataFrame, sets_of: Callable[[DataFrame], DataFrame], min_percent: int,
                      as_set: Callable[[Column], Column] | None = None) -> DataFrame:
    """Components (node, component) of items linked by a Jaccard similarity of at least ``min_percent`` percent.

    ``buckets`` has (node, bucket); nodes of one bucket are candidates. ``sets_of`` returns (node, items) for given nodes, the
    items being an array of distinct hashes, or what ``as_set`` turns into one. All members of a bucket are compared with its least node, so a large bucket
    costs one comparison per member. Members of buckets that still lie in several components meet by their rarest
    common items, which leaves out no link between them.
    """
    least = buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last")).filter("a < last").drop("last")
    members = stored(buckets.join(least, "bucket").distinct(), "bucket-members")
    sets = stored(sets_of(members.select("node").distinct()), "candidate-sets")
    links = stored(compared(members.filter("node > a").select("a", F.col("node").alias("b")).distinct(), sets, min_percent, as_set=as_set), "links-to-least")
    parts = connected_components(links, "a", "b")

    placed = members.join(parts, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("part"))
    apart = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("members")) \
        .filter("low < high AND members > 2").select("bucket")
    open_nodes = stored(placed.join(apart, "bucket").select("node", "part").distinct(), "open-nodes")
    if open_nodes.isEmpty():
        return parts
    placed = open_nodes.join(sets, "node")
    if as_set:
        placed = placed.withColumn("items", as_set(F.col("items")))
    return connected_components(links_between_parts(placed, sets, links, min_percent, as_set=as_set), "a", "b")
