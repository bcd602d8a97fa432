"""Mixing sources to target weights: token budgets down a tree of groups, filled from seeded epochs. Column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.storage import saved

UNKNOWN = "unknown"
STRIPES = 1 << 10  # parts of an epoch's order whose tokens are summed before any row is sorted

Weights = dict[tuple[str, ...], float]


def _weight(weights: Weights, path: list[str]) -> Column:
    """The target weight of a tree node among its siblings; 1 where none is given."""
    own = {names: weight for names, weight in weights.items() if len(names) == len(path)}
    if any(weight < 0 for weight in own.values()):
        raise ValueError("weights must not be negative")
    if not own:
        return F.lit(1.0)
    table = F.create_map(*[x for names, weight in own.items() for x in (F.array(*map(F.lit, names)), F.lit(float(weight)))])
    return F.coalesce(table[F.array(*path)], F.lit(1.0))


def _share_out(children: DataFrame, family: list[str]) -> DataFrame:
    """Divide each family's ``budget`` among its children by weight, none over its capacity.

    In order of capacity per weight, the first children give all they have and the others share the rest by weight.
    The rate of that share is the largest that any cut of the order gives.
    """
    siblings = Window.partitionBy(*(family or [F.lit(0)]))
    earlier = siblings.orderBy(F.try_divide("capacity", "weight")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    rate = F.try_divide(F.greatest(F.col("budget") - before("capacity"), F.lit(0.0)), F.sum("weight").over(siblings) - before("weight"))
    rated = children.withColumn("rate", rate).withColumn("rate", F.max("rate").over(siblings))
    return rated.withColumn("budget", F.least("capacity", F.col("rate") * F.col("weight"))).drop("rate")


def budget_leaves(leaves: DataFrame, levels: list[str], weights: Weights, total_tokens: float, max_epochs: int = 1) -> DataFrame:
    """Share a token budget among the leaves of a tree; adds ``budget``.

    ``leaves`` has one row per combination of ``levels`` (outermost first) with its ``tokens``; a leaf can give
    ``max_epochs`` times as many. From the root down, each node divides its budget among its children by weight. What
    a child can't supply goes to its siblings by weight; only what a whole family can't supply goes to its parent's
    siblings. A node of weight 0 gives nothing. A total beyond the supply uses all of it.
    """
    nodes = leaves.select(*levels, (F.col("tokens") * F.lit(float(max_epochs))).alias("capacity"))
    tree = []
    for depth in range(len(levels), 0, -1):
        path = levels[:depth]
        nodes = nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(weights, path)).where("weight > 0")
        tree.append(nodes)
    budgets = tree.pop().withColumn("budget", F.least(F.lit(float(total_tokens)), F.sum("capacity").over(Window.partitionBy(F.lit(0)))))
    budgets = _share_out(budgets, [])
    for depth, children in enumerate(reversed(tree), 2):
        family = levels[: depth - 1]
        budgets = _share_out(children.join(budgets.select(*family, "budget"), family), family)
    return leaves.join(budgets.select(*levels, "budget"), levels, "left").fillna(0.0, ["budget"])


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Choose documents so that the groups hold their target shares of tokens.

    ``levels`` names the tree's levels, outermost first, with the column expression of each; null is ``unknown``.
    ``weights`` gives nodes, by their path of names, their weight among siblings. The budget is ``share`` times all
    tokens. Tokens are words between white space.

    Every epoch puts a leaf's documents into another seeded order. A leaf takes whole epochs while its budget lasts,
    then the longest prefix of the next that fits. Returns the rows of ``docs`` with the level columns, ``tokens`` and
    ``epoch`` (from 1) added in place of columns of these names, one row per use. Texts without a token cost nothing
    and come with the documents around them. Equal rows are separate documents. An empty table gives an empty result.
    """
    path = list(levels)
    own = {name.lower() for name in [*path, "tokens", "epoch"]}
    others = [c for c in docs.columns if c.lower() not in own]
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    counted = docs.select(
        *[F.col(f"`{c}`") for c in others],
        *[F.coalesce(value.cast("string"), F.lit(UNKNOWN)).alias(name) for name, value in levels.items()],
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens"),
        order.alias("_order"),
        F.pmod(order, F.lit(STRIPES)).alias("_stripe"),
    )
    # Sums by stripe are all that budgets and prefixes need; an epoch only shuffles the stripes.
    stripes = saved(counted.groupBy(*path, "_stripe").agg(F.sum("tokens").alias("tokens")), "stripes")
    leaves = stripes.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    full = F.coalesce(F.floor(F.try_divide("budget", F.col("tokens")) + 1e-9), F.lit(0))
    plan = budget_leaves(leaves, path, weights, total, max_epochs).select(
        *path, full.alias("_full"), F.floor(F.col("budget") - full * F.col("tokens") + 1e-3).alias("_rest")
    )
    in_epoch = F.col("_stripe").bitwiseXOR(F.pmod(F.xxhash64(F.lit(seed), F.col("_full")), F.lit(STRIPES)))
    running = F.sum("tokens").over(Window.partitionBy(*path).orderBy("_place"))
    turns = (
        stripes.join(plan, path)
        .withColumn("_place", in_epoch)
        .withColumn("_upto", running)
        .groupBy(*path, "_full", "_rest")
        .agg(
            F.min(F.when(F.col("_upto") > F.col("_rest"), F.col("_place"))).alias("_turn"),
            F.max(F.when(F.col("_upto") <= F.col("_rest"), F.col("_upto"))).alias("_before"),
        )
    )
    placed = counted.join(saved(turns, "mix-plan"), path, "left").withColumn("_place", in_epoch)
    ahead = (F.col("_rest") > 0) & (F.col("_turn").isNull() | (F.col("_place") < F.col("_turn")))
    columns = [*[F.col(f"`{c}`") for c in others], *path, "tokens", F.col("epoch").cast("int").alias("epoch")]
    uses = F.col("_full") + ahead.cast("long")
    whole = placed.where(uses > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), uses)))
    within = Window.partitionBy(*path).orderBy("_order", id_column).rowsBetween(Window.unboundedPreceding, 0)
    edge = (
        placed.where((F.col("_rest") > 0) & (F.col("_place") == F.col("_turn")))
        .withColumn("_upto", F.coalesce("_before", F.lit(0)) + F.sum("tokens").over(within))
        .where("_upto <= _rest")
        .withColumn("epoch", F.col("_full") + 1)
    )
    return whole.select(*columns).unionByName(edge.select(*columns))
