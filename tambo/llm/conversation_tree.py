"""The tree of all conversations' beginnings, and what sharing them would save.

A node is a sequence of turns with which at least one conversation starts; its children go on by one turn. The tree is
measured along its Euler tour, the walk that enters and leaves every node once. Each node adds two arcs to the walk, and
each arc knows the next one. `list_rank` finds the place of every arc, with sums of what lies before it. A node's subtree
lies between its two arcs, so a difference of two sums measures it, however deep or wide the tree is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.llm.common import rejoin, staged
from tambo.operators.joins import join_small
from tambo.operators.mart import sequential_ids

#: Arcs that one task follows at a time, about.
ARCS_PER_TASK = 100_000

#: Turns of a conversation that are hashed in one go; longer ones are split.
TURNS_PER_BLOCK = 1_000


def in_order(conversations: DataFrame) -> DataFrame:
    """Add `place`, from 1: the turn's place in its conversation (conv_id, turn, role, text), by turn, NULL first.

    Turns of equal number follow by role, then by the first 100 characters of the text, then by a hash. Rows without a
    conv_id drop out. A conversation of any length is ordered by many tasks.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).withColumns({
        "_start": F.left("text", F.lit(100)), "_hash": F.xxhash64("text")})
    order = ["conv_id", *[F.col(c).asc_nulls_first() for c in ("turn", "role", "_start", "_hash")]]
    rows = sequential_ids(rows, order, "_number").drop("_start", "_hash")
    first = rows.groupBy("conv_id").agg(F.min("_number").alias("_first"))
    return rejoin(rows, first, ["conv_id"]).withColumn("place", F.col("_number") - F.col("_first") + 1).drop(
        "_number", "_first")


def beginnings(conversations: DataFrame) -> DataFrame:
    """For each turn: conv_id, depth, size (characters of its text), and 128-bit keys of the turns up to it and before it.

    Equal sequences have equal keys. A key is the exclusive or of hashes of each turn with its place.
    """
    blank = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = in_order(conversations.select("conv_id", "turn", *[b.alias(c) for b, c in zip(blank, ("role", "text"))]))
    turns = turns.select(
        "conv_id", F.col("place").alias("depth"), F.char_length("text").cast("long").alias("size"),
        F.xxhash64("place", "role", "text").alias("own_a"), F.xxhash64("text", "role", "place").alias("own_b"),
        F.floor((F.col("place") - 1) / TURNS_PER_BLOCK).alias("block"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = staged(turns.withColumns({f"key_{x}": F.bit_xor(f"own_{x}").over(so_far) for x in "ab"}))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    long = keyed.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{x}").alias(f"sum_{x}") for x in "ab"]).select(
        "conv_id", "block", *[F.bit_xor(f"sum_{x}").over(earlier).alias(f"before_{x}") for x in "ab"]).where("block > 0")
    keyed = join_small(keyed, staged(long), ["conv_id", "block"])
    whole = {x: F.col(f"key_{x}").bitwiseXOR(F.coalesce(f"before_{x}", F.lit(0))) for x in "ab"}
    return keyed.select("conv_id", "depth", "size", *[whole[x].alias(f"key_{x}") for x in "ab"],
                        *[whole[x].bitwiseXOR(F.col(f"own_{x}")).alias(f"parent_{x}") for x in "ab"])


def follow(rows: pd.DataFrame, weights: Sequence[str]) -> pd.DataFrame:
    """Join links that lie within `rows` (id, next and weights) to chains.

    For each row: the head of its chain and the weights before it there. The head also gets the chain's next link and
    its whole weights. Pointers double at each step, so a chain takes as many steps as its length has digits.
    """
    order = np.argsort(rows["id"].to_numpy())
    ids, after = rows["id"].to_numpy()[order], rows["next"].to_numpy()[order]
    weight = rows[list(weights)].to_numpy()[order]
    at = np.minimum(np.searchsorted(ids, after), len(ids) - 1)
    inside = ids[at] == after
    head, before = np.arange(len(ids)), np.zeros_like(weight)
    head[at[inside]] = np.flatnonzero(inside)
    before[at[inside]] = weight[inside]
    while (head[head] != head).any():
        before, head = before + before[head], head[head]
    last = np.flatnonzero(~inside)
    chain = {"next": after, **{f"all_{w}": (before + weight)[:, i] for i, w in enumerate(weights)}}
    out = pd.DataFrame({"id": ids, "head": ids[head]} | {w: before[:, i] for i, w in enumerate(weights)})
    for name, value in chain.items():
        out[name] = 0
        out.loc[head[last], name] = value[last]
    return out


def list_rank(links: DataFrame, weights: Sequence[str]) -> DataFrame:
    """For each element of one linked list (id, next, weights; all long): id and the sums of the weights before it.

    The last element's `next` is no id. In each round tasks join the links that they hold to chains, and only the heads
    of chains go on. Elements are dealt out by id, so that lists whose neighbours have close ids shrink fast. A random
    half is dealt out by its next id instead, which joins at least a quarter of all elements a round, whatever the order.
    Once few are left, one task joins them. Then the sums go back, round by round.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame()])
        if len(rows):
            yield follow(rows, weights)

    schema = ", ".join(f"{c} long" for c in ["id", "head", *weights, "next", *[f"all_{w}" for w in weights]])
    rounds, left, n = [], links, links.count()
    while True:
        few = n <= ARCS_PER_TASK
        moved = F.pmod(F.xxhash64("id", F.lit(len(rounds))), F.lit(2)) == 0
        beside_moved = F.pmod(F.xxhash64("next", F.lit(len(rounds))), F.lit(2)) == 0
        spot = F.when(moved & ~beside_moved, F.col("next")).otherwise(F.col("id"))
        dealt = left.coalesce(1) if few else left.withColumn("spot", spot).repartitionByRange(
            -(-n // ARCS_PER_TASK), "spot").drop("spot")
        rounds.append(staged(dealt.select("id", "next", *weights).mapInPandas(run, schema)))
        if few:
            break
        left = rounds[-1].where("id = head").select("id", "next", *[F.col(f"all_{w}").alias(w) for w in weights])
        n = left.count()
    found = rounds.pop().select("id", *weights)
    while rounds:
        heads = found.select(F.col("id").alias("head"), *[F.col(w).alias(f"head_{w}") for w in weights])
        found = rounds.pop().join(heads, "head").select("id", *[(F.col(w) + F.col(f"head_{w}")).alias(w) for w in weights])
    return found


def conversation_tree(conversations: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of `conversations` (conv_id, turn, role, text), and where each conversation ends in it.

    A node is named by its depth in turns and conv_id, the smallest of its conversations. It has parent_conv_id (its
    parent's conv_id; NULL for the root, which has no turns), n_convs, n_children, n_leaves (nodes without children in
    its subtree, itself included) and saved: the characters that its subtree would save if turns that conversations
    share at their start were kept once. The ends are rows of member, conv_id and depth.

    NULL roles and texts are empty ones. Rows without a conv_id drop out; repeated rows are turns of their own. `ids`
    (conv_id) names conversations that may have no turns. Without conversations both tables are empty.
    """
    turns = staged(beginnings(conversations))
    members = turns.select("conv_id")
    members = staged((members if ids is None else members.union(ids.select("conv_id"))).where(
        "conv_id IS NOT NULL").distinct())
    key = ["depth", "key_a", "key_b"]
    nodes = staged(turns.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b")))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("size"))
    top = root.select("conv_id").first()
    top = F.lit(top and top[0]).cast("long")

    named = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                         F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    below = rejoin(nodes.where("depth > 1"), named, ["depth", "parent_a", "parent_b"], "inner")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "size"]
    tree = nodes.where("depth = 1").withColumn("parent_conv_id", top).select(*columns).union(below.select(*columns)).union(
        root.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))

    # Children of a node get numbers that follow each other.
    tree = sequential_ids(tree, [F.col("parent_conv_id").asc_nulls_first(), "depth", "conv_id"], "number")
    families = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias(
        "depth")).agg(F.min("number").alias("first"), F.max("number").alias("last"))
    tree = staged(tree.join(families, ["conv_id", "depth"], "left"))
    closing = tree.where("last IS NOT NULL").select(F.col("last").alias("number"), F.col("number").alias("above"))

    enter, leave = (lambda n: n * 2), (lambda n: n * 2 + 1)
    number, zero = F.col("number"), F.lit(0).cast("long")
    arcs = tree.join(closing, "number", "left").select(F.explode(F.array(
        F.struct(enter(number).alias("id"), F.coalesce(enter(F.col("first")), leave(number)).alias("next"),
                 F.col("first").isNull().cast("long").alias("leaves"),
                 ((F.col("n_convs") - 1) * F.col("size")).alias("saved")),
        F.struct(leave(number).alias("id"), F.when(F.col("depth") == 0, -1).otherwise(
            F.coalesce(leave(F.col("above")), enter(number + 1))).alias("next"), zero.alias("leaves"), zero.alias("saved"))
    )).alias("arc")).select("arc.*")
    ranked = list_rank(staged(arcs), ["leaves", "saved"])
    between = [F.sum(F.when(F.col("id") % 2 == 1, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("leaves", "saved")]
    subtrees = ranked.groupBy(F.floor(F.col("id") / 2).alias("number")).agg(*between)
    measured = tree.join(subtrees, "number").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"), "saved")

    lasts = turns.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select(
        F.col("conv_id").alias("member"), "end.*")
    ends = rejoin(lasts, nodes.select(*key, "conv_id"), key, "inner").select("member", "conv_id", "depth")
    silent = members.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(
        F.col("conv_id").alias("member"), top.alias("conv_id"), zero.alias("depth"))
    return measured, ends.union(silent)
