"""Co-occurrence of members within groups (who shares a group with whom).

The pair count is the sparse product Mᵀ·M of the group-by-member count matrix,
computed as a join on the group key. To keep the join small every input is
first reduced to one row per (group, member) with its multiplicity, so a group
holding many copies of a few members joins a few rows, not all its lines.

A group with very many distinct members would still land in one join task, and
its pairs grow with the square of its size. So the members of every group are
cut into blocks by a hash, and each block meets each block of its group under a
key of its own: no join key holds more pairs than two blocks can form. A group
that fits in one block is joined as it is. The pair terms are partially
aggregated before the final shuffle.

A small table of members can form very many pairs. The pairs are therefore
estimated first, and where they are too many for one task, the join gets as many
partitions as they need instead of as many as its input bytes suggest.

Sizing the groups reads the (group, member) table a second time, so that table
is first written once to the shared checkpoint folder, which also cuts the
lineage before the join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed


def _members(df: DataFrame, group: Sequence[str], member: str) -> DataFrame:
    return df.groupBy(*group, F.col(member).alias("_member")).agg(F.count(F.lit(1)).alias("_m"))


# About so many distinct members of a group make a block.
BLOCK_MEMBERS = 2_000
# About so many pairs are left to one task.
TASK_PAIRS = 50_000_000


def _in_blocks(members: DataFrame, group: Sequence[str], block_members: int, task_pairs: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of the self-join, each copied to every block it has to meet, and the columns to join by."""
    sizes = members.groupBy(*[F.col(g).alias(f"_of_{g}") for g in group]).agg(F.count(F.lit(1)).alias("_k"))
    same = [members[g].eqNullSafe(sizes[f"_of_{g}"]) for g in group]
    blocks = F.ceil(F.col("_k") / F.lit(block_members)).cast("int")
    tagged = members.join(sizes, same).select(*group, "_member", "_m", "_k", blocks.alias("_blocks"))
    own = F.pmod(F.xxhash64(F.col("_member")), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = tagged.withColumn("_i", own).withColumn("_j", every)
    right = tagged.withColumn("_j", own).withColumn("_i", every)
    keys = [*group, "_i", "_j"]
    pairs = sizes.agg(F.sum(F.col("_k").cast("double") * F.col("_k"))).first()[0] or 0.0
    if pairs <= task_pairs:
        return left, right, keys
    # Adaptive execution leaves partitions alone whose number was asked for. In one column, null values are equal too.
    parts = math.ceil(pairs / task_pairs)
    left, right = (side.withColumn("_at", F.struct(*keys)).repartition(parts, "_at") for side in (left, right))
    return left, right, ["_at"]


def co_occurrence(
    df: DataFrame,
    group: Sequence[str],
    member: str,
    include_solo: bool = True,
    distinct_members: bool = False,
    block_members: int = BLOCK_MEMBERS,
    task_pairs: int = TASK_PAIRS,
) -> DataFrame:
    """Ordered pairs of different members sharing a group: (member_a, member_b, n).

    With ``distinct_members=False`` each pair of rows counts, so a member
    listed twice in a group adds twice. With ``distinct_members=True`` n is the
    number of groups both members belong to. When ``include_solo`` (and rows
    are counted), a group with exactly one row adds 1 to (member, NULL).
    Both (a, b, n) and (b, a, n) are always present. A NULL group value is
    one group, as in ``groupBy``.

    One self-join does both: the only member of a group finds no other, so solo
    rows come out of a left outer join instead of a second aggregation over the
    groups. The (group, member) table is checkpointed, which runs one job when
    this function is called.
    """
    members = checkpointed(_members(df, group, member))
    left, right, keys = _in_blocks(members, group, block_members, task_pairs)
    a = left.select(*keys, F.col("_member").alias("member_a"), F.col("_m").alias("_ma"), "_k")
    b = right.select(*keys, F.col("_member").alias("member_b"), F.col("_m").alias("_mb"))
    on = [a[k].eqNullSafe(b[k]) for k in keys] + [a["member_a"] != b["member_b"]]
    solo = include_solo and not distinct_members
    joined = a.join(b, on, "left_outer" if solo else "inner")
    if distinct_members:
        weight = F.lit(1).cast("long")
    else:
        weight = F.coalesce(F.col("_ma") * F.col("_mb"), F.lit(1).cast("long"))
    terms = joined.select("member_a", "member_b", F.col("_mb").isNull().alias("_alone"), "_ma", "_k", weight.alias("_w"))
    if solo:
        terms = terms.filter(~F.col("_alone") | ((F.col("_ma") == 1) & (F.col("_k") == 1)))
    return terms.groupBy("member_a", "member_b").agg(F.sum("_w").alias("n"))
