"""Placement of documents on shards by a hierarchical weighted hash tree.

A document descends from regions to racks to shards. At every level each child
draws a number from the hash of the key and the child's name, scaled by the
child's weight, and the smallest draw wins. Draws of one child don't depend on
its siblings, so a changed weight moves documents only into or out of that
child's subtree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_RUN = 1_000_000


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def grid(shards: int, regions: int = 3, racks: int = 2, base: int = 24) -> list[Shard]:
    """A layout of equal shards. Shards from number ``base`` on are regions of their own,
    so each later one takes documents only into itself."""
    per_rack = ceil(base / (regions * racks))
    return [Shard(f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}", i) if i < base
            else Shard(f"region-of-{i}", f"rack-of-{i}", i) for i in range(shards)]


def winner(key: Column, children: Sequence[tuple[str, float, Column]]) -> Column:
    """Value of the child with the smallest weighted draw.

    -ln(u) / weight has an exponential distribution, so each child wins in
    proportion to its weight.
    """
    if len(children) == 1:
        return children[0][2]
    draws = []
    for order, (name, weight, _) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(order).alias("order")))
    best = F.array_min(F.array(*draws))["order"]
    out = children[-1][2]
    for order in range(len(children) - 2, -1, -1):
        out = F.when(best == order, children[order][2]).otherwise(out)
    return out


def shard_of(key: Column, layout: Sequence[Shard]) -> Column:
    """Shard number for a key, from the layout alone. Shards of weight 0 or less get nothing."""
    live = [s for s in layout if s.weight > 0]
    if not live:
        raise ValueError("the layout has no shard with a positive weight")

    def level(shards: list[Shard], names: Sequence[str]) -> Column:
        if not names:
            return winner(key, [(f"shard {s.number}", s.weight, F.lit(s.number)) for s in shards])
        groups: dict[str, list[Shard]] = {}
        for s in shards:
            groups.setdefault(getattr(s, names[0]), []).append(s)
        return winner(key, [(f"{names[0]} {name}", sum(s.weight for s in own), level(own, names[1:]))
                            for name, own in groups.items()])

    return level(live, ("region", "rack"))


def assign_shards(docs: DataFrame, layout: Sequence[Shard], id_col: str = "doc_id",
                  shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Add each row's shard and its slot there, numbered from 0 without gaps.

    Rows of a shard are numbered in runs by a second hash of the id, so that no
    task holds a whole shard; a run's first slot is the count of rows before it.
    Null ids are a key like any other, and rows that repeat an id share its shard.
    Existing columns of the same names are replaced.
    """
    key = F.col(id_col).cast("string")
    runs = max(64, ceil(docs.count() / ROWS_PER_RUN / max(1, len(layout))))
    run = F.pmod(F.xxhash64(key, F.lit("run")), F.lit(runs)).cast("int")
    placed = docs.withColumns({shard_col: shard_of(key, layout), "_run": run})
    # Reads the ids only. The table has one row per shard and run.
    sizes = placed.groupBy(shard_col, "_run").agg(F.count("*").alias("_size"))
    before = (f"coalesce(sum(_size) over (partition by `{shard_col}` order by _run "
              "rows between unbounded preceding and 1 preceding), 0)")
    firsts = sizes.select(shard_col, "_run", F.expr(before).alias("_first"))
    within = F.expr(f"row_number() over (partition by `{shard_col}`, _run order by `{id_col}`) - 1")
    return (placed.withColumn("_within", within).join(firsts, [shard_col, "_run"])
            .withColumn(slot_col, F.col("_first") + F.col("_within")).drop("_run", "_first", "_within"))
