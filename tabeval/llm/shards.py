"""Placing rows in shards through a weighted tree of regions, racks and shards."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling one rack after another and one region after another."""
    return [Shard(s // (per_rack * racks_per_region), s // per_rack, s) for s in range(shards)]


LEAF = "array<struct<name: int, weight: double>>"
RACKS = f"array<struct<name: int, weight: double, parts: {LEAF}>>"
REGIONS = f"array<struct<name: int, weight: double, parts: {RACKS}>>"


def nested(tree: list[Shard]) -> list[dict]:
    """Regions with their racks with their shards, each with the sum of the weights below it."""
    def level(shards: list[Shard], names: tuple[str, ...]) -> list[dict]:
        groups: dict[int, list[Shard]] = {}
        for s in shards:
            groups.setdefault(getattr(s, names[0]), []).append(s)
        return [{"name": name, "weight": float(sum(s.weight for s in some))} | ({"parts": level(some, names[1:])} if names[1:] else {})
                for name, some in sorted(groups.items())]

    return level([s for s in tree if s.weight > 0], ("region", "rack", "shard"))


def drawn(key: Column, level: str, options: Column) -> Column:
    """The option with the best draw for ``key``.

    Each option draws an exponential variable from a hash of the key and its own name, divided by
    its weight; the smallest wins. So an option wins in proportion to its weight, and changing
    one weight moves keys only into or out of that option.
    """
    def draw(option: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), option["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / option["weight"]).alias("draw"), option["name"].alias("name"), option.alias("option"))

    return F.array_min(F.transform(options, draw))["option"]


def place(key: str | Column, tree: list[Shard]) -> Column:
    """The shard of ``key``: draw a region, then one of its racks, then one of its shards.

    A subtree draws with the sum of its shards' weights, so a change moves keys only between the
    subtrees whose weights change and, inside those, between their parts. A shard that comes in a
    region of its own takes keys only into itself. Shards of weight 0 get nothing. Null keys are
    equal keys: they all go to one shard.
    """
    key = F.col(key) if isinstance(key, str) else key
    if not (regions := nested(tree)):
        raise ValueError("no shard has a positive weight")
    region = drawn(key, "region", F.from_json(F.lit(json.dumps(regions)), REGIONS))
    return drawn(key, "shard", drawn(key, "rack", region["parts"])["parts"])["name"]
