"""Array expressions that stay fast on very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(items: Column, start: Column, out_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk over `items` with a carried value and gather what each step gives.

    `step(carried, item)` returns the next carried value and an array to append to the result, which has
    the type `out_type`.  Results are gathered group by group, so a long array is not copied at every step.
    """
    state = lambda carried, out: F.struct(carried.alias("carried"), out.alias("out"))
    none = F.array().cast(out_type)

    def one(s: Column, item: Column) -> Column:
        carried, out = step(s["carried"], item)
        return state(carried, F.concat(s["out"], out))

    def group(s: Column, at: Column) -> Column:
        part = F.aggregate(F.slice(items, at, F.lit(GROUP)), state(s["carried"], none), one)
        return let(part, lambda p: state(p["carried"], F.concat(s["out"], F.array(p["out"]))))

    begins = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.aggregate(begins, state(start, F.array().cast(f"array<{out_type}>")), group, lambda s: s["out"]))
