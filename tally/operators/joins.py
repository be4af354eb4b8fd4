"""Join helpers: size-checked broadcast of small dimension tables, and the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Dimension tables up to this many rows are shipped to every task instead of
# shuffling the fact side; a calendar or a code table is far below it.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 << 20
# Groups whose statistics travel with the tasks; each takes a few kilobytes.
FEW_KEYS = 4096


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows and ``max_bytes`` as text, else unchanged.

    The check reads at most ``max_rows + 1`` rows in one small job. Above the
    bound the join falls back to whatever Spark plans (a shuffled join, or a
    broadcast chosen at run time by adaptive execution from measured sizes).
    """
    size = F.octet_length(F.to_json(F.struct("*")))
    rows, held = df.limit(max_rows + 1).agg(F.count("*"), F.sum(size)).first()
    return F.broadcast(df) if rows <= max_rows and (held or 0) <= max_bytes else df


def few_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether ``keys`` take at most ``FEW_KEYS`` distinct values in ``df``, so a row or so for each can be broadcast."""
    return not keys or df.select(*keys).distinct().limit(FEW_KEYS + 1).count() <= FEW_KEYS


def broadcast_if(small: bool, df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it is known to be small, else unchanged."""
    return F.broadcast(df) if small else df


def latest_before(
    df: DataFrame, events: DataFrame, keys: Sequence[str], at: str, event_at: str, period: str = "month"
) -> DataFrame:
    """``df`` with the other columns of the latest of ``events`` that has equal ``keys`` and lies not after ``at``.

    Null where no event does; an event at the same instant counts. ``events``
    holds one row per keys and ``event_at``, and neither time is null. No rows
    are paired: both sides are put in order of time within each ``period``, and
    a small table carries every period's latest event into the later ones. So
    a key with many rows is dealt over as many tasks as it has periods.
    """
    found = [name for name in events.columns if name not in keys]
    event = F.struct(event_at, *[name for name in found if name != event_at])
    rows = df.select(*keys, F.struct(*df.columns).alias("_row"), F.col(at).alias("_at"), F.lit(None).cast(_type(events, event)).alias("_event"))
    both = rows.unionByName(
        events.select(*keys, F.lit(None).cast(_type(rows, F.col("_row"))).alias("_row"), F.col(event_at).alias("_at"), event.alias("_event"))
    ).withColumn("_period", F.date_trunc(period, "_at"))

    until = Window.partitionBy(*keys, "_period").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "_period").agg(F.max("_event").alias("_last"))
    carried = carried.select(*keys, "_period", F.max("_last").over(earlier).alias("_carried"))
    own = both.withColumn("_own", F.max("_event").over(until)).where("_row is not null")
    same = reduce(lambda x, y: x & y, [own[key].eqNullSafe(carried[key]) for key in [*keys, "_period"]])
    latest = F.coalesce("_own", "_carried")
    return own.join(carried, same, "left").select("_row.*", *[latest[name].alias(name) for name in found])


def _type(df: DataFrame, column: Column) -> DataType:
    return df.select(column.alias("c")).schema["c"].dataType
