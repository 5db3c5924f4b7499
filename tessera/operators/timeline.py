"""What happens at nearly the same time: clashes and answers among the events of a group.

Rows of one group, such as a page, are compared only within stretches of time somewhat longer
than the gap looked for; rows near the end of a stretch are copied to the next one. So a busy
group spreads over many tasks. Inside a stretch, running counts and running minima take the
place of pairs, and the work grows with the rows however dense they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a stretch in gaps. Longer stretches copy fewer rows, shorter ones spread better.
GAPS_PER_STRETCH = 16


def _stretched(events: DataFrame, time: str, before: int, after: int) -> DataFrame:
    """Copy every event to each stretch that lies within reach.

    Adds ``_at`` (``time`` in microseconds), ``_stretch`` and ``_home``, true in the event's own
    stretch. That stretch holds all events from ``before`` microseconds earlier to ``after`` later.
    """
    length = GAPS_PER_STRETCH * max(before, after, 1)

    def stretch(shift: int) -> Column:
        """The stretch ``shift`` microseconds after the event, rounded down also before 1970."""
        moved = F.col("_at") + F.lit(shift)
        return ((moved - F.pmod(moved, F.lit(length))) / F.lit(length)).cast("long")

    at = events.withColumn("_at", F.unix_micros(time))
    spread = at.withColumn("_stretch", F.explode(F.sequence(stretch(-after), stretch(before))))
    return spread.withColumn("_home", F.col("_stretch") == stretch(0))


def clashes(events: DataFrame, group: str, actor: str, time: str, gap_seconds: float) -> DataFrame:
    """``group, clashes, edits``: pairs of events by different actors at most a gap apart, and the events in them.

    Expects every event once. An event meets as many others as there are events around it less
    those of its own actor, so no pair is formed. Groups without a clash give no row.
    """
    gap = round(gap_seconds * 1_000_000)
    near = _stretched(events.select(group, actor, time), time, gap, gap)

    def around(*keys: str) -> Column:
        """Events of the same ``keys`` at most a gap away, the event itself included."""
        along = Window.partitionBy(group, "_stretch", *keys).orderBy("_at")
        until = F.count(F.lit(1)).over(along.rangeBetween(Window.unboundedPreceding, gap))
        return until - F.count(F.lit(1)).over(along.rangeBetween(Window.unboundedPreceding, -gap - 1))

    met = near.select(group, "_home", (around() - around(actor)).alias("_met")).filter("_home and _met > 0")
    # Both events of a pair count it.
    return met.groupBy(group).agg((F.sum("_met") / 2).cast("long").alias("clashes"), F.count(F.lit(1)).alias("edits"))


def first_answers(events: DataFrame, group: str, actor: str, time: str, key: str, within_seconds: float) -> DataFrame:
    """Add ``answer``: the first later event of the group by another actor, null if none comes in time.

    ``answer`` is a struct of ``time``, ``key`` and ``actor``, named like the columns. Expects
    every event once; events at the very same time don't answer each other, and of several at one
    later time the smallest ``key`` answers.
    """
    within = round(within_seconds * 1_000_000)
    near = _stretched(events, time, 0, within)
    itself = F.struct(time, key, actor)
    # Looking back from the end: the next event, and the next one by somebody else than this event's actor.
    backwards = Window.partitionBy(group, "_stretch").orderBy(F.desc("_at"), F.desc(key))
    following = F.lag(itself).over(backwards)
    changes = near.withColumn("_change", F.when(following[actor] != F.col(actor), following))
    other = F.last("_change", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    linked = changes.withColumn("_other", other)
    # The first event at a later time answers, unless the actor is the same; then the next one by somebody else does.
    later = Window.partitionBy(group, "_stretch").orderBy(-F.col("_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = linked.withColumn("_next", F.min(F.struct(time, key, actor, "_other")).over(later)).filter("_home")
    answer = F.when(F.col("_next")[actor] != F.col(actor), F.struct(*[F.col("_next")[c].alias(c) for c in (time, key, actor)]))
    answer = F.coalesce(answer, F.col("_next._other"))
    in_time = F.unix_micros(answer[time]) - F.col("_at") <= within
    return found.select(*events.columns, F.when(in_time, answer).alias("answer"))
