"""Sequences of events that many keys pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import saved_once


def frequent_sequences(events: DataFrame, key: str, event: str, at: str, least_keys: float) -> DataFrame:
    """All sequences of ``event`` that at least ``least_keys`` keys pass through, with ``n_keys``.

    A key passes through a sequence if it has these events in this order, each later than the one
    before; others may lie between. Frequent sequences grow by one event at a time. For each of their
    keys only the earliest moment at which it has passed through is kept, since whatever can follow
    follows from there. Events that are not frequent alone are in no frequent sequence.
    """
    rows = events.select(F.col(key).alias("key"), F.col(event).alias("event"), F.col(at).alias("at")).distinct()
    passed = rows.groupBy("key", F.array("event").alias("events")).agg(F.min("at").alias("at"))
    found, frequent_events = None, None
    while True:
        passed = saved_once(passed)
        frequent = saved_once(passed.groupBy("events").agg(F.count(F.lit(1)).alias("n_keys")).where(F.col("n_keys") >= least_keys))
        if found is None:
            found = frequent
            frequent_events = saved_once(rows.join(frequent.select(F.col("events")[0].alias("event")), "event"))
        elif frequent.isEmpty():
            return found
        else:
            found = found.unionByName(frequent)
        reached = passed.join(frequent, "events").select("key", "events", F.col("at").alias("reached"))
        later = reached.join(frequent_events, "key").where("at > reached")
        passed = later.groupBy("key", F.array_append("events", F.col("event")).alias("events")).agg(F.min("at").alias("at"))
