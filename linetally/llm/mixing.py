"""Mixing sources to target weights along a low-discrepancy schedule.

Every source is a shuffled stream of words cut into blocks of equal length. The schedule has a
fixed number of slots. Slot i takes the golden-ratio point frac(i * phi), finds the source whose
share of the unit interval holds that point, and reads the next block of that source. Any stretch
of the schedule therefore holds the sources close to their target weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.batches import quoted, spare_name
from linetally.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 16
CELLS = 1 << 10
GOLDEN_RATIO = 0.6180339887498949
BUCKET_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Share the words of all sources out by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``. Weights are dealt in turn to
    the sources by code point, NULL last. No target exceeds ``most_repeats`` times its source; the
    excess goes to the others by weight. Windows here run over sources, not over documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("_cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("_cap", F.col("source_size") * most_repeats)
        .withColumn("_room", F.col("_cap") / F.col("weight"))
        .withColumn("_level", (F.sum("source_size").over(whole) - before) / after)
        .withColumn("_level", F.max(F.when(F.col("_room") > F.col("_level"), F.col("_level"))).over(whole))
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.coalesce(F.col("weight") * F.col("_level"), F.col("_cap"))))
        .select(*sizes.columns, "weight", "target")
    )


def schedule_blocks(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The schedule: ``slot``, ``source``, ``block``, ``repeat`` and ``n_taken`` words.

    A source's blocks come in order and start over when all are used. Its last block is cut where
    the target is reached. A source that the points give too few slots gets the rest at the end.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    due = F.round("target").cast("long")
    needed = F.col("n_blocks") * F.expr("due div source_size") + F.ceil(F.expr("due % source_size") / F.col("block_size"))
    ends = F.sum("n_slots").over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (
        targets.withColumn("block_size", F.greatest(F.lit(1), F.ceil(total / slots)).cast("long"))
        .where("source_size > 0")
        .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_size")))
        .withColumn("due", due)
        .withColumn("n_slots", needed.cast("long"))
        .withColumn("_end", ends)
        .withColumn("_all", F.sum("n_slots").over(Window.partitionBy()))
    )
    cells = F.sequence(F.floor((F.col("_end") - F.col("n_slots")) / F.col("_all") * CELLS), F.floor(F.col("_end") / F.col("_all") * CELLS))
    shares = sources.where("n_slots > 0").withColumn("_cell", F.explode(cells))
    points = (
        targets.sparkSession.range(4 * slots)
        .withColumn("_point", (F.col("id") + 0.5) * GOLDEN_RATIO % 1)
        .withColumn("_cell", F.floor(F.col("_point") * CELLS))
    )
    at = F.col("_point") * F.col("_all")
    drawn = (
        points.join(shares, "_cell")
        .where((F.col("id") < F.col("_all")) & (at >= F.col("_end") - F.col("n_slots")) & (at < F.col("_end")))
        .groupBy("_end")
        .agg(F.sort_array(F.collect_list("id")).alias("_slots"))
    )
    rank = F.posexplode(F.transform(F.sequence(F.lit(1), F.col("n_slots")), lambda k: F.get(F.col("_slots"), (k - 1).cast("int"))))
    late = F.col("_all") + F.col("_end") - F.col("n_slots") + F.col("rank")
    earlier = F.expr("rank div n_blocks") * F.col("source_size") + F.col("block") * F.col("block_size")
    length = F.least(F.col("block_size"), F.col("source_size") - F.col("block") * F.col("block_size"))
    return (
        sources.where("n_slots > 0")
        .join(drawn, "_end", "left")
        .select("*", rank.alias("rank", "_slot"))
        .withColumn("block", F.col("rank") % F.col("n_blocks"))
        .select(
            F.coalesce("_slot", late).alias("slot"),
            "source",
            "block",
            F.expr("rank div n_blocks").alias("repeat"),
            F.least(length, F.col("due") - earlier).alias("n_taken"),
            "block_size",
        )
    )


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: int = 3,
    slots: int = SLOTS,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Columns: the key, ``source``, ``size`` (words; a NULL text has none), ``source_size``,
    ``target`` and ``taken``. The order of a source's stream depends on a hash of key and size, so
    reruns agree. Streams are laid out from sums per bucket of documents, so no task ever holds a
    whole source. Documents without words are returned with 0 taken.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(quoted(key)).alias("_key"),
        F.col(quoted(source)).alias("source"),
        F.size(F.regexp_extract_all(F.coalesce(F.col(quoted(text)), F.lit("")), F.lit(WORD), F.lit(0))).cast("long").alias("size"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("size") / BUCKET_ROWS).alias("n_buckets"))
    targets = source_targets(sources, weights, most_repeats).checkpoint()
    schedule = schedule_blocks(targets, slots)

    place = F.xxhash64("_key", "size")
    dealt = (
        sized.alias("d")
        .join(targets.alias("t"), _same_source("d", "t"))
        .select("d.*", "source_size", "target", place.alias("_place"), F.pmod(place, "n_buckets").alias("_bucket"))
    )
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = dealt.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    inside = Window.partitionBy("source", "_bucket").orderBy("_place", "_key").rowsBetween(Window.unboundedPreceding, 0)
    streamed = (
        dealt.alias("d")
        .join(buckets.alias("b"), _same_source("d", "b") & (F.col("d._bucket") == F.col("b._bucket")))
        .select("d.*", "_before")
        .withColumn("_start", F.col("_before") + F.sum("size").over(inside) - F.col("size"))
    )

    step = F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy()) / slots))
    steps = targets.select("source", step.cast("long").alias("block_size"))
    taken = schedule.groupBy("source", F.col("block").alias("_block")).agg(F.collect_list("n_taken").alias("_cuts"))
    last = F.expr("(_start + greatest(size, 1) - 1) div block_size")
    pieces = (
        streamed.alias("d")
        .join(steps.alias("s"), _same_source("d", "s"))
        .select("d.*", "block_size")
        .withColumn("block", F.explode(F.sequence(F.expr("_start div block_size"), last)))
    )
    first = F.greatest(F.lit(0), F.col("_start") - F.col("block") * F.col("block_size"))
    stop = F.least(F.col("block_size"), F.col("_start") + F.col("size") - F.col("block") * F.col("block_size"))
    part = F.aggregate("_cuts", F.lit(0).cast("long"), lambda a, cut: a + F.greatest(F.lit(0), F.least(cut, stop) - first))
    used = (
        pieces.alias("p")
        .join(taken.alias("t"), _same_source("p", "t") & (F.col("p.block") == F.col("_block")), "left")
        .select("p.*", F.coalesce(part, F.lit(0)).alias("_part"))
    )
    whole = (F.expr("(_start + greatest(size, 1) - 1) div block_size") == F.expr("_start div block_size"))
    columns = ["_key", "source", "size", "source_size", "target"]
    short = used.where(whole).select(*columns, F.col("_part").alias("taken"))
    long = used.where(~whole).groupBy(*columns, "_start").agg(F.sum("_part").alias("taken")).select(*columns, "taken")
    return short.unionByName(long).withColumnRenamed("_key", key)


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The documents of the mix: each row as often as the mix reads its text, to the nearest whole.

    Rows that a source has no room for are gone. Equal rows are repeated equally often.
    """
    row, copies, copy = (spare_name(docs, name) for name in ("_row", "_copies", "_copy"))
    tagged = docs.withColumn(row, F.xxhash64(F.col(quoted(key)), F.col(quoted(text)), F.col(quoted(source))))
    taken = mix_sources(tagged, text, source, row)
    often = taken.groupBy(row).agg(F.round(F.avg(F.try_divide("taken", "size"))).cast("int").alias(copies))
    repeated = tagged.join(often.where(F.col(copies) > 0), row)
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*[F.col(quoted(c)) for c in docs.columns])
