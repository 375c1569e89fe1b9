"""Jobs that look at sites across the exports, the feed and the store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.codec import decode_utf8
from linetally.functions.split import field_at, split_fields, split_words
from linetally.functions.times import clock_micros
from linetally.operators.counts import count_by
from linetally.operators.medians import exact_medians
from linetally.operators.periods import contact_hours, joined_periods, silences
from linetally.operators.running import with_max_before
from linetally.operators.sequences import frequent_sequences
from linetally.plans.common import REC7, computed_once, output_folder, record_lines, saved
from linetally.plans.record_jobs import exact_date, parsed_lines
from linetally.sources.tables import read_table


def record_subtotal_report(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Lines per site, kind and status with every subtotal and the grand total.

    ``by_site``, ``by_kind`` and ``by_status`` tell a field that a row covers whole (false) from a
    missing value. Lines are counted once, by all three fields; the subtotals add up these counts.
    """
    fields = ["site", "kind", "status"]
    counts = count_by(parsed_lines(spark, data_dir, fields, layout_name), fields)
    totals = counts.cube(*fields).agg(F.sum("n").alias("n"), *[(F.grouping(f) == 0).alias(f"by_{f}") for f in fields])
    return totals.where("n is not null").select(*fields, *[f"by_{f}" for f in fields], "n")


def with_one_left_out(code: str) -> Column:
    """Every form of a code with one character left out, with that character's place."""
    text = F.col(code)
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    rest = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    return F.transform(places, lambda i: F.struct(rest(i).alias("form"), i.alias("place")))


def one_edit_apart(codes: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``code`` and ``known`` that one added, removed or replaced character turns into each other.

    Such codes are equal once a character is left out of one of them, or of both at the same place.
    Joining on these forms finds all pairs without comparing every code with every other. Both tables
    have one column of distinct codes.
    """
    whole, shorter, same_place = F.lit(0), F.lit(-1), "place"

    def forms(table: DataFrame, name: str, whole_as: Column, shorter_as: Column) -> DataFrame:
        left_out = table.select(name, F.explode(with_one_left_out(name)).alias("f")).select(name, "f.form", "f.place")
        own = table.select(name, F.col(name).alias("form"), whole_as.alias("place"))
        return own.unionByName(left_out).unionByName(left_out.withColumn(same_place, shorter_as))

    # A whole code meets a shortened one, a shortened one those with the same place left out.
    longest = known.agg(F.max(F.length("known"))).first()[0]
    near = codes.where(F.length("code") <= (longest or 0) + 1)
    pairs = forms(near, "code", whole, shorter).join(forms(known, "known", shorter, whole), ["form", "place"])
    return pairs.where("code <> known").select("code", "known").distinct()


def unknown_site_codes(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Site codes of exported lines that the store lacks, with the known codes they may be misspelt from.

    A code without a known one at a single character's distance has one row, with a NULL ``known_site``.
    """
    lines = parsed_lines(spark, data_dir, ["site"], layout_name).distinct().where("site is not null")
    known = computed_once(read_table(spark, data_dir, "store_rows", ["site"]).distinct().withColumnRenamed("site", "known"))
    counts = count_by(lines, ["site"], "n_lines")
    unknown = computed_once(counts.join(known, counts.site == known.known, "left_anti"))
    near = one_edit_apart(unknown.select(F.col("site").alias("code")), known)
    return unknown.join(near, unknown.site == near.code, "left").select("site", "n_lines", F.col("known").alias("known_site"))


def site_day_gaps(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """How many sites have lines on ``day`` and had their last ones before it on ``day_before``, saved.

    At most one row for each pair of days, however many sites and lines there are. It answers how many
    distinct sites were active in any period: each counts on its first active day there.
    """
    parsed = parsed_lines(spark, data_dir, ["site", "day"], layout_name).where("site is not null")
    active = parsed.select("site", exact_date("day").alias("day")).where("day is not null").distinct()
    before = F.lag("day").over(Window.partitionBy("site").orderBy("day"))
    return computed_once(count_by(active.withColumn("day_before", before), ["day_before", "day"], "n_sites"))


def sites_per_period(gaps: DataFrame) -> DataFrame:
    """Distinct sites of every period between two active days, from ``site_day_gaps`` alone.

    The list of all days is bounded by the calendar.
    """
    days = F.lit([r["day"] for r in gaps.select("day").distinct().orderBy("day").collect()] or None).cast("array<date>")
    # A site whose last day was before the period counts from the day after that one on.
    since = F.array_min(F.filter(days, lambda d: F.col("day_before").isNull() | (d > F.col("day_before"))))
    new = gaps.groupBy(since.alias("first_day"), F.col("day").alias("last_day")).agg(F.sum("n_sites").alias("n"))
    every = gaps.select(F.col("day").alias("last_day")).distinct()
    every = every.select(F.explode(F.filter(days, lambda d: d <= F.col("last_day"))).alias("first_day"), "last_day")
    first_there = F.sum("n").over(Window.partitionBy("last_day").orderBy("first_day"))
    starts = every.join(new, ["first_day", "last_day"], "left").withColumn("n", F.coalesce(first_there, F.lit(0)))
    total = F.sum("n").over(Window.partitionBy("first_day").orderBy("last_day"))
    return starts.select("first_day", "last_day", total.alias("n_sites"))


def active_sites_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sites with readings in every period of days, exact for any week, month or quarter."""
    return sites_per_period(site_day_gaps(spark, data_dir))


def store_values_during_silence(spark: SparkSession, data_dir: str, silence_hours: int = 24) -> DataFrame:
    """Store values in force while their site was out of contact for ``silence_hours`` or more.

    Such values may have been out of date. A site's silences don't overlap and each lasts a day or so,
    so they fit in one short list; every value looks through the list of its site, and no two long
    tables are joined by site alone.
    """
    heard = read_table(spark, data_dir, "feed_messages", ["msg_key", "produced_at"])
    heard = heard.select(decode_utf8("msg_key").alias("site_key"), "produced_at").where("site_key is not null")
    quiet = silences(joined_periods(contact_hours(heard), silence_hours)).where("silent_to is not null")
    lists = quiet.groupBy(F.col("site_key").alias("site")).agg(F.collect_list(F.struct("silent_from", "silent_to")).alias("silences"))

    versions = read_table(spark, data_dir, "store_rows", ["row_key", "version_at", "deleted"])
    versions = versions.groupBy("row_key", "version_at").agg(F.max("deleted").alias("deleted"))
    until = F.lead("version_at").over(Window.partitionBy("row_key").orderBy("version_at"))
    values = versions.withColumn("until", until).where("not deleted").withColumn("site", F.substring_index("row_key", "|", 1))
    shared = F.filter("silences", lambda s: (s["silent_to"] > F.col("version_at")) & (F.col("until").isNull() | (s["silent_from"] < F.col("until"))))
    found = values.join(lists, "site").select("site", F.explode(shared).alias("s"), "row_key", "version_at")
    return found.select("site", "s.silent_from", "s.silent_to", "row_key", "version_at")


def site_reporting_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's median and longest time between feed messages, in microseconds.

    Shows how long a silence may last before it means trouble. A site's messages are put in order by
    day, and the median comes from histograms, so a busy site is never sorted whole.
    """
    messages = read_table(spark, data_dir, "feed_messages", ["topic_name", "part_no", "msg_offset", "msg_key", "produced_at"]).distinct()
    heard = messages.select(decode_utf8("msg_key").alias("site_key"), F.to_date("produced_at").alias("day"), clock_micros("produced_at").alias("at"))
    ordered = with_max_before(heard.where("site_key is not null"), ["site_key"], "day", ["at"], "at", "before")
    intervals = computed_once(ordered.select("site_key", (F.col("at") - F.col("before")).alias("us")))
    longest = intervals.groupBy("site_key").agg(F.count(F.lit(1)).alias("n_messages"), F.max("us").alias("longest_us"))
    medians = exact_medians(intervals.where("us is not null"), "site_key", "us", "median_us")
    return longest.join(medians, "site_key", "left").select("site_key", "n_messages", "median_us", "longest_us")


def frequent_status_sequences(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """Orders of statuses that at least ``least_share`` of all store keys pass through.

    Shows what usually comes before a failure and after it.
    """
    versions = read_table(spark, data_dir, "store_rows", ["row_key", "status", "version_at", "deleted"])
    keys = versions.select("row_key").distinct().count()
    live = versions.where("not deleted and status is not null")
    return frequent_sequences(live, "row_key", "status", "version_at", keys * least_share).withColumnRenamed("events", "statuses")


def level_periods(lines: np.ndarray, failed: np.ndarray, cost: float) -> list[int]:
    """Where to begin new periods so that constant failure shares fit best, at ``cost`` for each period.

    The best division up to a day extends the best one up to some earlier day. All sums of a period
    come from running totals.
    """
    n, f = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (lines, failed))
    best, last = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        total, bad = n[end] - n[:end], f[end] - f[:end]
        good = total - bad
        fit = bad * np.log(np.maximum(bad, 1) / total) + good * np.log(np.maximum(good, 1) / total)
        costs = best[:end] + cost - 2 * fit
        last[end] = costs.argmin()
        best[end] = costs[last[end]]
    starts, end = [], len(n) - 1
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


def site_failure_shifts(spark: SparkSession, data_dir: str, cost: float = 10.0, layout_name: str = REC7) -> DataFrame:
    """Periods in which a site's share of failed readings kept to one level; each start is a shift.

    A higher ``cost`` of a period finds fewer shifts. Lines are first counted per site and day, so a
    site's task holds one row for each of its days.
    """
    parsed = parsed_lines(spark, data_dir, ["site", "day", "status"], layout_name).distinct().where("site is not null")
    dated = parsed.withColumn("day", exact_date("day")).where("day is not null")
    daily = dated.groupBy("site", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("status") == "fail", F.lit(False))).alias("f"))
    series = daily.groupBy("site").agg(F.sort_array(F.collect_list(F.struct("day", "n", "f"))).alias("days"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, days in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, f = (np.array([d[x] for d in days]) for x in ("n", "f"))
                starts = level_periods(n, f, cost)
                for a, b in zip(starts, [*starts[1:], len(days)]):
                    rows.append((site, days[a]["day"], days[b - 1]["day"], int(n[a:b].sum()), int(f[a:b].sum())))
            kinds = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["site", "first_day", "last_day", "n_lines", "n_failed"])

    periods = series.mapInArrow(divide, "site string, first_day date, last_day date, n_lines long, n_failed long")
    return periods.withColumn("failed_share", F.col("n_failed") / F.col("n_lines"))


def store_time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that the store's rows of each site stood in each status, to compare downtime.

    A state lasts until the key's next one, the last until the newest time in the table. Times after a
    deletion count nowhere. Of several rows of a key at the same moment, the smallest status holds.
    """
    versions = read_table(spark, data_dir, "store_rows", ["row_key", "status", "deleted", "version_at"])
    states = versions.withColumn("at", clock_micros("version_at")).groupBy("row_key", "at").agg(F.max("deleted").alias("deleted"), F.min("status").alias("status"))
    states = computed_once(states)
    newest = states.agg(F.max("at")).first()[0]
    until = F.coalesce(F.lead("at").over(Window.partitionBy("row_key").orderBy("at")), F.lit(newest))
    lasting = states.withColumn("us", until - F.col("at")).where("not deleted and us > 0")
    times = lasting.groupBy(F.substring_index("row_key", "|", 1).alias("site"), "status").agg(F.sum("us").alias("us"))
    return times.select("site", "status", (F.col("us") / 3_600_000_000).alias("hours"))


def failure_note_words(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Note words with how much more common they are in failed readings, as hints to causes.

    ``lift`` compares a word's share of failed lines with its share of all lines; NULL without failures.
    """
    parsed = parsed_lines(spark, data_dir, ["status", "note"], layout_name).distinct().where("note is not null")
    failed = F.coalesce(F.col("status") == "fail", F.lit(False)).alias("failed")
    lines = computed_once(parsed.select(failed, F.array_distinct(F.array_remove(split_words("note"), "")).alias("words")))
    total = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failed")).first()
    words = lines.select("failed", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("failed").alias("n_failed"))
    lift = F.try_divide(F.col("n_failed"), F.lit(total["failed"])) / (F.col("n_lines") / F.lit(total["n"]))
    return words.withColumn("lift", lift)


def latest_status_all_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The last known status of every site and kind over exports, feed and store, saved as a table.

    The latest report has the greatest day, then time of report, then line number; of equal ones the
    smallest status and source hold. Reports lacking a field or a real date don't count.
    """
    names = ["site", "kind", "status", "day"]
    from_text = [field_at(split_fields("line"), i + 1).alias(name) for i, name in enumerate(names)]

    def reports(table: DataFrame, source: str, at: str, line_no: Column) -> DataFrame:
        return table.select(*names, clock_micros(at).alias("at"), F.col(at).alias("reported_at"), line_no.cast("long").alias("line_no"), F.lit(source).alias("source"))

    lines = record_lines(spark, data_dir, ["line_no", "value", "loaded_at"]).withColumnRenamed("value", "line")
    lines = lines.select("line_no", "loaded_at", *from_text).withColumn("day", exact_date("day"))
    messages = read_table(spark, data_dir, "feed_messages", ["payload", "produced_at"]).withColumn("line", decode_utf8("payload"))
    messages = messages.select("produced_at", *from_text).withColumn("day", exact_date("day"))
    store = read_table(spark, data_dir, "store_rows", ["site", "kind", "status", "reading_day", "version_at", "deleted"]).where("not deleted")
    every = reports(lines, "export", "loaded_at", F.col("line_no"))
    every = every.unionByName(reports(messages, "feed", "produced_at", F.lit(0)))
    every = every.unionByName(reports(store.withColumnRenamed("reading_day", "day"), "store", "version_at", F.lit(0)))
    latest_first = [-F.unix_date("day"), -F.col("at"), -F.col("line_no")]
    report = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(latest_first)], "status", "source", "day", "reported_at")
    board = every.dropna(subset=names).groupBy("site", "kind").agg(F.min(report).alias("r"))
    board = board.select("site", "kind", "r.status", "r.day", "r.reported_at", "r.source")
    return saved(board, output_folder(spark, out_dir, "latest_status"))
