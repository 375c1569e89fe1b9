"""Jobs over exported record lines: filter, split, count, sample, and their reports.

Lines are parsed under a layout from ``field_lists``; fields are the pieces
between ASCII commas, trailing empty pieces dropped, and missing fields are
NULL. Only the fields a job needs are extracted.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.labels import key_label
from linetally.functions.split import split_fields
from linetally.operators.counts import count_by, count_by_label
from linetally.operators.first import any_per_key, first_per_key, random_per_key
from linetally.operators.ranking import number_rows
from linetally.operators.records import drop_matching, keep_matching, parse_records, split_matching, with_key_label
from linetally.plans.common import FILE_ORDER, RECORD_COLUMNS, REC7, computed_once, layout, output_folder, record_lines
from linetally.sinks.text import count_line, write_lines, write_tagged

FAILED_PUMPS = {"status": "fail", "kind": "pump"}


def parsed_lines(
    spark: SparkSession, data_dir: str, fields: Sequence[str], layout_name: str = REC7, extra: Sequence[str] = ()
) -> DataFrame:
    """record_lines with the chosen layout fields; unknown fields fail before any row is read."""
    lay = layout(spark, data_dir, layout_name)
    lines = record_lines(spark, data_dir, [*RECORD_COLUMNS, *extra])
    return parse_records(lines, lay, fields=list(dict.fromkeys(fields)), keep=[*RECORD_COLUMNS, *extra])


def exact_date(text: str) -> Column:
    """The date a text gives as ``yyyy-MM-dd`` with nothing around it, else NULL."""
    return F.when(F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(F.col(text), "yyyy-MM-dd"))


def record_keep_job(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str | None] = FAILED_PUMPS,
    layout_name: str = REC7,
    out_dir: str | None = None,
) -> DataFrame:
    """Keep the lines whose fields equal every condition value and write them as text."""
    parsed = parsed_lines(spark, data_dir, list(conditions), layout_name)
    kept = computed_once(keep_matching(parsed, conditions).select(*RECORD_COLUMNS))
    write_lines(kept, output_folder(spark, out_dir, "record_keep_job"), "value")
    return kept


def record_drop_job(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str | None] = FAILED_PUMPS,
    layout_name: str = REC7,
    out_dir: str | None = None,
) -> DataFrame:
    """Remove the lines on which every condition holds and write the rest as text."""
    parsed = parsed_lines(spark, data_dir, list(conditions), layout_name)
    rest = computed_once(drop_matching(parsed, conditions).select(*RECORD_COLUMNS))
    write_lines(rest, output_folder(spark, out_dir, "record_drop_job"), "value")
    return rest


def record_split_job(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str | None] = {"site": "s0042", "status": "warn"},
    layout_name: str = REC7,
    out_dir: str | None = None,
) -> DataFrame:
    """Route every line to a matching or a non-matching folder, in one pass.

    Both folders come out of one write partitioned by the outcome:
    ``<out>/output=matched`` and ``<out>/output=unmatched``.
    """
    parsed = parsed_lines(spark, data_dir, list(conditions), layout_name)
    routed = computed_once(split_matching(parsed, conditions).select(*RECORD_COLUMNS, "matched"))
    tagged = routed.select(
        F.when(F.col("matched"), F.lit("matched")).otherwise(F.lit("unmatched")).alias("output"),
        F.col("value").alias("line"),
    )
    write_tagged(tagged, output_folder(spark, out_dir, "record_split_job"), tag="output")
    return routed


def record_counts(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines per key with the key's ``name:value `` label."""
    counts = count_by(parsed, keys)
    return counts.select(*keys, key_label([(k, F.col(k)) for k in keys]).alias("label"), "n")


def record_count_job(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("site", "status"),
    layout_name: str = REC7,
    out_dir: str | None = None,
) -> DataFrame:
    """Count lines per key and write one ``<label> : <n>`` line per key."""
    parsed = parsed_lines(spark, data_dir, keys, layout_name)
    counts = computed_once(record_counts(parsed, list(keys)))
    write_lines(counts, output_folder(spark, out_dir, "record_count_job"), count_line("label", "n"))
    return counts


def record_sample_job(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("kind", "status"),
    layout_name: str = REC7,
    out_dir: str | None = None,
) -> DataFrame:
    """Pick the first line in file order of every key and write the picked lines."""
    parsed = parsed_lines(spark, data_dir, keys, layout_name)
    firsts = computed_once(first_per_key(parsed, list(keys), FILE_ORDER, ["value"]))
    write_lines(firsts, output_folder(spark, out_dir, "record_sample_job"), "value")
    return firsts


def record_operator_demo_job(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str | None] = {"region": "north", "status": "fail"},
    keys: Sequence[str] = ("site", "level"),
    layout_name: str = REC7,
    out_dir: str | None = None,
) -> DataFrame:
    """One read of the lines feeding four tagged outputs: all, kept, count and first.

    The lines are read and parsed once into a Parquet table in the shared
    folder. The counts and first lines are computed from that table once; all
    and kept lines are read from it as they are. One job writes each tag to
    its own folder ``<out>/lines/tag=<tag>``.
    """
    out = output_folder(spark, out_dir, "record_operator_demo_job")
    parsed = parsed_lines(spark, data_dir, [*conditions, *keys], layout_name)
    stage = f"{out}/_parsed"
    parsed.select(*RECORD_COLUMNS, *dict.fromkeys([*conditions, *keys])).write.mode("errorifexists").parquet(stage)
    staged = spark.read.parquet(stage)
    every = staged.select(F.lit("all").alias("tag"), F.col("value").alias("line"))
    kept = keep_matching(staged, conditions).select(F.lit("kept").alias("tag"), F.col("value").alias("line"))
    labelled = count_by_label(staged, list(keys))
    counts = labelled.select(F.lit("count").alias("tag"), count_line("label", "n").alias("line"))
    firsts = first_per_key(staged, list(keys), FILE_ORDER, ["value"]).select(F.lit("first").alias("tag"), F.col("value").alias("line"))
    tagged = every.unionByName(kept).unionByName(computed_once(counts.unionByName(firsts)))
    write_tagged(tagged, f"{out}/lines")
    return tagged


def record_validation_quarantine(
    spark: SparkSession,
    data_dir: str,
    layout_name: str = REC7,
    out_dir: str | None = None,
) -> DataFrame:
    """Tag lines that are NULL or shorter than the layout, and route them apart.

    One write partitioned by ``route`` gives ``<out>/route=clean`` and
    ``<out>/route=quarantine``; the quarantined rows keep their reason.
    """
    width = len(layout(spark, data_dir, layout_name).fields)
    lines = record_lines(spark, data_dir)
    reason = F.when(F.col("value").isNull(), F.lit("null_line")).when(F.size(split_fields("value")) < width, F.lit("short"))
    checked = lines.withColumn("reason", reason)
    routed = checked.withColumn("route", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    out = output_folder(spark, out_dir, "record_validation_quarantine")
    routed.write.mode("errorifexists").partitionBy("route").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select(*checked.columns)


def parse_records_lenient(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Every line parsed into the layout's fields, missing fields NULL."""
    lay = layout(spark, data_dir, layout_name)
    return parse_records(record_lines(spark, data_dir), lay, keep=["file_name", "line_no"])


def parse_records_strict(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Every line parsed into the layout's fields; a short or NULL line fails the job."""
    lay = layout(spark, data_dir, layout_name)
    return parse_records(record_lines(spark, data_dir), lay, keep=["file_name", "line_no"], strict=True)


def record_key_labels(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("site", "status"), layout_name: str = REC7) -> DataFrame:
    """Each line with the ``name:value `` label of its key fields."""
    parsed = parsed_lines(spark, data_dir, keys, layout_name)
    return with_key_label(parsed, list(keys)).select("file_name", "line_no", "key_label")


def count_by_label_merged(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("kind", "note"), layout_name: str = REC7) -> DataFrame:
    """Lines per label text; keys whose labels coincide are counted together."""
    parsed = parsed_lines(spark, data_dir, keys, layout_name)
    return count_by_label(parsed, list(keys))


def first_record_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of the whole input in file order (no key fields)."""
    return first_per_key(record_lines(spark, data_dir), [], FILE_ORDER, ["value"])


def any_record_per_key(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("site", "status"), layout_name: str = REC7) -> DataFrame:
    """Some line of every key, whichever the aggregation keeps."""
    parsed = parsed_lines(spark, data_dir, keys, layout_name)
    return any_per_key(parsed, list(keys), RECORD_COLUMNS)


def random_record_per_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("site",), seed: int = 42, layout_name: str = REC7
) -> DataFrame:
    """One line of every key drawn at random with the given seed."""
    parsed = parsed_lines(spark, data_dir, keys, layout_name)
    return random_per_key(parsed, list(keys), seed, RECORD_COLUMNS)


def kind_counts_ranked(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Lines per kind, ranked from most to least frequent, ties by kind with NULL last."""
    parsed = parsed_lines(spark, data_dir, ["kind"], layout_name)
    counts = count_by(parsed, ["kind"])
    ranked = number_rows(counts, [F.col("n").desc(), F.col("kind").asc_nulls_last()], out="rank_no", start=1)
    return ranked.select("kind", "n", F.col("rank_no").cast("int").alias("rank_no"))


def filtered_site_counts(
    spark: SparkSession, data_dir: str, conditions: Mapping[str, str | None] = {"status": "fail"}, layout_name: str = REC7
) -> DataFrame:
    """Keep the matching lines, then count them per site."""
    parsed = parsed_lines(spark, data_dir, [*conditions, "site"], layout_name)
    return count_by(keep_matching(parsed, conditions), ["site"])


def first_record_with_group_size(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("site", "kind"), layout_name: str = REC7) -> DataFrame:
    """For every key, its line count and its first line in file order, in one aggregation."""
    parsed = parsed_lines(spark, data_dir, keys, layout_name)
    first = F.min(F.struct(*[F.col(c) for c in RECORD_COLUMNS])).alias("_first")
    grouped = parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), first)
    return grouped.select(*keys, "n", *[F.col(f"_first.{c}").alias(c) for c in RECORD_COLUMNS])


def field_value_profile(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Lines per distinct value of every layout field.

    Each line is unfolded into one (field, value) row per field and counted in
    one aggregation, so the input is read once for all fields.
    """
    lay = layout(spark, data_dir, layout_name)
    pieces = record_lines(spark, data_dir, ["value"]).select(split_fields("value").alias("_p"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field_name"), F.get("_p", i).alias("field_value")) for i, f in enumerate(lay.fields)])
    unfolded = pieces.select(F.inline(pairs))
    return count_by(unfolded, ["field_name", "field_value"])


def field_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per number of comma-separated fields; NULL lines have a NULL count."""
    counted = record_lines(spark, data_dir, ["value"]).select(F.size(split_fields("value")).alias("n_fields"))
    counted = counted.select(F.when(F.col("n_fields") >= 0, F.col("n_fields")).cast("int").alias("n_fields"))
    return count_by(counted, ["n_fields"])


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts held by two or more rows, with their rows and distinct positions."""
    lines = record_lines(spark, data_dir).filter(F.col("value").isNotNull())
    per_position = lines.groupBy("value", "file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    report = per_position.groupBy("value").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
    )
    return report.filter(F.col("n_rows") >= 2)


def lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: load time, rows read, distinct line numbers and the highest one."""
    lines = record_lines(spark, data_dir, ["file_name", "line_no", "loaded_at"])
    per_line = lines.groupBy("file_name", "line_no").agg(F.min("loaded_at").alias("_loaded"), F.count(F.lit(1)).alias("_rows"))
    return per_line.groupBy("file_name").agg(
        F.min("_loaded").alias("loaded_at"),
        F.sum("_rows").alias("n_rows"),
        F.count("line_no").alias("n_lines"),
        F.max("line_no").alias("max_line_no"),
    )


def top_sites_per_kind(spark: SparkSession, data_dir: str, k: int = 3, layout_name: str = REC7) -> DataFrame:
    """For every kind, the ``k`` sites with the most lines, ties by site with NULL last.

    Lines are counted per (kind, site) first, so the ranking window sees one
    row per site of a kind, never the lines themselves; Spark limits each
    kind to ``k`` candidates per partition before the shuffle.
    """
    parsed = parsed_lines(spark, data_dir, ["kind", "site"], layout_name)
    counts = count_by(parsed, ["kind", "site"])
    order = Window.partitionBy("kind").orderBy(F.col("n").desc(), F.col("site").asc_nulls_last())
    ranked = counts.withColumn("rank_no", F.row_number().over(order)).filter(F.col("rank_no") <= k)
    return ranked.select("kind", "rank_no", "site", "n")


def stale_readings_per_site(spark: SparkSession, data_dir: str, days: int = 7, layout_name: str = REC7) -> DataFrame:
    """Per site, how many lines report a reading day more than ``days`` days before their file was loaded.

    The reading day is the ``day`` field when it is exactly a ``yyyy-MM-dd``
    date, with no spaces; lines whose day is not count as lines but not as
    stale. ``max_lag_days`` is
    the largest gap between load date and reading day among the site's lines.
    """
    parsed = parsed_lines(spark, data_dir, ["site", "day"], layout_name, extra=["loaded_at"])
    lag = F.datediff(F.to_date("loaded_at"), exact_date("day"))
    return parsed.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lag > days).alias("n_stale"),
        F.max(lag).alias("max_lag_days"),
    )


def site_failure_trend(spark: SparkSession, data_dir: str, layout_name: str = REC7) -> DataFrame:
    """Per site and reading day, its lines, its failed lines and the failed share of the seven days up to it.

    Shows which sites get worse. The moving share is taken over one row per site and day. Lines
    without a real reading day are left out, and redelivered lines count once.
    """
    parsed = parsed_lines(spark, data_dir, ["site", "day", "status"], layout_name).distinct()
    dated = parsed.withColumn("day", exact_date("day")).where("day is not null")
    daily = dated.groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("status") == "fail").alias("n_failed"))
    week = Window.partitionBy("site").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("failed_share_7d", F.sum("n_failed").over(week) / F.sum("n_lines").over(week))


def record_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair dirty lines into a typed table of readings, and set aside those beyond repair.

    Full-width commas become separators, fields lose surrounding blanks, codes are lower-cased and
    the note keeps its commas. One write gives ``<out>/route=readings`` and, with the line as it
    was and a reason, ``<out>/route=quarantine``. Returns the readings.
    """
    names = ["region", "site", "kind", "status", "day", "level", "note"]
    text = F.regexp_replace(F.regexp_replace("value", "^\ufeff", ""), "\uff0c", ",")
    pieces = record_lines(spark, data_dir).distinct().withColumn("_p", F.split(text, ",", len(names)))
    fields = {name: F.btrim(F.get("_p", F.lit(i)), F.lit(" \t\r")) for i, name in enumerate(names)}
    for name in names[:4]:
        fields[name] = F.translate(fields[name], string.ascii_uppercase, string.ascii_lowercase)
    parsed = pieces.select(*RECORD_COLUMNS, F.size("_p").alias("_n"), *[c.alias(name) for name, c in fields.items()])
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_line"))
        .when(F.col("_n") < len(names), F.lit("short"))
        .when(exact_date("day").isNull(), F.lit("bad_day"))
        .when(~F.col("level").rlike(r"^[0-9]?\z"), F.lit("bad_level"))
    )
    checked = parsed.withColumn("reason", reason).withColumn("day", exact_date("day")).withColumn("level", F.expr("try_cast(level as int)"))
    good = F.col("reason").isNull()
    routed = checked.select(
        "file_name",
        "line_no",
        *[F.when(good, F.col(name)).alias(name) for name in names],
        F.when(~good, F.col("value")).alias("value"),
        "reason",
        F.when(good, F.lit("readings")).otherwise(F.lit("quarantine")).alias("route"),
    )
    out = output_folder(spark, out_dir, "record_repair_job")
    routed.write.mode("errorifexists").partitionBy("route").parquet(out)
    table = spark.read.schema(routed.schema).parquet(out)
    return table.where("route = 'readings'").select("file_name", "line_no", *names)
