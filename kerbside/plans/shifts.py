"""Shift report jobs: versions, quarantine and service measures per site.

A report can be filed again under the same id.  The current version of a
report is the one with the latest filing time R; a version whose R does not
parse loses to any that does, and remaining ties go to the row greatest
column by column.  Analyses of shifts use the current versions whose start
resolved, with the site taken as the trimmed, lower-cased location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.text import site_key
from kerbside.functions.times import latest_at_or_before, parse_clock_seconds, seconds_between
from kerbside.operators.columns import preview
from kerbside.operators.relational import attach_by_key, latest_by_key
from kerbside.plans.common import current_table, default_target, report_filed_at
from kerbside.plans.loads import SHIFT_MEASURES_SQL, shift_measures
from kerbside.plans.patients import histogram_sql
from kerbside.sources.extracts import SHIFT_REPORTS, read_extract
from kerbside.sources.targets import Target, write_table
from kerbside.streaming.sinks import KeyedTable

#: Published tables of current versions and of rejected reports.
CURRENT_TABLE, QUARANTINE_TABLE = "SHIFT_REPORT_CURRENT", "SHIFT_REPORT_QUARANTINE"

#: Service measures summed per site and period.
SERVICE_MEASURES = (
    "nursing_consult", "medical_consult", "nurse_practitioner_consult", "allied_health", "mental_health",
    "health_education", "medical_education", "referrals", "services", "patient_conversation",
    "service_conversation", "substance_conversation", "suicide_conversation", "turned_away",
)
#: Every numeric measure of a report, staffing and rating included.
REPORT_MEASURES = ("staff", "volunteers") + SERVICE_MEASURES + ("rating",)


def version_order() -> list[Column]:
    """Order of report versions: a parsed filing time first, then the later one."""
    r = report_filed_at()
    return [r.isNotNull(), r]


def latest_versions(resolved: DataFrame) -> DataFrame:
    """The current version of every report id (``resolved`` has the resolved-time columns)."""
    return latest_by_key(resolved, "shift_report_id", version_order())


def latest_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every report in an extract, with resolved times."""
    return latest_versions(shift_measures(spark, source_dir))


def shift_report_latest(spark: SparkSession, source_dir: str, table: KeyedTable | None = None) -> DataFrame:
    """Merge shift reports, with resolved times, into the table of current versions by report id; return the table.

    Only a later filing replaces a stored version, so deliveries may come in any order and more than once.
    """
    table = table or current_table(spark, source_dir, CURRENT_TABLE, "shift_report_id")
    return table.upsert(latest_reports(spark, source_dir), latest_versions)


def current_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions whose start resolved, with ``site`` added."""
    return (latest_reports(spark, source_dir)
            .where(F.col("start_time_converted").isNotNull())
            .withColumn("site", site_key("location")))


def shift_measures_reference_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The self-join form of the shift load: times attached by an inner join on report id.

    Every ordered pair of rows sharing an id gives a row, so an id on k rows
    gives k*k rows and NULL ids give none.
    """
    resolved = shift_measures(spark, source_dir)
    left = resolved.drop("start_time_converted", "end_time_converted")
    right = resolved.select("shift_report_id", "start_time_converted", "end_time_converted")
    return attach_by_key(left, right, "shift_report_id")


def shift_report_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` resolved reports by id, then report date (NULL first), then date text."""
    return preview(shift_measures(spark, source_dir), n, order_by=[
        F.col("shift_report_id").asc(), F.col("shift_report_date_converted").asc_nulls_first(),
        F.col("shift_report_date").asc()])


def report_quarantine(raw: DataFrame) -> DataFrame:
    """Reports with a NULL id, unparsable times or a superseded version, with every reason.

    The kept version of each id is found by an aggregation; rows are then
    compared with it.  Of ``k`` identical copies of the kept row, one stays
    current and ``k - 1`` are superseded; copies are counted, not ranked, so
    a heavily re-filed id never lands whole in one task.
    """
    cols = raw.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    kept = latest_by_key(raw, "shift_report_id", version_order()).select(
        "shift_report_id", F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_kept"))
    with_id = raw.where(F.col("shift_report_id").isNotNull()).withColumn("_row", row)
    joined = with_id.join(kept, "shift_report_id").withColumn("_same", F.col("_row") == F.col("_kept"))
    others = joined.where(~F.col("_same")).select(*cols, F.lit(True).alias("_superseded"))
    copies = joined.where(F.col("_same")).groupBy("shift_report_id").agg(F.count(F.lit(1)).alias("_k"))
    current = (kept.join(copies, "shift_report_id")
                   .select("_kept.*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy"))
                   .select(*cols, (F.col("_copy") > 1).alias("_superseded")))
    no_id = raw.where(F.col("shift_report_id").isNull()).select(*cols, F.lit(False).alias("_superseded"))
    rows = no_id.unionByName(others).unionByName(current)
    checks = [
        ("null_id", F.col("shift_report_id").isNull()),
        ("bad_report_date", report_filed_at().isNull()),
        ("bad_start_time", parse_clock_seconds("start_time").isNull()),
        ("bad_end_time", parse_clock_seconds("end_time").isNull()),
        ("superseded", F.col("_superseded")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return (rows.select("shift_report_id", "shift_report_date", "location", reasons.alias("reasons"))
                .where(F.size("reasons") > 0))


def shift_report_quarantine(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish report rows with a missing id, unparsable times or an out-of-date version; return the written table."""
    target = target or default_target(spark, source_dir)
    write_table(report_quarantine(read_extract(spark, source_dir, SHIFT_REPORTS)), target, QUARANTINE_TABLE)
    return target.read(spark, QUARANTINE_TABLE)


def shift_report_date_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved reports per calendar month of their report date (NULL dates form one row)."""
    from kerbside.operators.profiling import date_counts
    return date_counts(shift_measures(spark, source_dir), "shift_report_date_converted", "month")


def _month(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def turned_away_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shifts and people turned away per site and month, with the change from the previous month on record."""
    monthly = (current_shifts(spark, source_dir)
               .groupBy("site", _month("start_time_converted").alias("period"))
               .agg(F.count(F.lit(1)).alias("n_shifts"), F.sum("turned_away").cast("long").alias("turned_away")))
    prev = F.lag("turned_away").over(Window.partitionBy("site").orderBy("period"))
    return (monthly.withColumn("prev_turned_away", prev)
                   .withColumn("change", F.col("turned_away") - F.col("prev_turned_away")))


def site_turned_away_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites ranked by people turned away, with shift counts and the mean per reporting shift.

    The ranking window runs over the per-site totals, one row per site.
    """
    per_site = (current_shifts(spark, source_dir).groupBy("site").agg(
        F.count(F.lit(1)).alias("n_shifts"),
        F.coalesce(F.sum("turned_away"), F.lit(0)).cast("long").alias("turned_away"),
        F.avg("turned_away").alias("per_shift")))
    rank = F.row_number().over(Window.orderBy(F.col("turned_away").desc(), F.col("site").asc_nulls_last()))
    return per_site.select(rank.alias("rank"), "site", "n_shifts", "turned_away", "per_shift")


def shift_measure_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and month: shifts, the total of every service measure and the mean rating."""
    return (current_shifts(spark, source_dir)
            .groupBy("site", _month("start_time_converted").alias("period"))
            .agg(F.count(F.lit(1)).alias("n_shifts"),
                 *[F.sum(m).cast("long").alias(m) for m in SERVICE_MEASURES],
                 F.avg("rating").alias("mean_rating")))


def shift_duration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site: shifts resolving to inverted, zero-length and overnight intervals, and the mean length."""
    s, e = F.col("start_time_converted"), F.col("end_time_converted")
    hours = seconds_between(s, e) / 3600.0
    return (current_shifts(spark, source_dir).where(e.isNotNull()).groupBy("site").agg(
        F.count(F.lit(1)).alias("n_shifts"),
        F.count_if(e < s).alias("n_inverted"),
        F.count_if(e == s).alias("n_zero"),
        F.count_if((e > s) & (F.to_date(e) > F.to_date(s))).alias("n_overnight"),
        F.avg(F.when(e > s, hours)).alias("mean_hours")))


def turned_away_by_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shifts and people turned away by staff and volunteer numbers."""
    ta = F.col("turned_away")
    return (current_shifts(spark, source_dir).groupBy("staff", "volunteers").agg(
        F.count(F.lit(1)).alias("n_shifts"),
        F.sum(ta).cast("long").alias("turned_away"),
        F.avg(ta).alias("mean_turned_away"),
        F.try_divide(F.count_if(ta > 0), F.count(ta)).cast("double").alias("share_any")))


def shift_filing_delay_summary(spark: SparkSession, source_dir: str, early_hours: int = 3) -> DataFrame:
    """Per site: reports filed before, during and after the shift, and the median delay after it.

    A report names clock times but no day, and may be filed up to
    ``early_hours`` before its shift.  So the shift starts at the latest
    occurrence of its start time up to that long after filing, and ends at the
    next occurrence of its end time.  Shifts with equal times are left out.
    """
    from kerbside.operators.profiling import exact_quantiles
    r, s, e = F.col("_r"), F.col("_s"), F.col("_e")
    opens, closes = parse_clock_seconds("start_time"), parse_clock_seconds("end_time")
    latest_start = latest_at_or_before(F.timestamp_add("HOUR", F.lit(early_hours), r), opens)
    shifts = (latest_reports(spark, source_dir)
              .select(site_key("location").alias("site"), report_filed_at().alias("_r"), "start_time", "end_time")
              .withColumns({"_s": latest_start, "_length": F.pmod(closes - opens, F.lit(86400))})
              .withColumn("_e", F.timestamp_add("SECOND", F.col("_length"), s))
              .where(e.isNotNull() & (F.col("_length") > 0)))
    counts = shifts.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(r < s).alias("n_before"),
        F.count_if((r >= s) & (r < e)).alias("n_during"),
        F.count_if(r >= e).alias("n_after"))
    delays = shifts.where(r >= e).select("site", (seconds_between(e, r) / 3600.0).alias("delay"))
    medians = exact_quantiles(delays, ["site"], "delay", (0.5,)).select(
        F.col("site").alias("_site"), F.col("q0").alias("median_delay_hours"))
    return (counts.join(medians, F.col("site").eqNullSafe(F.col("_site")), "left")
                  .select("site", "n_reports", "n_before", "n_during", "n_after", "median_delay_hours"))


def comment_words(reports: DataFrame) -> DataFrame:
    """Per word of ``comments``: comments that hold it, those of shifts that turned people away, and their lift.

    A word is a longest run of letters, combining marks and digits of any
    script, in small letters, and counts once a comment.  ``lift`` compares the
    word's share of comments with people turned away to that of all comments.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("comments", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower))
    told = (reports.where(F.col("turned_away").isNotNull())
                   .select((F.col("turned_away") > 0).alias("_away"), words.alias("_words")).where(F.size("_words") > 0))
    share = told.agg((F.count_if("_away") / F.count(F.lit(1))).alias("_share"))
    counts = told.select("_away", F.explode("_words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_comments"), F.count_if("_away").alias("n_turned_away"))
    lift = F.try_divide(F.col("n_turned_away") / F.col("n_comments"), F.col("_share"))
    return counts.crossJoin(F.broadcast(share)).select("word", "n_comments", "n_turned_away", lift.alias("lift"))


def turned_away_comment_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of shift comments, and how much more often they are used when people were turned away."""
    return comment_words(latest_reports(spark, source_dir))


def shift_measure_histogram(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins for each shift measure, over all reports as filed."""
    from kerbside.operators.profiling import histogram
    return histogram(read_extract(spark, source_dir, SHIFT_REPORTS), REPORT_MEASURES, bins)


def shift_measure_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of turned away and consults per site."""
    from kerbside.operators.profiling import grouped_quantiles_approx
    return grouped_quantiles_approx(current_shifts_all(spark, source_dir), ["site"],
                                    ["turned_away", "nursing_consult", "medical_consult", "patient_conversation"])


def current_shifts_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions of every report, resolved or not, with ``site`` added."""
    return latest_reports(spark, source_dir).withColumn("site", site_key("location"))



def shift_refiling_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-filed reports: versions, first and latest filing times, and the measures that changed.

    One aggregation per id takes the earliest and the current version (by
    the version order of :func:`version_order`), so a heavily re-filed id is
    reduced map-side.  ``changed_measures`` lists, in report order, the
    measures whose value differs between the two (NULL and a value differ).
    """
    resolved = shift_measures(spark, source_dir)
    order = version_order()
    version = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(c) for c in resolved.columns])
    per_id = resolved.groupBy("shift_report_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(version).alias("_first"), F.max(version).alias("_last"))
    changed = F.filter(F.array(*[F.when(~F.col(f"_first.{m}").eqNullSafe(F.col(f"_last.{m}")), F.lit(m))
                                 for m in REPORT_MEASURES]), lambda x: x.isNotNull())
    return (per_id.where(F.col("n_versions") > 1)
                  .select("shift_report_id", "n_versions",
                          F.col("_first.shift_report_date").alias("first_filed"),
                          F.col("_last.shift_report_date").alias("latest_filed"),
                          changed.alias("changed_measures")))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

#: Filing time R of a report, strictly parsed.
REPORT_TS_SQL = (r"CASE WHEN regexp_full_match(shift_report_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]') "
                 r"THEN try_strptime(shift_report_date, '%d/%m/%Y %I:%M:%S %p') END")

_VERSION_COLUMNS = (
    "shift_report_date", "start_time", "end_time", "location", "staff", "volunteers", "nursing_consult",
    "medical_consult", "nurse_practitioner_consult", "allied_health", "mental_health", "health_education",
    "medical_education", "referrals", "services", "patient_conversation", "service_conversation",
    "substance_conversation", "suicide_conversation", "turned_away", "rating", "comments",
)


def _version_order_sql(latest_first: bool = True) -> str:
    """Report versions ordered as the latest-filing rule ranks them, latest or earliest first."""
    flag, direction = ("DESC", "DESC NULLS LAST") if latest_first else ("ASC", "ASC NULLS FIRST")
    return (f"({REPORT_TS_SQL}) IS NOT NULL {flag}, ({REPORT_TS_SQL}) {direction}, "
            + ", ".join(f"{c} {direction}" for c in _VERSION_COLUMNS))


#: Version order: parsed R first, later R first, then every column, greatest first with NULL lowest.
VERSION_ORDER_SQL = _version_order_sql()

#: Current version of every report id.
SHIFT_REPORT_LATEST_SQL = f"""
WITH resolved AS ({SHIFT_MEASURES_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY shift_report_id ORDER BY {VERSION_ORDER_SQL}) AS _rn FROM resolved)
SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1
"""

_CURRENT_SQL = f"""
WITH latest AS ({SHIFT_REPORT_LATEST_SQL}),
cur AS (SELECT *, lower(trim(location)) AS site FROM latest WHERE start_time_converted IS NOT NULL)
"""

#: Shifts and people turned away per site and month, with the previous recorded month.
TURNED_AWAY_TREND_SQL = _CURRENT_SQL + """,
m AS (SELECT site, CAST(date_trunc('month', start_time_converted) AS DATE) AS period, count(*) AS n_shifts,
             CAST(sum(turned_away) AS BIGINT) AS turned_away
      FROM cur GROUP BY ALL)
SELECT site, period, n_shifts, turned_away,
       lag(turned_away) OVER (PARTITION BY site ORDER BY period) AS prev_turned_away,
       turned_away - lag(turned_away) OVER (PARTITION BY site ORDER BY period) AS change
FROM m
"""

#: Sites ranked by people turned away.
SITE_TURNED_AWAY_RANKING_SQL = _CURRENT_SQL + """,
s AS (SELECT site, count(*) AS n_shifts, CAST(coalesce(sum(turned_away), 0) AS BIGINT) AS turned_away,
             avg(turned_away) AS per_shift FROM cur GROUP BY site)
SELECT CAST(row_number() OVER (ORDER BY turned_away DESC, site ASC NULLS LAST) AS INTEGER) AS rank,
       site, n_shifts, turned_away, per_shift
FROM s
"""

#: Shift count, measure totals and mean rating per site and month.
SHIFT_MEASURE_TOTALS_SQL = _CURRENT_SQL + """
SELECT site, CAST(date_trunc('month', start_time_converted) AS DATE) AS period, count(*) AS n_shifts,
  CAST(sum(nursing_consult) AS BIGINT) AS nursing_consult, CAST(sum(medical_consult) AS BIGINT) AS medical_consult,
  CAST(sum(nurse_practitioner_consult) AS BIGINT) AS nurse_practitioner_consult,
  CAST(sum(allied_health) AS BIGINT) AS allied_health, CAST(sum(mental_health) AS BIGINT) AS mental_health,
  CAST(sum(health_education) AS BIGINT) AS health_education,
  CAST(sum(medical_education) AS BIGINT) AS medical_education, CAST(sum(referrals) AS BIGINT) AS referrals,
  CAST(sum(services) AS BIGINT) AS services, CAST(sum(patient_conversation) AS BIGINT) AS patient_conversation,
  CAST(sum(service_conversation) AS BIGINT) AS service_conversation,
  CAST(sum(substance_conversation) AS BIGINT) AS substance_conversation,
  CAST(sum(suicide_conversation) AS BIGINT) AS suicide_conversation,
  CAST(sum(turned_away) AS BIGINT) AS turned_away, avg(rating) AS mean_rating
FROM cur GROUP BY ALL
"""

#: Inverted, zero-length and overnight shifts per site, and the mean length.
SHIFT_DURATION_SUMMARY_SQL = _CURRENT_SQL + """
SELECT site, count(*) AS n_shifts,
  count(*) FILTER (WHERE end_time_converted < start_time_converted) AS n_inverted,
  count(*) FILTER (WHERE end_time_converted = start_time_converted) AS n_zero,
  count(*) FILTER (WHERE end_time_converted > start_time_converted
                     AND CAST(end_time_converted AS DATE) > CAST(start_time_converted AS DATE)) AS n_overnight,
  avg(CASE WHEN end_time_converted > start_time_converted
           THEN epoch(end_time_converted - start_time_converted) / 3600.0 END) AS mean_hours
FROM cur WHERE end_time_converted IS NOT NULL GROUP BY site
"""

#: Shifts and people turned away by staff and volunteer numbers.
TURNED_AWAY_BY_STAFFING_SQL = _CURRENT_SQL + """
SELECT staff, volunteers, count(*) AS n_shifts, CAST(sum(turned_away) AS BIGINT) AS turned_away,
       avg(turned_away) AS mean_turned_away,
       CASE WHEN count(turned_away) > 0
            THEN count(*) FILTER (WHERE turned_away > 0) / count(turned_away) END AS share_any
FROM cur GROUP BY ALL
"""

#: Reports filed before, during and after the shift per site, and the median delay after it.
SHIFT_FILING_DELAY_SUMMARY_SQL = rf"""
WITH latest AS ({SHIFT_REPORT_LATEST_SQL}),
t AS (SELECT lower(trim(location)) AS site, {REPORT_TS_SQL} AS r,
             CASE WHEN regexp_full_match(start_time, '30/12/1899 \d{{1,2}}:\d{{2}}:\d{{2}} [AaPp][Mm]')
                  THEN CAST(try_strptime(substr(start_time, 12), '%I:%M:%S %p') AS TIME) END AS opens,
             CASE WHEN regexp_full_match(end_time, '30/12/1899 \d{{1,2}}:\d{{2}}:\d{{2}} [AaPp][Mm]')
                  THEN CAST(try_strptime(substr(end_time, 12), '%I:%M:%S %p') AS TIME) END AS closes
      FROM latest),
d AS (SELECT *, (SELECT max(day + opens) FROM (VALUES (CAST(r AS DATE)), (CAST(r AS DATE) - 1), (CAST(r AS DATE) + 1)) v(day)
                 WHERE day + opens <= r + INTERVAL 3 HOUR) AS s
      FROM t WHERE r IS NOT NULL AND opens IS NOT NULL AND closes IS NOT NULL AND opens <> closes),
e AS (SELECT *, CASE WHEN closes > opens THEN CAST(s AS DATE) + closes ELSE CAST(s AS DATE) + 1 + closes END AS e FROM d)
SELECT site, count(*) AS n_reports, count(*) FILTER (WHERE r < s) AS n_before,
       count(*) FILTER (WHERE r >= s AND r < e) AS n_during, count(*) FILTER (WHERE r >= e) AS n_after,
       median(CASE WHEN r >= e THEN epoch(r - e) / 3600.0 END) AS median_delay_hours
FROM e GROUP BY site
"""

#: Comments with and without people turned away, per word.
TURNED_AWAY_COMMENT_WORDS_SQL = rf"""
WITH latest AS ({SHIFT_REPORT_LATEST_SQL}),
c AS (SELECT turned_away > 0 AS away,
             list_distinct(regexp_extract_all(lower(comments), '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS words
      FROM latest WHERE turned_away IS NOT NULL),
k AS (SELECT * FROM c WHERE len(words) > 0),
w AS (SELECT unnest(words) AS word, away FROM k)
SELECT word, count(*) AS n_comments, count(*) FILTER (WHERE away) AS n_turned_away,
       count(*) FILTER (WHERE away) / count(*) / (SELECT nullif(count(*) FILTER (WHERE away), 0) / count(*) FROM k) AS lift
FROM w GROUP BY word
"""

#: Resolved reports per month of the report date.
SHIFT_REPORT_DATE_DISTRIBUTION_SQL = f"""
WITH resolved AS ({SHIFT_MEASURES_SQL})
SELECT CAST(date_trunc('month', shift_report_date_converted) AS DATE) AS period, count(*) AS n
FROM resolved GROUP BY 1
"""

#: The first five resolved reports by id, report date (NULL first) and date text.
SHIFT_REPORT_PREVIEW_SQL = f"""
WITH resolved AS ({SHIFT_MEASURES_SQL})
SELECT * FROM resolved
ORDER BY shift_report_id, shift_report_date_converted NULLS FIRST, shift_report_date
LIMIT 5
"""

#: The self-join form: times of every row b attached to every row a with the same id.
SHIFT_MEASURES_REFERENCE_JOIN_SQL = f"""
WITH resolved AS ({SHIFT_MEASURES_SQL})
SELECT a.* EXCLUDE (start_time_converted, end_time_converted),
       b.start_time_converted, b.end_time_converted
FROM resolved a JOIN resolved b ON a.shift_report_id = b.shift_report_id
"""

#: Reports with a NULL id, unparsable times or a superseded version, with every reason.
SHIFT_REPORT_QUARANTINE_SQL = f"""
WITH ranked AS (
  SELECT *, CASE WHEN shift_report_id IS NOT NULL
                 THEN row_number() OVER (PARTITION BY shift_report_id ORDER BY {VERSION_ORDER_SQL}) END AS _rn
  FROM shift_reports),
r AS (
  SELECT shift_report_id, shift_report_date, location,
    list_filter([
      CASE WHEN shift_report_id IS NULL THEN 'null_id' END,
      CASE WHEN ({REPORT_TS_SQL}) IS NULL THEN 'bad_report_date' END,
      CASE WHEN NOT coalesce(regexp_full_match(start_time, '30/12/1899 \\d{{1,2}}:\\d{{2}}:\\d{{2}} [AaPp][Mm]'), false)
           THEN 'bad_start_time' END,
      CASE WHEN NOT coalesce(regexp_full_match(end_time, '30/12/1899 \\d{{1,2}}:\\d{{2}}:\\d{{2}} [AaPp][Mm]'), false)
           THEN 'bad_end_time' END,
      CASE WHEN _rn > 1 THEN 'superseded' END], lambda x: x IS NOT NULL) AS reasons
  FROM ranked)
SELECT * FROM r WHERE len(reasons) > 0
"""

#: Ten equal-width bins of each shift measure over all reports as filed.
SHIFT_MEASURE_HISTOGRAM_SQL = histogram_sql("shift_reports", REPORT_MEASURES)

#: Re-filed reports with the measures changed between the first and the current version.
SHIFT_REFILING_CHANGES_SQL = f"""
WITH resolved AS ({SHIFT_MEASURES_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY shift_report_id ORDER BY {VERSION_ORDER_SQL}) AS _last_rank,
                     row_number() OVER (PARTITION BY shift_report_id ORDER BY {_version_order_sql(False)}) AS _first_rank,
                     count(*) OVER (PARTITION BY shift_report_id) AS n_versions
           FROM resolved),
f AS (SELECT * FROM ranked WHERE _first_rank = 1 AND n_versions > 1),
l AS (SELECT * FROM ranked WHERE _last_rank = 1 AND n_versions > 1)
SELECT f.shift_report_id, f.n_versions, f.shift_report_date AS first_filed, l.shift_report_date AS latest_filed,
       list_filter([{", ".join(f"CASE WHEN f.{m} IS DISTINCT FROM l.{m} THEN '{m}' END" for m in REPORT_MEASURES)}],
                   lambda x: x IS NOT NULL) AS changed_measures
FROM f JOIN l USING (shift_report_id)
"""
