"""Service analyses joining shifts to observations.

An observation is captured by a shift when both have the same site and the
observation starts in ``[start, end)`` of the shift.  The join is an interval
join bucketed by hour (see :func:`kerbside.operators.intervals.interval_join`),
never a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import site_key
from kerbside.functions.times import seconds_between
from kerbside.operators.intervals import interval_join, merge_intervals, peak_overlap
from kerbside.plans.observations import OBSERVATION_CLEAN_SQL, episode_ctes_sql, clean_log, labelled_observations
from kerbside.plans.shifts import SHIFT_REPORT_LATEST_SQL, current_shifts
from kerbside.session import materialize


def _shift_side(shifts: DataFrame) -> DataFrame:
    return shifts.select(F.col("shift_report_id").alias("_sid"), F.col("site").alias("_ssite"),
                         F.col("start_time_converted").alias("_s"), F.col("end_time_converted").alias("_e"),
                         F.col("staff").alias("_staff"))


def captures(obs: DataFrame, shifts: DataFrame) -> DataFrame:
    """Pairs of an observation (with a site) and a shift at that site during which it started."""
    located = obs.withColumn("site", site_key("location")).where(F.col("site").isNotNull())
    return interval_join(located, _shift_side(shifts), [("site", "_ssite")], "start_ts", "_s", "_e")


def coverage(obs: DataFrame, shifts: DataFrame) -> DataFrame:
    counts = captures(obs, shifts).groupBy("_sid").agg(F.count(F.lit(1)).alias("n_observations"))
    return (shifts.join(counts, shifts["shift_report_id"] == counts["_sid"], "left")
                  .select("shift_report_id", "site", "start_time_converted", "end_time_converted",
                          F.coalesce(F.col("n_observations"), F.lit(0)).cast("long").alias("n_observations")))


def shift_capture_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every current shift, the observations captured at its site during it (0 if none)."""
    return coverage(clean_log(spark, source_dir), current_shifts(spark, source_dir))


def attribution(obs: DataFrame, shifts: DataFrame) -> DataFrame:
    """``id, site, start_ts, shift_report_id`` per located observation; the smallest containing shift."""
    located = obs.withColumn("site", site_key("location")).where(F.col("site").isNotNull())
    best = captures(obs, shifts).groupBy(F.col("id").alias("_oid")).agg(F.min("_sid").alias("shift_report_id"))
    return (located.join(best, located["id"] == best["_oid"], "left")
                   .select("id", "site", "start_ts", "shift_report_id"))


def observation_shift_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each located observation with the shift at its site during which it started.

    The cleaned log feeds both the capture join and the final list, so it is
    materialized once.
    """
    return attribution(materialize(clean_log(spark, source_dir)), current_shifts(spark, source_dir))


def depth_by_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes by site, start hour and the staff count of their shift: count, total and mean length.

    An episode's site is the most frequent site among its observations'
    attributed shifts (ties to the smaller shift id) and its shift is that
    site's smallest attributed shift.  Episodes with no attributed
    observation are left out.  Everything derives from one labelled
    observation plan; the shift's staff count travels with the capture join.
    """
    labelled = materialize(labelled_observations(clean_log(spark, source_dir)))
    shifts = current_shifts(spark, source_dir)
    ep_key = ["observer", "episode_start"]
    episodes = labelled.groupBy(*ep_key).agg(F.max("end_ts").alias("episode_end"))
    per_obs = (captures(labelled, shifts)
               .groupBy("id", *ep_key, "site")
               .agg(F.min(F.struct(F.col("_sid").alias("sid"), F.col("_staff").alias("staff"))).alias("_shift")))
    per_site = per_obs.groupBy(*ep_key, "site").agg(F.count(F.lit(1)).alias("_n"), F.min("_shift").alias("_shift"))
    chosen = per_site.groupBy(*ep_key).agg(
        F.max(F.struct(F.col("_n"), (-F.col("_shift.sid")).alias("_neg"), F.col("site"), F.col("_shift"))).alias("_b"))
    # Observations without an observer count as one observer's, so the join must match nulls.
    ends = episodes.select(F.col("observer").alias("_observer"), F.col("episode_start").alias("_start"), "episode_end")
    same = F.col("observer").eqNullSafe(F.col("_observer")) & (F.col("episode_start") == F.col("_start"))
    rows = chosen.join(ends, same).select(
        F.col("_b.site").alias("site"), F.hour("episode_start").alias("start_hour"),
        F.col("_b._shift.staff").alias("staff"),
        seconds_between(F.col("episode_start"), F.col("episode_end")).alias("el"))
    return rows.groupBy("site", "start_hour", "staff").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.sum("el").cast("long").alias("total_seconds"),
        F.avg("el").alias("mean_seconds"))


def uncaptured_shift_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and month: shifts, shifts with no observation captured, and their share."""
    cov = shift_capture_coverage(spark, source_dir)
    return (cov.groupBy("site", F.trunc(F.to_date("start_time_converted"), "month").alias("period"))
               .agg(F.count(F.lit(1)).alias("n_shifts"), F.count_if(F.col("n_observations") == 0).alias("n_uncaptured"))
               .withColumn("share", F.col("n_uncaptured") / F.col("n_shifts")))


def site_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and starting weekday (1 = Monday): shifts, observations attributed to them and people turned away."""
    captured = (observation_shift_attribution(spark, source_dir).where(F.col("shift_report_id").isNotNull())
                .groupBy("shift_report_id").agg(F.count(F.lit(1)).alias("_n")))
    weekday = (F.weekday("start_time_converted") + 1).alias("weekday")
    return (current_shifts(spark, source_dir).join(captured, "shift_report_id", "left").groupBy("site", weekday).agg(
        F.count(F.lit(1)).alias("n_shifts"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_observations"),
        F.sum("turned_away").cast("long").alias("turned_away"),
        F.avg("turned_away").alias("turned_away_per_shift")))


def peak_workload(obs: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per shift with attributed observations: its observers, and the most of them recording work at the same moment.

    An observer's overlapping observations are merged first, so they count once.
    """
    observer = F.coalesce(F.concat(F.lit("v"), F.col("observer")), F.lit("n"))
    seats = materialize(
        captures(obs, shifts).groupBy("id", "observer", "start_ts", "end_ts").agg(F.min("_sid").alias("shift_report_id"))
        .withColumn("seat", F.concat(F.col("shift_report_id").cast("string"), F.lit(":"), observer)))
    spells = merge_intervals(seats.where("end_ts > start_ts"), "seat", "start_ts", "end_ts", tiebreak=("id",), materialize_input=False)
    spells = spells.withColumn("shift_report_id", F.substring_index("seat", ":", 1).cast("long"))
    peaks = peak_overlap(spells, "shift_report_id", "episode_start", "episode_end")
    return (shifts.select("shift_report_id", "site", "staff", "turned_away")
                  .join(seats.groupBy("shift_report_id").agg(F.count_distinct("seat").alias("n_observers")), "shift_report_id")
                  .join(peaks, "shift_report_id", "left")
                  .select("shift_report_id", "site", "staff", "turned_away", "n_observers",
                          F.coalesce("peak", F.lit(0)).cast("long").alias("peak_observers"), "peak_start"))


def shift_peak_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether everyone was busy when people were turned away: the most observers at work at once in each shift."""
    return peak_workload(clean_log(spark, source_dir), current_shifts(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

_SHIFTS_AND_OBS = f"""
WITH latest AS ({SHIFT_REPORT_LATEST_SQL}),
sh AS (SELECT *, lower(trim(location)) AS site FROM latest WHERE start_time_converted IS NOT NULL),
ob AS (SELECT *, lower(trim(location)) AS site FROM ({OBSERVATION_CLEAN_SQL}))"""

#: Observations captured by each current shift at its site.
SHIFT_CAPTURE_COVERAGE_SQL = _SHIFTS_AND_OBS + """,
m AS (SELECT sh.shift_report_id, count(*) AS n FROM sh JOIN ob
        ON ob.site = sh.site AND ob.start_ts >= sh.start_time_converted AND ob.start_ts < sh.end_time_converted
      GROUP BY 1)
SELECT sh.shift_report_id, sh.site, sh.start_time_converted, sh.end_time_converted,
       coalesce(m.n, 0) AS n_observations
FROM sh LEFT JOIN m USING (shift_report_id)"""

#: Each located observation with the smallest shift at its site containing its start.
OBSERVATION_SHIFT_ATTRIBUTION_SQL = _SHIFTS_AND_OBS + """,
m AS (SELECT ob.id, min(sh.shift_report_id) AS shift_report_id FROM ob JOIN sh
        ON ob.site = sh.site AND ob.start_ts >= sh.start_time_converted AND ob.start_ts < sh.end_time_converted
      GROUP BY 1)
SELECT ob.id, ob.site, ob.start_ts, m.shift_report_id FROM ob LEFT JOIN m USING (id) WHERE ob.site IS NOT NULL"""

#: Shifts with nothing captured, per site and month.
UNCAPTURED_SHIFT_SHARE_SQL = f"""
WITH cov AS ({SHIFT_CAPTURE_COVERAGE_SQL})
SELECT site, CAST(date_trunc('month', start_time_converted) AS DATE) AS period, count(*) AS n_shifts,
       count(*) FILTER (WHERE n_observations = 0) AS n_uncaptured,
       count(*) FILTER (WHERE n_observations = 0) / count(*) AS share
FROM cov GROUP BY ALL"""

#: Shifts, attributed observations and people turned away per site and weekday.
SITE_WEEKDAY_PROFILE_SQL = _SHIFTS_AND_OBS + """,
m AS (SELECT ob.id, min(sh.shift_report_id) AS shift_report_id FROM ob JOIN sh
        ON ob.site = sh.site AND ob.start_ts >= sh.start_time_converted AND ob.start_ts < sh.end_time_converted
      GROUP BY 1),
n AS (SELECT shift_report_id, count(*) AS n FROM m GROUP BY 1)
SELECT site, CAST(isodow(start_time_converted) AS INTEGER) AS weekday, count(*) AS n_shifts,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_observations, CAST(sum(turned_away) AS BIGINT) AS turned_away,
       avg(turned_away) AS turned_away_per_shift
FROM sh LEFT JOIN n USING (shift_report_id) GROUP BY ALL"""

#: Episodes by site, start hour and shift staff count.
DEPTH_BY_STAFFING_SQL = "WITH " + episode_ctes_sql(0) + f""",
latest AS ({SHIFT_REPORT_LATEST_SQL}),
sh AS (SELECT *, lower(trim(location)) AS site FROM latest WHERE start_time_converted IS NOT NULL),
ep AS (SELECT observer, _ep, min(start_ts) AS episode_start, max(end_ts) AS episode_end FROM e GROUP BY ALL),
att AS (SELECT e.observer, e._ep, e.id, lower(trim(e.location)) AS site, min(sh.shift_report_id) AS sid
        FROM e JOIN sh ON lower(trim(e.location)) = sh.site
         AND e.start_ts >= sh.start_time_converted AND e.start_ts < sh.end_time_converted
        GROUP BY ALL),
ps AS (SELECT observer, _ep, site, count(*) AS n, min(sid) AS sid FROM att GROUP BY ALL),
pick AS (SELECT *, row_number() OVER (PARTITION BY observer, _ep ORDER BY n DESC, sid) AS _rn FROM ps),
rows AS (SELECT pick.site, CAST(hour(ep.episode_start) AS INTEGER) AS start_hour, sh.staff,
                epoch(ep.episode_end - ep.episode_start) AS el
         FROM pick JOIN ep ON pick.observer IS NOT DISTINCT FROM ep.observer AND pick._ep = ep._ep LEFT JOIN sh ON sh.shift_report_id = pick.sid
         WHERE pick._rn = 1)
SELECT site, start_hour, staff, count(*) AS n_episodes, CAST(sum(el) AS BIGINT) AS total_seconds,
       avg(el) AS mean_seconds
FROM rows GROUP BY ALL"""


#: The most observers at work at the start of any of a shift's observations.
SHIFT_PEAK_WORKLOAD_SQL = _SHIFTS_AND_OBS + """,
m AS (SELECT ob.id, coalesce('v' || ob.observer, 'n') AS seat, ob.start_ts, ob.end_ts, min(sh.shift_report_id) AS shift_report_id
      FROM ob JOIN sh ON ob.site = sh.site AND ob.start_ts >= sh.start_time_converted AND ob.start_ts < sh.end_time_converted
      GROUP BY ALL),
b AS (SELECT a.shift_report_id, a.start_ts AS moment, count(DISTINCT o.seat) AS n
      FROM m a JOIN m o ON a.shift_report_id = o.shift_report_id AND o.start_ts <= a.start_ts AND a.start_ts < o.end_ts
      GROUP BY ALL),
p AS (SELECT shift_report_id, max(n) AS peak, arg_min(moment, row(-n, moment)) AS peak_start FROM b GROUP BY 1),
c AS (SELECT shift_report_id, count(DISTINCT seat) AS n_observers FROM m GROUP BY 1)
SELECT shift_report_id, site, staff, turned_away, n_observers, coalesce(peak, 0) AS peak_observers, peak_start
FROM sh JOIN c USING (shift_report_id) LEFT JOIN p USING (shift_report_id)"""
