"""Observation log jobs: cleaning, episodes and activity analyses.

Cleaning rejects a row for the first reason that applies:

``blank``             the id is NULL
``deleted``           ``action`` is ``delete`` ignoring case and surrounding spaces
``bad_start``         the start time does not parse as ``yyyy-MMM-dd HH:mm:ss``
``bad_end``           the end time does not parse
``end_before_start``  the interval runs backwards
``duplicate``         an exact copy of a row already kept

An episode is a run of one observer's intervals that overlap or touch (see
:func:`kerbside.operators.intervals.label_episodes`); the elapsed time of an
episode is wall-clock time, whereas tagged time sums every tag in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import split_levels, strip_space
from kerbside.functions.times import seconds_between
from kerbside.operators.intervals import label_episodes, merge_intervals
from kerbside.plans.common import default_target, observation_time
from kerbside.session import materialize
from kerbside.sources.extracts import OBSERVATIONS, read_extract
from kerbside.sources.targets import Target, write_table

#: Published table names.
CLEAN_TABLE = "OBSERVATION_CLEAN"
QUARANTINE_TABLE = "OBSERVATION_QUARANTINE"

CLEAN_COLUMNS = ("id", "observer", "observed", "location", "task_type", "primary_task", "secondary_task",
                 "start_ts", "end_ts", "duration_sec", "hour_of_day")


def classify(df: DataFrame) -> DataFrame:
    """Add ``start_ts``, ``end_ts`` and ``reason``, the first rule a row breaks (NULL when none)."""
    d = df.withColumns({"start_ts": observation_time("start_time"), "end_ts": observation_time("end_time")})
    reason = (F.when(F.col("id").isNull(), "blank")
               .when(F.lower(strip_space("action")) == "delete", "deleted")
               .when(F.col("start_ts").isNull(), "bad_start")
               .when(F.col("end_ts").isNull(), "bad_end")
               .when(F.col("end_ts") < F.col("start_ts"), "end_before_start"))
    return d.withColumn("reason", reason)


def clean_columns(classified: DataFrame) -> DataFrame:
    """The typed columns of a cleaned observation, from classified rows."""
    primary, secondary = split_levels("task")
    return classified.select(
        "id", "observer", "observed", "location", "task_type",
        primary.alias("primary_task"), secondary.alias("secondary_task"),
        "start_ts", "end_ts", "duration_sec", "hour_of_day",
    )


def clean_observations(df: DataFrame) -> DataFrame:
    """One typed row per kept observation (headers already normalised); exact copies count once.

    Rows are parsed and filtered where they are read, so only the typed columns
    of kept rows are shuffled to find copies, and free text is never read.
    """
    return clean_columns(classify(df).where(F.col("reason").isNull())).distinct()


def rejected_observations(df: DataFrame) -> DataFrame:
    """``id, reason, action, start_time, end_time`` for every rejected row.

    A row breaking a rule is listed with its reason, as it is read; of ``k``
    identical kept rows, ``k - 1`` are listed as ``duplicate``.  Copies are
    counted and expanded again, so no group is gathered into one task.
    """
    listed, rows = ("action", "start_time", "end_time"), classify(df)
    broken = rows.where(F.col("reason").isNotNull()).select("id", "reason", *listed)
    kept = rows.where(F.col("reason").isNull()).select(
        *listed, "id", "observer", "observed", "location", "task_type", "task", "duration_sec", "hour_of_day")
    copies = kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    again = F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy")
    return broken.union(copies.select("id", F.lit("duplicate").alias("reason"), *listed, again).drop("_copy"))


def clean_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned observation log of a source folder (see :func:`clean_observations`)."""
    return clean_observations(read_extract(spark, source_dir, OBSERVATIONS))


def observation_clean(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish the cleaned observation log, one typed row per id, and the rejected rows; return the clean table."""
    target = target or default_target(spark, source_dir)
    write_table(clean_log(spark, source_dir), target, CLEAN_TABLE)
    observation_quarantine(spark, source_dir, target)
    return target.read(spark, CLEAN_TABLE)


def observation_quarantine(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Publish the observation rows rejected by cleaning, each with its reason, and return the written table."""
    target = target or default_target(spark, source_dir)
    write_table(rejected_observations(read_extract(spark, source_dir, OBSERVATIONS)), target, QUARANTINE_TABLE)
    return target.read(spark, QUARANTINE_TABLE)


def episodes(obs: DataFrame, gap_seconds: int = 0, materialize_input: bool = True) -> DataFrame:
    """Per observer, overlapping or touching intervals (within ``gap_seconds``) merged into episodes."""
    return merge_intervals(obs, "observer", "start_ts", "end_ts", tiebreak=("id",),
                           gap_seconds=gap_seconds, count_distinct="primary_task",
                           materialize_input=materialize_input)


def labelled_observations(obs: DataFrame, gap_seconds: int = 0) -> DataFrame:
    """Cleaned observations with their episode (``episode_start``) and the previous primary task in it."""
    return label_episodes(obs, "observer", "start_ts", "end_ts", tiebreak=("id",),
                          gap_seconds=gap_seconds, carry=("primary_task",))


def conversation_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observer's overlapping or touching intervals merged into episodes."""
    return episodes(clean_log(spark, source_dir))


def conversation_sessions_5min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observer sessions: intervals merged when the next starts within five minutes of the largest end."""
    return episodes(clean_log(spark, source_dir), gap_seconds=300)


def task_time_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations and tagged seconds per (primary, secondary) task, primary subtotals and a total.

    ``level`` is 0 for a task pair, 1 for a primary subtotal and 2 for the
    grand total; NULL task parts are values of their own at level 0.
    """
    obs = clean_log(spark, source_dir)
    rolled = obs.rollup("primary_task", "secondary_task").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("total_seconds"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select("primary_task", "secondary_task", level.alias("level"), "n", "total_seconds")


def hourly_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, tagged seconds and distinct observers per hour of start and task type."""
    obs = clean_log(spark, source_dir)
    return (obs.groupBy(F.hour("start_ts").alias("hour"), "task_type")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("total_seconds"),
                    F.count_distinct("observer").alias("n_observers")))


def observer_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per observer and day: observations and tagged seconds beside episodes and elapsed seconds.

    Observation rows and episode rows are unioned and aggregated once, so no
    join is needed to line the two up.
    """
    obs = materialize(clean_log(spark, source_dir))
    eps = episodes(obs, materialize_input=False)
    o = obs.select("observer", F.to_date("start_ts").alias("day"), F.lit(1).alias("o"),
                   F.col("duration_sec").alias("secs"), F.lit(0).alias("e"), F.lit(None).cast("long").alias("el"))
    e = eps.select("observer", F.to_date("episode_start").alias("day"), F.lit(0).alias("o"),
                   F.lit(None).cast("double").alias("secs"), F.lit(1).alias("e"), F.col("elapsed_seconds").alias("el"))
    return (o.unionByName(e).groupBy("observer", "day").agg(
        F.sum("o").cast("long").alias("n_observations"),
        F.sum("secs").alias("tagged_seconds"),
        F.sum("e").cast("long").alias("n_episodes"),
        F.coalesce(F.sum("el"), F.lit(0)).cast("long").alias("elapsed_seconds")))


def task_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of one primary task following another within the same episode."""
    labelled = labelled_observations(clean_log(spark, source_dir))
    return (labelled.where(~F.col("is_first"))
                    .groupBy(F.col("prev_primary_task").alias("from_task"), F.col("primary_task").alias("to_task"))
                    .agg(F.count(F.lit(1)).alias("n")))


def clock_seconds(c: str) -> F.Column:
    """``h:m:s`` clock text, padded or not, with an optional fraction, as seconds."""
    m = r"^\s*(\d+):(\d+):(\d+(?:\.\d+)?)\s*$"
    t = F.col(c)
    return F.when(t.rlike(m),
                  F.regexp_extract(t, m, 1).cast("double") * 3600
                  + F.regexp_extract(t, m, 2).cast("double") * 60
                  + F.regexp_extract(t, m, 3).cast("double"))


def observation_duration_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations whose span, ``duration_sec`` and clock text disagree by more than two seconds."""
    obs = read_extract(spark, source_dir, OBSERVATIONS).where(F.col("id").isNotNull())
    d = obs.select(
        "id",
        seconds_between(observation_time("start_time"), observation_time("end_time")).alias("span_seconds"),
        "duration_sec",
        clock_seconds("duration_hhmmss").alias("clock_seconds"),
    ).dropDuplicates()

    def apart(a, b):
        return F.coalesce(F.abs(F.col(a).cast("double") - F.col(b)) > 2, F.lit(False))

    return d.where(apart("span_seconds", "duration_sec") | apart("span_seconds", "clock_seconds")
                   | apart("duration_sec", "clock_seconds"))


def observer_role_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per observer and observed role: observations, tagged seconds and the share of the observer's seconds.

    Roles are compared in canonical form (lower case, white space removed),
    so spelling variants of one role count together.  The observer totals
    are a second aggregation of the same per-role rows, joined back by
    observer.
    """
    from kerbside.functions.text import canonical_label
    obs = clean_log(spark, source_dir)
    per_role = obs.groupBy("observer", canonical_label("observed").alias("role")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("tagged_seconds"))
    totals = per_role.groupBy(F.col("observer").alias("_obs")).agg(F.sum("tagged_seconds").alias("_total"))
    joined = per_role.join(totals, F.col("observer").eqNullSafe(F.col("_obs")))
    return joined.select("observer", "role", "n", "tagged_seconds",
                         F.try_divide(F.col("tagged_seconds"), F.col("_total")).alias("share_of_seconds"))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw extracts)

_PARSE_START = (r"CASE WHEN regexp_full_match(start_time, '\d{4}-[A-Za-z]{3}-\d{2} \d{2}:\d{2}:\d{2}') "
                r"THEN try_strptime(start_time, '%Y-%b-%d %H:%M:%S') END")
_PARSE_END = _PARSE_START.replace("start_time", "end_time")

# Rows with parsed times and the first rule they break.
_CLASSIFIED_CTES = f"""p AS (SELECT *, {_PARSE_START} AS start_ts, {_PARSE_END} AS end_ts FROM observations),
r AS (SELECT *, CASE WHEN id IS NULL THEN 'blank'
                     WHEN lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'delete' THEN 'deleted'
                     WHEN start_ts IS NULL THEN 'bad_start'
                     WHEN end_ts IS NULL THEN 'bad_end'
                     WHEN end_ts < start_ts THEN 'end_before_start' END AS reason
      FROM p)"""

# Cleaned observations as c.
_CLEAN_CTES = _CLASSIFIED_CTES + """,
k AS (SELECT DISTINCT * EXCLUDE (reason) FROM r WHERE reason IS NULL),
c AS (SELECT id, observer, observed, location, task_type,
             string_split(task, '|')[1] AS primary_task, string_split(task, '|')[2] AS secondary_task,
             start_ts, end_ts, duration_sec, hour_of_day
      FROM k)"""


def episode_ctes_sql(gap_seconds: int) -> str:
    """Cleaned observations labelled with a sequential episode number ``_ep`` per observer, as e."""
    return _CLEAN_CTES + """,
w AS (SELECT *, max(end_ts) OVER (PARTITION BY observer ORDER BY start_ts, end_ts, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev FROM c),
f AS (SELECT *, CASE WHEN _prev IS NULL OR start_ts > _prev + INTERVAL """ + str(gap_seconds) + """ SECOND
                     THEN 1 ELSE 0 END AS _first FROM w),
e AS (SELECT *, sum(_first) OVER (PARTITION BY observer ORDER BY start_ts, end_ts, id ROWS UNBOUNDED PRECEDING) AS _ep
      FROM f)"""


_EPISODE_ROWS = """SELECT observer, min(start_ts) AS episode_start, max(end_ts) AS episode_end, count(*) AS n_observations,
       count(DISTINCT primary_task) AS n_tasks, CAST(epoch(max(end_ts) - min(start_ts)) AS BIGINT) AS elapsed_seconds
FROM e GROUP BY observer, _ep"""

#: Cleaned observations: rows breaking no rule, exact copies once.
OBSERVATION_CLEAN_SQL = "WITH " + _CLEAN_CTES + "\nSELECT * FROM c"

#: Rejected observations with the first reason, and k - 1 duplicates of k identical kept rows.
OBSERVATION_QUARANTINE_SQL = "WITH " + _CLASSIFIED_CTES + """,
g AS (SELECT *, count(*) AS k FROM (SELECT * EXCLUDE (reason, start_ts, end_ts) FROM r WHERE reason IS NULL) GROUP BY ALL),
d AS (SELECT id, action, start_time, end_time, unnest(range(k - 1)) AS _i FROM g WHERE k > 1)
SELECT id, reason, action, start_time, end_time FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT id, 'duplicate' AS reason, action, start_time, end_time FROM d"""

#: Episodes: a sequential merge of each observer's intervals in start order.
CONVERSATION_EPISODES_SQL = "WITH " + episode_ctes_sql(0) + "\n" + _EPISODE_ROWS

#: Sessions: the same merge with a five-minute gap.
CONVERSATION_SESSIONS_5MIN_SQL = "WITH " + episode_ctes_sql(300) + "\n" + _EPISODE_ROWS

#: Observations and tagged seconds per task pair, primary subtotal and grand total.
TASK_TIME_MIX_SQL = "WITH " + _CLEAN_CTES + """
SELECT primary_task, secondary_task,
       CAST(CASE grouping(primary_task, secondary_task) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS n, sum(duration_sec) AS total_seconds
FROM c GROUP BY ROLLUP (primary_task, secondary_task)"""

#: Counts, tagged seconds and observers per start hour and task type.
HOURLY_ACTIVITY_PROFILE_SQL = "WITH " + _CLEAN_CTES + """
SELECT CAST(hour(start_ts) AS INTEGER) AS hour, task_type, count(*) AS n, sum(duration_sec) AS total_seconds,
       count(DISTINCT observer) AS n_observers
FROM c GROUP BY ALL"""

#: Per observer and day: observations and tagged seconds beside episodes and elapsed seconds.
OBSERVER_DAILY_ACTIVITY_SQL = "WITH " + episode_ctes_sql(0) + """,
ep AS (""" + _EPISODE_ROWS + """),
o AS (SELECT observer, CAST(start_ts AS DATE) AS day, count(*) AS n_observations, sum(duration_sec) AS tagged_seconds
      FROM c GROUP BY ALL),
x AS (SELECT observer, CAST(episode_start AS DATE) AS day, count(*) AS n_episodes, sum(elapsed_seconds) AS elapsed_seconds
      FROM ep GROUP BY ALL)
SELECT coalesce(o.observer, x.observer) AS observer, coalesce(o.day, x.day) AS day,
       coalesce(o.n_observations, 0) AS n_observations, o.tagged_seconds,
       coalesce(x.n_episodes, 0) AS n_episodes, CAST(coalesce(x.elapsed_seconds, 0) AS BIGINT) AS elapsed_seconds
FROM o FULL OUTER JOIN x ON o.observer IS NOT DISTINCT FROM x.observer AND o.day = x.day"""

#: Primary task transitions between consecutive observations of an episode.
TASK_TRANSITION_COUNTS_SQL = "WITH " + episode_ctes_sql(0) + """,
t AS (SELECT lag(primary_task) OVER (PARTITION BY observer, _ep ORDER BY start_ts, end_ts, id) AS from_task,
             primary_task AS to_task,
             row_number() OVER (PARTITION BY observer, _ep ORDER BY start_ts, end_ts, id) AS _pos
      FROM e)
SELECT from_task, to_task, count(*) AS n FROM t WHERE _pos > 1 GROUP BY ALL"""

_CLOCK = r"(\d+):(\d+):(\d+(\.\d+)?)"

#: Observations whose span, recorded seconds and clock text disagree by more than two seconds.
OBSERVATION_DURATION_CHECK_SQL = f"""WITH d AS (
  SELECT DISTINCT id,
    CAST(epoch(({_PARSE_END}) - ({_PARSE_START})) AS BIGINT) AS span_seconds,
    duration_sec,
    CASE WHEN regexp_full_match(duration_hhmmss, '\\s*{_CLOCK}\\s*')
         THEN CAST(regexp_extract(duration_hhmmss, '{_CLOCK}', 1) AS DOUBLE) * 3600
            + CAST(regexp_extract(duration_hhmmss, '{_CLOCK}', 2) AS DOUBLE) * 60
            + CAST(regexp_extract(duration_hhmmss, '{_CLOCK}', 3) AS DOUBLE) END AS clock_seconds
  FROM observations WHERE id IS NOT NULL)
SELECT * FROM d
WHERE coalesce(abs(span_seconds - duration_sec) > 2, false)
   OR coalesce(abs(span_seconds - clock_seconds) > 2, false)
   OR coalesce(abs(duration_sec - clock_seconds) > 2, false)"""


#: Observations and tagged seconds per observer and canonical role.
OBSERVER_ROLE_MIX_SQL = "WITH " + _CLEAN_CTES + """,
g AS (SELECT observer, lower(regexp_replace(observed, '\\s', '', 'g')) AS role, count(*) AS n,
             sum(duration_sec) AS tagged_seconds FROM c GROUP BY ALL)
SELECT observer, role, n, tagged_seconds,
       CASE WHEN sum(tagged_seconds) OVER (PARTITION BY observer) <> 0
            THEN tagged_seconds / sum(tagged_seconds) OVER (PARTITION BY observer) END AS share_of_seconds
FROM g"""
