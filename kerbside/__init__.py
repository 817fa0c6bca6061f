"""kerbside: batch ingest, reshape and profiling of street-outreach health extracts on Spark.

The package turns six operational exports (a wide patient extract, three long
indicator extracts, shift reports and a time-and-motion observation log) into
analysis-ready tables and computes the profiles and service analyses drawn from
them.  Every job is a plain function over DataFrames built from Spark's own
operators, so Catalyst plans it and the cluster runs it.

Layout:

* ``functions``  column expressions: header rules, time parsing, label splitting.
* ``sources``    reading extracts and CSV files, publishing tables to targets.
* ``operators``  reusable DataFrame operators: projections, roll-ups, profiles,
                 interval merging, interval joins, connected components.
* ``plans``      the jobs themselves, each taking a Spark session and a source
                 folder and returning a DataFrame.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

from kerbside.session import build_session, checkpoint_dir, output_root

__all__ = ["build_session", "checkpoint_dir", "output_root"]
