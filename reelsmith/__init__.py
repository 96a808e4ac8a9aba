"""reelsmith: PySpark operators for cleaning, reconciling and loading messy film data.

The package turns ragged encyclopedia records, a text-only catalogue export and a
large ratings log into clean analytical tables. Every step is a DataFrame
transformation built from Spark's built-in expressions, so Catalyst plans it and
the work spreads over the cluster.

Sub-packages:

* ``sources``   -- readers for the raw inputs and sinks for the loaded tables
* ``functions`` -- column expressions: JSON values, money, dates, durations, numbers
* ``operators`` -- reusable DataFrame -> DataFrame operators (records, joins, profiles)
* ``plans``     -- the film pipeline and the named queries built from the operators
* ``streaming`` -- Structured Streaming jobs for ratings that arrive continuously
"""

from reelsmith.session import build_session, prepare_session

__all__ = ["build_session", "prepare_session"]
