"""The whole film job: extract, build the film table, load films and ratings, audit.

Order of work:

1. Validate the catalogue typing; a violation fails the run before anything is written.
2. Build the film table and materialise it once (checkpoint folder when configured),
   so the load and the returned result read the same rows.
3. Append the film table to its target, counting films with a catalogue id.
4. Copy the raw ratings (epoch seconds unchanged) to their target in bounded batches.
5. Return the films with zero-filled rating counts, and the load audit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.plans import catalogue as cat
from reelsmith.plans import movies as mov
from reelsmith.session import cut_lineage
from reelsmith.sources import sinks

DEFAULT_BATCH_ROWS = 1_000_000

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    movies: DataFrame
    film_ratings: DataFrame
    audit: DataFrame

    @property
    def films_with_ratings(self) -> DataFrame:
        """The loaded films with rating counts, computed when asked for."""
        return mov.with_rating_counts(self.movies, self.film_ratings)


def report_loads(audit: DataFrame, target: sinks.Target | str | None = None) -> None:
    """Log the rows loaded per table, and append them to an audit table when one is given."""
    for row in audit.collect():  # a row per loaded table
        LOG.info("%s: %d rows loaded", row["target"], row["rows"])
    if target is not None:
        sinks.append_table(audit, target)


def load_movies(movies: DataFrame, target: sinks.Target | str, mode: str = "append") -> int:
    """Append the film table (exactly its columns) and return films with a catalogue id."""
    counts = sinks.append_counted(movies, target, {"movies": F.count("kaggle_id")}, mode=mode)
    return counts["movies"]


def run(
    wiki_records: DataFrame,
    film_metadata: DataFrame,
    film_ratings: DataFrame,
    movies_target: sinks.Target | str,
    ratings_target: sinks.Target | str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> LoadResult:
    """Run the whole job; see the module docstring for the order of work."""
    cat.validate(film_metadata)
    movies = cut_lineage(mov.build_movies(wiki_records, film_metadata, check=False))
    films_loaded = load_movies(movies, movies_target)
    ratings_loaded = sinks.bulk_load(film_ratings, ratings_target, batch_size=batch_rows)
    audit = sinks.audit_table(movies.sparkSession, {"movies": films_loaded, "ratings": ratings_loaded})
    return LoadResult(movies, film_ratings, audit)
