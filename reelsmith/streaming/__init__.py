"""Structured Streaming jobs for ratings that arrive continuously."""
from reelsmith.streaming.distinct_ratings import read_distinct_ratings, start_distinct_load
from reelsmith.streaming.ratings import (
    read_rating_counts,
    read_ratings_stream,
    start_rating_counts,
    start_ratings_load,
)

__all__ = [
    "read_distinct_ratings", "read_rating_counts", "read_ratings_stream", "start_distinct_load",
    "start_rating_counts", "start_ratings_load",
]
