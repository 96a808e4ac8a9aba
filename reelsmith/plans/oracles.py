"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Tables are visible as views named after the tables. Each statement is a second,
independent computation of a query's result, used to test the Spark plans.
Encyclopedia queries that only test key presence and kinds are stated with
DuckDB's JSON functions (valid for records that do not repeat a key); those
that need the text rules (lookahead patterns, Unicode classes) have no entry
here and are tested against a plain-Python model.
"""

from __future__ import annotations

_NUMBER = r"'[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'"
_WHOLE = r"'[+-]?[0-9]+'"


def _lenient_double(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, {_NUMBER}) THEN TRY_CAST({column} AS DOUBLE) END"


def _lenient_whole(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, {_WHOLE}) THEN TRY_CAST({column} AS BIGINT) END"


CATALOGUE_CLEAN_SQL = f"""
SELECT line_no, CAST(id AS BIGINT) AS id, imdb_id, title, original_title, tagline, belongs_to_collection,
       CAST(budget AS BIGINT) AS budget, {_lenient_double('revenue')} AS revenue,
       {_lenient_double('runtime')} AS runtime, CAST(release_date AS DATE) AS release_date,
       CAST(popularity AS DOUBLE) AS popularity, {_lenient_double('vote_average')} AS vote_average,
       {_lenient_whole('vote_count')} AS vote_count, coalesce(video = 'True', false) AS video,
       genres, original_language, overview, spoken_languages, production_companies,
       production_countries, homepage, poster_path, status
FROM film_metadata WHERE adult = 'False'
"""

CATALOGUE_CAST_VIOLATIONS_SQL = r"""
WITH kept AS (SELECT * FROM film_metadata WHERE adult = 'False')
SELECT line_no, 'budget' AS "column", budget AS value FROM kept
  WHERE budget IS NULL OR NOT regexp_full_match(budget, '-?[0-9]+')
UNION ALL
SELECT line_no, 'id', id FROM kept
  WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
UNION ALL
SELECT line_no, 'popularity', popularity FROM kept
  WHERE popularity IS NOT NULL
    AND NOT regexp_full_match(popularity, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
UNION ALL
SELECT line_no, 'release_date', release_date FROM kept
  WHERE release_date IS NOT NULL
    AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(release_date AS DATE) IS NULL)
"""

CATALOGUE_REJECTED_LINES_SQL = """
SELECT line_no, adult, id, imdb_id FROM film_metadata WHERE adult IS NULL OR adult <> 'False'
"""

CATALOGUE_LENIENT_NUMBERS_SQL = f"""
SELECT line_no, {_lenient_double('budget')} AS budget, {_lenient_double('revenue')} AS revenue,
       {_lenient_double('runtime')} AS runtime, {_lenient_double('popularity')} AS popularity,
       {_lenient_double('vote_average')} AS vote_average, {_lenient_whole('vote_count')} AS vote_count
FROM film_metadata
"""

CATALOGUE_LINES_WITH_IMDB_ID_SQL = "SELECT line_no, imdb_id FROM film_metadata WHERE imdb_id IS NOT NULL"

CATALOGUE_DUPLICATE_IMDB_IDS_SQL = """
SELECT imdb_id, count(*) AS lines, count(DISTINCT CAST(id AS BIGINT)) AS ids
FROM film_metadata WHERE adult = 'False' AND imdb_id IS NOT NULL
GROUP BY imdb_id HAVING count(*) >= 2
"""

_CATALOGUE_COLUMNS = (
    "line_no", "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)

CATALOGUE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls, count({c}) AS filled FROM film_metadata"
    for c in _CATALOGUE_COLUMNS
)

CATALOGUE_ADULT_VALUE_COUNTS_SQL = """
SELECT adult, count(*) AS lines FROM film_metadata WHERE adult IS NOT NULL GROUP BY adult
"""

CATALOGUE_VIDEO_VALUE_COUNTS_SQL = """
SELECT video, count(*) AS lines FROM film_metadata WHERE adult = 'False' AND video IS NOT NULL GROUP BY video
"""

ADULT_DOMAIN_VIOLATIONS_SQL = """
SELECT line_no, adult, id FROM film_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

CATALOGUE_TAIL_SQL = "SELECT " + ", ".join(_CATALOGUE_COLUMNS) + " FROM film_metadata ORDER BY line_no DESC LIMIT 5"

_DESCRIBED = ("budget", "revenue", "runtime", "popularity", "vote_average", "vote_count")

CATALOGUE_DESCRIBE_NUMBERS_SQL = (
    f"WITH clean AS ({CATALOGUE_CLEAN_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM clean"
        for c in _DESCRIBED
    )
)

WIKI_RECORDS_HEAD_SQL = "SELECT rec_pos, body FROM wiki_records ORDER BY rec_pos LIMIT 5"

WIKI_RECORDS_ALL_BUT_LAST_SQL = """
SELECT rec_pos FROM wiki_records
WHERE rec_pos NOT IN (SELECT rec_pos FROM wiki_records ORDER BY rec_pos DESC LIMIT 5)
"""

RATINGS_TYPED_SQL = """
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS timestamp FROM film_ratings
"""

RATING_COUNTS_SQL = """
SELECT movieId, rating, count(userId) AS count FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId, rating
"""

_RATING_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def _pivot_cell(value: float) -> str:
    name = "rating_" + repr(value).replace(".", "_")
    return (
        f"CASE WHEN count(*) FILTER (WHERE rating = {value}) > 0 "
        f"THEN count(userId) FILTER (WHERE rating = {value}) END AS {name}"
    )


RATING_PIVOT_SQL = (
    "SELECT movieId, " + ", ".join(_pivot_cell(v) for v in _RATING_VALUES)
    + " FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId"
)

UNRATED_MOVIES_SQL = """
SELECT CAST(id AS BIGINT) AS kaggle_id, min(imdb_id) AS imdb_id
FROM film_metadata m
WHERE adult = 'False' AND id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM film_ratings r WHERE r.movieId = CAST(m.id AS BIGINT))
GROUP BY CAST(id AS BIGINT)
"""

RATINGS_WITHOUT_FILM_SQL = """
SELECT movieId, count(*) AS rows FROM film_ratings r
WHERE NOT EXISTS (
  SELECT 1 FROM film_metadata m WHERE m.adult = 'False' AND CAST(m.id AS BIGINT) = r.movieId)
GROUP BY movieId
"""

RATINGS_REPEATED_ROWS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS copies
FROM film_ratings GROUP BY userId, movieId, rating, timestamp HAVING count(*) >= 2
"""

RATING_DESCRIBE_SQL = """
SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
       quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75, max(rating) AS max
FROM film_ratings
"""

RATING_HISTOGRAM_SQL = """
WITH v AS (SELECT rating AS x FROM film_ratings WHERE rating IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
bins AS (SELECT CAST(k AS INTEGER) AS bin, lo + (k - 1) * ((hi - lo) / 10) AS lower,
                lo + k * ((hi - lo) / 10) AS upper, hi FROM b, range(1, 11) t(k) WHERE lo IS NOT NULL)
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 10 AND x <= hi))) AS "values"
FROM bins
"""

RATINGS_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls, count({c}) AS filled FROM film_ratings"
    for c in ("userId", "movieId", "rating", "timestamp")
)

RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*) AS rows FROM film_ratings WHERE rating IS NOT NULL GROUP BY rating
"""

FILM_POPULARITY_SQL = """
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS raters, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE rating >= 4.0) / count(rating) AS high_share,
       make_timestamp(max(timestamp) * 1000000) AS last_rated
FROM film_ratings WHERE movieId IS NOT NULL GROUP BY movieId
"""

# Encyclopedia records by key presence. json_type gives SQL NULL for an absent
# key and 'NULL' for a JSON null, matching the presence rules.
_RECORDS = """
records AS (SELECT rec_pos, body, json_keys(body) AS k FROM wiki_records),
flagged AS (
  SELECT rec_pos, body, k,
         (list_contains(k, 'Director') OR list_contains(k, 'Directed by')) AS has_director,
         list_contains(k, 'imdb_link') AS has_link,
         list_contains(k, 'No. of episodes') AS is_series
  FROM records),
films AS (SELECT rec_pos, body, k FROM flagged WHERE has_director AND has_link AND NOT is_series),
ids AS (
  SELECT rec_pos, body, link AS imdb_link, NULLIF(regexp_extract(link, 'tt[0-9]{7}'), '') AS imdb_id
  FROM (SELECT rec_pos, body,
               CASE WHEN json_type(body, '$."imdb_link"') = 'VARCHAR'
                    THEN json_extract_string(body, '$."imdb_link"') END AS link
        FROM films))
"""

WIKI_FILM_RECORDS_SQL = "WITH " + _RECORDS + "SELECT rec_pos, body FROM films"

WIKI_REJECTED_RECORDS_SQL = "WITH " + _RECORDS + """
SELECT rec_pos,
       CASE WHEN NOT has_director THEN 'no_director' WHEN NOT has_link THEN 'no_imdb_link' ELSE 'series' END AS reason,
       body
FROM flagged WHERE NOT (has_director AND has_link AND NOT is_series)
"""

WIKI_IMDB_IDS_SQL = "WITH " + _RECORDS + "SELECT rec_pos, imdb_link, imdb_id FROM ids"

WIKI_DEDUP_FILMS_SQL = "WITH " + _RECORDS + "SELECT min(rec_pos) AS rec_pos, imdb_id FROM ids GROUP BY imdb_id"

WIKI_ROW_COUNTS_SQL = "WITH " + _RECORDS + """
SELECT (SELECT count(*) FROM wiki_records) AS records,
       (SELECT count(*) FROM films) AS film_records,
       (SELECT count(*) FROM films WHERE coalesce(json_type(body, '$."url"') <> 'NULL', false)) AS url_filled,
       (SELECT count(DISTINCT imdb_id) + coalesce(max(CASE WHEN imdb_id IS NULL THEN 1 ELSE 0 END), 0) FROM ids) AS films,
       (SELECT count(DISTINCT imdb_id) FROM ids) AS films_with_id
"""

WIKI_KEY_PROFILE_SQL = """
SELECT key,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
                 WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_kind,
       count(*) AS records
FROM wiki_records, json_each(body)
GROUP BY ALL
"""

WIKI_URLS_WITH_KEY_SQL = "WITH " + _RECORDS + """
SELECT rec_pos,
       CASE WHEN json_type(body, '$."url"') = 'VARCHAR' THEN json_extract_string(body, '$."url"') END AS url
FROM films WHERE coalesce(json_type(body, '$."Arabic"') <> 'NULL', false)
"""

WIKI_LANGUAGE_FIELDS_SQL = "WITH " + _RECORDS + """
SELECT DISTINCT f.key AS field, l.code
FROM (SELECT unnest(k) AS key FROM films) f JOIN language_names l ON l.name = f.key
"""

_PAIRS = _RECORDS + """,
firsts AS (SELECT imdb_id, min(rec_pos) AS rec_pos FROM ids WHERE imdb_id IS NOT NULL GROUP BY imdb_id),
dedup AS (SELECT i.rec_pos, i.imdb_id, i.body FROM ids i JOIN firsts f ON f.imdb_id = i.imdb_id AND f.rec_pos = i.rec_pos),
pairs AS (
  SELECT d.rec_pos, c.line_no,
         CASE WHEN json_type(d.body, '$."title"') = 'VARCHAR' THEN json_extract_string(d.body, '$."title"') END AS title_wiki,
         c.title AS title_kaggle
  FROM dedup d JOIN film_metadata c ON c.imdb_id = d.imdb_id AND c.adult = 'False')
"""

TITLE_MISMATCHES_SQL = "WITH " + _PAIRS + """
SELECT rec_pos, line_no, title_wiki, title_kaggle FROM pairs
WHERE title_wiki IS NULL OR title_kaggle IS NULL OR title_wiki <> title_kaggle
"""

BLANK_TITLES_SQL = "WITH " + _PAIRS + """
SELECT rec_pos, line_no, title_wiki FROM pairs WHERE title_kaggle IS NULL OR title_kaggle = ''
"""

ORACLE_SQL: dict[str, str] = {
    "title_mismatches": TITLE_MISMATCHES_SQL,
    "blank_titles": BLANK_TITLES_SQL,
    "wiki_film_records": WIKI_FILM_RECORDS_SQL,
    "wiki_rejected_records": WIKI_REJECTED_RECORDS_SQL,
    "wiki_imdb_ids": WIKI_IMDB_IDS_SQL,
    "wiki_dedup_films": WIKI_DEDUP_FILMS_SQL,
    "wiki_row_counts": WIKI_ROW_COUNTS_SQL,
    "wiki_key_profile": WIKI_KEY_PROFILE_SQL,
    "wiki_urls_with_key": WIKI_URLS_WITH_KEY_SQL,
    "wiki_language_fields": WIKI_LANGUAGE_FIELDS_SQL,
    "film_popularity": FILM_POPULARITY_SQL,
    "catalogue_clean": CATALOGUE_CLEAN_SQL,
    "catalogue_cast_violations": CATALOGUE_CAST_VIOLATIONS_SQL,
    "catalogue_rejected_lines": CATALOGUE_REJECTED_LINES_SQL,
    "catalogue_lenient_numbers": CATALOGUE_LENIENT_NUMBERS_SQL,
    "catalogue_lines_with_imdb_id": CATALOGUE_LINES_WITH_IMDB_ID_SQL,
    "catalogue_duplicate_imdb_ids": CATALOGUE_DUPLICATE_IMDB_IDS_SQL,
    "catalogue_null_profile": CATALOGUE_NULL_PROFILE_SQL,
    "catalogue_adult_value_counts": CATALOGUE_ADULT_VALUE_COUNTS_SQL,
    "catalogue_video_value_counts": CATALOGUE_VIDEO_VALUE_COUNTS_SQL,
    "adult_domain_violations": ADULT_DOMAIN_VIOLATIONS_SQL,
    "catalogue_tail": CATALOGUE_TAIL_SQL,
    "catalogue_describe_numbers": CATALOGUE_DESCRIBE_NUMBERS_SQL,
    "wiki_records_head": WIKI_RECORDS_HEAD_SQL,
    "wiki_records_all_but_last": WIKI_RECORDS_ALL_BUT_LAST_SQL,
    "ratings_typed": RATINGS_TYPED_SQL,
    "rating_counts": RATING_COUNTS_SQL,
    "rating_pivot": RATING_PIVOT_SQL,
    "unrated_movies": UNRATED_MOVIES_SQL,
    "ratings_without_film": RATINGS_WITHOUT_FILM_SQL,
    "ratings_repeated_rows": RATINGS_REPEATED_ROWS_SQL,
    "rating_describe": RATING_DESCRIBE_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "ratings_null_profile": RATINGS_NULL_PROFILE_SQL,
    "rating_value_counts": RATING_VALUE_COUNTS_SQL,
}
