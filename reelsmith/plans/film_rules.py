"""Film-specific rules: which records are films, how field names are unified, output shape.

These values define the film pipeline's results and are kept together here.
"""

from __future__ import annotations

# A record describes a single film when it has one of these director keys ...
DIRECTOR_KEYS = ("Director", "Directed by")
# ... and this link key ...
LINK_KEY = "imdb_link"
# ... and lacks this key, which marks a series.
SERIES_KEY = "No. of episodes"

# Alternate-title keys folded into one ``alt_titles`` map (McCune–Reischauer has an en dash).
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
)

# Field renames (old name, new name), applied in this order; a rename overwrites
# a value already held under the new name. The two production-company keys end
# in one blank.
FIELD_RENAMES = (
    ("Adaptation by", "Writer(s)"),
    ("Country of origin", "Country"),
    ("Directed by", "Director"),
    ("Distributed by", "Distributor"),
    ("Edited by", "Editor(s)"),
    ("Length", "Running time"),
    ("Original release", "Release date"),
    ("Music by", "Composer(s)"),
    ("Produced by", "Producer(s)"),
    ("Producer", "Producer(s)"),
    ("Productioncompanies ", "Production company(s)"),
    ("Productioncompany ", "Production company(s)"),
    ("Released", "Release Date"),
    ("Release Date", "Release date"),
    ("Screen story by", "Writer(s)"),
    ("Screenplay by", "Writer(s)"),
    ("Story by", "Writer(s)"),
    ("Theme music composer", "Composer(s)"),
    ("Written by", "Writer(s)"),
)

# Column names for the ten unified fields when they are reported side by side.
UNIFIED_FIELD_COLUMNS = (
    ("Writer(s)", "writers"),
    ("Release date", "release_date"),
    ("Composer(s)", "composers"),
    ("Producer(s)", "producers"),
    ("Production company(s)", "production_company"),
    ("Country", "country"),
    ("Director", "director"),
    ("Distributor", "distributor"),
    ("Editor(s)", "editors"),
    ("Running time", "running_time"),
)

# A field is kept when fewer than this share of films lack it.
SPARSE_NULL_SHARE = 0.9

# Joined pairs with an encyclopedia date after the first and a catalogue date
# before the second are different films matched by mistake.
OUTLIER_WIKI_AFTER = "2005-01-01"
OUTLIER_CATALOGUE_BEFORE = "1955-01-01"

# Encyclopedia fields passed to the film table as text lists, with their output names.
CREDIT_COLUMNS = (
    ("Country", "country"),
    ("Distributor", "distributor"),
    ("Producer(s)", "producers"),
    ("Director", "director"),
    ("Starring", "starring"),
    ("Cinematography", "cinematography"),
    ("Editor(s)", "editors"),
    ("Writer(s)", "writers"),
    ("Composer(s)", "composers"),
    ("Based on", "based_on"),
)

# The film table's 31 columns, in order.
MOVIE_COLUMNS = (
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date",
    "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
    "spoken_languages", "country", "production_companies", "production_countries",
    "distributor", "producers", "director", "starring", "cinematography", "editors",
    "writers", "composers", "based_on",
)

# Rating values that always get a count column, whether observed or not.
RATING_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
RATING_PREFIX = "rating_"
