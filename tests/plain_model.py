"""A plain-Python model of the film rules, row by row, used as a brute-force check.

It works on small tables collected to the test process and shares no code with
the library: JSON is parsed with ``json`` and text with Python's ``re``.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ALT = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese",
       "Literally", "Mandarin", "McCune–Reischauer", "Original title", "Polish", "Revised Romanization",
       "Romanized", "Russian", "Simplified", "Traditional", "Yiddish"]
# For each field, the keys that can hold it; the first one present counts.
SPELLINGS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}
FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
FORM_TWO = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
M = "(?:" + "|".join(MONTHS) + ")"
DATE_FORMS = [M + r"\s[123]\d,\s\d{4}", r"\d{4}.[01]\d.[123]\d", M + r"\s\d{4}", r"\d{4}"]


def loads(body):
    try:
        value = json.loads(body)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def dumps(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def is_film(d):
    return ("Director" in d or "Directed by" in d) and "imdb_link" in d and "No. of episodes" not in d


def reason(d):
    if not ("Director" in d or "Directed by" in d):
        return "no_director"
    if "imdb_link" not in d:
        return "no_imdb_link"
    if "No. of episodes" in d:
        return "series"
    return None


def imdb_link(d):
    v = d.get("imdb_link")
    return v if isinstance(v, str) else None


def imdb_id(d):
    link = imdb_link(d)
    m = re.search(r"tt\d{7}", link) if link is not None else None
    return m.group(0) if m else None


def unify(d):
    listed = set(ALT).union(*SPELLINGS.values())
    fields = {key: value for key, value in d.items() if key not in listed}
    for field, keys in SPELLINGS.items():
        holder = next((key for key in keys if key in d), None)
        if holder is not None:
            fields[field] = d[holder]
    titles = {key: d[key] for key in ALT if key in d}
    return fields | {"alt_titles": titles} if titles else fields


def flat(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return " ".join(e if isinstance(e, str) else dumps(e) for e in v)
    return None


def dollars(text):
    found = [m for form in (FORM_ONE, FORM_TWO) if (m := re.search(form, text or "", flags=re.IGNORECASE))]
    if not found:
        return None
    first = min(found, key=re.Match.start)  # at one start the first form wins
    amount = re.fullmatch(r"\$\s*([\d.]+)\s*([mb])illi?on", first[0], flags=re.IGNORECASE)
    if amount:
        return float(amount[1]) * (10**9 if amount[2] in "bB" else 10**6)
    plain = re.fullmatch(r"\s*(\d+(?:\.\d+)?)", first[0].replace("$", "").replace(",", ""))
    return float(plain[1]) if plain else None


def collapse(text):
    return None if text is None else re.sub(r"\$.*[-—–](?![a-z])", "$", text)


def strip_citations(text):
    return None if text is None else re.sub(r"\[\d+\]\s*", "", text)


def date_match(text, flags=0):
    if text is None:
        return None, None
    m = re.search("(" + "|".join(DATE_FORMS) + ")", text, flags=flags)
    if not m:
        return None, None
    s = m.group(0)
    for i, form in enumerate(DATE_FORMS, 1):
        if re.fullmatch(form, s, flags=flags):
            return s, i
    return s, None


def release_date(text):
    s, form = date_match(text)
    if s is None:
        return None
    s2 = re.sub(r"\s", " ", s)
    try:
        if form == 1:
            return dt.datetime.strptime(s2, "%B %d, %Y").date()
        if form == 2:
            return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        if form == 3:
            return dt.datetime.strptime(s2, "%B %Y").date()
        return dt.date(int(s), 1, 1)
    except ValueError:
        return None


def minutes(text):
    if text is None:
        return None
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", text)
    g = [float(x) if x else 0.0 for x in (m.groups() if m else (None, None, None))]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


class Wiki:
    """The encyclopedia stages over collected ``(rec_pos, body)`` rows."""

    def __init__(self, rows):
        self.records = sorted((pos, body, loads(body)) for pos, body in rows)
        self.films = [(p, b, d) for p, b, d in self.records if is_film(d)]
        groups = {}
        for p, b, d in self.films:
            groups.setdefault(imdb_id(d), []).append(p)
        self.kept = {min(v) for v in groups.values()}
        self.first_of = {k: min(v) for k, v in groups.items()}
        self.dedup = [(p, b, d) for p, b, d in self.films if p in self.kept]
        self.unified = [(p, unify(d)) for p, _, d in self.dedup]
