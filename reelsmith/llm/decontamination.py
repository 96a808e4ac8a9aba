"""Find benchmark texts inside training documents with a positional inverted index.

A benchmark item is searched window by window: ``WINDOW_WORDS`` consecutive words, or the
whole item where it is shorter. A document word inside any occurrence of a window is hit.

1. Occurrences of the benchmark's terms are counted over all documents. Windows with
   two terms that never occur can't either.
2. From every other window the three rarest terms are looked up. The index stores just their
   postings: for each term and document the positions.
3. Postings are shifted by the term's place in the item. Where the shifted lists of
   different terms agree, the item may begin, and the text there is compared word by word.

A window also occurs nearly where up to ``GAP_WORDS`` other words, or none, stand in place of one of its
words. At most one of its three rarest terms is lost then, and the lists of the others nearly agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches, text_bytes
from reelsmith.llm.rolling import LETTER_WORDS, Words, buffers
from reelsmith.session import stored

WINDOW_WORDS = 13

# Words that may stand in place of one word of a near match, and the shortest window that can have one.
GAP_WORDS = 3
NEAR_WINDOW = 5
# Possible beginnings that are compared at a time.
BEGINS_AT_ONCE = 256

# Cells of the filter that tells a scan which terms matter; one byte each reaches every task.
FILTER_CELLS = 1 << 22


def _words(texts: list[bytes]) -> Words:
    return Words(texts, in_word=LETTER_WORDS, lower=True)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with at least one word: item (key), item_id (text) and their words' hashes."""

    def work(batch):
        words = _words(list(text_bytes(batch.column("text"))))
        own = [words.hashes[a:b].view(np.int64) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        yield {"item": batch.column("item"), "item_id": batch.column("item_id"), "words": pa.array(own, pa.list_(pa.int64()))}

    rows = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    keyed = rows.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    return map_batches(keyed, "item long, item_id string, words array<long>", work).filter("size(words) > 0")


def _term_filter(terms: DataFrame) -> np.ndarray:
    """Which cells hold one of the terms; of fixed size, and never false for a term."""
    cells = terms.select(F.col("term").bitwiseAND(F.lit(FILTER_CELLS - 1)).cast("int").alias("cell")).distinct()
    out = np.zeros(FILTER_CELLS, dtype=bool)
    out[cells.toArrow().column("cell").to_numpy()] = True
    return out


def _may_matter(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return wanted[(hashes & np.uint64(FILTER_CELLS - 1)).astype(np.int64)]


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences of each of ``terms`` over all documents (others may come along)."""
    wanted = docs.sparkSession.sparkContext.broadcast(_term_filter(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for _, texts in buffers(text_bytes(batch.column("text"))):
                hashes = _words(texts).hashes
                found.append(hashes[_may_matter(hashes, wanted.value)])
            terms, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": pa.array(terms.view(np.int64)), "n": pa.array(counts)})

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def rarest_places(counts: np.ndarray, width: int) -> np.ndarray:
    """Places in an item that hold one of the three rarest words of some window that can occur, at least nearly."""
    width = min(width, len(counts))
    windows = np.lib.stride_tricks.sliding_window_view(counts, width)
    possible = np.flatnonzero((windows == 0).sum(axis=1) <= (width >= NEAR_WINDOW))
    known = np.where(windows[possible] > 0, windows[possible], np.iinfo(np.int64).max)
    rarest = np.argsort(known, axis=1, kind="stable")[:, :3]
    return np.unique(rarest + possible[:, None])


def lookups(items: DataFrame, counts: DataFrame, width: int) -> DataFrame:
    """The terms to look up: term, item, place (word offset in the item) and needed matches."""
    places = items.select("item", F.posexplode("words").alias("place", "term"))
    known = places.join(counts, "term", "left").groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", "term", F.coalesce("n", F.lit(0)).alias("n")))).alias("words"))

    def work(batch):
        out: dict[str, list] = {"term": [], "item": [], "place": [], "needed": []}
        for item, words in zip(batch.column("item").to_pylist(), batch.column("words").to_pylist(), strict=True):
            for place in rarest_places(np.array([w["n"] for w in words]), width).tolist():
                out["term"].append(words[place]["term"])
                out["item"].append(item)
                out["place"].append(place)
                out["needed"].append(min(2, len(words)))
        yield {k: pa.array(v, pa.int64() if k in ("term", "item") else pa.int32()) for k, v in out.items()}

    return map_batches(known, "term long, item long, place int, needed int", work)


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of ``terms``: term, doc_id and all word positions in that document."""
    wanted = docs.sparkSession.sparkContext.broadcast(_term_filter(terms))

    def work(batch):
        ids = batch.column("doc_id")
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            words = _words(texts)
            at = np.flatnonzero(_may_matter(words.hashes, wanted.value))
            text = np.searchsorted(words.first, at, side="right") - 1
            order = np.lexsort((at, words.hashes[at], text))
            at, text = at[order], text[order]
            term = words.hashes[at]
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(opens)
            yield {"term": pa.array(term[first].view(np.int64)), "doc_id": ids.take(pa.array(text[first] + begin)),
                   "positions": pa.ListArray.from_arrays(
                       pa.array(np.append(first, len(at)), pa.int32()), pa.array(at - words.first[text], pa.int32()))}

    return map_batches(docs, "term long, doc_id long, positions array<int>", work)


def candidate_places(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Postings of items whose terms meet in a document: doc_id, item, and (place, positions) of each term."""
    return index.join(wanted, "term").groupBy("doc_id", "item").agg(
        F.collect_list(F.struct("place", "positions")).alias("postings"), F.max("needed").alias("needed"),
    ).filter("size(postings) >= needed")


def occurs_nearly(words: np.ndarray, item: np.ndarray, begins: np.ndarray, width: int) -> bool:
    """Whether a window of the item occurs near one of ``begins`` with up to ``GAP_WORDS`` words in place of one."""
    shifts, place = np.arange(1 - GAP_WORDS, GAP_WORDS), np.arange(len(item))
    for first in range(0, len(begins), BEGINS_AT_ONCE):
        at = begins[first:first + BEGINS_AT_ONCE, None, None] + shifts[:, None] + place
        same = (words[np.clip(at, 0, len(words) - 1)] == item) & (at >= 0) & (at < len(words))
        # Equal words in a row that end before, and that start after, each place.
        wrong_before = np.maximum.accumulate(np.where(same, -1, place), axis=2)
        wrong_after = np.minimum.accumulate(np.where(same, len(item), place)[:, :, ::-1], axis=2)[:, :, ::-1]
        before, after = np.zeros_like(at), np.zeros_like(at)
        before[:, :, 1:] = place[:-1] - wrong_before[:, :, :-1]
        after[:, :, :-1] = wrong_after[:, :, 1:] - place[1:]
        here = GAP_WORDS - 1  # the row without a shift
        for gap in range(GAP_WORDS + 1):
            moved = gap - 1  # how far the gap moves the words behind it
            if (before[:, here] + 1 + after[:, here + moved] >= width).any() or (
                    before[:, here - moved] + 1 + after[:, here] >= width).any():
                return True
    return False


def occurrences(words: np.ndarray, item: np.ndarray, postings: list[dict], width: int) -> tuple[np.ndarray, bool]:
    """Word positions inside occurring windows of the item, and whether one occurs at least nearly."""
    width = min(width, len(item))
    begins = np.concatenate([np.asarray(p["positions"], dtype=np.int64) - p["place"] for p in postings])
    starts, agree = np.unique(begins, return_counts=True)
    hit = []
    for start in starts[agree >= min(2, len(item))].tolist():
        low, high = max(start, 0), min(start + len(item), len(words))
        same = np.concatenate([[False], words[low:high] == item[low - start:high - start], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        hit += [np.arange(low + a, low + b) for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a >= width]
    if hit:
        return np.concatenate(hit), True
    # Two terms have to begin the item at nearly the same place.
    total = np.append(0, np.cumsum(agree))
    around = total[np.searchsorted(starts, starts + GAP_WORDS, side="left")] - total[np.searchsorted(starts, starts - GAP_WORDS, side="right")]
    near = width >= NEAR_WINDOW and occurs_nearly(words, item, starts[around >= 2], width)
    return np.zeros(0, dtype=np.int64), near


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids that occur, and near_item_ids.

    ``docs`` needs ``doc_id`` (a whole number, unique) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. Words are runs of digits, letters and
    characters beyond ASCII, compared with A-Z in lower case; a null text has none.
    Repeated items count once, and an item without an id marks words but is not
    listed. An item is near when one of its windows occurs, exactly or with up to ``GAP_WORDS`` other words in
    place of one; windows shorter than ``NEAR_WINDOW`` have to be exact. An empty benchmark hits nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = stored(benchmark_items(benchmark), "items")
    terms = items.select(F.explode("words").alias("term"))
    wanted = stored(lookups(items, term_counts(docs, terms), width), "lookups")
    index = stored(positional_index(docs, wanted), "index")
    found = candidate_places(index, wanted).join(items, "item").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "words", "postings")).alias("found"))

    def work(batch):
        candidates = batch.column("found")
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            words = _words(texts)
            n_hit, exact, near = [], [], []
            for i, own in enumerate(candidates.slice(begin, len(texts)).to_pylist()):
                hit, here, close = [np.zeros(0, dtype=np.int64)], set(), set()
                for item in own or ():
                    at, nearly = occurrences(words.hashes[words.first[i]:words.first[i + 1]],
                                             np.array(item["words"]).view(np.uint64), item["postings"], width)
                    hit.append(at)
                    if len(at):
                        here.add(item["item_id"])
                    if len(at) or nearly:
                        close.add(item["item_id"])
                n_hit.append(len(np.unique(np.concatenate(hit))))
                exact.append(sorted(here - {None}))
                near.append(sorted(close - {None}))
            yield {"doc_id": batch.column("doc_id").slice(begin, len(texts)), "n_words": pa.array(words.counts(), pa.int64()),
                   "n_hit": pa.array(n_hit, pa.int64()), "item_ids": pa.array(exact, pa.list_(pa.string())),
                   "near_item_ids": pa.array(near, pa.list_(pa.string()))}

    return map_batches(docs.join(found, "doc_id", "left").select("doc_id", "text", "found"),
                       "doc_id long, n_words long, n_hit long, item_ids array<string>, near_item_ids array<string>", work)


def is_contaminated():
    """At least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document in ``folder`` holds."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"))
