"""Join documents whose sets of word n-grams overlap, exactly.

A document's set holds its distinct runs of five words. Two documents are linked when
their sets share at least ``percent`` of their union.

All n-grams have one global order, rare ones first. Linked documents
share an n-gram among the first of both, so only documents that meet there are paired.
The order is cut into fragments; each pair's overlap is counted fragment by fragment,
in separate rows, and summed.

Links are needed only to connect documents. So each one is first paired with the most
central document it meets on an n-gram. Whoever meets a document of another group after
that is paired with all of those, unless a bound on the number of differences rules a link out.
Thus large groups of near copies don't produce all of their pairs, and no link that
connects different groups is missed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches, text_bytes
from reelsmith.operators.components import connected_components
from reelsmith.llm.hot_keys import frequent_keys, join_spread
from reelsmith.llm.near_dedup import shingle_sets
from reelsmith.llm.rolling import buffers
from reelsmith.session import stored

FRAGMENTS = 8

# Cells whose counts travel together, and n-grams counted at a time.
SLICE_CELLS, COUNTED_AT_ONCE = 4096, 1 << 20

# A set's parity: for each of 2048 hashed classes of n-grams, whether it holds an odd number.
PARITY_WORDS = 32
# Its size while documents are paired.
FOLDED_WORDS = 8

# Documents of one n-gram that a task compares strays with.
BLOCK_DOCUMENTS = 5000


@dataclass(frozen=True)
class GramOrder:
    """The global order: n-grams are hashed to cells, and cells are ranked by what they count."""

    rank: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> GramOrder:
        by_count = np.argsort(counts, kind="stable")
        rank = np.empty(len(counts), dtype=np.int32)
        rank[by_count] = np.arange(len(counts), dtype=np.int32)
        upto = np.cumsum(counts[by_count])
        return cls(rank, np.searchsorted(upto, upto[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS))

    def ranks(self, grams: np.ndarray) -> np.ndarray:
        return self.rank[grams % np.uint64(len(self.rank))]

    def first(self, grams: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` of a set's n-grams."""
        return grams[np.lexsort((grams, self.ranks(grams)))[:n]]

    def fragments(self, grams: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, self.ranks(grams), side="right")


def gram_order(docs: DataFrame, cells: int) -> GramOrder:
    """Count the n-grams of all texts by cell, and rank the cells."""

    def count(batches):
        counts, seen, held = np.zeros(cells, dtype=np.int64), [], 0
        for batch in batches:
            for _, texts in buffers(text_bytes(batch.column("text"))):
                for grams in shingle_sets(texts):
                    seen.append(grams)
                    held += len(grams)
                if held > COUNTED_AT_ONCE:
                    counts += np.bincount((np.concatenate(seen) % np.uint64(cells)).astype(np.int64), minlength=cells)
                    seen, held = [], 0
        if seen:
            counts += np.bincount((np.concatenate(seen) % np.uint64(cells)).astype(np.int64), minlength=cells)
        slices = counts.reshape(-1, SLICE_CELLS)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(range(len(slices)), pa.int32()),
            "counts": pa.array([s.astype(np.min_scalar_type(s.max())).tobytes() for s in slices], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(*(batch.column(c).to_pylist() for c in ("slice", "counts")), strict=True):
                own = np.frombuffer(counts, dtype=f"u{len(counts) // SLICE_CELLS}").astype(np.int64)
                sums[at] = sums[at] + own if at in sums else own
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(sums.keys(), pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    parts = docs.select("text").mapInArrow(count, "slice int, counts binary").repartition("slice").mapInArrow(
        add, "slice int, counts binary")
    counts = np.zeros((cells // SLICE_CELLS, SLICE_CELLS), dtype=np.int64)
    for row in parts.collect():  # as large as the sketch
        counts[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return GramOrder.of_counts(counts.ravel())


def parity(grams: np.ndarray) -> np.ndarray:
    """Bits that tell whether the set holds an odd number of n-grams of each hashed class."""
    odd = np.bincount((grams % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signed(docs: DataFrame, order, percent: int) -> DataFrame:
    """Per document: size and digest of its set, the first n-grams in the global order, and parity."""

    def work(batch):
        ids = batch.column("doc_id")
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            sets = shingle_sets(texts)
            digests = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), np.int64)
            first = [order.value.first(s, len(s) + percent * len(s) // -100 + 1 if len(s) else 0).view(np.int64) for s in sets]
            yield {"doc_id": ids.slice(begin, len(texts)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                   "high": pa.array(digests[::2]), "low": pa.array(digests[1::2]),
                   "first_grams": pa.array(first, pa.list_(pa.int64())),
                   "parity": pa.array([parity(s) for s in sets], pa.list_(pa.int64()))}

    return map_batches(
        docs, "doc_id long, n_shingles long, high long, low long, first_grams array<long>, parity array<long>", work)


def _segments(docs: DataFrame, order) -> DataFrame:
    """Each document's n-grams, one row per fragment of the global order."""

    def work(batch):
        ids = batch.column("doc_id")
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            owner, fragment, held = [], [], []
            for i, grams in enumerate(shingle_sets(texts)):
                fragments = order.value.fragments(grams)
                for f in np.unique(fragments).tolist():
                    owner.append(begin + i)
                    fragment.append(f)
                    held.append(grams[fragments == f].view(np.int64))
            yield {"doc_id": ids.take(pa.array(owner, pa.int64())), "fragment": pa.array(fragment, pa.int32()),
                   "grams": pa.array(held, pa.list_(pa.int64()))}

    return map_batches(docs, "doc_id long, fragment int, grams array<long>", work)


def _differences(parity: Column, other: Column, words: int = PARITY_WORDS) -> Column:
    """A lower bound for the number of n-grams that only one of two sets holds."""
    return reduce(Column.__add__, [F.bit_count(parity[i].bitwiseXOR(other[i])) for i in range(words)])


def _folded(parity: Column) -> Column:
    """The parity of a set over fewer classes, each joined from several."""
    return F.array(*[
        reduce(Column.bitwiseXOR, [parity[i] for i in range(k, PARITY_WORDS, FOLDED_WORDS)]) for k in range(FOLDED_WORDS)])


def links_among(pairs: DataFrame, docs: DataFrame, parities: DataFrame, order, percent: int) -> DataFrame:
    """The pairs that are linked, by overlaps counted in each fragment and summed.

    ``pairs`` has two ids, ``node`` and ``low``, and ``sizes``, the sum of both sets' sizes.
    Pairs whose parities alone show too many differences are not counted.
    """
    pairs = stored(pairs.distinct(), "pairs")
    frequent = [frequent_keys(pairs.groupBy(c).agg(F.count(F.lit(1)).alias("pairs")), [c], "pairs") for c in ("node", "low")]
    likely = join_spread(
        join_spread(pairs, parities.withColumnRenamed("doc_id", "node"), ["node"], frequent[0], "low"),
        parities.select(F.col("doc_id").alias("low"), F.col("parity").alias("other")), ["low"], frequent[1], "node").filter(
        (100 + percent) * _differences(F.col("parity"), F.col("other")) <= (100 - percent) * F.col("sizes"))
    likely = stored(likely.select("node", "low", "sizes").distinct(), "likely-pairs")
    ends = stored(likely.select(F.col("node").alias("doc_id")).union(likely.select("low")).distinct(), "paired")
    segments = stored(_segments(docs.join(ends, "doc_id", "left_semi"), order), "segments")
    one = segments.select(F.col("doc_id").alias("node"), "fragment", "grams")
    two = segments.select(F.col("doc_id").alias("low"), "fragment", F.col("grams").alias("others"))
    met = join_spread(join_spread(likely, one, ["node"], frequent[0], "low"), two, ["low", "fragment"], frequent[1], "node")
    # Copies of a row, id included, give the same overlap again.
    partial = met.select("node", "low", "sizes", "fragment", F.size(F.array_intersect("grams", "others")).alias("shared")).groupBy(
        "node", "low", "sizes", "fragment").agg(F.max("shared").alias("shared"))
    return partial.groupBy("node", "low", "sizes").agg(F.sum("shared").alias("shared")).filter(
        100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("node", "low")


def _may_link(slack: Column, other_slack: Column, n: Column, other_n: Column, percent: int) -> Column:
    """False where sizes, or n-grams known to differ, rule a link out.

    A document's slack grows with the n-grams it has ahead of the one both meet on. If that is
    the first they share, all of those differ; if not, the two meet on an earlier one as well.
    """
    return (slack + other_slack <= 0) & (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))


def ngram_groups(docs: DataFrame, percent: int = 80, cells: int = 1 << 20) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    ``docs`` needs ``doc_id`` (a whole number; only exact copies of a row may repeat it) and
    ``text``; other columns are ignored. Words are parted by blanks, tabs and line ends, and A-Z
    count as a-z. A text of one to four words is a single n-gram. A null text or one without
    words has none and is linked with nothing. A row without an id takes part only
    through rows with the same set. No rows in give no rows out.

    ``cells`` (a multiple of 4096) is the size of the table that ranks n-grams by frequency. It never
    changes the result; a larger one keeps more of the n-grams that many unlinked documents share
    from pairing them. Every task sends one to the merge, so it should stay well below a task's input.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = docs.sparkSession.sparkContext.broadcast(gram_order(docs, cells))
    signed = stored(_signed(docs, order, percent), "ngram-sets")

    # Equal sets are one class, joined through its smallest document.
    key = ["high", "low", "n_shingles"]
    filled = signed.filter("n_shingles > 0")
    classes = filled.groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    copied = frequent_keys(classes, key, "copies")
    followers = stored(join_spread(filled.select("doc_id", *key), classes.filter("copies > 1"), key, copied, "doc_id").filter(
        "doc_id > class_id").select("doc_id").distinct(), "followers")
    leading = filled.dropna(subset=["doc_id"]).join(followers, "doc_id", "left_anti")

    parities = leading.select("doc_id", "parity")

    # Documents by the n-grams they meet on.
    entries = leading.select("doc_id", "n_shingles", F.posexplode("first_grams").alias("ahead", "gram")).select(
        "gram", "doc_id", "n_shingles", ((100 + percent) * F.col("ahead") - (100 - percent) * F.col("n_shingles")).alias("slack"))
    repeated = stored(entries.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "repeated-ngrams")
    frequent = frequent_keys(repeated, ["gram"], "size")
    listed = stored(join_spread(entries, repeated, ["gram"], frequent, "doc_id"), "ngram-lists")
    centres = listed.groupBy("gram").agg(F.min(F.struct("slack", "doc_id", "n_shingles")).alias("centre")).select(
        "gram", F.col("centre.doc_id").alias("low"), F.col("centre.slack").alias("low_slack"), F.col("centre.n_shingles").alias("low_n"))
    centres = stored(centres, "centres")

    # First pair each document with the one that has the fewest n-grams of its own.
    stars = join_spread(listed, centres, ["gram"], frequent, "doc_id").filter(
        (F.col("doc_id") != F.col("low")) & _may_link(
            F.col("slack"), F.col("low_slack"), F.col("n_shingles"), F.col("low_n"), percent)).select(
        F.col("doc_id").alias("node"), "low", (F.col("n_shingles") + F.col("low_n")).alias("sizes"))
    links = stored(links_among(stars, docs, parities, order, percent), "links")
    groups = connected_components(links)

    # Then pair those still apart from it with everyone of another group they meet.
    grouped = stored(listed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "gram", "doc_id", "n_shingles", "slack", F.coalesce("component", "doc_id").alias("component"),
        F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int").alias("blocks")), "grouped")
    central = centres.join(groups.withColumnRenamed("node", "low"), "low", "left").select(
        "gram", "low_slack", F.coalesce("component", "low").alias("central"))
    strays = join_spread(grouped, central, ["gram"], frequent, "doc_id").filter(
        (F.col("component") != F.col("central")) & (F.col("slack") + F.col("low_slack") <= 0))
    strays = stored(strays.select(*grouped.columns), "strays")
    # Only lists with strays are looked at again, now with a bound on differences.
    hints = parities.select("doc_id", _folded(F.col("parity")).alias("parity")).distinct()
    one = strays.join(hints, "doc_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("one")
    two = grouped.join(strays.select("gram").distinct(), "gram", "left_semi").join(hints, "doc_id").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).alias("two")
    sizes = F.col("one.n_shingles") + F.col("two.n_shingles")
    rest = one.join(two, (F.col("one.gram") == F.col("two.gram")) & (F.col("one.block") == F.col("two.block"))
        & (F.col("one.component") != F.col("two.component"))
        & _may_link(F.col("one.slack"), F.col("two.slack"), F.col("one.n_shingles"), F.col("two.n_shingles"), percent)
        & ((100 + percent) * _differences(F.col("one.parity"), F.col("two.parity"), FOLDED_WORDS) <= (100 - percent) * sizes)).select(
        F.greatest("one.doc_id", "two.doc_id").alias("node"), F.least("one.doc_id", "two.doc_id").alias("low"), sizes.alias("sizes"))
    groups = connected_components(links.unionByName(links_among(rest, docs, parities, order, percent)))

    named = classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id"))
    linked = join_spread(filled.select("doc_id", *key), named, key, copied, "doc_id")
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(
        signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents in ``folder`` that are linked from 80 percent on."""
    return ngram_groups(spark.read.parquet(f"{folder}/documents.parquet"))
