"""Group documents whose word shingles are nearly the same.

A document's set holds its distinct runs of five words. Two documents are linked
when their sets share at least ``similarity`` percent of their union, and a group is
everything reachable over links.

1. MinHash signatures put documents into bands. Documents that meet in a band are
   candidates; joining each to the smallest document of its band, instead of to all
   others there, gives clusters in which every link lies.
2. Each cluster is compared in blocks of bounded size. Signatures reduced to the low
   bits of their minima are packed, and counting equal bits estimates the similarity,
   corrected for bits that agree by chance. Pairs that may reach the limit are confirmed
   on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches, text_bytes
from reelsmith.operators.components import connected_components
from reelsmith.llm.rolling import Words, buffers, mix, run_hashes
from reelsmith.session import stored

SHINGLE_WORDS = 5

# 20 bands of 4 minima: a pair at 80 percent shares none with probability 3e-5.
BANDS, BAND_MINIMA = 20, 4
N_MINIMA = BANDS * BAND_MINIMA
LOW_BITS = 4
PER_WORD = 64 // LOW_BITS

# Shingles of one block of a cluster; two blocks are compared in a task at a time.
BLOCK_SHINGLES = 500_000

_KEYS = mix(np.arange(1, 2 * N_MINIMA + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _KEYS[:N_MINIMA], _KEYS[N_MINIMA:] | np.uint64(1)
_LANE_ENDS = np.uint64(sum(1 << i for i in range(0, 64, LOW_BITS)))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, lower-casing A-Z."""
    words = Words(texts, lower=True)
    runs = run_hashes(words.hashes, SHINGLE_WORDS)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        else:  # the whole short text is one shingle
            out.append(run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0])
    return out


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``N_MINIMA`` smallest hashes for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((N_MINIMA, len(sets)), dtype=np.uint64)
    for k in range(N_MINIMA):
        np.minimum.reduceat((joined ^ _FLIPS[k]) * _FACTORS[k], starts, out=out[k])
    return out.T


def packed_low_bits(smallest: np.ndarray) -> np.ndarray:
    """Keep the low bits of mixed minima, 16 of them to a 64-bit word."""
    low = (mix(smallest) & np.uint64((1 << LOW_BITS) - 1)).reshape(len(smallest), -1, PER_WORD)
    return np.bitwise_or.reduce(low << (np.arange(PER_WORD, dtype=np.uint64) * np.uint64(LOW_BITS)), axis=2)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal lanes, less the share that agrees by chance."""
    differs = others ^ one
    for shift in (1, 2):
        differs |= differs >> np.uint64(shift)
    equal = 1 - np.bitwise_count(differs & _LANE_ENDS).sum(axis=1) / N_MINIMA
    chance = 1 / (1 << LOW_BITS)
    return (equal - chance) / (1 - chance)


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size, 128-bit digest of the set, and its band keys."""

    def work(batch):
        ids = batch.column("doc_id")
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            sets = shingle_sets(texts)
            filled = [i for i, s in enumerate(sets) if len(s)]
            digests = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), np.int64)
            bands: list[list[int] | None] = [None] * len(sets)
            if filled:
                table = minima([sets[i] for i in filled]).reshape(-1, BAND_MINIMA)
                keys = run_hashes_of_rows(table).reshape(-1, BANDS).view(np.int64).tolist()
                for i, own in zip(filled, keys, strict=True):
                    bands[i] = own
            yield {"doc_id": ids.slice(begin, len(texts)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                   "high": pa.array(digests[::2]), "low": pa.array(digests[1::2]),
                   "bands": pa.array(bands, pa.list_(pa.int64()))}

    return map_batches(docs, "doc_id long, n_shingles long, high long, low long, bands array<long>", work)


def run_hashes_of_rows(table: np.ndarray) -> np.ndarray:
    """One hash per row; the row's place among the bands is part of it."""
    out = (np.arange(len(table)) % BANDS).astype(np.uint64)
    for column in table.T:
        out = mix(out ^ column)
    return out


def links_in_block(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], across: bool, percent: int) -> np.ndarray:
    """Smallest document each one reaches over links within the block.

    With ``across`` only pairs from different sides are compared; the others are
    compared elsewhere.
    """
    order = np.argsort(ids, kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bits = packed_low_bits(minima(sets))
    # Five standard errors below the limit, where a linked pair is practically never found.
    share = percent / 100
    floor = share - 5 * np.sqrt(share * (1 - share) / N_MINIMA) - 0.02
    group = np.arange(len(ids))
    marked = np.zeros(len(shingles) and shingles.max() + 1, dtype=bool)
    for i in range(len(ids) - 1):
        later = np.arange(i + 1, len(ids))
        later = later[group[later] != group[i]]
        if across:
            later = later[sides[later] != sides[i]]
        # Sets of too different sizes can't share enough.
        smaller, larger = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
        later = later[100 * smaller >= percent * larger]
        later = later[estimated_similarity(bits[i], bits[later]) >= floor]
        if not len(later):
            continue
        own = shingles[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        lengths = sizes[later]
        begins = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) - np.repeat(begins - (ends[later] - lengths), lengths)
        shared = np.add.reduceat(marked[shingles[at]].astype(np.int64), begins)
        marked[own] = False
        linked = later[100 * shared >= percent * (sizes[i] + lengths - shared)]
        if len(linked):
            joined = np.unique(np.append(group[linked], group[i]))
            group[np.isin(group, joined)] = joined[0]
    out = np.empty_like(ids)
    out[order] = ids[group]
    return out


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links inside clusters, as (node, low) pairs that connect each group."""

    def solve(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array([r[3] for r in rows], dtype=np.int64)
        sets = [s for _, texts in buffers([r[5] or b"" for r in rows]) for s in shingle_sets(texts)]
        return ids, links_in_block(ids, np.array([r[4] for r in rows]), sets, rows[0][1] != rows[0][2], percent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def links():
            ids, low = solve(held)
            return pa.RecordBatch.from_pydict({"node": pa.array(ids[ids != low]), "low": pa.array(low[ids != low])})

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
                if held and row[:3] != held[0][:3]:
                    yield links()
                    held = []
                held.append(row)
        if held:
            yield links()

    keys = ("cluster", "one", "two")
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(work, "node long, low long")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id of its group) and kept.

    ``docs`` needs ``doc_id`` (a whole number, unique) and ``text``; other columns are
    ignored. One document of each group is kept, the one with the smallest id. A text of
    one to four words is a single shingle. A null text or one without words has no
    shingles and is a group of its own. No rows in give no rows out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(docs), "signatures")
    # Equal sets are one class, compared through its smallest document.
    classes = signed.filter("n_shingles > 0").groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    leading = signed.filter("n_shingles > 0").join(
        classes, (signed["doc_id"] == classes["class_id"]), "left_semi")
    banded = leading.select("doc_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("most > least")
    clusters = connected_components(
        banded.join(met, "band").select(F.col("doc_id").alias("node"), F.col("least").alias("low")))
    members = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(leading.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    paired = members.select(
        F.col("component").alias("cluster"), F.col("node").alias("doc_id"), "side",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    blocks = paired.join(docs, "doc_id").select(
        "cluster", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"),
        "doc_id", "side", F.encode("text", "UTF-8").alias("text"))
    groups = connected_components(_links(blocks, percent))
    grouped = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "high", "low", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    return signed.join(grouped, ["high", "low", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``, linked from 85 percent on."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
