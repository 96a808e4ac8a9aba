"""Tell usable documents from junk by simple statistics of their text.

Fixed rules reject texts that are too short or mostly repeat themselves. For the rest, an
isolation forest over each statistic finds unusual documents; how unusual is too much is
calibrated on labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches, text_bytes
from reelsmith.llm.isolation_forest import IsolationForest, grow_forest
from reelsmith.llm.rolling import PLAIN_WORDS, Words, buffers, byte_set, mix, run_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3

_SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
_STARTS_CHARACTER = ~byte_set((0x80, 0xBF))

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The statistics of each text, by name."""
    words = Words(texts)
    codes = np.frombuffer(words.raw, dtype=np.uint8)
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    repeated = np.zeros(len(words.hashes), dtype=bool)
    runs = run_hashes(words.hashes, REPEAT_WORDS)
    text = np.repeat(np.arange(len(texts)), words.counts())[: len(runs)]
    inside = np.flatnonzero(np.arange(len(runs)) + REPEAT_WORDS <= words.first[1:][text])
    keys = runs[inside] ^ mix(text[inside].astype(np.uint64) + np.uint64(1))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = inside[counts[which] > 1]
    for step in range(REPEAT_WORDS):
        repeated[twice + step] = True
    dup_lines = []
    for t in texts:
        lines = [line for line in t.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": words.counts(),
        "word_chars": per_text(PLAIN_WORDS[codes] & _STARTS_CHARACTER[codes], bounds),
        "n_symbols": per_text(_SYMBOLS[codes], bounds),
        "n_dup_lines": np.array(dup_lines, dtype=np.int64),
        "n_repeat_words": per_text(repeated, words.first),
    }


def features(found: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics relative to the length of the text, one row per text."""
    words = np.maximum(found["n_words"], 1)
    return np.stack([found["word_chars"] / words, np.log1p(100 * found["n_symbols"] / words),
                     np.log1p(100 * found["n_dup_lines"] / words), np.log1p(100 * found["n_repeat_words"] / words)], axis=1)


def fails_base_rules(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


@dataclass(frozen=True)
class QualityModel:
    """Forests with the column of ``features`` each looks at, and the score from which it rejects."""

    forests: tuple[tuple[int, IsolationForest, float], ...] = ()

    def keeps(self, found: dict[str, np.ndarray]) -> np.ndarray:
        kept = ~fails_base_rules(found)
        rows = features(found)
        for column, forest, limit in self.forests:
            kept[kept] = forest.scores(rows[kept][:, [column]]) < limit
        return kept


def calibrated_limit(scores: np.ndarray, good: np.ndarray, most_good_lost: float) -> float:
    """The cut with the most right verdicts that rejects at most a share of the good rows."""
    order = np.argsort(-scores, kind="stable")
    ranked, good = scores[order], good[order]
    lost, caught = np.cumsum(good), np.cumsum(~good)
    last = np.append(ranked[1:] != ranked[:-1], True)  # equal scores share a verdict
    allowed = last & (lost <= most_good_lost * max(good.sum(), 1))
    gain = np.where(allowed, caught - lost, 0)
    best = int(np.argmax(gain)) if len(gain) else 0
    if not len(gain) or gain[best] <= 0:
        return np.inf
    return float(ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most_good_lost: float = 0.01) -> QualityModel:
    """Grow and calibrate forests on at most ``sample_rows`` labelled documents.

    Each statistic has a forest of its own, so that one telling statistic is not drowned
    by the others. Statistics are taken up one by one, as long as they find junk that the
    earlier ones left.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk); rows without one are
    left out. The sample follows the hash of the ids, so it is the same on every run. With
    no labelled documents, or labels of one kind only, just the base rules decide.
    """
    chosen = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def work(batch):
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            found = rule_statistics(texts)
            yield {"quality": batch.column("quality").slice(begin, len(texts))} | {k: pa.array(v) for k, v in found.items()}

    # At most ``sample_rows`` ids are sent to the scan.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
    table = map_batches(sample, "quality int, " + ", ".join(f"{s} long" for s in STATISTICS), work).toArrow()
    found = {s: table.column(s).to_numpy() for s in STATISTICS}
    good = table.column("quality").to_numpy() == 1
    judged = ~fails_base_rules(found)
    good = good[judged]
    if good.all() or not good.any():
        return QualityModel()
    rows = features(found)[judged]
    order = np.lexsort((good, *rows.T))  # the same on every run
    rows, good = rows[order], good[order]
    forests = []
    for column in range(rows.shape[1]):
        own = rows[:, [column]]
        forest = grow_forest(own)
        scores = forest.scores(own)
        forests.append((column, forest, scores))
    chosen, left = [], np.ones(len(rows), dtype=bool)
    while forests:
        limits = [calibrated_limit(scores[left], good[left], most_good_lost) for _, _, scores in forests]
        gains = [int((~good[left & (s >= limit)]).sum() - good[left & (s >= limit)].sum())
                 for (_, _, s), limit in zip(forests, limits, strict=True)]
        best = int(np.argmax(gains))
        if gains[best] <= 0:
            break
        column, forest, scores = forests.pop(best)
        chosen.append((column, forest, limits[best]))
        left &= scores < limits[best]
    return QualityModel(tuple(chosen))


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id, the statistics, base_failed and kept.

    A null or blank text has no words and fails the base rules. Repeated rows are judged
    alike; other columns are ignored.
    """

    def work(batch):
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            found = rule_statistics(texts)
            yield {"doc_id": batch.column("doc_id").slice(begin, len(texts))} | {k: pa.array(v, pa.int64()) for k, v in found.items()} | {
                "base_failed": pa.array(fails_base_rules(found)), "kept": pa.array(model.keeps(found))}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS)
                       + ", base_failed boolean, kept boolean", work)


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that ``judge_quality`` would keep."""

    def run(batches):
        for batch in batches:
            kept = [model.keeps(rule_statistics(texts)) for _, texts in buffers(text_bytes(batch.column("text")))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for all documents in ``folder``, calibrated on its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
