"""Remove passages of words that an earlier document already holds.

A window is ``width`` consecutive words of one document. A word is removed when a
window covering it also starts in a document with a smaller id. Windows are judged on
the texts as given, not on what is left of them.

A count-min sketch over all partitions sorts out windows that occur once. It can
only overestimate, so no repeated window is lost, and a second pass groups just the
windows estimated to repeat, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches, text_bytes
from reelsmith.llm.rolling import Words, buffers, mix, run_hashes
from reelsmith.llm.stretches import Windows, merged_spans, repeated_stretches, span_lists, spans_by_document

_SECOND = np.uint64(0xA0761D6478BD642F)


def _window_hashes(texts_with_spans: DataFrame, width: int) -> DataFrame:
    """128-bit hash of every window that starts inside the given spans of a document."""

    def work(batch):
        ids, spans = batch.column("doc_id"), span_lists(batch.column("spans"))
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            words = Words(texts)
            high = run_hashes(words.hashes, width)
            low = run_hashes(mix(words.hashes ^ _SECOND), width)
            owner, starts = [], []
            for i in range(len(texts)):
                if spans[begin + i] is None:
                    continue
                a, b = spans[begin + i]
                lengths = b - a
                steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                starts.append(np.repeat(a, lengths) + steps)
                owner.append(np.full(len(steps), i))
            if not owner:
                continue
            owner, starts = np.concatenate(owner), np.concatenate(starts)
            at = words.first[owner] + starts
            yield {
                "doc_id": ids.take(pa.array(owner + begin)), "start": pa.array(starts, pa.int32()),
                "high": pa.array(high[at].view(np.int64)), "low": pa.array(low[at].view(np.int64)),
            }

    return map_batches(texts_with_spans, "doc_id long, start int, high long, low long", work)


def repeated_word_spans(docs: DataFrame, width: int = 50, gram: int = 8) -> DataFrame:
    """Word spans (doc_id, start, end) covered by windows that start in an earlier document."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_stretches(docs, Windows(of_words=True, width=width, gram=gram))
    copies = found.filter("doc_id > first_doc").select(
        "doc_id", "start", (F.col("start") + F.col("n") + (width - 1)).alias("end"))
    open_windows = found.filter("doc_id <= first_doc AND differs").select(
        "doc_id", "start", (F.col("start") + F.col("n")).alias("end"))
    # A left join, as in the last step, so that Spark deals out the texts once for both.
    windows = _window_hashes(docs.join(spans_by_document(open_windows), "doc_id", "left").select("doc_id", "text", "spans"), width)
    firsts = windows.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    ).filter("last_doc > first_doc").drop("last_doc")
    later = windows.join(firsts, ["high", "low"]).filter("doc_id > first_doc").select(
        "doc_id", "start", (F.col("start") + width).alias("end"))
    return copies.unionByName(later)


def remove_repeated_words(docs: DataFrame, width: int = 50, gram: int = 8) -> DataFrame:
    """Per document: doc_id, kept text, n_words and n_removed.

    ``docs`` needs ``doc_id`` (a whole number, unique) and ``text``; other columns are
    ignored. Words are parted by blanks, tabs and line ends, and the kept ones come
    joined by one blank. A null or blank text has no words and gives an empty text. A
    document shorter than a window keeps everything. Exact copies of a row, id
    included, count as one document. No rows in give no rows out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = spans_by_document(repeated_word_spans(docs, width, gram))

    def work(batch):
        texts, spans = text_bytes(batch.column("text")), span_lists(batch.column("spans"))
        kept, n_words, n_removed = [], [], []
        for text, own in zip(texts, spans, strict=True):
            words = text.split()
            n, gone = len(words), 0
            if own is not None:
                begin, end = merged_spans(*own, n)
                gone = int((end - begin).sum())
                for a, b in zip(begin[::-1].tolist(), end[::-1].tolist(), strict=True):
                    del words[a:b]
            kept.append(b" ".join(words).decode("utf-8"))
            n_words.append(n)
            n_removed.append(gone)
        yield {"doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
               "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}

    return map_batches(docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans"),
                       "doc_id long, text string, n_words long, n_removed long", work)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the SHA-256 of what is left of every document in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
