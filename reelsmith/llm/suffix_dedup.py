"""Remove bytes that repeat an earlier part of the collection, with suffix arrays.

A byte is removed when a string of ``width`` bytes covering it also starts earlier: in
a document with a smaller id, or further up in the same one. Strings are judged on
the texts as given, and matches never cross documents.

Stretches of text that occur once are sorted out first and equal stretches are
reduced to their first copy. The rest is dealt to shards by anchor, so that equal
strings meet in one shard. Each shard builds a suffix array by induced sorting;
neighbours that share ``width`` bytes or more are repeats. An anchor with more
different stretches than a shard can hold, such as a short line in very many texts, is
dealt out by whole strings of ``width`` bytes instead, compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.columns import SLICE_ROWS, map_batches, text_bytes
from reelsmith.llm.rolling import buffers, run_hashes
from reelsmith.llm.stretches import Windows, merged_spans, repeated_stretches, span_lists, spans_by_document, tokens
from reelsmith.llm.suffix_sorting import common_prefixes, suffix_array

# Letters of a shard's text: 0 ends it, 1 ends a stretch, byte b is b + 2.
_END, _GAP, _LETTERS = 0, 1, 258

# A shard is sorted in parts of about this many bytes. An anchor whose stretches may hold
# more is crowded: its strings are dealt out one by one.
SHARD_BYTES = 500_000


def later_in_group(group: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """True where a place comes after the first of its group; rows are in order of group, document and place.

    Exact copies of a row share id and place; neither of them is earlier.
    """
    first = np.searchsorted(group, group)
    return (doc_ids != doc_ids[first]) | (places != places[first])


def later_repeats(pieces: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``width`` bytes that also start earlier: piece index and offset of each."""
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", dtype=np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum(lengths + 1) - 1
    first = ends - lengths
    text[ends], text[-1] = _GAP, _END
    order = suffix_array(text, _LETTERS)
    piece = np.repeat(np.arange(len(pieces)), lengths + 1)
    piece = np.append(piece, len(pieces) - 1)
    breaks = np.zeros(len(text), dtype=bool)
    breaks[first] = True
    shared = common_prefixes(text, order, breaks, int(lengths.max()) + 1)
    run = np.cumsum(shared[order] < width)
    whole = np.append(np.repeat(ends, lengths + 1), 0) - np.arange(len(text)) >= width
    windows, run = order[whole[order]], run[whole[order]]
    owner = piece[windows]
    offset = windows - first[owner]
    by_place = np.lexsort((starts[owner] + offset, doc_ids[owner], run))
    owner, offset, run = owner[by_place], offset[by_place], run[by_place]
    place = starts[owner] + offset
    repeat = later_in_group(run, doc_ids[owner], place)
    return owner[repeat], offset[repeat]


def _runs(owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring offsets with one owner; both are in order."""
    opens = np.ones(len(owner), dtype=bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    begin = np.flatnonzero(opens)
    return begin, np.append(begin[1:], len(owner))[: len(begin)] - 1


def _single_strings(anchors: np.ndarray, ids: np.ndarray, starts: np.ndarray, pieces: list[bytes], width: int) -> Iterator[dict]:
    """Every string of ``width`` bytes in the pieces by its hash, for ``_sort_shards``.

    Where a string occurs several times here, only the earliest has to be compared with
    other tasks. The others are repeats; they are dealt out by document.
    """
    values, first = tokens(pieces, of_words=False)
    n = np.diff(first) - width + 1
    owner = np.repeat(np.arange(len(pieces)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    string = run_hashes(values, width)[first[owner] + offset]
    order = np.lexsort((starts[owner] + offset, ids[owner], string, anchors[owner]))
    owner, offset, string = owner[order], offset[order], string[order]
    group = np.cumsum(np.append(True, (string[1:] != string[:-1]) | (anchors[owner[1:]] != anchors[owner[:-1]])))
    repeat = later_in_group(group, ids[owner], starts[owner] + offset)
    again, at = owner[repeat], offset[repeat]
    order = np.lexsort((at, again))
    again, at = again[order], at[order]
    begin, last = _runs(again, at)
    again, from_, to = again[begin], at[begin], at[last]
    yield _rows(ids[again], None, ids[again], starts[again] + from_, starts[again] + to + width, None)
    owner, offset, string = owner[~repeat], offset[~repeat], string[~repeat]
    place = starts[owner] + offset
    yield _rows(anchors[owner], string.view(np.int64), ids[owner], place, place + width, None)


def _rows(anchor, string, doc_id, start, end, piece) -> dict:
    none = [None] * len(doc_id)
    return {"anchor": pa.array(anchor, pa.int64()), "string": pa.array(none if string is None else string, pa.int64()),
            "doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()),
            "piece": pa.array(none if piece is None else piece, pa.binary())}


def _cut_out(texts_with_spans: DataFrame, width: int) -> DataFrame:
    """The bytes of every span, with its anchor and place; crowded ones string by string."""

    def work(batch):
        ids, held = batch.column("doc_id").to_pylist(), batch.column("spans").to_pylist()
        rows = [(s["crowded"], s["anchor"], doc_id, s["start"], s["end"], text[s["start"]:s["end"]])
                for doc_id, text, spans in zip(ids, text_bytes(batch.column("text")), held, strict=True) for s in spans or ()]
        alone = [row[1:] for row in rows if not row[0]]
        if alone:
            anchor, doc_id, start, end, piece = zip(*alone, strict=True)
            yield _rows(anchor, None, doc_id, start, end, piece)
        crowded = [row[1:] for row in rows if row[0]]
        for begin, pieces in buffers(row[4] for row in crowded):
            anchor, doc_id, start = np.array([row[:3] for row in crowded[begin:begin + len(pieces)]], dtype=np.int64).T
            yield from _single_strings(anchor, doc_id, start, pieces, width)

    return map_batches(texts_with_spans, "anchor long, string long, doc_id long, start int, end int, piece binary", work)


def _sort_shards(pieces: DataFrame, width: int) -> DataFrame:
    """Spans of repeated strings, found shard by shard.

    Rows with a piece are compared within their anchor. Rows with a ``string`` are
    compared by it, and all but the earliest are repeats. The rest are known repeats.
    """

    def spans(held: list[tuple]) -> pa.RecordBatch:
        _, ids, starts, texts = zip(*held, strict=True)
        ids, starts = np.array(ids, dtype=np.int64), np.array(starts, dtype=np.int64)
        owner, offset = later_repeats(list(texts), ids, starts, width)
        order = np.lexsort((offset, owner))
        owner, offset = owner[order], offset[order]
        begin, last = _runs(owner, offset)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids[owner[begin]]),
            "start": pa.array(starts[owner[begin]] + offset[begin], pa.int32()),
            "end": pa.array(starts[owner[last]] + offset[last] + width, pa.int32())})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        earliest = np.zeros((4, 0), dtype=np.int64)  # of the string that the last batch ended in
        for batch in batches:
            by_string, has_piece = batch.column("string").is_valid(), batch.column("piece").is_valid()
            known = pa.compute.invert(pa.compute.or_(by_string, has_piece))
            yield batch.filter(known).select(["doc_id", "start", "end"])
            single = batch.filter(by_string)
            if len(single):
                columns = np.stack([single.column(c).to_numpy().astype(np.int64) for c in ("anchor", "string", "doc_id", "start")])
                anchor, string, doc_id, start = columns = np.concatenate([earliest, columns], axis=1)
                group = np.cumsum(np.append(True, (string[1:] != string[:-1]) | (anchor[1:] != anchor[:-1])))
                repeat = later_in_group(group, doc_id, start)
                earliest = columns[:, [np.searchsorted(group, group[-1])]]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_id[repeat]), "start": pa.array(start[repeat], pa.int32()),
                                                  "end": pa.array(start[repeat] + width, pa.int32())})
            whole = batch.filter(has_piece).select(["anchor", "doc_id", "start", "piece"])
            for row in zip(*(column.to_pylist() for column in whole.columns), strict=True):
                if size > SHARD_BYTES and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield spans(held)

    return pieces.repartition("anchor", "string").sortWithinPartitions("anchor", "string", "doc_id", "start").mapInArrow(
        work, "doc_id long, start int, end int")


def repeated_byte_spans(docs: DataFrame, width: int = 100, gram: int = 24) -> DataFrame:
    """Byte spans (doc_id, start, end) covered by strings that start earlier."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    end = (F.col("start") + F.col("n") + (width - 1)).alias("end")
    found = repeated_stretches(docs, Windows(of_words=False, width=width, gram=gram))
    copies = found.filter("doc_id > first_doc OR again").select("doc_id", "start", end)
    # A stretch has at most 2 * width - gram bytes.
    crowded = (F.col("contexts") * (2 * width - gram) > SHARD_BYTES).alias("crowded")
    open_stretches = found.filter("doc_id <= first_doc AND NOT again AND differs").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", end, "anchor", crowded)).alias("spans"))
    # A left join, as in the last step, so that Spark deals out the texts once for both.
    pieces = _cut_out(docs.join(open_stretches, "doc_id", "left").select("doc_id", "text", "spans"), width)
    return copies.unionByName(_sort_shards(pieces, width))


def remove_repeated_bytes(docs: DataFrame, width: int = 100, gram: int = 24, as_text: bool = False) -> DataFrame:
    """Per document: doc_id, kept bytes, n_bytes, n_removed and n_spans (maximal removed runs).

    ``docs`` needs ``doc_id`` (a whole number, unique) and ``text``; other columns are
    ignored. A null text is empty. A document shorter than ``width`` keeps everything.
    Exact copies of a row, id included, count as one document. No rows in give no
    rows out. The kept bytes can end inside a character where a repeat did. With ``as_text`` they
    are a text, without the characters that a cut runs through.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = spans_by_document(repeated_byte_spans(docs, width, gram))

    def cut(batch):
        kept, sizes, removed, runs = [], [], [], []
        for text, own in zip(text_bytes(batch.column("text")), span_lists(batch.column("spans")), strict=True):
            begin, end = merged_spans(*own, len(text)) if own else (np.zeros(0, dtype=np.int64),) * 2
            edges = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(text)]
            left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
            sizes.append(len(text))
            removed.append(len(text) - len(left))
            runs.append(len(begin))
        return {"doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64())}

    def work(batch):
        for begin in range(0, len(batch), SLICE_ROWS):
            yield cut(batch.slice(begin, SLICE_ROWS))

    return map_batches(docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans"),
                       f"doc_id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long", work)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and the SHA-256 of what is left of every document in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
