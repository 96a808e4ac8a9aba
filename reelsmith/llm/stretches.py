"""Find the stretches of text that may repeat, without moving the text itself.

The question is which windows of ``width`` tokens (words or bytes) occur more than
once in a collection. Each window is represented by its *anchor*, the run of
``gram`` tokens inside it with the smallest hash. Equal windows have equal anchors
at equal offsets, and neighbouring windows mostly share one, so a collection has
far fewer anchors than windows. Consecutive windows with one anchor form a
*stretch*.

1. A count-min sketch of the anchors, merged from the sketches of all partitions,
   overestimates how often a window can occur.
2. Only stretches whose anchor is estimated to occur twice or more are written out.
3. Equal stretches are grouped exactly. What is left to compare are the different
   stretches that share an anchor; the operators built on this module do that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches, text_bytes
from reelsmith.llm.rolling import Words, buffers, mix, run_hashes, sliding_min, span_hashes
from reelsmith.session import stored

_POSITION_BITS = np.uint64(31)
_POSITION_MASK = np.uint64((1 << 31) - 1)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

BLOCK_CELLS = 1 << 16


@dataclass(frozen=True)
class Windows:
    """What a window is: ``width`` tokens, anchored by one of its runs of ``gram`` tokens.

    ``sketch_cells`` is the size of the count-min sketch over both of its rows. One
    bit per cell reaches every task, so 2**28 cells are 32 MB whatever the input.
    """

    of_words: bool
    width: int
    gram: int
    sketch_cells: int = 1 << 28


def tokens(texts: list[bytes], of_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, and the first token of each text (plus the end)."""
    if of_words:
        words = Words(texts)
        return words.hashes, words.first
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return _BYTE_VALUES[joined], np.cumsum([0] + [len(t) for t in texts])


def find_stretches(values: np.ndarray, first: np.ndarray, windows: Windows) -> dict[str, np.ndarray]:
    """Stretches of every text: text index, first window, number of windows, anchor and content hash."""
    grams = run_hashes(values, windows.gram)
    span = windows.width - windows.gram + 1
    if len(grams) < span:
        none = np.zeros(0, dtype=np.int64)
        return {"text": none, "start": none, "n": none,
                "anchor": none.astype(np.uint64), "content": none.astype(np.uint64)}
    ranked = ((grams >> _POSITION_BITS) << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_min(ranked, span) & _POSITION_MASK).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + windows.width <= first[1:][text])
    at, text = at[inside], text[inside]
    opens = np.ones(len(inside), dtype=bool)
    opens[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(opens)
    n = np.diff(np.append(begin, len(inside)))
    start = inside[begin]
    return {
        "text": text[begin],
        "start": start - first[text[begin]],
        "n": n,
        "anchor": grams[at[begin]],
        "content": span_hashes(values, start, start + n - 1 + windows.width),
    }


def _cells(anchors: np.ndarray, sketch_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in the sketch's two rows."""
    half = np.uint64(sketch_cells // 2)
    return ((anchors & np.uint64(0xFFFFFFFF)) % half).astype(np.uint32), (
        (anchors >> np.uint64(32)) % half + half).astype(np.uint32)


def repeat_sketch(docs: DataFrame, windows: Windows) -> np.ndarray:
    """Packed bits of the merged count-min sketch: set where a cell counts two or more.

    Counters stop at two, all that the question needs. Each partition sketches its
    own texts; the sketches meet block by block, and one bit per cell comes back.
    """
    size = windows.sketch_cells

    def sketch(batches):
        seen = []
        for batch in batches:
            for _, texts in buffers(text_bytes(batch.column("text"))):
                found = find_stretches(*tokens(texts, windows.of_words), windows)
                anchors, text = found["anchor"], found["text"]
                if windows.of_words:  # only other documents count
                    key = np.unique(np.stack([anchors, text.astype(np.uint64)]), axis=1) if len(anchors) else None
                    anchors = key[0] if key is not None else anchors
                seen.extend(_cells(anchors, size))
        if not seen:
            return
        cells, counts = np.unique(np.concatenate(seen), return_counts=True)
        del seen
        blocks, begin = np.unique(cells // BLOCK_CELLS, return_index=True)
        low = (cells % BLOCK_CELLS).astype(np.uint16)
        once, more = [], []
        for a, b in zip(begin, [*begin[1:], len(cells)], strict=True):
            twice = counts[a:b] > 1
            once.append(low[a:b][~twice].tobytes())
            more.append(low[a:b][twice].tobytes())
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(blocks, pa.int32()), "once": pa.array(once, pa.binary()), "more": pa.array(more, pa.binary())})

    def merge(batches):
        block, counts = None, np.zeros(BLOCK_CELLS, dtype=np.uint8)

        def packed():
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()),
                "repeated": pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())})

        for batch in batches:
            for key, once, more in zip(*(batch.column(c).to_pylist() for c in ("block", "once", "more")), strict=True):
                if key != block:
                    if block is not None:
                        yield packed()
                    block = key
                    counts[:] = 0
                cells = np.frombuffer(once, dtype=np.uint16)
                counts[cells] = np.minimum(counts[cells] + 1, 2)
                counts[np.frombuffer(more, dtype=np.uint16)] = 2
        if block is not None:
            yield packed()

    parts = (
        docs.select("text").mapInArrow(sketch, "block int, once binary, more binary")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(merge, "block int, repeated binary")
    )
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        at = row["block"] * (BLOCK_CELLS // 8)
        bits[at:at + BLOCK_CELLS // 8] = np.frombuffer(row["repeated"], dtype=np.uint8)
    return bits


def estimated_repeated(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """True where both sketch rows count two or more; never false for an anchor that repeats."""
    out = np.ones(len(anchors), dtype=bool)
    for cells in _cells(anchors, len(bits) * 8):
        out &= (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return out


def repeated_stretches(docs: DataFrame, windows: Windows) -> DataFrame:
    """Stretches that may repeat, each with what is known from grouping equal ones.

    ``docs`` has ``doc_id`` and ``text``. Columns: doc_id, start, n (windows),
    anchor, first_doc (smallest doc_id with this very stretch), again (the
    same document holds it further up), contexts (how many different stretches share the
    anchor) and differs (there are others than this one).
    """
    bits = docs.sparkSession.sparkContext.broadcast(repeat_sketch(docs, windows))

    def scan(batch):
        ids = batch.column("doc_id")
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            found = find_stretches(*tokens(texts, windows.of_words), windows)
            keep = estimated_repeated(found["anchor"], bits.value)
            text, start, n, anchor, content = (v[keep] for v in found.values())
            order = np.lexsort((start, content, text))
            again = np.zeros(len(order), dtype=bool)
            again[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
            yield {
                "doc_id": ids.take(pa.array(text + begin)),
                "start": pa.array(start, pa.int32()), "n": pa.array(n, pa.int32()),
                "anchor": pa.array(anchor.view(np.int64)), "content": pa.array(content.view(np.int64)),
                "again": pa.array(again),
            }

    found = stored(
        map_batches(docs.select(F.col("doc_id").cast("long"), "text"),
                    "doc_id long, start int, n int, anchor long, content long, again boolean", scan),
        "stretches").dropna()  # nothing is null; saying so lets later joins share one exchange
    distinct = found.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_doc"))
    shared = distinct.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("contexts")).filter("contexts > 1")
    # Anchors met once were only estimated to repeat, or repeat as a whole.
    return found.join(distinct, ["anchor", "content"]).join(shared, "anchor", "left").select(
        "doc_id", "start", "n", "anchor", "first_doc", "again", F.coalesce("contexts", F.lit(1)).alias("contexts"),
        F.col("contexts").isNotNull().alias("differs"))


def spans_by_document(spans: DataFrame) -> DataFrame:
    """One row per document with all its token spans (start, end)."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged_spans(starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching spans; ends stay within ``size``."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(np.minimum(ends[order], size))
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] > reach[:-1]
    begin = np.flatnonzero(opens)
    return starts[begin], reach[np.append(begin[1:] - 1, len(starts) - 1)]


def span_lists(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """Per row, the starts and ends of a column of span lists; None for null."""
    flat = column.flatten()
    starts, ends = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "end"))
    lengths = np.array([n or 0 for n in pa.compute.list_value_length(column).to_pylist()], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return [(starts[a:b], ends[a:b]) if b > a else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
