"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Merging never joins two bytes that no vocabulary token holds side by side, so a text can
be cut there for certain. The fragments are encoded independently and their ids put
together; as fragments recur, most of them are encoded only once per task.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches, text_bytes
from reelsmith.llm.rolling import buffers

VOCABULARY_FILE = "byte_bpe_50k.json"

# Encoded fragments a task remembers before it starts afresh.
REMEMBERED_FRAGMENTS = 200_000

# Fragments encoded at a time; the library's results are much larger than the ids in them.
BATCH_FRAGMENTS = 5_000


def default_vocabulary() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _letters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def token_contents(vocabulary: str) -> list[bytes]:
    """The bytes that each token id stands for."""
    parsed = json.loads(vocabulary)
    byte_of = _letters_of_bytes()
    contents = {i: bytes(byte_of[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
    contents |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return [contents.get(i, b"") for i in range(max(contents) + 1)]


class Coder:
    """A vocabulary with its certain cuts and its memory of encoded fragments."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        neighbours = np.zeros((256, 256), dtype=bool)
        for token in token_contents(vocabulary):
            codes = np.frombuffer(token, dtype=np.uint8)
            neighbours[codes[:-1], codes[1:]] = True
        # The split into words, which comes before merging, always parts a visible character
        # from a blank after it, and looks no further back. So cuts are made at such places.
        visible = [chr(c) for c in [*range(0x21, 0x7F), *range(0xC0, 0x250)]
                   if not neighbours[chr(c).encode()[-1], 0x20]]
        self.cut = re.compile(f"(?<=[{re.escape(''.join(visible))}])(?= )") if visible else re.compile(r"\Z(?!)")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit numbers."""
        fragments = [self.cut.split(t) for t in texts]
        if len(self.known) > REMEMBERED_FRAGMENTS:
            self.known = {}
        known = self.known
        new = list({f for own in fragments for f in own if f not in known})
        for begin in range(0, len(new), BATCH_FRAGMENTS):
            some = new[begin:begin + BATCH_FRAGMENTS]
            for fragment, found in zip(some, self.tokenizer.encode_batch(some, add_special_tokens=False), strict=True):
                known[fragment] = np.array(found.ids, dtype="<u4").tobytes()
        return [b"".join([known[f] for f in own]) for own in fragments]


def _vocabulary(path: str | None) -> str:
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


def _decoded(ids: bytes, contents: list[bytes]) -> str:
    return b"".join([contents[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None, decoded: bool = False) -> DataFrame:
    """Per document: doc_id, token_ids (little-endian unsigned 32-bit numbers) and n_tokens.

    The ids are those of encoding the whole text at once. ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored, repeated rows are encoded alike, and a null or
    empty text has no tokens. The vocabulary is read where the job is started. With ``decoded`` there is
    also the text that ``decode_ids`` gives, made by the same worker process.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary_path))

    def work(batch, made):
        coder, contents = made
        for begin, texts in buffers(text_bytes(batch.column("text"))):
            ids = coder.encode([t.decode("utf-8") for t in texts])
            columns = {"doc_id": batch.column("doc_id").slice(begin, len(texts)), "token_ids": pa.array(ids, pa.binary()),
                       "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64())}
            yield columns | ({"text": pa.array([_decoded(i, contents) for i in ids], pa.string())} if decoded else {})

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                       "doc_id long, token_ids binary, n_tokens long" + ", text string" * decoded, work,
                       lambda: (Coder(vocabulary.value), token_contents(vocabulary.value) if decoded else []))


def decode_ids(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``, to the result of ``encode_texts``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary_path))

    def work(batch, contents):
        for begin, some in buffers(text_bytes(batch.column("token_ids"))):
            yield {name: batch.column(name).slice(begin, len(some)) for name in ("doc_id", "token_ids", "n_tokens")} | {
                "text": pa.array([_decoded(ids, contents) for ids in some], pa.string())}

    return map_batches(encoded.select("doc_id", "token_ids", "n_tokens"),
                       "doc_id long, token_ids binary, n_tokens long, text string", work, lambda: token_contents(vocabulary.value))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of all documents in ``folder``."""
    coded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
