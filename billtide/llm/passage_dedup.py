"""Removing passages that repeat an earlier document, word for word.

A passage is any run of ``window`` consecutive words. Every window is named by
an anchor: the smallest hash among the short blocks of words inside it. Equal
windows have equal anchors wherever they start, and neighbouring windows mostly
share one, so a document has few of them. Anchors are indexed over all
documents; every rolling window whose anchor another document has is then looked
up itself, and overlapping hits join into maximal exact repeats.

Exact copies are settled first by a hash of all their words, so a large group of
them costs one row each. Hits are found by grouping, never by pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.llm.common import stage, words_of
from billtide.llm.shingles import run_hashes, word_hashes

WINDOW_WORDS = 50
BLOCK_WORDS = 16


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of every ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    span = 1
    while span * 2 <= length:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window of a document, in order, from its word hashes."""
    block = min(BLOCK_WORDS, window)
    return sliding_minimum(run_hashes(hashes, block), window - block + 1)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(values))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a window that also occurs in a document with a smaller id.

    Windows are judged on the texts as given. Returns doc_id, text (the words
    left, joined by single spaces), n_words and n_removed. A repeat within one
    document stays. Null texts have no words; rows without an id lose nothing.
    Windows are compared by 64-bit hash together with their anchor's.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = texts.where("doc_id is not null")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, anchors = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                enough = len(words) >= window
                prints.append(blake2b(b" ".join(words), digest_size=16).digest() if enough else None)
                anchors.append(np.unique(window_anchors(word_hashes(words), window)) if enough else np.zeros(0, np.uint64))
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.binary()), _lists(anchors)], names=["doc_id", "print", "anchors"])

    indexed = stage(known.mapInArrow(index, "doc_id long, print binary, anchors array<long>").where("print is not null"), "anchors")
    first_copies = indexed.groupBy(F.col("print").alias("same")).agg(F.min("doc_id").alias("first"))
    numbered = indexed.join(first_copies, F.col("print") == F.col("same"))
    copies = numbered.where("doc_id > first").select("doc_id")

    anchored = numbered.where("doc_id = first").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchored.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("anchor")
    to_probe = stage(anchored.join(shared, "anchor").groupBy(F.col("doc_id").alias("probed")).agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text, anchors in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                hashes = word_hashes(words_of(text))
                wanted = np.isin(window_anchors(hashes, window), np.array(anchors, np.int64).view(np.uint64))
                hits = np.unique(run_hashes(hashes, window)[wanted])
                ids.append(np.full(len(hits), doc, np.int64))
                found.append(hits)
            if ids:
                yield pa.record_batch([pa.array(np.concatenate(ids)), _signed(np.concatenate(found))], names=["doc_id", "passage"])

    windows = known.join(to_probe, F.col("doc_id") == F.col("probed")).select("doc_id", "text", "anchors").mapInArrow(probe, "doc_id long, passage long")
    windows = stage(windows, "passages")
    first_seen = windows.groupBy("passage").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    repeats = windows.join(first_seen.select("passage", "least"), "passage").where("doc_id > least")
    repeats = repeats.groupBy(F.col("doc_id").alias("repeating")).agg(F.collect_list("passage").alias("passages"))
    whole = copies.select(F.col("doc_id").alias("repeating"), F.expr("cast(null as array<long>)").alias("passages"), F.lit(True).alias("is_copy")).distinct()
    marks = repeats.withColumn("is_copy", F.lit(False)).unionByName(whole)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, removed = [], [], []
            for text, passages, is_copy in zip(*[c.to_pylist() for c in batch.columns[1:]], strict=True):
                words = words_of(text)
                left = [] if is_copy else words
                if passages:
                    starts = np.isin(run_hashes(word_hashes(words), window), np.array(passages, np.int64).view(np.uint64))
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[: len(starts)] += starts
                    edges[window : window + len(starts)] -= starts
                    covered = np.cumsum(edges[:-1]) > 0
                    left = [word for word, gone in zip(words, covered.tolist(), strict=True) if not gone]
                kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
                before.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.record_batch(
                [batch.column(0), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    marked = texts.join(marks, F.col("doc_id") == F.col("repeating"), "left").select("doc_id", "text", "passages", "is_copy")
    return marked.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")
