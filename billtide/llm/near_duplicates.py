"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full shingle sets decide.

1. Each document gets ``SAMPLES`` MinHash values of its word shingles, band keys
   over them, and an odd sketch: a bitmap in which every sample flips one bit.
   The bits in which two sketches differ give a precise estimate of a high
   similarity.
2. Documents with equal shingle sets are one class with the smallest id standing
   for it; only those go on.
3. Within each band bucket, sketches are compared by XOR and population count.
   Only the resulting clusters leave the task, as one edge per document.
4. Documents of a candidate cluster are compared by their full sets.

Large buckets and clusters are cut into packs, and tasks compare packs with
packs, so no task holds a whole group and no row is written per pair. Bands are
chosen so that two documents at the threshold miss each other in all of them
less than once in ten million pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.llm.common import stage, words_of
from billtide.llm.components import components
from billtide.llm.shingles import mixed, shingle_set

SAMPLES, BANDS, SKETCH_BITS = 128, 32, 512
#: How far below the threshold an estimate may lie before a pair is dismissed: over five standard errors.
MARGIN = 0.2
SKETCHES_PER_PACK, SETS_PER_PACK = 1_024, 256

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, SAMPLES, np.uint64)
_TAGS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of ``SAMPLES`` hash functions over a non-empty set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        values = shingles[at : at + 512, None] * _FACTORS + _SHIFTS
        np.minimum(least, values.min(0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of samples."""
    return mixed((mixed(samples + _TAGS) * _FACTORS).reshape(BANDS, -1).sum(1, dtype=np.uint64))


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit words."""
    flips = np.bincount((mixed(samples ^ _TAGS) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity implied by the number of bits in which two odd sketches differ."""
    open_share = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(open_share)


def signatures(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_shingles, print (of the whole set), bands and sketch of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bands, sketches = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(lowered(text), shingle_words)
                sizes.append(len(shingles))
                if len(shingles):
                    samples = minhashes(shingles)
                    prints.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(band_keys(samples).view(np.int64).tolist())
                    sketches.append(odd_sketch(samples).tobytes())
                else:
                    prints.append(None), bands.append(None), sketches.append(None)
            columns = [
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "print", "bands", "sketch"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(sign, "doc_id long, n_shingles long, print binary, bands array<long>, sketch binary")


def lowered(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case."""
    return [word.lower() for word in words_of(text)]


def compared(members: DataFrame, group: str, payload: str, per_pack: int, compare: Callable) -> DataFrame:
    """Compare all members of each group, pack by pack; returns links (a, b).

    ``members``: the group, doc_id, payload and ``members`` (the group's size).
    ``compare(ids, payloads, split)`` gets the members of two packs, the second
    from position ``split`` on (0 when a pack is compared with itself), and
    labels them so that those that belong together share a label. Each is then
    linked to the smallest id under its label, which keeps the links few: buckets
    that hold the same documents return the same ones.
    """
    packs = F.greatest(F.lit(1), F.ceil(F.col("members") / per_pack))
    packed = (
        members.withColumn("pack", F.pmod(F.xxhash64("doc_id"), packs))
        .groupBy(group, "pack")
        .agg(F.first(packs).alias("packs"), F.collect_list(F.struct("doc_id", payload)).alias("rows"))
    )
    packed = stage(packed, "packs")
    # Each pack meets itself and every later pack; most groups have one pack and meet nobody else.
    own = packed.select("rows", F.expr("cast(null as array<struct<doc_id: long, payload: binary>>)").alias("others"))
    crowded = packed.where("packs > 1")
    left = crowded.select(group, "rows", F.explode(F.sequence(F.lit(0), F.col("packs") - 1)).alias("other"), "pack").where("other > pack")
    right = crowded.select(group, F.col("pack").alias("other"), F.col("rows").alias("others"))
    met = left.join(right, [group, "other"]).select("rows", "others")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for rows, others in zip(batch.column(0), batch.column(1), strict=True):
                first, second = rows.as_py(), others.as_py() or []
                both = [tuple(row.values()) for row in first + second]
                if len(both) > 1:
                    ids = np.array([row[0] for row in both], np.int64)
                    found.update(stars(ids, compare(ids, [row[1] for row in both], len(first) if second else 0)))
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return own.unionByName(met).mapInArrow(link, "a long, b long").distinct()


def merge(count: int, split: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label positions so that those connected by ``alike(i, others)`` share a label.

    Asks only about pairs that are not connected yet.
    """
    labels = np.arange(count)
    for i in range(split or count - 1):
        start = max(split, i + 1)
        others = start + np.flatnonzero(labels[start:] != labels[i])
        if len(others):
            for label in np.unique(labels[others[alike(i, others)]]):
                labels[labels == label] = labels[i]
    return labels


def stars(ids: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of each id with the smallest id that has its label."""
    order = np.lexsort((ids, labels))
    ids, labels = ids[order], labels[order]
    starts = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
    least = np.repeat(ids[starts], np.diff(np.r_[starts, len(ids)]))
    return [(a, b) for a, b in zip(ids.tolist(), least.tolist(), strict=True) if a != b]


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a shingle-set similarity of ``threshold`` or more.

    Returns doc_id, n_shingles, component_id (the smallest id reachable over
    links, the document's own included) and kept (it is that smallest one).
    Words are runs between ASCII white space with A-Z in lower case. Documents
    without words link with nothing. Rows without an id are kept, with a null
    component. Thresholds below 0.8 need more bands than this module draws.
    """
    if threshold < 0.8:
        raise ValueError("threshold must be at least 0.8")
    percent = round(threshold * 100)

    def sketches_alike(ids: np.ndarray, payloads: list[bytes], split: int) -> np.ndarray:
        sketches = np.frombuffer(b"".join(payloads), np.uint64).reshape(len(ids), -1)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            differing = np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.int64)
            return estimated_similarity(differing) >= threshold - MARGIN

        return merge(len(ids), split, alike)

    def sets_alike(ids: np.ndarray, payloads: list[bytes], split: int) -> np.ndarray:
        sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
        sizes = np.array([len(some) for some in sets], np.int64)
        _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(counts > 1) - 1
        bits = np.zeros((len(ids), -(-int(shared[-1] + 1) // 64) * 64 or 64), np.uint8)
        row = np.repeat(np.arange(len(ids)), sizes)
        common = counts[place] > 1
        bits[row[common], shared[place[common]]] = 1
        words = np.packbits(bits, axis=1).view(np.uint64)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            both = np.bitwise_count(words[others] & words[i]).sum(1, dtype=np.int64)
            return 100 * both >= percent * (sizes[others] + sizes[i] - both)

        return merge(len(ids), split, alike)

    signed = stage(signatures(docs, shingle_words, id_col, text_col), "signatures")
    classes = signed.where("print is not null").groupBy(F.col("print").alias("__print")).agg(F.min("doc_id").alias("first"))
    first_ones = signed.where("doc_id is not null").join(classes, (F.col("print") == F.col("__print")) & (F.col("doc_id") == F.col("first")))

    buckets = first_ones.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    crowded = buckets.join(sizes, "bucket").join(signed.select("doc_id", F.col("sketch").alias("payload")), "doc_id")
    clusters = stage(components(compared(crowded, "bucket", "payload", SKETCHES_PER_PACK, sketches_alike)), "clusters")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(lowered(text), shingle_words).tobytes() for text in batch.column(3).to_pylist()]
            yield pa.record_batch([*batch.columns[:3], pa.array(sets, pa.binary())], names=["cluster", "doc_id", "members", "payload"])

    cluster_sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    wanted = clusters.join(cluster_sizes, "component").select(F.col("component").alias("cluster"), "node", "members")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # A merge join at every size: the clusters grow with the documents, so they are never broadcast.
    candidates = texts.join(wanted.hint("merge"), F.col("doc_id") == F.col("node")).select("cluster", "doc_id", "members", "text")
    candidates = candidates.mapInArrow(shingled, "cluster long, doc_id long, members long, payload binary")
    linked = components(compared(candidates, "cluster", "payload", SETS_PER_PACK, sets_alike))

    named = signed.select("doc_id", "n_shingles", "print").join(classes, F.col("print") == F.col("__print"), "left")
    found = named.join(linked, F.col("first") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    result = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
