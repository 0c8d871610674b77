"""The trie of all conversation prefixes, built from fingerprints that can be joined.

A run of turns has a fingerprint and a length, and those of two runs give the
fingerprint of one after the other. That makes three things cheap:

- a conversation can be split over partitions, as runs are joined afterwards;
- a conversation rebuilt from the head of another and its own later turns gets all
  its prefixes' fingerprints from the two stored runs, without being put together;
- the prefix one turn shorter has its fingerprint worked out from the longer one.

Equal fingerprints make a node. Each member of it refers to the stored digest of its
last turn and to the node before, and both must agree, which by induction proves
that the prefixes are equal.

Sums over subtrees need no walk through the trie: each node is counted once, for its
smallest conversation, and a subtree's nodes belong to the conversations that pass its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.llm.common import stage
from billtide.llm.mixing import word_count

MODULUS = (1 << 127) - 1
STEP = int.from_bytes(hashlib.sha256(b"conversation prefix").digest(), "big") % MODULUS
_STEP_BACK = pow(STEP, -1, MODULUS)
#: Conversation ids per piece of a node's id list.
IDS_PER_PIECE_BITS = 12
EMPTY = bytes(16)


@lru_cache(1 << 16)
def _steps(count: int) -> int:
    return pow(STEP, count, MODULUS)


def joined(first: int, second: int, second_length: int) -> int:
    """Fingerprint of a run of turns followed by another."""
    return (first * _steps(second_length) + second) % MODULUS


def _number(value: bytes | None) -> int:
    return int.from_bytes(value, "big") if value else 0


def _turn(digest: bytes) -> int:
    return int.from_bytes(digest[:16], "big") % MODULUS


def stored_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place in the conversation (from 1), fingerprint up to there, digest and words of each turn."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    narrow = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), digest.alias("digest"), word_count(text).alias("words"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    narrow = stage(narrow, "turn-digests")  # sampling the ranges reads it once more
    ranged = narrow.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, print_ = None, 0, 0
        for batch in batches:
            places, prints = [], []
            for conv, digest in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if conv != current:
                    current, place, print_ = conv, 0, 0
                place, print_ = place + 1, joined(print_, _turn(digest), 1)
                places.append(place)
                prints.append(print_.to_bytes(16, "big"))
            yield pa.record_batch([*batch.columns, pa.array(places, pa.int64()), pa.array(prints, pa.binary())], names=["conv_id", "part", "digest", "words", "place", "print"])

    schema = "conv_id long, part int, digest binary, words long, place long, print binary"
    runs = stage(ranged.select("conv_id", F.spark_partition_id().alias("part"), "digest", "words").mapInArrow(run, schema), "turn-runs")
    pieces = runs.groupBy("conv_id", "part").agg(F.max("place").alias("length"), F.max_by("print", "place").alias("print"))
    pieces = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "length", "print"))).alias("pieces"))
    before = {}
    for row in pieces.where(F.size("pieces") > 1).collect():  # conversations cut by a partition's edge: at most one per partition
        length, print_ = 0, 0
        for piece in row["pieces"]:
            before[row["conv_id"], piece["part"]] = (length, print_)
            length, print_ = length + piece["length"], joined(print_, _number(piece["print"]), piece["length"])
    if not before:
        return runs.drop("part")

    def continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, prints = [], []
            for conv, part, place, print_ in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "part", "place", "print")], strict=True):
                length, earlier = before.get((conv, part), (0, 0))
                places.append(length + place)
                prints.append(joined(earlier, _number(print_), place).to_bytes(16, "big") if earlier else print_)
            yield pa.record_batch([*batch.columns[:4], pa.array(places, pa.int64()), pa.array(prints, pa.binary())], names=batch.schema.names)

    return runs.mapInArrow(continued, schema).drop("part")


def prefix_members(stored: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per rebuilt conversation and depth: its prefix's fingerprint, the one before, and the last turn."""
    turn = F.struct("place", "print", "digest", "words")
    convs = stored.groupBy("conv_id").agg(F.count("*").alias("own_turns"), F.sort_array(F.collect_list(F.when(F.col("place") <= longest_head, turn))).alias("first"))
    heads = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("base_first"))
    convs = convs.withColumn("base", base).withColumn("head", head.cast("int")).join(heads, "base", "left")
    taken = F.when(F.col("base_first").isNotNull(), F.slice("base_first", F.lit(1), F.col("head"))).otherwise(F.slice("first", 1, 0))
    convs = convs.withColumn("taken", taken).withColumn("given", F.size("taken"))
    own_head = F.get("first", F.least(F.col("head").cast("long"), F.col("own_turns")).cast("int") - 1)["print"]
    rebuilt = convs.select(
        "conv_id",
        "head",
        "taken",
        "given",
        (F.col("given") + F.greatest(F.lit(0), F.col("own_turns") - F.col("head"))).alias("length"),
        F.get("taken", F.col("given") - 1)["print"].alias("new_head"),
        own_head.alias("own_head"),
    )
    rebuilt = stage(rebuilt, "rebuilt-conversations")
    none = F.lit(None).cast("binary")
    kept_head = rebuilt.select("conv_id", "length", F.inline("taken")).select(
        "conv_id", F.col("place").alias("depth"), "length", "print", "digest", "words", none.alias("new_head"), none.alias("own_head"), F.lit(0).cast("long").alias("since")
    )
    later = stored.join(rebuilt.drop("taken"), "conv_id").where("place > head")
    since = F.col("place") - F.col("head")
    later = later.select("conv_id", (since + F.col("given")).alias("depth"), "length", "print", "digest", "words", "new_head", "own_head", since.alias("since"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, parents = [], []
            for print_, digest, new_head, own_head, since in zip(*[batch.column(name).to_pylist() for name in ("print", "digest", "new_head", "own_head", "since")], strict=True):
                value = _number(print_)
                if new_head != own_head:  # the same later turns after another head
                    value = (value + (_number(new_head) - _number(own_head)) * _steps(since)) % MODULUS
                prints.append(value.to_bytes(16, "big"))
                parents.append(((value - _turn(digest)) * _STEP_BACK % MODULUS).to_bytes(16, "big"))
            columns = [batch.column(name) for name in ("conv_id", "depth", "length", "digest", "words")]
            yield pa.record_batch([*columns, pa.array(prints, pa.binary()), pa.array(parents, pa.binary())], names=["conv_id", "depth", "length", "digest", "words", "print", "parent"])

    schema = "conv_id long, depth long, length long, digest binary, words long, print binary, parent binary"
    root = rebuilt.select("conv_id", F.lit(0).cast("long").alias("depth"), "length", none.alias("digest"), F.lit(0).cast("long").alias("words"), F.lit(EMPTY).alias("print"), none.alias("parent"))
    return root.unionByName(kept_head.unionByName(later).mapInArrow(place, schema))


def prefix_nodes(members: DataFrame) -> DataFrame:
    """One row per distinct prefix; a fingerprint shared by different prefixes stops the job."""
    columns = ("depth", "digest", "parent")
    sides = [summary(name).alias(f"{side}_{name}") for name in columns for side, summary in (("least", F.min), ("most", F.max))]
    nodes = members.groupBy("print").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("depth") == F.col("length")).alias("n_ended"), F.min("words").alias("words"), *sides
    )
    same = F.lit(True)
    for name in columns:
        same = same & F.col(f"least_{name}").eqNullSafe(F.col(f"most_{name}"))
    sound = nodes.where(F.when(same, True).otherwise(F.raise_error(F.lit("different conversation prefixes share a fingerprint")).cast("boolean")))
    return sound.select("print", F.col("least_parent").alias("parent"), F.col("least_depth").alias("depth"), "conv_id", "n_convs", "n_ended", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))


def id_list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's ended conversations: print and ends_sha256.

    Ids are first joined in pieces of neighbouring ids, then the pieces of a node
    stream through its hash, so a node that many conversations end in is never held whole.
    """
    ended = members.where("depth = length").select("print", "conv_id", F.shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ended.groupBy("print", "piece").agg(ids.alias("ids")).repartition("print").sortWithinPartitions("print", "piece")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for print_, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if print_ == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = print_, hashlib.sha256()
                state.update(ids.encode())
            yield pa.record_batch([pa.array([row[0] for row in done], pa.binary()), pa.array([row[1] for row in done], pa.string())], names=["print", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([current], pa.binary()), pa.array([state.hexdigest()], pa.string())], names=["print", "ends_sha256"])

    return pieces.select("print", "ids").mapInArrow(digest, "print binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None, longest_head: int = 3) -> DataFrame:
    """All distinct prefixes of the conversations in ``turns`` (conv_id, turn, role, text).

    ``base`` and ``head`` are expressions over conv_id: each conversation is
    rebuilt from the first ``head`` turns (up to ``longest_head``) of conversation
    ``base`` and its own turns after its first ``head``. By default it stays as it is.

    Returns one row per prefix, the empty one included: conv_id (the smallest
    that starts with it) and depth, which together name it, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (words that need no second
    computation if shared prefixes are computed once, over the whole subtree) and
    ends_sha256 (of the ids of conversations that end there).

    Turns are taken in order, a null turn number first; equal numbers by role, then
    by digest. Null roles and texts count as empty, repeated rows as turns of
    their own. Rows without a conv_id are left out; without rows there is no trie.
    """
    stored = stored_turns(turns)
    members = stage(prefix_members(stored, F.col("conv_id") if base is None else base, F.lit(0) if head is None else head, longest_head), "prefix-members")
    nodes = stage(prefix_nodes(members), "prefix-nodes")

    leaf = (F.col("n_ended") == F.col("n_convs")).cast("long")
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum(leaf).alias("leaves"))
    below = members.select("conv_id", "print").join(owned, "conv_id").groupBy("print").agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("n_leaves"))
    shallower = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("saved_above", F.coalesce(F.sum("saved").over(shallower), F.lit(0)))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("print")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(below, "print").join(children, "print", "left").join(id_list_digests(members), "print", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
