"""The trie of conversation prefixes, compared with one built from whole rebuilt conversations.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billtide.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(rows, base=lambda c: c, head=lambda c: 0):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in own.items()}
    rebuilt = {c: own.get(base(c), [])[: head(c)] + turns[head(c) :] for c, turns in own.items()}
    members = defaultdict(list)
    for conv, turns in sorted(rebuilt.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    nodes = []
    for prefix, convs in members.items():
        under = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in under if len(p) == len(prefix) + 1]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in under)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in under if p)
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        nodes.append((convs[0], len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    texts = ["one", "two words", "", None, "a b  c\n", "é", "two words "]
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 1, 2, 3, 4, 6])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(texts), 3))
    rows = [row for row in rows if row[0] != 40]  # a block without its first conversation
    rows += [(5, None, "user", "one", 3), (5, None, "user", "one", 3), (None, 0, "user", "lost", 3), (9000, 1, "", "", 3)]
    rows += [(200, turn, "user", rng.choice(texts), 3) for turn in range(300)] + [(7000 + i, 0, "user", "hello", 3) for i in range(200)]
    rng.shuffle(rows)
    return rows


def found_in(turns, **rebuilding):
    return sorted((tuple(row[c] for c in COLUMNS) for row in prefix_trie.prefix_trie(turns, **rebuilding).collect()), key=str)


def test_prefixes_of_conversations_as_they_are(spark, rows):
    some = [row for row in rows if row[0] != 200]
    assert found_in(spark.createDataFrame(some, SCHEMA)) == expected(some)


def test_prefixes_of_rebuilt_conversations(spark, rows):
    conv = F.col("conv_id")
    head = F.crc32(conv.cast("string").cast("binary")) % 4
    found = found_in(spark.createDataFrame(rows, SCHEMA).repartition(4), base=conv - conv % 20, head=head)
    assert found == expected(rows, lambda c: c - c % 20, lambda c: zlib.crc32(str(c).encode()) % 4)


def test_a_conversation_split_over_partitions(spark):
    turns = [(conv, turn, "user", f"{turn % 7}", 3) for conv in (1, 2) for turn in range(400)]
    placed = prefix_trie.stored_turns(spark.createDataFrame(turns, SCHEMA)).orderBy("conv_id", "place").collect()
    assert [row["place"] for row in placed] == 2 * list(range(1, 401))
    assert [row["print"] for row in placed[:400]] == [row["print"] for row in placed[400:]]


def test_no_conversations(spark):
    assert found_in(spark.createDataFrame([], SCHEMA)) == []
