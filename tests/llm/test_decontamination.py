"""Benchmark passages in documents, compared with a search of every window in every text.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from billtide.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, n_hit int", "item_id long, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    windows = {}
    for item, text, *_ in items:
        found = words(text)
        size = min(window, len(found))
        for at in range(len(found) - size + 1) if size else ():
            windows.setdefault(tuple(found[at : at + size]), set()).add(item)
    rows = []
    for doc, text, *_ in docs:
        found, hit, held = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if (run := tuple(found[at : at + size])) in windows:
                    hit.update(range(at, at + size))
                    held |= windows[run]
        rows.append((doc, len(found), len(hit), sorted(str(i) for i in held if i is not None), bool(hit)))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcé7", k=rng.randint(1, 3))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, prose(rng.randint(11, 40))) for i in range(30)]
    items += [(30, "A short item, it's here"), (31, "solo"), (32, None), (33, ""), (34, "?!"), (35, items[0][1]), (None, items[1][1]), (3, items[4][1]), (3, items[3][1])]
    docs = [(i, f"{prose(rng.randint(0, 60))}. {items[i % 30][1].upper()}; {prose(rng.randint(0, 60))}", 5) for i in range(40)]
    cut = items[5][1].split(" ")
    docs += [(40, " ".join(cut[:9]), 5), (41, " ".join(cut[:10]), 5), (42, " ".join(cut[:5] + ["x"] + cut[5:]), 5), (43, "so a SHORT item -- it s here: solo solo", 5)]
    docs += [(44, None, 5), (45, "", 5), (46, "\n", 5), (47, prose(9000) + " " + items[7][1], 5), (1, items[1][1] * 2, 5), (None, items[2][1], 5), (None, "clean", 5)]
    return docs, items


def found_in(docs, items):
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    rows = decontamination.find_benchmark_passages(docs, items).collect()
    assert all(row["n_items"] == len(row["item_ids"]) for row in rows)
    return sorted((tuple(row[c] for c in columns) for row in rows), key=str)


def test_every_window_of_every_item_is_found(spark, texts):
    docs, items = texts
    assert found_in(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)) == sorted(expected(docs, items), key=str)


def test_a_full_bitmap_changes_nothing(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(decontamination, "MOST_BITS", 1)
    monkeypatch.setattr(decontamination, "BITS_PER_SHINGLE", 1)
    assert found_in(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)) == sorted(expected(docs, items), key=str)


def test_empty_tables(spark, texts):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(texts, (DOCS, ITEMS)))
    assert found_in(docs.limit(0), items) == []
    assert {row[2:] for row in map(lambda r: (*r[:3], *map(str, r[3:])), found_in(docs, items.limit(0)))} == {(0, "[]", "False")}
