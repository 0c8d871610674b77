"""Each text operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, names, numbers and keys are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billtide.llm import host_rules, jobs, line_dedup, mixing, near_duplicates, packing, passage_dedup, quality_classifier, surrogates, token_files, vector_search
from billtide.llm.common import stage

SCHEMA = "doc_id long, text string, source string, score double, n_lines int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    """Random prose with exact and near copies, shared passages and lines, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    texts = [prose(rng.randint(1, 300)) for _ in range(60)]
    shared = prose(70)
    texts += [texts[i] for i in (0, 0, 0, 7, 8)] + [f"{prose(30)} {shared} {prose(20)}" for _ in range(6)]
    for i in (10, 11, 12, 12, 12):
        near = texts[i].split(" ")
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    texts += [None, "", " \t\n", "one", "One", "a b a b", "x " * 3000, "é  b  c\x1cd  <|endoftext|> ", "A shared LINE here\n  a shared line HERE \nnew", "a shared line here"]
    return [(i, text, [None, "s1", "s2", "s2"][i % 4], 1.0, 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return stage(spark.createDataFrame(rows, SCHEMA).repartition(3), "test-documents")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_shared_by_documents_stay_in_the_first(docs, rows, nothing, scratch):
    def key(line):
        core = line.strip(" \t\n\x0b\x0c\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), core) if len(core) >= 10 else None

    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    found = {row["doc_id"]: row for row in line_dedup.deduplicate_lines(docs, f"{scratch}/index").collect()}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) is None or min(holders[key(line)]) == doc]
        row = found[doc]
        assert (row["text"] or "", row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.deduplicate_lines(nothing, f"{scratch}/empty").count() == 0


def test_removing_a_batch_undoes_it(spark, scratch):
    schema = "doc_id long, text string"
    first = spark.createDataFrame([(1, "the first line\nonly here, once")], schema)
    second = spark.createDataFrame([(2, "The First Line\nanother line"), (3, "another line")], schema)
    index = line_dedup.LineIndex(spark, f"{scratch}/index")
    index.add(first)
    index.add(second)
    assert sorted(row["doc_id"] for row in index.repeats().collect()) == [2, 3]
    index.remove(first)
    assert [row["doc_id"] for row in line_dedup.LineIndex(spark, f"{scratch}/index").repeats(batch=1).collect()] == [3]


def test_batches_added_removed_and_added_again(spark, scratch):
    def docs(*ids):
        return spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string")

    def repeats(batch=None):
        return sorted(row["doc_id"] for row in line_dedup.LineIndex(spark, f"{scratch}/index").repeats(batch).collect())

    texts = {1: "shared by one and two\nshared by one and four", 2: "shared by one and two", 3: "held by three alone", 4: "shared by one and four"}
    line_dedup.LineIndex(spark, f"{scratch}/index").add(docs(1, 3))
    line_dedup.LineIndex(spark, f"{scratch}/index").add(docs(2))
    assert repeats() == [2]
    line_dedup.LineIndex(spark, f"{scratch}/index").remove(docs(1))
    index = line_dedup.LineIndex(spark, f"{scratch}/index")
    keys = line_dedup.line_keys(docs(1, 3)).select("key")
    assert index.maybe_known(keys, 0).count() == 2  # nobody holds the line of one and four any more
    assert repeats(1) == []
    index.add(docs(4))
    assert repeats() == []
    index.add(docs(1))
    assert repeats() == [2, 4]
    index.remove(docs(1))
    assert repeats(3) == repeats(4) == []
    index.add(spark.createDataFrame([], "doc_id long, text string"))
    assert repeats() == []
    index.add(docs(1))
    assert repeats() == [2, 4]


def test_cuckoo_filter_never_forgets():
    values = np.random.default_rng(1).integers(0, 1 << 63, 5_000).tolist()
    cuckoo = line_dedup.CuckooFilter(len(values))
    for value in values:
        cuckoo.add(value)
    cuckoo = line_dedup.CuckooFilter(stored=cuckoo.to_bytes())
    assert all(value in cuckoo for value in values)
    for value in values[:2_500]:
        cuckoo.remove(value)
    assert all(value in cuckoo for value in values[2_500:])
    assert sum(value in cuckoo for value in values[:2_500]) < 25


def test_repeated_passages_go(docs, rows, nothing):
    seen, found = set(), {row["doc_id"]: row for row in passage_dedup.drop_repeated_passages(docs).collect()}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        covered = {i + k for i, run in enumerate(runs) if run in seen for k in range(50)}
        seen.update(runs)
        left = " ".join(word for i, word in enumerate(words) if i not in covered)
        assert (found[doc]["text"], found[doc]["n_words"], found[doc]["n_removed"]) == (left, len(words), len(covered))
    assert passage_dedup.drop_repeated_passages(nothing).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    sets = {}
    for doc, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {doc: low if c == high else c for doc, c in component.items()}
    found = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == {doc: (len(sets[doc]), component[doc]) for doc in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_packs_of_members_are_compared_with_each_other(docs, monkeypatch):
    whole = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_PACK", 1)
    monkeypatch.setattr(near_duplicates, "SETS_PER_PACK", 1)
    assert near_duplicates.near_duplicates(docs).orderBy("doc_id").collect() == whole


def test_token_files_lie_where_spark_looks_for_them(spark):
    assert token_files.located(spark, "/data/tokens") == token_files.located(spark, "file:/data/tokens") == "file:///data/tokens"
    with pytest.raises(ValueError, match="no file system for 'http'"):
        token_files.located(spark, "http://store/tokens")


def test_token_files_round_trip(spark, docs, rows, nothing, scratch):
    file = jobs.default_tokenizer()
    tokenizer = Tokenizer.from_file(file)
    written = token_files.write_token_files(docs, f"{scratch}/tokens", file, shards=3).collect()
    found = token_files.read_token_files(spark, f"{scratch}/tokens", [(row["shard"], row["tokens"]) for row in written]).orderBy("start").collect()
    start, expected = 0, []
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert [tuple(row) for row in found] == expected
    assert token_files.write_token_files(nothing, f"{scratch}/none", file).collect() == []


def test_packing_leaves_no_gaps_and_little_room(docs, rows, nothing):
    file, length = jobs.default_tokenizer(), 256
    pieces = packing.pack_documents(docs, file, length).collect()
    places, parts = defaultdict(list), defaultdict(list)
    for row in pieces:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
        parts[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    for spots in places.values():
        spots.sort()
        assert [offset for offset, _ in spots] == [sum(size for _, size in spots[:i]) for i in range(len(spots))]
        assert sum(size for _, size in spots) <= length
    assert len(parts) == len(rows)
    for own in parts.values():
        own.sort()
        assert all(size == length for _, _, size in own[1:])
        assert [start for _, start, _ in own] == [sum(size for *_, size in own[:i]) for i in range(len(own))]
    assert len(places) <= sum(row["length"] for row in pieces) / length + 2
    assert packing.pack_documents(nothing, file).count() == 0


def test_tightest_open_sequence_is_found():
    bins, rooms, rng = packing.OpenBins(100), [], random.Random(2)
    for _ in range(2_000):
        size = rng.randint(1, 100)
        fitting = [room for room in rooms if room >= size]
        _, offset = bins.place(size)
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        assert offset == 100 - room
        if room > size:
            rooms.append(room - size)


def test_mix_is_the_queue_of_all_copies_cut_at_the_budget(docs, rows, nothing):
    sizes = jobs.sized(docs)
    targets = mixing.source_targets(mixing.weights_in_turn(sizes))
    mixed = mixing.mix(sizes, targets).collect()
    words = {doc: len(WORD.findall(text or "")) for doc, text, *_ in rows}
    assert {row["doc_id"]: row["size"] for row in mixed} == words

    order = {row["doc_id"]: row["hash"] for row in sizes.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "size").alias("hash")).collect()}
    aims = {row["source"]: row for row in targets.collect()}
    queue = []
    for source, aim in aims.items():
        own = sorted((doc for doc, _, of, *_ in rows if of == source), key=lambda doc: (order[doc] % mixing.SLICES, order[doc]))
        sent = 0
        for epoch in range(3):
            for doc in own:
                if words[doc] or not epoch:
                    queue.append(((sent + words[doc] / 2) / aim["target"], doc))
                sent += words[doc]
    budget, total, expected = sum(words.values()), 0, defaultdict(list)
    for time, doc in sorted(queue):
        if total + words[doc] / 2 <= budget:
            expected[doc].append(pytest.approx(time))
        total += words[doc]
    assert {row["doc_id"]: row["finish_times"] for row in mixed} == {doc: expected[doc] for doc in words}

    taken, largest = Counter(), max(words.values())
    for row in mixed:
        taken[row["source"]] += row["size"] * len(row["finish_times"])
    assert sum(row["target"] for row in aims.values()) == pytest.approx(budget)
    assert all(row["target"] <= 3 * row["source_size"] + 1e-6 for row in aims.values())
    assert abs(sum(taken.values()) - budget) <= largest / 2
    assert all(abs(taken[source] - row["target"]) <= largest for source, row in aims.items())
    again = mixing.mixed_documents(docs, mixing.mix(sizes, targets))
    assert again.columns == docs.columns and again.count() == sum(len(row["finish_times"]) for row in mixed)
    empty = jobs.sized(nothing)
    assert mixing.mix(empty, mixing.source_targets(mixing.weights_in_turn(empty))).count() == 0


def test_mix_with_older_columns_ties_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a", 5, "old"), (None, "a", 5, "old"), (1, "a", 0, "old"), (2, "b", 9, "old")], "doc_id long, source string, size long, target string")
    targets = spark.createDataFrame([("a", 10, 10.0)], "source string, source_size long, target double")
    assert sorted((row["size"], len(row["finish_times"]), row["target"]) for row in mixing.mix(docs, targets).collect()) == [(0, 1, 10.0), (5, 1, 10.0), (5, 1, 10.0)]


def test_excess_of_capped_sources_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 190, 1.0)], "source string, source_size long, weight double")
    found = {row["source"]: row["target"] for row in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 135, "c": 135})


def test_document_rules_match_a_plain_count(docs, rows, nothing):
    ruled = host_rules.document_rules(docs)
    found = {row["doc_id"]: row for row in host_rules.apply_host_rules(stage(ruled, "test-rules")).collect()}
    for doc, text, *_ in rows:
        text = text or ""
        words, places = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[doc]
        assert (row["n_words"], row["word_chars"], row["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])
    assert host_rules.apply_host_rules(host_rules.document_rules(nothing)).count() == 0


def test_a_small_host_is_judged_by_all_hosts_too(spark):
    good, bad, small = [("good", i >= 950) for i in range(1_000)], [("bad", i < 900) for i in range(1_000)], [("small", True)]
    others = [(f"h{h}", i < 2) for h in range(30) for i in range(100)]
    ruled = spark.createDataFrame(good + bad + small + others, "host string, base_failed boolean")
    found = {row["host"]: row for row in host_rules.host_verdicts(ruled).collect()}
    assert found["good"]["host_kept"] and not found["bad"]["host_kept"]
    assert found["small"]["shrunk_rate"] < 1


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 24)).astype(np.float32))]
    vectors += [(400, vectors[5][1]), (401, vectors[5][1]), (402, None), (450, [1.0] * 23 + [None]), (451, [float("nan")] * 24)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0, k=5).collect()
    sound = vectors[:402]
    whole = np.floor(256 * np.array([v for _, v in sound], np.float64)).astype(np.int64)
    expected = []
    for query in range(0, 402, 50):
        scores = whole @ whole[query]
        best = sorted((i for i in range(402) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected += [(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_search_is_exact_for_large_components(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1_000_000, 1_000_000, (40, 64)).astype(float)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = [[256 * int(x) for x in row] for row in vectors]
    scores = [(-sum(a * b for a, b in zip(whole[0], other, strict=True)), i) for i, other in enumerate(whole) if i]
    found = vector_search.top_k(frame, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(-row["score"], row["vec_id"]) for row in found] == sorted(scores)[:5]


def test_quality_is_learned_from_labels(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = jobs.document_quality(spark, folder)
    held = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([row["predicted"] == row["quality"] for row in held]) > 0.9


def test_scores_of_odd_texts(docs, nothing):
    model = quality_classifier.train(docs.select("text", F.lit(1).alias("label")).limit(0))
    scored = quality_classifier.score(docs, model)
    assert {row["score"] for row in scored.collect()} == {0.5} and scored.count() == docs.count()
    assert quality_classifier.score(nothing, model).count() == 0


def test_surrogates_are_distinct_consistent_and_in_form(spark, nothing):
    texts = [
        "Write to Ann.Lee@corp.example.com or call +1 (212) 555-0101, not 4111 1111 1111 1111.",
        "Mr John Miller and Frau Miller met; ANN.LEE@CORP.EXAMPLE.COM, 10.20.30.40, 4111-1111-1111-1111",
        "Господин Иванов, Mr Peter Smith", None, "", "nothing here",
    ]
    docs = spark.createDataFrame([(i if i else None, text, "s", 1.0, 1) for i, text in enumerate(texts)], SCHEMA)
    result = surrogates.replace_personal_data(docs, b"key").collect()
    found = {row["doc_id"]: row["text"] for row in result}
    first, second, third = found[None], found[1], found[2]
    for real in ("Ann.Lee", "ANN.LEE", "555-0101", "4111", "Miller", "John", "10.20.30.40", "Иванов", "Smith"):
        assert real not in f"{first} {second} {third}"
    card = re.search(r"not ((?:\d{4} ?){4})", first)[1]
    assert card.replace(" ", "-") in second
    assert re.search(r"[\w.]+@[\w.]+\w", first)[0].lower() == re.search(r"[\w.]+@[\w.]+\w", second)[0].lower()
    given, family, other = re.search(r"Mr (\w+) (\w+) and Frau (\w+) met", second).groups()
    assert family == other and given[-1] in "nrsl"
    assert re.match(r"Господин [А-Я][а-я]+, Mr ", third)
    assert (found[3], found[4], found[5]) == (None, "", "nothing here")
    assert {row["n_replaced"] for row in result if row["doc_id"] in (3, 4, 5)} == {0}
    assert surrogates.replace_personal_data(nothing, b"key").count() == 0


@pytest.mark.parametrize("phone", ["+1 (826) 555-4081", "+44 20 7946 0958", "+49 30 12345678", "+86 138 0013 2013", "+33 1 23 45 67 89"])
@pytest.mark.parametrize("after", ["190.137.223.204", "4111 1111 1111 1111", "2024", "1234@corp.example.com", "0123456789abcdef0123456789abcdef"])
def test_phone_numbers_end_where_the_next_entity_starts(phone, after):
    """The numbers and addresses are made up for the test."""
    found = [value for *_, value in surrogates.entities(f"Call {phone} {after} now")]
    assert found == [phone, after][: 1 if after == "2024" else 2]


def test_card_numbers_end_where_the_next_entity_starts():
    """The numbers and addresses are made up for the test."""
    for after in ("190.137.223.204", "+1 (826) 555-4081"):
        assert [value for *_, value in surrogates.entities(f"4111 1111 1111 1111 {after}")] == ["4111 1111 1111 1111", after]


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        *[("phone", v) for v in ("(212) 555-0101", "212-555-0101", "1-212-555-0101", "030 12345678", "0171/1234567", "(020) 7946 0958", "01 23 45 67 89", "0049 30 12345678")],
        *[("id", v) for v in ("123-45-6789", "AB 12 34 56 C", "12345678Z")],
        *[("iban", v) for v in ("GB29 NWBK 6016 1331 9268 19", "DE89370400440532013000", "ES91 2100 0418 4502 0005 1332")],
        *[("ipv6", v) for v in ("2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334", "fe80::1")],
    ],
)
def test_national_and_other_forms_keep_their_form(kind, value):
    """The numbers and addresses are made up for the test."""
    assert [(k, v) for *_, k, v in surrogates.entities(f"It is {value} NEXT 12.")] == [(kind, value)]
    written = surrogates.in_form_of(surrogates.draw(b"key", kind, surrogates.identity(kind, value), 0), value, kind)
    assert written != value and re.sub(r"\w+", "", written) == re.sub(r"\w+", "", value)
    assert [(k, v) for *_, k, v in surrogates.entities(written)] == [(kind, written)]
    if kind == "iban":
        plain = written.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_forms_of_one_entity_agree():
    """The numbers and addresses are made up for the test."""
    same = [("phone", "+1 (212) 555-0101", "212-555-0101"), ("phone", "+49 30 12345678", "0049 30 12345678"), ("ipv6", "2001:db8::1", "2001:0DB8:0:0:0:0:0:1")]
    for kind, one, other in same:
        assert surrogates.identity(kind, one) == surrogates.identity(kind, other)
    assert surrogates.entities("On 01.02.2024 12:30, 2024-01-15 and 05/06/2024 1234 std::dec") == []
    for number in ("0054994038693466", "0123 4567 8901 2345"):
        assert surrogates.entities(number) == [(0, len(number), "number", number)]


def test_a_title_is_no_name():
    """The people are made up for the test."""
    found = [value for *_, value in surrogates.entities("Mr Miller Mrs Baker Dr J. Smith, Frau Doktor")]
    assert found == ["Miller", "Baker", "Smith"]


def test_other_mentions_of_a_name_get_its_surrogate(spark):
    """The people are made up for the test."""
    texts = [
        "Miller is here. Mr John Miller came. Miller said John's MILLER-file is at miller@corp.example.com; the miller left Millerton.",
        "Dr. Miller and Prof John Baker met Herr Prof. Dr. Schmidt-Baker and Dr Ann O'Brien. O'Brien left with Schmidt.",
    ]
    docs = spark.createDataFrame([(i, text, "s", 1.0, 1) for i, text in enumerate(texts)], SCHEMA)
    first, second = (row["text"] for row in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect())
    family, given, again, then, once_more, upper = re.match(r"(\w+) is here. Mr (\w+) (\w+) came. (\w+) said (\w+)'s (\w+)-file is at .*; the miller left Millerton.", first).groups()
    assert family == again == then == upper.capitalize() != "Miller" and given == once_more != "John"
    doctor, john, baker, smith, double, ann, brien, left, last = re.match(
        r"Dr. (\w+) and Prof (\w+) (\w+) met Herr Prof. Dr. (\w+)-(\w+) and Dr (\w+) (\w+). (\w+) left with (\w+).", second
    ).groups()
    assert (doctor, john, baker, brien, smith) == (family, given, double, left, last)
    assert not {"Baker", "Schmidt", "Ann", "Brien"} & {baker, smith, ann, brien}


def test_clashing_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ("ba", "be")})
    monkeypatch.setattr(surrogates, "ENDINGS", {"latin": {"family": ("n",)}})
    names = spark.createDataFrame([("family", f"name{i}") for i in range(12)] + [("family", "baban")], "kind string, same string")
    found = surrogates.surrogate_table(names, b"key").collect()
    drawn = [row["surrogate"] for row in found]
    assert len(set(drawn)) == 13 and "baban" not in drawn


def test_surrogates_keep_country_codes_and_scripts():
    """The numbers and names are made up for the test."""
    for number in ("+34 612 345 678", "+45 32 12 34 56", "+47 22 12 34 56", "+61 2 5550 1234", "+351 212 345 678", "+1 212 555 0101"):
        written = surrogates.in_form_of(surrogates.draw(b"key", "phone", surrogates.identity("phone", number), 0), number, "phone")
        assert written != number and written.split()[0] == number.split()[0]
    for name, letters in (("Παπαδόπουλος", "[Α-Ωά-ώ]+"), ("王小明", "[一-鿿]+"), ("محمد", "[ء-ي]+"), ("Иванов", "[А-Яа-я]+"), ("Miller", "[A-Za-z]+")):
        for kind in surrogates.NAME_KINDS:
            assert re.fullmatch(letters, surrogates.in_form_of(surrogates.draw(b"key", kind, name.lower(), 0), name, kind))


def test_access_tokens_keep_their_form():
    """The tokens are made up for the test."""
    for start, token in (("AKIA", "AKIA" + "Q7" * 8), ("ghp_", "ghp_" + "aB3" * 12), ("sk-", "sk-" + "x9Y_" * 6), ("eyJ", "eyJ" + "hb1." + "eyJ" + "zd2." + "Ab-3_" * 70)):
        assert [(kind, value) for *_, kind, value in surrogates.entities(f"key={token}, next")] == [("token", token)]
        drawn = surrogates.draw(b"key", "token", token, 0)
        assert drawn != token and drawn.startswith(start) and surrogates.entities(drawn) == [(0, len(token), "token", drawn)]
    assert surrogates.entities("a risk-averse-and-very-long-compound sk-word") == []


def test_no_surrogate_is_a_real_name_of_another_kind(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ("ba", "be")})
    monkeypatch.setattr(surrogates, "ENDINGS", {"latin": {"female": ("n",), "family": ("n",)}})
    real = ["baban", "baben", "beban", "beben"]  # all that a first draw can give
    names = spark.createDataFrame([("female", f"name{i}") for i in range(5)] + [("family", name) for name in real] + [("female", "baban")], "kind string, same string")
    drawn = [row["surrogate"] for row in surrogates.surrogate_table(names, b"key").collect()]
    assert len(set(drawn)) == len(drawn) == 10 and not set(drawn) & set(real)
