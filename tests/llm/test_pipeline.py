"""The corpus pipeline over the sample documents."""

from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, folder)
        assert after.columns == docs.columns
        assert 0 < after.count()
    assert corpus_pipeline.run(spark, folder).where("offset + length > 2048").count() == 0


def test_stages_tell_rows_apart_and_leave_other_columns_alone(spark):
    """Ids are repeated and missing, and columns are called like what the operators add; all texts are made up."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    sound = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id").limit(6)
    texts = [row["text"] for row in sound.orderBy("doc_id").collect()]
    ids = [7, 7, 7, None, None, 8]
    rows = [(i, text, "a", len(text), at) for at, (i, text) in enumerate(zip(ids, texts, strict=True))]
    rows += [(7, texts[0], "a", len(texts[0]), 6), (None, texts[3], "b", 0, 7), (9, None, None, 0, 8), (9, "", "b", 0, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, target long")
    docs = docs.selectExpr("*", "target score", "target n_lines", "target n_dropped", "target source_size", "target given").cache()

    def numbers(after):
        assert after.columns == docs.columns
        found = after.collect()
        assert all(len({row[c] for c in ("target", "score", "n_lines", "n_dropped", "source_size", "given")}) == 1 for row in found)
        return sorted(row["target"] for row in found)

    assert set(range(8)) <= set(numbers(corpus_pipeline.drop_low_quality(spark, docs, folder)))
    assert numbers(corpus_pipeline.drop_repeated_lines(spark, docs, folder)) == list(range(10))
    unique = numbers(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    assert len(unique) == 8 and {1, 2, 4, 5, 8, 9} < set(unique)
    taken = numbers(corpus_pipeline.mix_sources(spark, docs, folder))
    assert all(taken.count(number) <= 3 for number in taken)
    for _, apply in corpus_pipeline.STAGES[1:]:
        assert apply(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.drop_low_quality(spark, docs.limit(0), folder).count() == 0
