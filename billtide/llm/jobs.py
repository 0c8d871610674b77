"""The text operators applied to a folder of tables.

Every job takes ``(spark, tables)`` and works on the whole ``documents`` table
(or ``embeddings``) in that folder. Jobs return digests of the cleaned texts
where the texts themselves would only repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm import clustering, decontamination, host_rules, line_dedup, mixing, near_duplicates, packing, passage_dedup, prefix_trie, quality_classifier, surrogates, token_files, vector_search
from billtide.llm.common import stage
from billtide.session import run_dir

#: Documents scoring below this are taken for low quality.
LEAST_QUALITY = 0.3


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def documents_without_personal_data(spark: SparkSession, tables: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    Pass the same ``key`` to get the same surrogates again; without one, each run
    draws its own and nobody can trace them.
    """
    return surrogates.replace_personal_data(documents(spark, tables), key or os.urandom(32))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame, sample: int = quality_classifier.TRAINING_DOCUMENTS) -> quality_classifier.QualityModel:
    """Fit the quality classifier on at most ``sample`` labelled documents, drawn by hash of their id."""
    drawn = labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = drawn.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))  # at most `sample` rows
    return quality_classifier.train(rows.select("text", "label"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality: doc_id, held_out, score (0 to 1) and predicted (1 from 0.3)."""
    docs = documents(spark, tables).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scored = quality_classifier.score(docs, quality_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(documents(spark, tables), tokenizer_file or default_tokenizer(), length=2048)


def token_file_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and list them as read back from there."""
    folder = run_dir(spark, "token-files")
    written = token_files.write_token_files(documents(spark, tables), folder, tokenizer_file or default_tokenizer()).collect()  # one row per file
    return token_files.read_token_files(spark, folder, [(row["shard"], row["tokens"]) for row in written])


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines dropped from every document because an earlier document has them, and a digest of the rest."""
    cleaned = line_dedup.deduplicate_lines(documents(spark, tables).select("doc_id", "text"), run_dir(spark, "line-index"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document because an earlier document has the passage, and a digest of the rest."""
    cleaned = passage_dedup.drop_repeated_passages(documents(spark, tables))
    return cleaned.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def document_host_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by its own text and by how its source does as a whole."""
    ruled = stage(host_rules.document_rules(documents(spark, tables)), "document-rules")
    return host_rules.apply_host_rules(ruled)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words, stored, as the mix reads them more than once."""
    return stage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix of all sources takes, by weights of 1, 2 and 3 in turn."""
    docs = sized(documents(spark, tables))
    mixed = mixing.mix(docs, mixing.source_targets(mixing.weights_in_turn(docs)))
    taken = F.col("size") * F.size("finish_times")
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, tables), threshold=0.8, shingle_words=4)


def documents_with_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats windows of ten words from benchmark items, and which items."""
    found = decontamination.find_benchmark_passages(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    items = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding of 64 components in one of eight clusters, with the clusters' spread."""
    return clustering.cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), clusters=8, iterations=10)


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations, each opened with up to three turns of the first in its block of twenty."""
    conv = F.col("conv_id")
    head = F.crc32(conv.cast("string").cast("binary")) % 4
    return prefix_trie.prefix_trie(spark.read.parquet(f"{tables}/conversations.parquet"), base=conv - F.pmod(conv, F.lit(20)), head=head)
