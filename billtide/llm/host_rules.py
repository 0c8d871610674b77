"""Quality rules for documents and for the hosts they come from, in DataFrame operations only.

Rules look at each whole text; a host is judged by the share of its documents
that fail. Small hosts say little about themselves, so that share is shrunk
towards the rate of all hosts by a beta prior fitted to the hosts' own rates.
Documents of a host that is then still above the limit are dropped with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 5
#: Bounds of the prior's strength, in documents.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def characters_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words(text: Column) -> Column:
    """The words of a text, in order; the first and last cuts can leave empty entries, which go."""
    return F.filter(F.split(text, SPACE_RUN), lambda word: word != "")


def repeated_phrase_words(word_list: Column, length: int = PHRASE_WORDS) -> Column:
    """Words covered by runs of ``length`` words that occur twice or more in the same text.

    Runs are compared by 64-bit hash. Only texts in which a run does repeat sort
    their runs with their places.
    """

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def starts(rows: Column) -> Column:
            count = F.size(rows)
            flagged = F.transform(
                rows,
                lambda row, k: F.when(
                    ((k > 0) & (F.get(rows, k - 1)["run"] == row["run"])) | ((k + 1 < count) & (F.get(rows, k + 1)["run"] == row["run"])),
                    row["at"],
                ),
            )
            return F.sort_array(F.filter(flagged, lambda at: at.isNotNull()))

        def total(places: Column) -> Column:
            steps = F.transform(places, lambda at, k: F.least(F.lit(length), F.coalesce(F.get(places, k + 1) - at, F.lit(length))))
            return F.aggregate(steps, F.lit(0), lambda sum_, step: sum_ + step)

        return let(let(placed, starts), total)

    def judged(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs))

    def over(all_words: Column) -> Column:
        count = F.size(all_words)
        places = F.sequence(F.lit(0), count - length)
        runs = F.transform(places, lambda at: F.xxhash64(*[F.get(all_words, at + k) for k in range(length)]))
        return F.when(count < length, 0).otherwise(let(runs, judged))

    return let(word_list, over)


def document_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measure each whole text and say whether it fails: under 10 words, or over 20% in repeated phrases.

    Returns doc_id, host, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed. A null or empty text has no words and fails.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    measured = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).alias("host"),
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_phrase_words(w).cast("long").alias("repeated"))).alias("w"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        characters_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return measured.select(
        "doc_id", "host", F.col("w.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("w.repeated").alias("n_repeat_words")
    ).withColumn("base_failed", failed)


def host_verdicts(ruled: DataFrame, limit: float = 0.5) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and whether it is within ``limit``.

    The beta prior has the mean of all documents' failures and the strength that
    the spread of the hosts' rates implies (method of moments). Only those
    totals, one row, reach the driver. A null host is no host and gets no verdict.
    """
    hosts = ruled.where("host is not null").groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    all_hosts = hosts.agg(
        F.sum("documents").alias("documents"),
        F.sum("failures").alias("failures"),
        F.sum(F.col("documents") * rate * rate).alias("square"),
        F.count("*").alias("hosts"),
    ).first()
    mean, strength = beta_prior(*all_hosts)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("shrunk_rate", shrunk).withColumn("host_kept", F.col("shrunk_rate") <= limit)


def beta_prior(documents: int | None, failures: int | None, square: float | None, hosts: int) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior, from totals over all hosts.

    ``square`` is the sum of documents times squared failure rate.
    """
    if not documents:
        return 0.0, MOST_STRENGTH
    mean = failures / documents
    spread = mean * (1 - mean)
    between = square / documents - mean * mean - spread * hosts / documents
    if between <= 0:
        return mean, MOST_STRENGTH
    return mean, min(max(spread / between - 1, LEAST_STRENGTH), MOST_STRENGTH)


def apply_host_rules(ruled: DataFrame, limit: float = 0.5) -> DataFrame:
    """Add ``shrunk_rate`` and ``kept``: the document passes its own rules and its host is within the limit.

    ``ruled`` comes from ``document_rules`` and is read twice, so pass a stored
    table. A document without a host is judged on its own.
    """
    verdicts = host_verdicts(ruled, limit).select(F.col("host").alias("__host"), "shrunk_rate", "host_kept")
    joined = ruled.join(verdicts, F.col("host") == F.col("__host"), "left")
    kept = ~F.col("base_failed") & F.coalesce(F.col("host_kept"), F.lit(True))
    last = ("host", "shrunk_rate")
    return joined.select(*[c for c in ruled.columns if c not in last], kept.alias("kept"), *last)
