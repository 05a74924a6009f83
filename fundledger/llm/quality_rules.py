"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects documents above a cutoff of one statistic. Cutoffs are not
guessed: on labelled documents, every candidate is tested for every length
band, and only candidates whose share of falsely rejected good documents is
proven to lie below the allowed one may be chosen. The proof is an exact
binomial tail, corrected for the number of candidates tested. Among the proven
cutoffs the one that rejects most bad documents for its good ones is taken; a
rule without a proven cutoff rejects nothing in that band.

Everything is built from Spark's own functions; each text is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.corpus import read_table, staged

WINDOW = 8
#: Length bands, by number of words, that are tested and guaranteed separately.
BANDS = [100, 300, 1000]
#: In each band, at most this share of good documents is rejected by all rules together ...
FALSE_REJECTIONS = 0.05
#: ... with this probability at least.
CONFIDENCE = 0.95
CUTOFFS = [(k / 20) ** 2 for k in range(1, 20)]

#: The statistic of each rule.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "shouts": "n_shouts / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in windows of WINDOW words that the text holds more than once."""

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
        hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
        return F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))

    def repeats(pairs: Column) -> Column:
        """Starts of the windows whose hash a neighbour in the sorted pairs shares."""
        same = lambda pair, at: F.coalesce(F.get(pairs, at)["hash"] == pair["hash"], F.lit(False))
        return F.transform(F.filter(pairs, lambda pair, k: same(pair, k - 1) | same(pair, k + 1)), lambda pair: pair["at"])

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

        def add(state: Column, at: Column) -> Column:
            new = at + WINDOW - F.greatest(state["end"], at)
            return F.struct((state["words"] + new).alias("words"), (at + WINDOW).alias("end"))

        return F.aggregate(F.array_sort(starts), state, add, lambda state: state["words"])

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered(bound(F.sort_array(pairs), repeats))
        )

    return bound(windows(words), count)


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules are made of, for each document."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    counts = bound(
        words,
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )
    line_counts = bound(
        lines, lambda lines: F.struct(F.size(lines).alias("n_lines"), F.size(F.array_distinct(lines)).alias("distinct"))
    )
    found = documents.select(
        "doc_id",
        counts.alias("counts"),
        line_counts.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).alias("n_shouts"),
    )
    return found.select(
        "doc_id",
        F.col("counts.n_words").cast("long").alias("n_words"),
        F.col("counts.word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.col("lines.n_lines") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("counts.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("n_shouts").cast("long").alias("n_shouts"),
        F.col("lines.n_lines").cast("long").alias("n_lines"),
    )


def band() -> Column:
    """Number of the document's length band."""
    return sum((F.col("n_words") >= limit).cast("int") for limit in BANDS)


def binomial_tail(rejected: Column, tested: Column, share: float) -> Column:
    """Chance of at most ``rejected`` of ``tested`` if each is rejected with chance ``share``.

    Terms are summed from their logarithms, each from the one before.
    """
    odds = F.lit(share / (1 - share))
    start = F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("sum"))

    def add(state: Column, k: Column) -> Column:
        log = F.when(k == 0, tested * F.log(F.lit(1 - share))).otherwise(state["log"] + F.log((tested - k + 1) / k * odds))
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), rejected), start, add, lambda state: state["sum"])


def proven_cutoffs(labelled: DataFrame) -> dict[tuple[int, str], float]:
    """Cutoff by length band and rule, from text counts with a column ``quality`` (1: good).

    Documents count by how many cutoffs they exceed, so one small aggregate
    holds all that the tests need, whatever the number of labels.
    """
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    levels = F.explode(
        F.array(
            *(
                F.struct(F.lit(rule).alias("rule"), F.size(F.filter(cutoffs, lambda cutoff: value > cutoff)).alias("level"))
                for rule, value in ((rule, F.expr(share)) for rule, share in RULES.items())
            )
        )
    )
    counted = (
        labelled.filter(F.col("quality").isin(0, 1))
        .select(band().alias("band"), "quality", levels.alias("found"))
        .groupBy("band", "found.rule", "found.level")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    within = counted.groupBy("band", "rule").agg(F.collect_list(F.struct("level", "good", "bad")).alias("levels"))

    def above(cutoff: Column, what: str) -> Column:
        return F.aggregate(
            "levels", F.lit(0).cast("long"), lambda total, row: total + F.when(row["level"] > cutoff, row[what]).otherwise(0)
        )

    tests = within.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1)))).select(
        "band",
        "rule",
        "cutoff",
        above(F.lit(-1), "good").alias("tested"),
        above(F.col("cutoff"), "good").alias("good"),
        above(F.col("cutoff"), "bad").alias("bad"),
    )
    number = (len(BANDS) + 1) * len(RULES) * len(CUTOFFS)
    share = FALSE_REJECTIONS / len(RULES)
    proven = tests.filter(F.col("good") <= F.col("tested") * share).filter(
        binomial_tail(F.col("good"), F.col("tested"), share) <= (1 - CONFIDENCE) / number
    )
    best = Window.partitionBy("band", "rule").orderBy((F.col("good") - F.col("bad")), F.col("cutoff").desc())
    chosen = proven.withColumn("place", F.row_number().over(best)).filter("place = 1")
    return {(row["band"], row["rule"]): CUTOFFS[row["cutoff"]] for row in chosen.collect()}


def apply_quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``documents`` (``doc_id``, ``text``; others are ignored).

    ``base_failed`` marks texts under 20 words and texts of which more than 30 %
    are repeated windows; ``kept`` is false for them and for documents above a
    proven cutoff of their length band. ``labels`` has ``doc_id`` and
    ``quality``; an id labelled twice counts as bad if any label says so. Null
    texts count as empty. Without labels only the base rules reject.
    """
    counts = staged(text_counts(documents), "text-counts")
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    limits = proven_cutoffs(counts.join(known, "doc_id"))
    rejected = F.lit(False)
    for (length_band, rule), cutoff in sorted(limits.items()):
        rejected = rejected | ((band() == length_band) & (F.expr(RULES[rule]) > cutoff))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
