"""Quality rules whose cutoffs are proven on labelled documents to spare good text.

Every document gets a severity: the largest ratio of its measures (symbols per word,
repeated lines, repeated words, word length) to their usual limits. It is dropped above a
cutoff that is chosen for each stratum, such as a language, from a fixed ladder:

- Labelled good documents are a holdout: the limits and the ladder do not depend on them.
- A rung may be used if the exact binomial bound on its share of wrongly dropped good
  documents is below ``risk``, that is, if so few among so many would be improbable at
  that share. Rungs are tried from lenient to strict, up to the first that fails.
- Testing in this fixed order needs no correction within a stratum; across strata, the
  permitted error is divided by their number (Bonferroni).

So with probability 1 - ``error``, no stratum loses more than ``risk`` of its good
documents to the cutoffs. A stratum with too few labels to prove even the most lenient
rung keeps everything. Everything is DataFrame expressions.

NULL and empty texts have no words. Documents with a NULL stratum form one of their own;
labels that are NULL or of unknown documents do not count. Repeated rows are judged alike.
"""

from __future__ import annotations

from math import log, log1p, pi

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]"
FEWEST_WORDS, MOST_REPEATED = 10, 20  # words, percent of them: texts beyond are dropped whatever their severity
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words in a passage that counts as repeated
#: Usual limit of each measure, as an expression over the columns of ``measure_texts``.
LIMITS = {
    "try_divide(n_symbols, n_words)": 0.1,
    "try_divide(n_dup_lines, n_lines)": 0.3,
    "try_divide(n_repeat_words, n_words)": 0.2,
    "try_divide(word_chars, n_words)": 10.0,
    "try_divide(n_words, word_chars)": 1 / 3,
}
#: Cutoffs on severity, from lenient to strict.
LADDER = [2 ** (step / 4) for step in range(12, -9, -1)]
FEW = 10_000  # strata whose cutoffs are sent to every task; more are joined


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in passages of ``WINDOW`` words that a text holds twice or more."""
    def passages_of(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.size(h) - WINDOW + 1), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))

    # passages sorted by hash, then place: one is repeated if a neighbour has the same hash
    def places(passages: Column) -> Column:
        sorted_ = F.sort_array(F.transform(passages, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(sorted_, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])), lambda x: x["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(x - F.get(at, k - 1), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), passages_of)
    repeated = _let(hashes, lambda p: F.when(F.size(F.array_distinct(p)) == F.size(p), F.lit(0)).otherwise(_let(places(p), covered)))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(F.lit(0))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with its counts: n_words, word_chars (characters in words), n_symbols, n_lines (with a
    word), n_dup_lines (equal to an earlier line) and n_repeat_words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(*[c for c in docs.columns if c != text], whole.alias("_text"),
                      F.array_remove(F.split(whole, f"{SPACE}+"), "").alias("_words"),
                      F.filter(F.split(whole, "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]")).alias("_lines"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length("_text") - F.length(F.translate("_text", SYMBOLS, "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
    }
    return cut.select("*", *[c.cast("bigint").alias(name) for name, c in counts.items()]).drop("_text", "_words", "_lines")


def _log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series beyond 20."""
    x = F.greatest(n, F.lit(21)).cast("double")
    series = (x + 0.5) * F.log(x) - x + F.log(F.lit(2 * pi)) / 2 + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def few_of_many(k: Column, n: Column, share: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` draws that each hit with probability ``share``; 1 where ``k`` is
    no less than expected (the probability is then at least about a half)."""
    last = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * log(share) + (n - k) * log1p(-share))
    # the probabilities of k - 1, k - 2, ... hits as shares of the last; those left out are below 1e-80 of it
    terms = F.sequence(F.lit(1).cast("bigint"), F.least(k, F.ceil(10 * F.sqrt(n)) + 50))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(done: Column, j: Column) -> Column:
        term = done["term"] * (k - j + 1) / (n - k + j) * ((1 - share) / share)
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    return F.when(k >= n * share, 1.0).when(k == 0, last).otherwise(last * F.aggregate(terms, start, add, lambda done: done["sum"]))


def prove_cutoffs(good: DataFrame, risk: float, error: float, stratum: str = "stratum", severity: str = "severity") -> DataFrame:
    """(stratum, cutoff) from labelled good documents; cutoff is NULL where not even the most lenient one is proven."""
    counts = good.groupBy(stratum).agg(F.count("*").alias("n"), F.array(*[F.count_if(F.col(severity) > c) for c in LADDER]).alias("lost")).checkpoint()
    proven = F.transform("lost", lambda k: few_of_many(k, F.col("n"), risk) <= error / max(counts.count(), 1))
    failed = F.array_position(proven, False)
    steps = F.when(failed == 0, len(LADDER)).otherwise(failed - 1).cast("int")
    return counts.select(stratum, F.get(F.array(*map(F.lit, LADDER)), steps - 1).alias("cutoff"))


def judge_documents(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05, key: str = "doc_id",
                    text: str = "text", stratum: str = "lang") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``stratum``, the counts of ``measure_texts``, ``severity``, ``cutoff``,
    ``base_failed`` (too short or repetitive) and ``kept``. ``labels`` has ``key`` and ``quality``, 1 for good."""
    ensure_checkpoint_dir(docs.sparkSession)
    severity = F.greatest(F.lit(0.0), *[F.expr(measure) / limit for measure, limit in LIMITS.items()])
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = measure_texts(docs.select(key, F.col(stratum).alias("stratum"), F.col(text).alias("text")))
    rows = rows.select("*", severity.alias("severity"), failed.alias("base_failed")).checkpoint()
    good = rows.where("not base_failed").join(labels.where("quality = 1").select(key), key, "left_semi")
    cutoffs = prove_cutoffs(good, risk, error).where("cutoff is not null").withColumnRenamed("stratum", "_stratum")
    if cutoffs.count() <= FEW:
        cutoffs = F.broadcast(cutoffs)
    kept = ~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("severity") <= F.col("cutoff")))
    return (rows.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left").drop("_stratum")
            .withColumn("kept", kept).withColumnRenamed("stratum", stratum))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs proven for each language."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return judge_documents(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                "base_failed", "kept", "severity", "cutoff")
