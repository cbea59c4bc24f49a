"""Quality rules whose cutoffs carry a guarantee on good texts lost.

A text is rejected when one of its ratios (symbols per word, repeated lines
per line, and so on) exceeds its cutoff. All cutoffs of a stratum are set
together, by one of the steps in ``STEPS``, and labelled texts decide how
strict that may be: steps are tested from lax to strict, and one is allowed
only if an exact binomial test shows that it rejects fewer than ``max_false``
of the good texts. The order is fixed and the first failure ends it, so the
number of steps costs no certainty; the error ``confidence_error`` is shared by
the strata only, and all guarantees hold together. A stratum with too few
labels to prove anything gets no cutoff and loses no text.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import staged, table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
FEW_WORDS = 10
REPEAT_PERCENT = 20

# Ratios that may reject a text when large, as SQL over the measured columns.
RATIOS = {
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "repeated_line_share": "n_dup_lines / nullif(n_lines, 0)",
    "repeated_word_share": "n_repeat_words / nullif(n_words, 0)",
    "chars_per_word": "word_chars / nullif(n_words, 0)",
}
# Customary limits of these ratios, and the multiples of them tried as cutoffs, from lax to strict.
LIMITS = {"symbols_per_word": 0.1, "repeated_line_share": 0.3, "repeated_word_share": 0.2, "chars_per_word": 10.0}
STEPS = tuple(1.5**k for k in range(6, -6, -1))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of whole texts; a null text counts as empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (of those, equal to an earlier one) and
    ``n_repeat_words`` (words inside a five-word window that occurs twice or
    more in the text). Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whitespace = " \t\n\x0b\f\r"
    counted = docs.withColumns(
        {
            "_words": F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
            "word_chars": F.char_length(F.translate(text, whitespace, "")).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        }
    )
    window_hash = F.expr(
        f"""CASE WHEN size(_words) >= {WINDOW} THEN transform(sequence(0, size(_words) - {WINDOW}),
            i -> xxhash64({', '.join(f'_words[i + {k}]' for k in range(WINDOW))})) ELSE array() END"""
    )
    windows = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": window_hash,
        }
    ).drop("_words", "_lines")
    # Only texts that repeat a window need their windows sorted by content.
    repeats = windows.withColumn(
        "_sorted",
        F.expr(
            """CASE WHEN size(array_distinct(_windows)) < size(_windows)
               THEN array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i))) ELSE array() END"""
        ),
    ).drop("_windows")
    starts = repeats.withColumn(
        "_starts",
        F.expr(
            """array_sort(transform(filter(_sorted, (w, k) ->
                 (k > 0 AND w.h = _sorted[greatest(k - 1, 0)].h)
                 OR (k < size(_sorted) - 1 AND w.h = _sorted[least(k + 1, size(_sorted) - 1)].h)), w -> w.i))"""
        ),
    ).drop("_sorted")
    # Overlapping windows count each word once.
    covered = F.expr(
        f"""aggregate(_starts, struct(0L AS n, CAST(-{WINDOW} AS INT) AS last),
              (acc, i) -> struct(acc.n + least({WINDOW}, i - acc.last) AS n, i AS last), acc -> acc.n)"""
    )
    return starts.withColumn("n_repeat_words", covered).drop("_starts")


def binomial_tail(k: str, n: str, p: float) -> F.Column:
    """Chance of at most ``k`` hits in ``n`` draws of probability ``p``, exactly summed in logarithms."""
    odds, miss = math.log(p / (1 - p)), math.log1p(-p)
    return F.expr(
        f"""exp(aggregate(sequence(1, greatest({k}, 1)),
              struct({n} * {miss!r}D AS term, {n} * {miss!r}D AS total),
              (acc, i) -> CASE WHEN i > {k} THEN acc ELSE named_struct(
                'term', acc.term + ln(greatest({n} - i + 1, 1) / i) + {odds!r}D,
                'total', greatest(acc.total, acc.term + ln(greatest({n} - i + 1, 1) / i) + {odds!r}D)
                  + log1p(exp(-abs(acc.total - acc.term - ln(greatest({n} - i + 1, 1) / i) - {odds!r}D)))) END,
              acc -> acc.total))"""
    )


def steps_exceeded() -> F.Column:
    """How many of the steps reject a measured text: the last ones, as each is stricter than the one before."""
    exceeded = (" OR ".join(f"coalesce({ratio}, 0) > {LIMITS[name] * step!r}D" for name, ratio in RATIOS.items()) for step in STEPS)
    return F.expr(" + ".join(f"int({any_ratio})" for any_ratio in exceeded))


def safe_steps(measured: DataFrame, labels: DataFrame, id_col: str, max_false: float, confidence_error: float) -> DataFrame:
    """Per stratum, the allowed step that rejects most bad texts and fewest good ones.

    ``measured`` has ``id_col``, ``stratum`` and ``exceeded``, the number of
    steps that reject the text. ``labels`` has ``id_col`` and ``good`` (1, 0;
    null rows are ignored). Returns ``stratum`` and ``least``: texts that
    exceed so many steps or more are rejected.
    """
    rows = measured.join(labels.where("good is not null"), id_col)
    counts = rows.groupBy("stratum", "exceeded").agg(
        F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad")
    )
    each = counts.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.collect_list(F.struct("exceeded", "good", "bad")).alias("levels")
    )
    strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    tried = each.withColumn("strata", strata).withColumn("least", F.explode(F.sequence(F.lit(1), F.lit(len(STEPS)))))
    tried = tried.withColumns(
        {
            "lost": F.expr("aggregate(levels, 0L, (n, x) -> n + if(x.exceeded >= least, x.good, 0L))"),
            "caught": F.expr("aggregate(levels, 0L, (n, x) -> n + if(x.exceeded >= least, x.bad, 0L))"),
        }
    )
    # Stricter steps lose no fewer good texts, so every step after a failed one fails too.
    within = tried.where(F.col("lost") <= max_false * F.col("n_good"))
    proven = within.where(binomial_tail("lost", "n_good", max_false) <= confidence_error / F.col("strata"))
    worth = F.struct((F.col("caught") - 10 * F.col("lost")).alias("gain"), "least")
    return proven.where("caught > 0").groupBy("stratum").agg(F.max(worth)["least"].alias("least"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    max_false: float = 0.005,
    confidence_error: float = 0.05,
) -> DataFrame:
    """Measure every text and decide whether it is kept.

    A text fails outright (``base_failed``) with fewer than ten words or with
    more than a fifth of its words in repeated windows. The others are
    rejected when a ratio exceeds its cutoff at the step proven for their stratum. Texts
    of a null stratum form a stratum of their own. Every input row is
    returned, repeated rows too.
    """
    base = docs.select(
        F.col(id_col).alias(id_col), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), F.col(text_col).alias("text")
    )
    failed = (F.col("n_words") < FEW_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    judged = text_measures(base).drop("text").withColumn("base_failed", failed)
    # Texts that fail outright are no loss of the cutoffs.
    measured = staged(judged.withColumn("exceeded", F.when(failed, 0).otherwise(steps_exceeded())), "text_measures")
    steps = safe_steps(measured, labels, id_col, max_false, confidence_error)
    rejected = F.coalesce(F.col("exceeded") >= F.col("least"), F.lit(False))
    return measured.join(steps, "stratum", "left").select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the whole ``documents`` table with cutoffs proven on ``labels.quality``."""
    labels = table(spark, tables, "labels").select("doc_id", F.col("quality").alias("good"))
    return judge_quality(table(spark, tables, "documents"), labels)
