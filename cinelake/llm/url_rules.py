"""Allow and block lists of url prefixes, applied by a sorted sweep.

A rule names a host and a path. It covers that host and its subdomains where
the url's path starts with the rule's path. Written as reversed host plus
path (``net.example/en/``), everything a rule covers under one host is one
interval of the sorted keys, and the intervals of a host nest. A page enters
the sweep once for each suffix of its host that is no longer than the longest
rule host. Going through a host's keys in order, the running count of open
intervals is the height of the stack of active rules, and the rule opened last
at that height is the innermost one.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import table

# Host, path, verdict of the rules applied to the ``pages`` table.
PAGE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host and path of a url column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; the path from there to ``?`` or ``#``. Both are
    empty for null and for text without ``://``.
    """
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.char_length(F.col(url)))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def sweep_key(reversed_host: F.Column, path: F.Column) -> F.Column:
    """Sort key of a host and path: bytes, in which no text holds 0xFF."""
    return F.encode(F.concat(reversed_host, path), "UTF-8")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    spread: int = 32,
) -> DataFrame:
    """The longest rule that covers each url, and its verdict.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. Rules without a
    host are ignored; of rules repeated with different verdicts the
    alphabetically last verdict holds, so ``block`` beats ``allow``. A url no
    rule covers has a null rule and the default verdict. Every input row is
    returned once, repeated rows too. A host's pages are dealt over ``spread``
    sweeps, each with all of the host's rules, so one host may hold most rows.
    """
    rules = (
        rules.where(F.col("host").isNotNull())
        .groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", F.split("host", r"\."))
    )
    deepest = rules.agg(F.max(F.size("labels"))).first()[0] or 1
    anchor = F.array_join(F.reverse("labels"), ".")
    dealt = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    opened = rules.select(
        anchor.alias("anchor"),
        dealt.alias("sweep"),
        sweep_key(anchor, F.col("path")).alias("key"),
        F.lit(1).alias("step"),
        F.struct(
            F.char_length(F.concat("host", "path")).alias("length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("rule"),
    )
    closed = opened.withColumns(
        {"key": F.concat("key", F.lit(b"\xff")), "step": F.lit(-1), "rule": F.lit(None).cast(opened.schema["rule"].dataType)}
    )

    host, path = url_parts(url_col)
    parts = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).alias("page"),
    ).withColumn("labels", F.reverse(F.split("page.host", r"\.")))
    depth = F.least(F.size("labels"), F.lit(deepest))
    points = parts.withColumn("upto", F.explode(F.sequence(F.lit(1), depth))).select(
        F.array_join(F.slice("labels", F.lit(1), F.col("upto")), ".").alias("anchor"),
        F.pmod(F.xxhash64("row"), F.lit(spread)).cast("int").alias("sweep"),
        "row",
        "page",
    )
    points = points.withColumns({"key": sweep_key(F.col("anchor"), F.col("page.path")), "step": F.lit(0)})

    events = opened.unionByName(closed).unionByName(points, allowMissingColumns=True)
    # At equal keys rules open before pages are looked up; closing keys equal no page's key.
    in_order = Window.partitionBy("anchor", "sweep").orderBy("key", F.desc("step"))
    height = F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_height = Window.partitionBy("anchor", "sweep", "height").orderBy("key", F.desc("step"))
    innermost = F.last("rule", ignorenulls=True).over(at_height.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (
        events.withColumn("height", height)
        .where("step >= 0")
        .withColumn("active", innermost)
        .where("row is not null")
        .select("row", "page", F.when(F.col("height") > 0, F.col("active")).alias("active"))
    )
    return (
        found.groupBy("row")
        .agg(F.first("page").alias("page"), F.max("active").alias("active"))
        .select(
            F.col("page.id").alias(id_col),
            "page.host",
            "page.path",
            "active.rule",
            F.coalesce("active.verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every url of the ``pages`` table by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, tables, "pages"), rules)
