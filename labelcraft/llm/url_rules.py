"""Allow and block rules for URLs, by host and path.

Every address is expanded into the expressions that a rule for it could be
filed under: each suffix of its host with each directory of its path. These
meet the rules in an equi-join on a short hash prefix. Full digests and the
rule's whole path then confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm.rows import packed, unpacked
from labelcraft.llm.storage import stored
from labelcraft.llm.tokens import lower_ascii
from labelcraft.operators.joins import broadcast_if_small
from labelcraft.session import read_table

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
PREFIX_DIGITS = 8  # hexadecimal: 32 bits


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _directory(path: Column) -> Column:
    """``path`` up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _depth(text: Column, separator: str) -> Column:
    return F.size(F.split(text, separator, -1))


def matched_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages(url, ...)`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A row of ``rules(verdict, host, path)`` fits its host and all subdomains
    where the path of the URL starts with the rule's. The longest rule (host
    and path together) decides; of equally long ones the longer host, then
    ``block``. Without a rule the verdict is ``default`` and ``rule`` null.
    Null URLs and those without ``://`` have an empty host and path, which no
    rule fits. Rules with a null field are ignored. All input columns are
    kept; those with the names of new ones are replaced.
    """
    rules = rules.dropna(subset=["verdict", "host", "path"]).select("verdict", lower_ascii(F.col("host")).alias("host"), "path").distinct()
    filed = rules.withColumn("digest", F.sha2(F.concat("host", _directory(F.col("path"))), 256))
    filed = stored(filed.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    # No rule is deeper than this, so deeper expressions need not be made.
    labels, folders = filed.agg(F.max(_depth(F.col("host"), r"\.")), F.max(_depth(F.col("path"), "/"))).first()

    host, path = address(F.col("url"))
    rows = packed(pages, host=host, path=path)
    addresses = stored(rows.select("host", "path").where("host <> ''").distinct())
    expressions = addresses.select(
        "host", "path",
        F.explode(F.sequence(F.lit(1), F.least(_depth(F.col("host"), r"\."), F.lit(labels or 1)))).alias("n_labels"),
    ).withColumn("suffix", F.expr("substring_index(host, '.', -n_labels)"))
    expressions = expressions.withColumn("n_folders", F.explode(F.sequence(F.lit(0), F.least(_depth(F.col("path"), "/") - 1, F.lit(folders or 1)))))
    directory = F.when(F.col("n_folders") == 0, "").otherwise(F.expr("substring_index(path, '/', n_folders) || '/'"))
    expressions = expressions.withColumn("full", F.sha2(F.concat("suffix", directory), 256))

    rule = broadcast_if_small(filed).alias("r")
    met = expressions.alias("e").join(rule, F.substring("e.full", 1, PREFIX_DIGITS) == F.col("r.prefix"))
    met = met.where("e.full = r.digest and e.suffix = r.host and startswith(e.path, r.path)")
    order = F.struct(F.length(F.concat("r.host", "r.path")), F.length("r.host"), F.col("r.verdict") == "block", "r.host", "r.path", "r.verdict")
    best = met.groupBy("e.host", "e.path").agg(F.max(order).alias("best"))
    best = stored(best.select("host", "path", F.concat("best.host", "best.path").alias("rule"), "best.verdict"))

    judged = rows.join(best, ["host", "path"], "left")
    return unpacked(judged, pages.columns, host=F.col("host"), path=F.col("path"), rule=F.col("rule"), verdict=F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages`` under ``RULES``."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return matched_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")
