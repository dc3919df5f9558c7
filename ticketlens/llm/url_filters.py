"""Judge urls by allow and block rules on hosts and paths, a blocked Bloom filter first.

A rule such as ``example.com/en/`` fits its host and all subdomains where the path starts with
the rule's. A url therefore could only match a few keys: the last labels of its host with the
first characters of its path, in the shapes that the rules have. The filter drops most keys
without a rule; an exact join with the rules removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of the filter. A longer list of rules only lets more keys pass to the join.
BLOCKS = 1 << 14


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(BLOCKS)).cast("int")


def _bits(host: Column, path: Column) -> Column:
    """Four bits of one block, from other parts of the hash than the block's number."""
    value = F.xxhash64(path, host)
    places = [F.shiftright(value, 6 * k).bitwiseAND(63).cast("int") for k in range(4)]
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, place) for place in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _filter(rules: DataFrame) -> DataFrame:
    """One row: the filter's blocks in order."""
    spark = rules.sparkSession
    filled = rules.groupBy(_block(F.col("rule_host"), F.col("rule_path")).cast("long").alias("id")).agg(
        F.bit_or(_bits(F.col("rule_host"), F.col("rule_path"))).alias("bits")
    )
    blocks = spark.range(BLOCKS).join(filled, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return blocks.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda b: b["bits"]).alias("blocks"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` has the columns host, path and verdict. The longest rule that fits decides, of
    equally long ones that with the longer host, then ``block`` before ``allow``. Where none
    fits, ``rule`` is null and the verdict is ``default``. A null url, or one without ``://``,
    has an empty host and path, which no rule fits. Columns with those four names are replaced.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("ruled"))
    rules = rules.where("rule_host <> ''").groupBy("rule_host", "rule_path").agg(F.max("ruled").alias("ruled"))
    shapes = rules.select(
        F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("length")
    ).distinct()

    url = F.col(f"`{url_column}`")
    seen = urls.select(url.alias("url")).where(url.contains("://")).select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    shape = F.explode(shapes.agg(F.collect_list(F.struct("labels", "length"))).scalar())
    keys = (
        seen.select("url", "host", "path", shape.alias("shape"))
        .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
        .select(
            "url",
            F.call_function("substring_index", "host", F.lit("."), -F.col("shape.labels")).alias("rule_host"),
            F.substr("path", F.lit(1), F.col("shape.length")).alias("rule_path"),
        )
    )
    block = F.get(_filter(rules).scalar(), _block(F.col("rule_host"), F.col("rule_path")))
    bits = _bits(F.col("rule_host"), F.col("rule_path"))
    possible = keys.where(block.bitwiseAND(bits) == bits)
    rule = F.concat("rule_host", "rule_path")
    best = (
        possible.join(rules, ["rule_host", "rule_path"])
        .groupBy("url")
        .agg(F.max(F.struct(F.length(rule), F.length("rule_host"), F.col("ruled"), rule.alias("rule"))).alias("best"))
        .select(F.col("url").alias("__url"), F.col("best.rule").alias("__rule"), F.col("best.ruled").alias("__ruled"))
    )
    new = {"host", "path", "rule", "verdict"}
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in new]
    return urls.join(best, url == F.col("__url"), "left").select(
        *kept,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.col("__rule").alias("rule"),
        F.coalesce("__ruled", F.lit(default)).alias("verdict"),
    )
