"""Allow and block rules for page addresses, matched by hashed expressions.

A rule names a host and the beginning of a path. Every address is expanded into
the host suffixes and path beginnings a rule could name. The expressions meet
the rules in an equi-join on the first 32 bits of their SHA-256 digests alone. The
aggregation that follows lets the full digests confirm each match and the longest
rule decide. No address is compared with each rule, so both sides can grow.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

PREFIX_DIGITS = 8  # of the digests' hexadecimal digits

DEFAULT_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of an address; both are empty for a
    null or an address without ``://``."""
    url = F.coalesce(url, F.lit(""))
    scheme_end = F.locate("://", url)
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return _lower_ascii(host), path


def _digests(host: Column, path: Column) -> list[Column]:
    digest = F.sha2(F.concat(host, path), 256)
    return [F.substring(digest, 1, PREFIX_DIGITS).alias("_prefix"), digest.alias("_digest")]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the address's path begins with
    the rule's. The longest fitting rule wins; of equally long ones, the one
    with the longer host, then a block. Without a fitting rule, ``rule`` is null
    and ``default`` is the verdict. Rules without a host or verdict are
    ignored and a null path fits every path. Repeated pages keep a row each, and an
    empty table gives no rows.
    """
    rules = (rules.select(_lower_ascii(F.col("host")).alias("_host"),
                          F.coalesce("path", F.lit("")).alias("_path"),
                          F.col("verdict").alias("_verdict"))
             .where("_host IS NOT NULL AND _verdict IS NOT NULL"))
    # one entry per distinct path length, bounded by the longest rule
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("_path")))).first()[0]
    host, path = url_host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.transform(
        F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (pages.select("host", "path").distinct()
                   .withColumn("_suffix", F.explode(suffixes))
                   .withColumn("_begin", F.explode(beginnings))
                   .select("host", "path", *_digests(F.col("_suffix"), F.col("_begin"))))
    hashed = rules.select("*", *_digests(F.col("_host"), F.col("_path")))
    fits = expressions.alias("e").join(hashed.alias("r"), "_prefix")
    # as a condition of the join, equal digests would become its key
    weight = F.when(F.col("e._digest") == F.col("r._digest"), F.struct(
        F.length("_host") + F.length("_path"), F.length("_host"), F.col("_verdict") == "block"))
    best = fits.groupBy("host", "path").agg(F.max_by(
        F.struct(F.concat("_host", "_path").alias("rule"), F.col("_verdict").alias("verdict")),
        weight).alias("_best")).where("_best IS NOT NULL")
    # stored, so that Spark can split the join where very many pages share an address
    stored = scratch_table(pages.sparkSession, "judged-addresses")
    best.write.parquet(stored)
    return (pages.join(pages.sparkSession.read.parquet(stored), ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page's address by the default rules."""
    return judge_urls(read_table(spark, source_dir, "pages"), spark.sql(DEFAULT_RULES))
