"""URL filter: longest matching host-and-path rule, found by hashed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hex digits of the digest that are joined on

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _suffixes(host: Column, label_counts: list[int]) -> Column:
    """The last n labels of ``host``, for every n a rule has."""
    counts = F.array(*[F.lit(n) for n in label_counts])
    return F.transform(F.array(F.split(host, r"\.")), lambda labels: F.transform(
        F.filter(counts, lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")))[0]


def filter_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
                url_column: str = "url", default: str = "allow") -> DataFrame:
    """The rule and verdict of every url: (id, host, path, rule, verdict).

    ``rules`` has string columns host, path and verdict (allow or block). A rule
    fits its host and all subdomains when the url's path starts with the rule's
    path. The longest rule wins; of equally long ones a block rule, then the
    first by text. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``. A null or malformed url has an empty host and path and fits no
    rule. Repeated rows stay, each with its own verdict; rule rows with a null
    are ignored.

    Each distinct url is expanded into host suffixes and path prefixes of just
    the sizes that rules have. Expressions meet rules on a short prefix of their
    digest; equal full digests then confirm a match.
    """
    rules = rules.select("host", "path", "verdict").dropna().withColumn(
        "rule", F.concat("host", "path")).withColumn("rule_digest", F.sha2("rule", 256))
    # Rule sizes are bounded by the length of a url, whatever the number of rules.
    sizes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    host, path = url_parts(F.col(url_column))
    pages = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    if not sizes[0]:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    lengths = F.array(*[F.lit(n) for n in sorted(sizes[1])])
    expressions = F.flatten(F.transform(
        _suffixes(F.col("host"), sorted(sizes[0])), lambda suffix: F.transform(
            F.filter(lengths, lambda n: n <= F.length("path")),
            lambda n: F.concat(suffix, F.substr("path", F.lit(1), n)))))
    expanded = (pages.select("host", "path").where("host != ''").distinct()
                .select("host", "path", F.explode(expressions).alias("expression"))
                .select("host", "path", F.sha2("expression", 256).alias("digest")))
    prefix = F.substring("digest", 1, PREFIX_DIGITS)
    found = expanded.withColumn("prefix", prefix).join(
        rules.select("rule", F.col("verdict").alias("rule_verdict"), "rule_digest",
                     F.substring("rule_digest", 1, PREFIX_DIGITS).alias("prefix")), "prefix")
    best = found.where("digest = rule_digest").groupBy("host", "path").agg(F.min_by(
        F.struct("rule", "rule_verdict"),
        F.struct(-F.length("rule"), F.col("rule_verdict") != "block", "rule")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
