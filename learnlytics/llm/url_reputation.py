"""URL filters: explicit rules first, then each host's reputation.

Some pages carry a label, good or bad. A host's share of bad pages is estimated from its
labels, but most hosts have few or none. So each host starts from its registered
domain's estimate, the domain from its suffix's and the suffix from that of all pages:
a beta prior whose weight says how much alike the members of such a group are. A page
is blocked if its host is clearly worse than the others: if even the lower bound of its
bad share has odds that exceed those of all labelled pages by a given factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import shared_dir
from learnlytics.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
# Suffixes of two labels below which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                      "com.mx", "com.tr", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk")
MAX_ODDS_RATIO = 1.5
BOUND_DEVIATIONS = 1.645  # a one-sided 95 % bound


def host_of(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for null and for a text without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(rest, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``rules`` to rows with a distinct ``host``: those that name the host or a
    domain above it, the longest first, as structs of ``rule``, ``start`` (of the path)
    and ``verdict``; null without one."""
    if not rules:
        return hosts.withColumn("rules", F.lit(None).cast("array<struct<size:int,rule:string,start:string,verdict:string>>"))
    parts = [(verdict, rule, *rule.partition("/")) for verdict, rule in rules]
    table = hosts.sparkSession.createDataFrame(
        [(domain, len(rule), rule, slash + start, verdict) for verdict, rule, domain, slash, start in parts],
        "domain string, size int, rule string, start string, verdict string")
    # A host may have any number of labels, but no rule names more than these.
    labels = max(domain.count(".") + 1 for _, _, domain, _, _ in parts)
    above = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]))
    found = (hosts.select("host", F.explode(above).alias("domain")).join(table, "domain").groupBy(F.col("host").alias("ruled"))
             .agg(F.sort_array(F.collect_list(F.struct("size", "rule", "start", "verdict")), asc=False).alias("rules")))
    return hosts.join(found, F.col("host") == F.col("ruled"), "left").drop("ruled")


def read_suffixes(spark: SparkSession, path: str) -> list[str]:
    """The public suffixes of more than one label in a text file with one suffix a line.
    Lines that start with ``//`` are comments; ``*.`` stands for any one label."""
    lines = spark.read.text(path).select(F.lower(F.trim("value")).alias("suffix"))
    return [row.suffix for row in lines.where("suffix like '%.%' and suffix not like '//%' and suffix not like '!%'")
            .distinct().orderBy("suffix").collect()]


def registered_domain(host: Column, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> tuple[Column, Column]:
    """A host's registered domain (one label and the suffix) and its public suffix.

    ``suffixes`` lists those of more than one label. A numeric address is a domain of its
    own, and all of them share the empty suffix.
    """
    name = F.regexp_replace(host, r"(^.*@)|(:\d*$)", "")
    domain, suffix = F.substring_index(name, ".", -2), F.substring_index(name, ".", -1)
    for labels in range(2, max((s.count(".") + 1 for s in suffixes), default=1) + 1):
        last = F.substring_index(name, ".", -labels)
        of_length = [s for s in suffixes if s.count(".") + 1 == labels]
        listed = last.isin([s for s in of_length if not s.startswith("*.")]) | (
            F.substring_index(name, ".", 1 - labels).isin([s[2:] for s in of_length if s.startswith("*.")]))
        domain = F.when(listed, F.substring_index(name, ".", -labels - 1)).otherwise(domain)
        suffix = F.when(listed, last).otherwise(suffix)
    numeric = name.rlike(r"^(\d+(\.\d+){3}|\[[0-9a-f:.]+\])$")
    return F.when(numeric, name).otherwise(domain), F.when(numeric, F.lit("")).otherwise(suffix)


def shrink(counts: DataFrame, level: str, parent: str | None) -> DataFrame:
    """Add each ``level`` group's posterior (``<level>_share``, ``<level>_weight``) to
    ``counts``, whose rows hold labels (``n``) and bad ones (``bad``) of one host each.

    The prior's mean is the parent's posterior share. Its weight follows from how far
    the groups' shares scatter around it beyond chance (the method of moments).
    """
    groups = counts.groupBy(level, *([f"{parent}_share"] if parent else [])).agg(
        F.sum("n").alias("group_n"), F.sum("bad").alias("group_bad"))
    mean = F.col(f"{parent}_share") if parent else F.lit(0.5)
    if parent:
        chance = mean * (1 - mean)
        spread = groups.where("group_n > 1").agg(
            F.sum("group_n").alias("n"), F.count(F.lit(1)).alias("groups"),
            F.sum(F.pow(F.col("group_bad") - F.col("group_n") * mean, 2) / F.col("group_n")).alias("scatter"),
            F.sum(chance).alias("chance"), F.sum(chance * (F.col("group_n") - 1)).alias("room")).first()
        excess = ((spread.scatter or 0.0) - (spread.chance or 0.0)) / spread.room if spread.room else 0.0
        weight = min(max(1 / excess - 1, 1.0), 1000.0) if excess > 0 else 1000.0
    else:
        weight = 2.0
    total = F.col("group_n") + F.lit(weight)
    shares = groups.select(F.col(level).alias("group"), ((F.col("group_bad") + weight * mean) / total).alias(f"{level}_share"),
                           total.alias(f"{level}_weight"))
    return counts.join(shares, F.col(level) == F.col("group")).drop("group")


def host_reputation(labelled_hosts: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``host``, its posterior ``bad_share``, the ``lower_bound`` of that, and the ``usual_share``
    of all pages, from one row per page with ``host`` and ``bad`` (1, 0, or null without a label)."""
    domain, suffix = registered_domain(F.col("host"), suffixes)
    counts = (labelled_hosts.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
              .withColumns({"domain": domain, "suffix": suffix, "every": F.lit("")}).checkpoint())
    for level, parent in (("every", None), ("suffix", "every"), ("domain", "suffix"), ("host", "domain")):
        counts = shrink(counts, level, parent)
    share = F.col("host_share")
    deviation = F.sqrt(share * (1 - share) / (F.col("host_weight") + 1))
    return counts.select("host", share.alias("bad_share"), F.col("every_share").alias("usual_share"),
                         F.greatest(F.lit(0.0), share - BOUND_DEVIATIONS * deviation).alias("lower_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               max_odds_ratio: float = MAX_ODDS_RATIO, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad) labels some pages; a page with several labels is bad if
    one says so, and null labels are ignored. Returns page_id, host, path, rule,
    verdict, and the host's bad_share and lower_bound. Urls without a host share the
    empty one; repeated rows are judged alike, and each counts for its host.
    """
    shared_dir(pages.sparkSession)
    labels = outcomes.groupBy(F.col("page_id").alias("labelled_id")).agg(F.max("bad").alias("bad"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = urls.join(labels, F.col("page_id") == F.col("labelled_id"), "left").select("host", "bad")
    judged = with_rules(host_reputation(hosts, suffixes), rules)
    rule = F.get(F.filter("rules", lambda rule: F.col("path").startswith(rule["start"])), F.lit(0))
    low, usual = F.col("lower_bound"), F.col("usual_share")
    worse = low * (1 - usual) > max_odds_ratio * usual * (1 - low)
    return (urls.join(judged, "host").withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(worse, "block").otherwise("allow")).alias("verdict"),
                    "bad_share", "lower_bound"))


def held_document(url: Column) -> Column:
    """The id of the document that a page holds: the number that is the last part of
    its url's path, whatever ending follows; null without one."""
    return F.regexp_extract(path_of(url), r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("long")


def run_url_filter(spark: SparkSession, source: str) -> DataFrame:
    """Every page's url judged. A page's label is that of the document it holds, which
    its url names: bad if of low quality or toxic."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labels = read_table(spark, source, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    held = pages.select("page_id", held_document(F.col("url")).alias("doc_id")).where("doc_id is not null")
    return judge_urls(pages, held.join(labels, "doc_id").select("page_id", "bad"))
