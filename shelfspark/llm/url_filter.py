"""Allow or block urls by rules, and carry blocks over to aliases of the same page.

Urls that redirect to each other, name the same canonical page or are spellings of one
address are equivalent. Their groups are the connected components of these links. A url takes
the verdict of the longest rule that fits it, so an explicit allow always stands. Where no
rule fits, the url is blocked if a rule blocks any other url of its group, else allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.rows import free_name
from shelfspark.operators.graph import connected_components


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def _rest(url: Column) -> Column:
    """What follows the first ``://``; null without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host(url: Column) -> Column:
    name = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(name, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: Sequence[Rule], pick) -> Column:
    """``pick`` of the longest rule that fits columns ``host`` and ``path``, null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.when(fits & F.col("path").startswith(rule.path), F.lit(pick(rule))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments applied."""
    def step(done: Column, segment: Column) -> Column:
        return (F.when(segment == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                .when(segment == ".", done).otherwise(F.concat(done, F.array(segment))))

    # The empty segment before the first slash stays; dots at the end name a folder.
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(segments, 2, F.size(segments)), F.array(F.lit("")), step)
    return F.when(path.contains("/."), F.array_join(kept, "/")).otherwise(path)


def _resolved(url: Column, target: Column) -> Column:
    """The address that ``target`` means on the page ``url``; null for mail, scripts and the like."""
    scheme, own_path = F.regexp_extract(url, r"^[^:/?#]+(?=://)", 0), path(url)
    site = F.when((scheme != "") & (host(url) != ""), F.concat(scheme, F.lit("://"), host(url)))
    target_path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"[?#].*$", 0)
    folder = F.when(own_path == "", "/").otherwise(F.regexp_extract(own_path, r"^.*/", 0))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(target.startswith("//"), F.concat(F.nullif(scheme, F.lit("")), F.lit(":"), target))
            .when(target_path == "", F.concat(site, own_path, rest))
            .when(target.startswith("/"), F.concat(site, _without_dots(target_path), rest))
            .otherwise(F.concat(site, _without_dots(F.concat(folder, target_path)), rest)))


def _plain(url: Column) -> Column:
    """https, without fragment, closing slash or ``.html``; null without a host.

    The query stays: pages that differ in it are different pages.
    """
    query = F.regexp_extract(_rest(url), r"^[^?#]*(\?[^#]+)", 1)
    return F.when(host(url) != "", F.concat(F.lit("https://"), host(url), F.regexp_replace(path(url), r"(/|\.html?)$", ""), query))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst) links between equivalent urls that the pages themselves state.

    These are canonical links, refreshes to another url, and the plain spellings of the url and
    of these targets: https, without fragment, closing slash or ``.html``. Relative targets are
    resolved against the page's url, after ``&amp;`` in them is read as ``&``.
    """
    html, url = F.col(html_col), F.col(url_col)
    link = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>""", 0)
    targets = F.array_distinct(F.array(F.lit(""), F.regexp_extract(link, r"""(?i)\bhref=["']?([^"'\s>]+)""", 1),
                                       F.regexp_extract(refresh, r"""(?i)\burl=["']?([^"'\s>]+)""", 1)))
    stated = pages.select(url.alias("src"), F.explode(targets).alias("target"))
    stated = stated.withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&")))
    # An empty target is the page itself.
    stated = stated.select("src", F.when(F.col("target") == "", F.col("src")).otherwise(_resolved(F.col("src"), F.col("target"))).alias("to"))
    links = stated.select("src", F.explode(F.array(F.col("to"), _plain(F.col("to")))).alias("dst"))
    return links.where("src <> dst").distinct()


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``links`` holds (src, dst) pairs of equivalent urls; the rules judge urls that only occur
    there too. Null urls, and those without ``://``, have an empty host and path and no
    aliases. Columns of the four names are replaced.
    """
    groups = connected_components(links, "src", "dst").select(F.col("v").alias("url"), F.col("label").alias("group"))
    judged = groups.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    blocked = judged.where(_first_rule(rules, lambda r: r.verdict) == "block").select("group").distinct()
    own, alias, by_alias = (free_name(pages, n) for n in ("own_verdict", "alias", "blocked_by_alias"))
    tainted = groups.join(blocked, "group", "left_semi").select(F.col("url").alias(alias), F.lit(True).alias(by_alias))
    # Only urls without a rule look their group up, each distinct url once.
    ruled = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    ruled = ruled.withColumns({"rule": _first_rule(rules, lambda r: r.host + r.path), own: _first_rule(rules, lambda r: r.verdict)})
    joined = ruled.join(tainted, F.col(url_col) == F.col(alias), "left")
    verdict = F.coalesce(own, F.when(F.col(by_alias), "block"), F.lit("allow"))
    return joined.withColumn("verdict", verdict).drop(own, alias, by_alias)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's url, with the rule that decided it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
