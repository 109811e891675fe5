"""Allow and block decisions for crawled pages, carried over to their aliases.

A page is judged by the longest rule that fits its URL. Pages that no rule
fits take the decision of the group of addresses they are equivalent to:
addresses that differ only in what servers redirect away (scheme, ``www.``,
fragment, tracking parameters, a closing slash), and addresses that pages name
as their canonical link or forward to, crawled or not. Built-in DataFrame functions
only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangecover.llm.columns import ascii_lower
from rangecover.llm.components import connected_components
from rangecover.sources.workspace import checkpoint_root

#: Query parameters that tell where a visitor came from, not what is shown.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment; else empty."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does.

    ``rules`` are pairs of a verdict and ``host/path-prefix``. A rule fits its
    host and all subdomains. The expression grows with the list, which is
    meant for hundreds of hand-kept rules.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def plain_address(url: Column) -> Column:
    """The address that a URL's trivial variants all redirect to; null without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?:^|&)(?:{TRACKING})=[^&]*", ""), "^&", "")
    path = F.regexp_replace(url_path(url), r"/+\z", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def named_targets(html: Column) -> Column:
    """The addresses that a page's canonical link and forwarding header name (null where absent)."""
    link = F.regexp_extract(html, r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    return F.array(
        F.regexp_extract(link, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )


def resolved(target: Column, base: Column) -> Column:
    """``target`` as a full URL, if it is relative to the URL ``base``."""
    scheme = F.regexp_extract(base, r"^([^:/?#]+:)", 1)
    site = F.regexp_extract(base, r"^([^:/?#]+://[^/?#]*)", 1)
    path = url_path(base)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"^(.*/)", 1))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"^([^#]*)", 1), target))
        .otherwise(F.concat(site, folder, target))
    )
    return F.when(url_path(full).rlike(r"/\.\.?(/|\z)"), _without_dots(full)).otherwise(full)


def _without_dots(url: Column) -> Column:
    """The URL with ``.`` and ``..`` in its path followed."""
    steps = F.split(F.regexp_replace(url_path(url), r"(/\.\.?)\z", "$1/"), "/")

    def walk(done: Column, step: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.concat(done, F.array(step)))

    path = F.array_join(F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), walk), "/")
    return F.concat(F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*)", 1), path, F.regexp_extract(url, r"^[^?#]*(.*)", 1))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict, alias_group`` for every row of ``pages``.

    A page's own rule decides. Without one, the page takes the decision of its
    alias group: allow if a rule allows any member, else block if a rule
    blocks any, else ``default``. Members are all addresses that links and
    redirects name, also those that are no row of ``pages``. ``redirects`` may
    add observed redirects as ``source, target`` URLs. Relative targets start
    from the URL that names them. Null and hostless URLs have no aliases.
    Repeated rows are judged alike, each on its own row.
    """
    url = F.col("url")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", F.coalesce(url_host(url), F.lit("")).alias("host"), F.coalesce(url_path(url), F.lit("")).alias("path"), plain_address(url).alias("address"))
    judged = judged.select("*", rule.alias("rule"), verdict.alias("own"))

    links = pages.select(url.alias("source"), F.explode(named_targets(F.col("html"))).alias("target")).where("target != ''")
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    checkpoint_root(pages.sparkSession)
    links = links.select("source", resolved(F.col("target"), F.col("source")).alias("target")).distinct().checkpoint()  # pages are parsed once
    edges = links.select(plain_address(F.col("source")).alias("source"), plain_address(F.col("target")).alias("target"))
    groups = connected_components(edges, "source", "target").select(F.col("node").alias("address"), "component")

    placed = judged.join(groups, "address", "left").withColumn("alias_group", F.coalesce("component", "address"))
    named = links.select(F.explode(F.array("source", "target")).alias("url"))
    named = named.select(plain_address(url).alias("address"), fitting_rule(url_host(url), url_path(url), rules)[1].alias("own")).where("own is not null").distinct()
    named = named.join(groups, "address", "left").select(F.coalesce("component", "address").alias("alias_group"), "own")
    ruled = placed.select("alias_group", "own").unionByName(named).where("own is not null and alias_group is not null")
    decided = ruled.groupBy("alias_group").agg(F.min("own").alias("inherited"))  # "allow" sorts before "block"
    out = placed.join(decided, "alias_group", "left")
    return out.select("page_id", "host", "path", "rule", F.coalesce("own", "inherited", F.lit(default)).alias("verdict"), "alias_group")
