"""Allow and block rules for URLs, extended to pages that lead to the same place.

A rule names a host, which stands for its subdomains too, and the start of a path; the
longest rule that fits decides. URLs that no rule fits follow their aliases: redirects,
canonical links and immediate refreshes connect addresses, and all addresses connected
directly or through others are one page. An allow rule for any of them keeps the rest
allowed; otherwise a block rule for any of them blocks the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.graph import linked_components
from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table

#: (verdict, host and path): which parts of the web the corpus may use.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """Host of a URL with A to Z in lower case; empty for null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def address(url: str) -> Column:
    """What a URL leads to: without scheme, ``www.`` and fragment, and with no slash at the end."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(rest, r"/+(?=\?|$)", ""))


def rule_for(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, action) of the longest rule (rule, action) that fits each distinct URL, if any does."""
    parts = rules.select(
        "rule", "action",
        F.substring_index("rule", "/", 1).alias("_ends"),
        F.expr("substring(rule, instr(rule, '/'))").alias("_starts"),
    )
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    placed = urls.select("url", "path", F.explode(ends).alias("_ends"))
    fits = placed.join(parts, "_ends").where(F.startswith("path", "_starts"))
    best = fits.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "action")).alias("r"))
    return best.select("url", "r.rule", "r.action")


def without_references(text: str) -> Column:
    """A link with its character references decoded: numeric ones, and the named ones that links need."""
    # Split before each &, so that every part has one reference at most, at its start.
    return F.expr(rf"""array_join(transform(split({text}, '(?=&)'), p -> case
        when p rlike '^&#[0-9]{{1,7}}(;|$|[^0-9])' then
          concat(decode(unhex(lpad(hex(cast(regexp_extract(p, '^&#([0-9]+)', 1) as int)), 8, '0')), 'UTF-32'),
            regexp_replace(p, '^&#[0-9]+;?', ''))
        when p rlike '^&#[xX][0-9a-fA-F]{{1,6}}(;|$|[^0-9a-fA-F])' then
          concat(decode(unhex(lpad(regexp_extract(p, '^&#[xX]([0-9a-fA-F]+)', 1), 8, '0')), 'UTF-32'),
            regexp_replace(p, '^&#[xX][0-9a-fA-F]+;?', ''))
        when p like '&amp;%' then concat('&', substring(p, 6))
        when p like '&quot;%' then concat('"', substring(p, 7))
        when p like '&apos;%' then concat(chr(39), substring(p, 7))
        when p like '&lt;%' then concat('<', substring(p, 5))
        when p like '&gt;%' then concat('>', substring(p, 5))
        else p end), '')""")


def full_url(source: str, target: str) -> Column:
    """Where a link of the page ``source`` leads; null for schemes without a host, such as ``mailto:``."""
    host = f"regexp_extract({source}, '^.*?://[^/?#]*', 0)"
    path = f"regexp_extract({source}, '^.*?://[^/?#]*([^?#]*)', 1)"
    joined = F.expr(f"""case when {target} rlike '^[A-Za-z][A-Za-z0-9+.-]*://' then {target}
        when {target} rlike '^[A-Za-z][A-Za-z0-9+.-]*:' or {host} = '' then null
        when {target} like '//%' then concat(split_part({source}, '//', 1), {target})
        when {target} like '/%' then concat({host}, {target})
        when {target} like '?%' then concat({host}, {path}, {target})
        when {target} like '#%' then {source}
        else concat({host}, regexp_replace({path}, '[^/]*$', ''), if({path} = '', '/', ''), {target}) end""")
    # Steps . and .. of the path: each part is put on, passed over, or takes the one before it away.
    head, rest = F.regexp_extract(joined, "^.*?://[^/?#]*", 0), F.regexp_extract(joined, "(?s)^.*?://[^/?#]*[^?#]*(.*)$", 1)
    parts = F.split(F.regexp_extract(joined, "^.*?://[^/?#]*/?([^?#]*)", 1), "/")
    steps = F.aggregate(
        parts, F.array().cast("array<string>"),
        lambda done, p: F.when(p == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(p == ".", done).otherwise(F.concat(done, F.array(p))),
    )
    last = F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise("")
    plain = F.concat(head, F.lit("/"), F.array_join(steps, "/"), last, rest)
    return F.when(joined.rlike(r"^[^?#]*/\.\.?(/|\?|#|$)"), plain).otherwise(joined)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target): canonical links and immediate refreshes of pages, as full URLs."""
    html = F.col(html_col)
    canonical = F.regexp_extract(html, r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(html, r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.where(html.rlike("(?i)canonical|http-equiv")).select(
        F.col(url_col).alias("source"), F.explode(F.array(canonical, refresh)).alias("target")
    )
    found = found.where("target != ''").select("source", without_references("target").alias("target"))
    return found.select("source", full_url("source", "target").alias("target")).where("target is not null")


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """(url, host, path, rule, verdict) of each distinct value of ``urls.url``, null included.

    ``links`` (source, target) are URLs that lead to one another. A URL that no rule
    fits and no alias decides is allowed.
    """
    each = urls.select("url").distinct()
    each = each.select("url", host_of("url").alias("host"), path_of("url").alias("path"), address("url").alias("place"))
    ruled = stored(each.join(rule_for(each, rules), "url", "left"), "ruled-urls")

    places = links.select(address("source").alias("a"), address("target").alias("b"))
    same = stored(linked_components(places.where("a != b and a != '' and b != ''"), "a", "b"), "aliases")
    # Link targets count with their own rules although no page of theirs may be at hand.
    targets = links.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    targets = targets.select("url", host_of("url").alias("host"), path_of("url").alias("path"), address("url").alias("place"))
    known = ruled.where("action is not null").select("place", "action").union(
        targets.join(rule_for(targets, rules), "url").select("place", "action")
    )
    known = known.where("place != ''").distinct().join(same.toDF("place", "page"), "place", "left")
    decided = known.groupBy(F.coalesce("page", "place").alias("page")).agg(F.min("action").alias("passed_on"))
    place_page = ruled.join(same.toDF("place", "page"), "place", "left").withColumn("page", F.coalesce("page", "place"))
    return place_page.join(decided, "page", "left").select(
        "url", "host", "path", "rule", F.coalesce("action", "passed_on", F.lit("allow")).alias("verdict")
    )


def filter_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, redirects: DataFrame | None = None
) -> DataFrame:
    """``pages`` with host, path, rule and verdict of their URLs.

    ``redirects`` (source, target) adds redirects seen while crawling to the links in the
    pages. A null URL has an empty host and path, fits no rule and is allowed. Columns of
    ``pages`` named like a result are replaced.
    """
    table = pages.sparkSession.createDataFrame([(r, a) for a, r in rules], "rule string, action string")
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    verdicts = judge_urls(pages, table, stored(links.distinct(), "page-links"))
    own = pages.drop("host", "path", "rule", "verdict")
    judged = verdicts.withColumnRenamed("url", "_url")
    return own.join(judged, F.col("url").eqNullSafe(F.col("_url")), "left").drop("_url")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = read_table(spark, source_dir, "pages")
    return filter_pages(pages).select("page_id", "host", "path", "rule", "verdict")
