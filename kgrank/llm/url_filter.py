"""Rule-based URL filtering that propagates blocks through redirects and canonical links."""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.llm.documents import SCHEMAS
from kgrank.llm.text_arrays import lower_ascii
from kgrank.operators.components import find_term_components
from kgrank.plans.checkpoints import SizedFrame, stage
from kgrank.plans.joins import balanced_join, lookup

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
# Comments and scripts are matched but not captured, so tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s\d.]*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*+)"""

_HOST_PATTERN = r"[A-Za-z0-9._:@-]++(?=[/?#]|\z)"
_PATH_CHAR_PATTERN = r"(?!/\.)[A-Za-z0-9/._~%+,:=@!$()*-]"
# An absolute, scheme-relative or root-relative reference that needs no normalization: no dot
# segments, no empty query or fragment, and no HTML entities other than the escaped ampersand.
_SIMPLE_REFERENCE_PATTERN = rf"\A(?:(?:https?:)?//{_HOST_PATTERN}|(?=/(?!/)))(?:{_PATH_CHAR_PATTERN}|&amp;|[?#](?={_PATH_CHAR_PATTERN}))*+\z"

# The (host, path, verdict) rules applied by ``url_verdicts``.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its aliases' verdicts.

    Returns ``(page_id, host, path, rule, verdict, blocked_alias)``.
    """
    rules = pa.table(
        list(map(list, zip(*URL_RULES))), names=["host", "path", "verdict"]
    )
    pages = spark.read.schema(SCHEMAS["pages"]).parquet(f"{data_dir}/pages.parquet")
    return filter_urls(pages, spark.createDataFrame(rules))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages (page_id, url, html)``.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; the path then ends at
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest matching rule takes
    precedence, and ties resolve to allow.

    A page that matches a rule gets that rule's verdict. An unmatched page is blocked if at least
    one of its aliases matches a block rule and none matches an allow rule. Aliases are the URLs
    connected to the page by any chain of redirects and canonical links, including through uncrawled
    URLs; scheme and fragment are ignored. Every row is evaluated regardless of its id. HTML is
    scanned in full, and null HTML has no links. Extra columns are ignored, and empty input produces
    empty output.

    Args:
        rules: ``(host, path, verdict)``. A null path is treated as empty. A missing host, or a
            verdict other than ``allow`` or ``block``, raises ``ValueError``.
        redirects: ``(source, target)`` URLs from a crawl log, added to the links in the HTML.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null), ``verdict``, and
        ``blocked_alias``, the address from which a block was inherited.
    """
    links = extract_declared_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    url_pairs = links.select(
        _normalize_url(F.col("source")).alias("s"),
        _normalize_url(F.col("target")).alias("o"),
    )
    edges = stage(
        url_pairs.filter(
            (F.col("s") != F.col("o")) & (F.col("s") != "") & (F.col("o") != "")
        )
    ).rows
    aliases = find_term_components(
        edges.select(F.explode(F.array("s", "o")).alias("term")), edges
    )

    valid_rules = _validate_rules(rules)
    blocked = _find_blocked_aliases(
        aliases.select(F.col("term").alias("address"), "component"), valid_rules
    )
    page_urls = pages.select(
        "page_id", _normalize_url(pages["url"].cast("string")).alias("address")
    )
    joined = lookup(
        _with_matching_rule(page_urls, valid_rules),
        blocked,
        ["address"],
        "left",
        keys_from=page_urls,
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.nvl2("blocked_alias", F.lit("block"), F.lit("allow"))
        ).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_alias")).alias("blocked_alias"),
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(source, target)`` for each canonical link and meta refresh in the pages' HTML."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            ),
        )

    tags = F.regexp_extract_all(pages["html"].cast("string"), F.lit(_TAG_PATTERN), 1)
    references = pages.select(
        pages["url"].cast("string").alias("source"),
        F.explode(F.transform(tags, extract_target)).alias("reference"),
    ).filter(F.col("source").isNotNull() & (F.col("reference") != ""))
    staged = stage(references).rows
    target = _resolve_simple_reference(F.col("source"), F.col("reference"))
    simple_links = staged.select("source", target.alias("target")).dropna()
    # Filter before applying the UDF: Spark evaluates it for every row, even inside a conditional.
    resolve_udf = F.udf(_resolve_reference, "string", useArrow=True)
    fallback_links = staged.filter(target.isNull()).select(
        "source", resolve_udf("source", "reference")
    )
    return simple_links.union(fallback_links)


def _resolve_simple_reference(base: Column, reference: Column) -> Column:
    """Resolve simple references that start with a scheme or a slash; return null otherwise."""
    origin = F.regexp_substr(base, F.lit(rf"\Ahttps?://{_HOST_PATTERN}"))
    prefix = (
        F.when(reference.startswith("//"), F.substring_index(origin, "/", 1))
        .when(reference.startswith("/"), origin)
        .otherwise("")
    )
    resolved = F.concat(prefix, F.replace(reference, F.lit("&amp;"), F.lit("&")))
    return F.when(
        origin.isNotNull() & reference.rlike(_SIMPLE_REFERENCE_PATTERN), resolved
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value_pattern = r"""("[^"]*+|'[^']*+|\S*+)"""
    raw_value = F.regexp_extract(tag, rf"(?i)\s{name}\s*+=\s*+{value_pattern}", 1)
    return F.regexp_replace(raw_value, """^["']""", "")


def _resolve_reference(base: str, reference: str) -> str | None:
    try:
        return urljoin(base, unescape(reference).strip())
    except ValueError:
        return None


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its lowercased host followed by its path and query."""
    host, path, query = (
        F.regexp_extract(F.nvl(url, F.lit("")), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    return F.concat(lower_ascii(host), path, query)


def _validate_rules(rules: DataFrame) -> SizedFrame:
    normalized = rules.select(
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    staged = stage(
        normalized,
        depth=F.coalesce(F.max(F.size(F.split("domain", "\\."))), F.lit(1)),
        faulty=F.count_if(
            (F.coalesce("domain", F.lit("")) == "")
            | ~F.coalesce("verdict", F.lit("")).isin("allow", "block")
        ),
    )
    if staged.metrics["faulty"]:
        raise ValueError(
            f"{staged.metrics['faulty']} rules lack a host or a valid verdict"
        )
    return staged


def _with_matching_rule(df: DataFrame, rules: SizedFrame) -> DataFrame:
    """Add each ``address``'s ``host``, ``path``, and best-matching ``rule`` and ``verdict``."""
    derived_columns = (
        F.monotonically_increasing_id().alias("row_key"),
        F.regexp_extract("address", "^[^/?]*", 0).alias("host"),
        F.regexp_extract("address", "^[^/?]*+([^?]*)", 1).alias("path"),
    )
    keyed = stage(df.select("*", *derived_columns)).rows
    depths = F.sequence(F.lit(1), F.lit(rules.metrics["depth"]))
    domains = F.array_distinct(
        F.transform(
            depths,
            lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
        )
    )
    candidates = keyed.select("row_key", "path", F.explode(domains).alias("domain"))
    matches = balanced_join(candidates, rules, ["domain"]).filter(
        F.col("path").startswith(F.col("prefix"))
    )
    matched_rules = matches.select(
        "row_key", F.concat("domain", "prefix").alias("rule"), "verdict"
    )
    best_rule = F.max_by(
        F.struct("rule", "verdict"),
        F.struct(F.length("rule"), F.col("verdict") == "allow", "rule"),
    ).alias("best")
    best_matches = (
        matched_rules.groupBy("row_key").agg(best_rule).select("row_key", "best.*")
    )
    return keyed.join(best_matches, "row_key", "left").drop("row_key")


def _find_blocked_aliases(aliases: DataFrame, rules: SizedFrame) -> SizedFrame:
    """Return ``(address, blocked_alias)`` for components with a block verdict and no allow."""
    members = stage(
        _with_matching_rule(aliases, rules).select("address", "component", "verdict")
    ).rows
    components = members.groupBy("component").agg(
        F.min(F.when(F.col("verdict") == "block", F.col("address"))).alias(
            "blocked_alias"
        ),
        F.count_if(F.col("verdict") == "allow").alias("n_allowed"),
    )
    blocked_components = stage(
        components.filter(
            F.col("blocked_alias").isNotNull() & (F.col("n_allowed") == 0)
        )
    )
    blocked_members = lookup(
        members, blocked_components, ["component"], keys_from=members
    )
    return stage(blocked_members.select("address", "blocked_alias"))
