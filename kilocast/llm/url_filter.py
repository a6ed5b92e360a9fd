"""Allow or block pages by URL rules, and propagate blocks to aliases.

URLs are aliases if they normalize to the same form, or if redirects and canonical links connect them. The rules may
be a blocklist of any size: they are joined on host suffix and path prefix, never cross joined with the URLs.
"""

import contextlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from kilocast.llm.components import component_minimum
from kilocast.llm.frames import join_lookup, digest, sanitize_text
from kilocast.runtime import materialize_columnar, materialize_result

ALLOW, BLOCK = "allow", "block"

# URL parts that normalization strips, because they don't change which page is addressed.
MIRROR_PREFIX = r"^(www|m)\.(?=.*\.)"
DEFAULT_PORT = r"\.?(:80|:443)?\z"
TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"

# Comments and scripts are matched too, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta|base)\s[^<>]*>)"
)
_REFRESH_PATTERN = re.compile(
    r"""\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or else an empty string."""
    host = coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit(""))
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def canonical_url_digest(url: Column) -> Column:
    """Hash a URL, ignoring its scheme, mirror prefix, default port, trailing slash, tracking parameters and fragment.

    The digest is null for a URL without a host, which therefore has no aliases.
    """
    host = regexp_replace(
        regexp_replace(extract_host(url), MIRROR_PREFIX, ""), DEFAULT_PORT, ""
    )
    parameters = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    query = array_join(
        F.filter(
            parameters, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
        ),
        "&",
    )
    return when(
        host != "",
        digest(
            concat(host, regexp_replace(extract_path(url), r"/\z", ""), lit("?"), query)
        ),
    )


def extract_aliases(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh, with relative targets resolved."""
    tags = F.filter(
        regexp_extract_all(sanitize_text(html_col), lit(_TAG_PATTERN), 1),
        lambda tag: tag != "",
    )
    candidates = pages.filter(
        col(url_col).isNotNull() & col(html_col).rlike("(?i)canonical|refresh")
    )

    def resolve_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"url": pa.string(), "target": pa.string()})
        for batch in batches:
            rows = zip(batch["url"].to_pylist(), batch["tags"].to_pylist())
            links = [
                {"url": url, "target": target}
                for url, markup in rows
                for target in _extract_alias_targets(url, markup)
            ]
            yield pa.RecordBatch.from_pylist(links, schema)

    candidates = candidates.select(
        sanitize_text(url_col).alias("url"), array_join(tags, "").alias("tags")
    )
    return candidates.mapInArrow(resolve_targets, "url string, target string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``verdict`` and ``reason`` (``rule``, ``alias`` or ``default``).

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``). A rule matches by path prefix on its host
    and all subdomains. The longest match applies, and ``allow`` wins a tie. ``aliases`` has ``url`` and ``target``:
    the output of ``extract_aliases``, a crawler's redirects, or both. Targets needn't appear in ``pages``.

    A URL that matches no rule is blocked if a chain of aliases links it to one that a rule blocks, and is otherwise
    allowed. An explicit allow overrides an inherited block but doesn't propagate to aliases; otherwise any page could
    bypass a block by declaring an allowed one as canonical. A null or malformed URL has an empty host and path and is
    allowed. Rules and aliases that contain a null are ignored.
    """
    url = sanitize_text(url_col)
    verdicts = materialize_result(
        pages.sparkSession,
        lambda: _resolve_verdicts(pages.select(url.alias("url")), rules, aliases),
    )
    return join_lookup(pages, digest(url), verdicts).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": concat(
                right(extract_host(url), col("rule.host")),
                left(extract_path(url), col("rule.path")),
            ),
            "verdict": coalesce("verdict", lit(ALLOW)),
            "reason": coalesce("reason", lit("default")),
        }
    )


def _resolve_verdicts(
    urls: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return digest ``key``, ``rule``, ``verdict`` and ``reason`` for URLs with a matching rule or a blocked alias."""
    aliases = materialize_columnar(aliases.select("url", "target").dropna())
    alias_urls = aliases.select(explode(array("url", "target")))
    rule_matches = materialize_columnar(
        _match_longest_rule(urls.union(alias_urls).distinct(), rules)
    )

    blocked = rule_matches.filter((col("action") == BLOCK) & col("page").isNotNull())
    blocked = blocked.select(col("page").alias("key"), lit(True).alias("value"))
    edges = aliases.select(
        canonical_url_digest(col("url")).alias("a"),
        canonical_url_digest(col("target")).alias("b"),
    )
    all_blocked = materialize_columnar(
        component_minimum(edges, blocked).union(blocked).distinct()
    )

    reason = when(col("action").isNotNull(), "rule").when(col("value"), "alias")
    verdicts = join_lookup(rule_matches, col("page"), all_blocked).filter(
        reason.isNotNull()
    )
    return verdicts.select(
        "key",
        "rule",
        coalesce("action", lit(BLOCK)).alias("verdict"),
        reason.alias("reason"),
    )


def _match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct URL's ``key`` and ``page`` digests, and its best match's ``action`` and ``rule`` lengths."""
    host = extract_host(concat(lit("://"), "host"))
    action_error = raise_error(
        concat(lit("A rule's action is allow or block, not "), "action")
    )
    rules = rules.dropna(subset=["host", "path", "action"]).select(
        digest(host).alias("host"),
        digest(col("path")).alias("path"),
        array_size(split(host, r"\.")).alias("n_labels"),
        length("path").alias("path_length"),
        when(col("action").isin(ALLOW, BLOCK), col("action"))
        .otherwise(action_error)
        .alias("action"),
    )
    rules = materialize_columnar(rules)
    max_labels = rules.agg(F.max("n_labels")).first()[0] or 1
    path_lengths = materialize_columnar(
        rules.select(col("host").alias("key"), "path_length").distinct()
    )
    actions = rules.groupBy(concat("host", "path").alias("key")).agg(
        F.min("action").alias("action")
    )

    url = col("url")
    candidates = urls.select(
        digest(url).alias("key"),
        canonical_url_digest(url).alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    suffixes = transform(
        sequence(lit(1), lit(max_labels)),
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    candidates = candidates.withColumn("host", explode(array_distinct(suffixes)))
    candidates = join_lookup(candidates, digest(col("host")), path_lengths).withColumn(
        "path", left("path", "path_length")
    )
    candidates = join_lookup(
        candidates,
        concat(digest(col("host")), digest(col("path"))),
        materialize_columnar(actions),
    )

    lengths = struct(length("host").alias("host"), length("path").alias("path"))
    sort_key = struct(
        (-length("host") - length("path")).alias("shortness"),
        "action",
        lengths.alias("rule"),
    )
    best = candidates.groupBy("key", "page").agg(
        F.min(when(col("action").isNotNull(), sort_key)).alias("fit")
    )
    return best.select("key", "page", "fit.action", "fit.rule")


class _AliasTagParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.base, self.targets = "", []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = {name: (value or "").strip() for name, value in attrs}
        if tag == "base":
            self.base = self.base or values.get("href", "")
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.targets.append(values.get("href", ""))
        elif tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            if refresh := _REFRESH_PATTERN.match(values.get("content", "")):
                self.targets.append(refresh[1].strip())


def _extract_alias_targets(url: str, markup: str) -> Iterator[str]:
    """Yield a page's canonical and redirect targets as absolute URLs, skipping any that can't be parsed."""
    parser = _AliasTagParser()
    parser.feed(markup)
    for target in dict.fromkeys(filter(None, parser.targets)):
        with contextlib.suppress(ValueError):
            yield urljoin(urljoin(url, parser.base), target)
