"""URL allowlist and blocklist matching, using a Bloom filter to prefilter an exact join."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    ltrim,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    url_decode,
    when,
)

from erario.llm import bloom
from erario.llm.expressions import (
    nested_literal,
    let,
    prefix_scan,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from erario.operators.lookups import prepare_lookup_table
from erario.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Hex codes of letters, digits and "-._~", which are equivalent when percent-encoded (RFC 3986).
_UNRESERVED = "(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_column: str = "url",
    default: str = ALLOW,
    filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    ``rules`` has any number of rows with ``host``, ``path`` and ``verdict`` (allow or block). A
    rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties prefer block rules, then the last in alphabetical order.

    If no rule matches the raw URL, ``rule`` is null and the canonical URL is tried, so that ports,
    percent-encoding and ``..`` segments cannot bypass the rules. If that has no match either, the
    verdict is ``default``.

    Pages with no Bloom filter hits are never shuffled. The rest are looked up once per distinct
    set of possible hits, so a hot host costs no more than a rare one.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host are
    ignored, and rules without a path match all paths. Duplicate pages are preserved. Empty
    ``pages`` gives an empty result, and with empty ``rules`` every page gets the default.
    """
    normalized_rules = materialize(_normalize_rules(rules))
    depths, lengths = normalized_rules.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()
    bloom_filter = bloom.BlockedBloomFilter.build(
        normalized_rules, "rule", filter_bytes
    )

    hits_column = unique_column_name(pages, "hits")
    match_column = unique_column_name(pages, "winner")
    host, path = col("host"), col("path")
    raw_keys = _candidate_rule_keys(host, path, depths, lengths)
    canonical_keys = _candidate_rule_keys(
        canonical_host(host), canonical_path(path), depths, lengths
    )
    parsed_df = with_struct_fields(pages, split_url(text_or_empty(url_column)))
    probed_df = bloom_filter.with_possible_hits(
        parsed_df, hits_column, array_union(raw_keys, canonical_keys)
    )
    raw_hits = when(
        size(hits_column) > 0, array_intersect(hits_column, raw_keys)
    ).otherwise(array())
    # The generator stops Spark from inlining the Bloom filter probes into downstream filters.
    probed_df = probed_df.withColumn(
        hits_column, explode(array(array(hits_column, raw_hits)))
    )
    has_hits = size(flatten(hits_column)) > 0

    priority = struct("as_written", length("rule").alias("length"), "verdict", "rule")
    best_matches = (
        probed_df.filter(has_hits)
        .select(hits_column)
        .distinct()
        .select(hits_column, posexplode(hits_column).alias("as_written", "rules"))
        .withColumn("rule", explode("rules"))
        .join(normalized_rules.hint("shuffle_hash"), "rule")
        .groupBy(hits_column)
        .agg(F.max(priority).alias(match_column))
    )
    best_matches = prepare_lookup_table(
        best_matches, extra_bytes=4 * length(array_join(flatten(hits_column), " "))
    )
    result_df = probed_df.filter(has_hits).join(best_matches, hits_column, "left")
    result_df = result_df.unionByName(
        probed_df.filter(~has_hits), allowMissingColumns=True
    )
    best_match = col(match_column)
    return (
        result_df.withColumn(
            "rule", when(best_match["as_written"] == 1, best_match["rule"])
        )
        .withColumn("verdict", coalesce(best_match["verdict"], lit(default)))
        .drop(hits_column, match_column)
    )


def split_url(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` (ASCII-lowercased) and ``path`` (without the query)."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(_ascii_lower(host).alias("host"), path.alias("path"))


def canonical_host(host: Column) -> Column:
    """Decode unreserved characters, lowercase, and strip credentials, port and trailing dot."""
    hostname = _ascii_lower(let(substring_index(host, "@", -1), _decode_unreserved))
    return regexp_replace(hostname, r"\.?(:[0-9]*)?\z", "")


def canonical_path(path: Column) -> Column:
    """Decode unreserved characters and resolve empty, ``.`` and ``..`` segments.

    An empty path becomes the root, and ``..`` cannot traverse above the root.
    """

    def resolve_segments(abs_path: Column) -> Column:
        terminated_path = regexp_replace(abs_path, r"/\.\.?\z", "$0/")
        segments = split(regexp_replace(terminated_path, r"(?<![^/])\.?/", ""), "/")
        resolved = array_join(
            reverse(let(reverse(segments), _resolve_parent_segments)), "/"
        )
        return when(abs_path.rlike("/[./]"), concat(lit("/"), resolved)).otherwise(
            abs_path
        )

    return let(
        concat(lit("/"), ltrim(let(path, _decode_unreserved), lit("/"))),
        resolve_segments,
    )


def _resolve_parent_segments(backwards: Column) -> Column:
    """Remove each ``..`` and the segment it cancels, given path segments in reverse order."""
    depth_deltas = transform(
        backwards, lambda segment: when(segment == "..", -1).otherwise(1)
    )
    return let(
        prefix_scan(prefix_scan(depth_deltas), greatest),
        lambda max_depths: F.filter(
            backwards,
            lambda _, i: get(max_depths, i) > greatest(get(max_depths, i - 1), lit(0)),
        ),
    )


def _decode_unreserved(text: Column) -> Column:
    """Percent-decode unreserved characters, leaving other and malformed escapes unchanged."""
    escaped = replace(replace(text, lit("%"), lit("%25")), lit("+"), lit("%2B"))
    decoded = url_decode(regexp_replace(escaped, f"%25({_UNRESERVED})", "%$1"))
    return when(text.contains("%"), decoded).otherwise(text)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by their ``rule`` key (host plus path). Block overrides allow on conflict.

    Paths with percent-encoded unreserved characters also get a decoded row to match canonical URLs.
    """
    host = _ascii_lower(col("host"))
    path = col("path")
    raw_path = regexp_replace(text_or_empty("path"), "^(?=[^/])", "/")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    return (
        rules.filter(host != "")
        .withColumn(
            "path",
            explode(array_distinct(array(raw_path, _decode_unreserved(raw_path)))),
        )
        .groupBy(
            concat(host, path).alias("rule"),
            size(split(host, r"\.")).alias("depth"),
            length(path).alias("path_length"),
        )
        .agg(
            F.max(verdict.otherwise(raise_error("a rule must allow or block"))).alias(
                "verdict"
            )
        )
    )


def _candidate_rule_keys(
    host: Column, path: Column, depths: list[int], lengths: list[int]
) -> Column:
    """Combine each domain suffix with each path prefix, at the depths and lengths the rules use."""

    def build_keys(domains: Column, prefixes: Column) -> Column:
        def build_domain_keys(domain: Column) -> Column:
            return transform(prefixes, lambda prefix: concat(domain, prefix))

        return flatten(transform(domains, build_domain_keys))

    def get_domain_suffixes(hostname: Column) -> Column:
        def get_suffix(depth: Column) -> Column:
            return call_function("substring_index", hostname, lit("."), -depth)

        return array_distinct(
            transform(nested_literal(sorted(depths), "array<int>"), get_suffix)
        )

    def get_path_prefixes(full_path: Column) -> Column:
        prefix_lengths = nested_literal(sorted(lengths), "array<int>")
        return array_distinct(transform(prefix_lengths, lambda n: left(full_path, n)))

    return let(
        let(path, get_path_prefixes),
        lambda prefixes: build_keys(let(host, get_domain_suffixes), prefixes),
    )
