"""Allow or block URLs against a rule list of any size, using a single equi-join.

Each URL is exploded into lookup expressions, each a host suffix followed by a path prefix. By
default the join key is the first four bytes of the expression's SHA-256 digest. Matches are then
verified against the full digest to rule out prefix collisions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    flatten,
    left,
    lit,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from casetrail.skew.joins import SkewJoiner

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict` for each row of `pages` (`page_id, url`).

    A rule (`host, path, verdict`) matches its host and all subdomains if its path is a prefix of
    the URL's. The longest rule takes precedence; ties go to the longer host, then to `block`. If no
    rule matches, `rule` is null and the verdict is `default`. Host matching ignores ASCII case;
    path matching is case-sensitive. A URL that is null or lacks `://` has an empty host and path.
    Rule paths must be empty or start with a slash, and rules with a null field are ignored.
    Duplicate input rows are preserved.
    """
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    # Prepend a null sentinel that matches no rule, so every input row is retained.
    expression = explode(
        array_prepend(_lookup_expressions(rules), lit(None).cast("string"))
    )
    probes = urls.withColumn("expression", expression).select(
        *urls.columns, *_digests(col("expression"), prefix_bytes, "digest")
    )
    rule = concat("host", "path")
    precedence = struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    hashed_rules = rules.select(
        *_digests(rule, prefix_bytes, "rule_digest"), precedence.alias("fit")
    )

    matches = SkewJoiner(probes, "prefix").join(hashed_rules, "left")
    best_matches = (
        matches.where("digest IS NULL OR digest = rule_digest")
        .groupBy(urls.columns)
        .agg(F.max("fit").alias("fit"), expr("count_if(digest IS NULL) AS copies"))
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *urls.columns,
        "fit.rule",
        coalesce("fit.verdict", lit(default)).alias("verdict")
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII lower-cased; empty if absent."""
    return _lower_ascii(coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")))


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment; empty if absent."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digests(
    expression: Column, prefix_bytes: int, digest_alias: str
) -> tuple[Column, Column]:
    digest = sha2(expression, 256)
    prefix = conv(substring(digest, 1, 2 * prefix_bytes), 16, -10).cast("bigint")
    return prefix.alias("prefix"), unhex(digest).alias(digest_alias)


def _lookup_expressions(rules: DataFrame) -> Column:
    """Build the combinations of `host` suffix and `path` prefix that could match a rule.

    Only three sets of lengths are collected to the driver, each bounded by the maximum rule length.
    """
    length_sets = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))",
        "collect_set(length(path))",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    ).first()
    label_counts, lengths, no_slash_lengths = (
        lit(sorted(s)).cast("array<int>") for s in length_sets
    )
    host_labels = split("host", "[.]")
    path = col("path")

    def is_prefix_end(length: Column) -> Column:
        is_no_slash_end = array_contains(no_slash_lengths, length) & (
            length <= F.length(path)
        )
        return is_no_slash_end | (substring(path, length, lit(1)) == "/")

    suffixes = transform(
        F.filter(label_counts, lambda count: count <= size(host_labels)),
        lambda count: array_join(F.slice(host_labels, -count, count), "."),
    )
    prefixes = transform(
        F.filter(lengths, is_prefix_end), lambda length: left(path, length)
    )
    return flatten(
        transform(
            suffixes, lambda suffix: transform(prefixes, lambda p: concat(suffix, p))
        )
    )
