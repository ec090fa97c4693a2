"""URL allowlist and blocklist filtering using only built-in Spark functions.

Each URL is expanded into a small set of lookup expressions: every host suffix combined with every path prefix.
Expressions are equi-joined to rules on a SHA-256 hash prefix. Candidate matches are then verified against the
full digest, and the longest matching rule takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from bidsift.llm.corpus import look_up, or_empty
from bidsift.session import materialize

RULE_ACTIONS = ("allow", "block")
_URL_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules. Read long lists from files instead."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def url_host(url_col: str) -> Column:
    """Extract the host from a URL column; see ``classify_urls`` for the parsing rules."""
    return _ascii_lower(regexp_extract(or_empty(url_col), _URL_HOST_PATH_PATTERN, 1))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. It is ASCII-lowercased and includes any
    port. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. A null path matches all paths, and rules without a host or
    verdict are ignored. The longest rule wins, with ties broken by the longer host, then by ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. IDs do not affect matching and may be null or duplicated.
    Long URLs are evaluated in full, and empty input returns an empty result.
    """
    if default not in RULE_ACTIONS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {RULE_ACTIONS}, and prefix_bytes between 1 and 7"
        )
    prepared_rules = materialize(_prepare_rules(rules, prefix_bytes), "url-rules")
    # Safe to collect: at most one entry per host label and per character of the longest rule.
    host_depths, path_lengths = prepared_rules.agg(
        collect_set("host_depth"), collect_set("path_length")
    ).first()

    host = url_host("url")
    path = regexp_extract(or_empty("url"), _URL_HOST_PATH_PATTERN, 2)
    # Truncate to the rules' maximum host depth and path length, so URLs sharing a stem are expanded and matched once.
    stem = struct(
        substring_index("host", ".", -max(host_depths, default=1)).alias("host"),
        substring("path", 1, max(path_lengths, default=0)).alias("path"),
    )
    parsed = pages.select(
        "page_id", "url", host.alias("host"), path.alias("path")
    ).withColumn("stem", stem)
    expressions = _generate_lookup_expressions(
        parsed.select("stem").distinct(), host_depths, path_lengths, prefix_bytes
    )

    candidates = look_up(
        expressions,
        prepared_rules.select("prefix", "rule_digest", "ruling"),
        "prefix",
        row_id="stem",
    )
    matches = (
        candidates.where(col("digest") == col("rule_digest"))
        .groupBy("stem")
        .agg(F.max("ruling").alias("ruling"))
    )
    return look_up(
        parsed,
        materialize(matches, "url-rulings"),
        "stem",
        row_id="page_id",
        how="left",
    ).select(
        "page_id",
        "url",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", lit(default)).alias("verdict"),
    )


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Validate, normalise and hash the rules. The greater ``ruling`` struct takes precedence."""
    verdict_error = raise_error(
        concat(lit("a URL rule has the unknown verdict "), "verdict")
    )
    valid_rules = rules.where((col("host") != "") & isnotnull("verdict")).select(
        _ascii_lower(col("host")).alias("host"),
        or_empty("path"),
        when(col("verdict").isin(*RULE_ACTIONS), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    rule = concat("host", "path")
    digest = _digest(col("host"), col("path"))
    precedence = [
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        col("verdict"),
    ]
    return valid_rules.select(
        _hash_prefix(digest, prefix_bytes).alias("prefix"),
        digest.alias("rule_digest"),
        struct(*precedence, rule.alias("rule")).alias("ruling"),
        size(split("host", r"\.")).alias("host_depth"),
        F.length("path").alias("path_length"),
    ).distinct()


def _generate_lookup_expressions(
    stems: DataFrame, host_depths: list[int], path_lengths: list[int], prefix_bytes: int
) -> DataFrame:
    """Hash each stem's host suffix and path prefix combinations, at the depths and lengths used by the rules."""
    depths, lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in (host_depths, path_lengths)
    )
    suffixes = array_distinct(
        transform(depths, lambda depth: _host_suffix(col("stem.host"), depth))
    )
    prefixes = array_distinct(
        transform(lengths, lambda length: left("stem.path", length))
    )
    return (
        stems.withColumn("host", explode(suffixes))
        .withColumn("path", explode(prefixes))
        .select("stem", _digest(col("host"), col("path")).alias("digest"))
        .withColumn("prefix", _hash_prefix(col("digest"), prefix_bytes))
    )


def _host_suffix(host: Column, depth: Column) -> Column:
    return call_function("substring_index", host, lit("."), -depth)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest(host: Column, path: Column) -> Column:
    """Hash the host and path with SHA-256. ``#`` is a safe delimiter because neither can contain it."""
    return sha2(concat(host, lit("#"), path), 256)


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * n_bytes), 16, 10).cast("long")
