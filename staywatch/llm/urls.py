"""Rule-based URL filtering using only built-in DataFrame functions.

Each rule is a regular expression plus the literal tokens (runs of ASCII letters and digits) that a matching URL must
contain. A rule is indexed by whichever of its tokens is rarest among the URLs. URLs are joined to candidate rules on
that token and only the candidates' expressions are evaluated, so the cost barely grows with the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.llm.columns import (
    ascii_lower,
    url_host,
    url_path,
    url_query,
    to_valid_utf8,
)
from staywatch.llm.joins import LookupTable

ALLOW, BLOCK = "allow", "block"

# Patterns for gambling, advertising, tracking, adult and spam sites, and for pages and files with no prose content.
UNWANTED_PATTERNS = (
    "^casino^",
    "^bets^",
    "^betting^",
    "^online-poker^",
    "^ads-track^",
    "^adserver^",
    "^ads.*/click^",
    "^porn^",
    "^xxx^",
    "^adult-x",
    "^cheap-pills^",
    "^link-farm^",
    "^spam-farm^",
    "/wp-login.php^",
    "/wp-admin/",
    "/download/*.exe^",
)

_SEPARATOR_PATTERN = "[^a-z0-9]+"

# Added to every URL's tokens. Used as the index key for rules that have no complete literal token.
_CATCH_ALL_TOKEN = ""


def build_site_rules(sites_df: DataFrame) -> DataFrame:
    """Build rules from ``host``, ``path`` and ``action`` columns, with names such as ``example.org/blog/``.

    A rule matches its host and all subdomains when the part of the URL after the host starts with the rule's path.
    A null path is treated as empty, and rows with a null host or action are dropped.
    """
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    tokens = _extract_complete_tokens(
        F.concat(host, F.lit("^"), ascii_lower(path), F.lit("*"))
    )
    return _build_rules(sites_df, "site", F.concat(host, path), regex, tokens)


def build_pattern_rules(patterns_df: DataFrame) -> DataFrame:
    """Build rules from ``pattern`` and ``action`` columns, dropping rows where either is null.

    A pattern can match anywhere in the host, path and query, ignoring ASCII case. ``*`` matches any text, and ``^``
    matches the start, the end or any character other than an ASCII letter or digit.
    """
    pattern = ascii_lower(F.col("pattern"))
    regex = _escape_regex(pattern, "*^")
    for wildcard, replacement in (("^", r"(?:\A|\z|[^a-z0-9])"), ("*", ".*")):
        regex = F.replace(regex, F.lit(wildcard), F.lit(replacement))
    tokens = _extract_complete_tokens(F.concat(F.lit("*"), pattern, F.lit("*")))
    return _build_rules(
        patterns_df,
        "pattern",
        F.col("pattern"),
        F.concat(F.lit("(?is)"), regex),
        tokens,
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each row's ``host`` and ``path``, the best-matching ``rule`` and its ``rule_kind``, and the ``verdict``.

    ``rules_df`` is any union of ``build_site_rules`` and ``build_pattern_rules`` outputs. Site rules take precedence
    over patterns, then longer rules, then ``block`` rules. If no rule matches, the verdict is ``default``. A URL that
    is null or lacks ``://`` has an empty host and path. Duplicate rows and rules do not affect the verdicts. Input
    columns are preserved unless they share a name with an output column.
    """
    url = to_valid_utf8(url_column)
    target = F.concat(url_host(url), url_path(url), url_query(url))
    url_tokens = F.array_union(
        F.split(ascii_lower(F.col("target")), _SEPARATOR_PATTERN),
        F.lit([_CATCH_ALL_TOKEN]),
    )
    url_tokens_df = (
        pages_df.select(target.alias("target"))
        .distinct()
        .withColumn("token", F.explode(url_tokens))
    )
    candidates_df = LookupTable(index_rules(rules_df, url_tokens_df), "token").join(
        url_tokens_df, F.col("token"), "inner"
    )
    precedence = F.struct(
        F.col("rule_kind") == "site",
        F.length("rule"),
        F.col("verdict") == BLOCK,
        "rule",
        "verdict",
    )
    matches_df = candidates_df.where(F.regexp_like("target", "expression")).groupBy(
        "target"
    )
    matches_df = matches_df.agg(
        F.max_by(F.struct("rule", "rule_kind", "verdict"), precedence).alias("winner")
    )
    joined_df = LookupTable(matches_df.select("target", "winner.*"), "target").join(
        pages_df, target
    )
    verdict = F.coalesce("verdict", F.lit(default))
    return joined_df.withColumns(
        {"host": url_host(url), "path": url_path(url), "verdict": verdict}
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Assign each rule a ``token`` join key: its rarest token in ``url_tokens_df``, preferring the longest on ties."""
    rule_tokens_df = rules_df.withColumn(
        "token", F.explode(F.array_append("tokens", _CATCH_ALL_TOKEN))
    ).drop("tokens")
    matched_tokens_df = LookupTable(
        rule_tokens_df.select("token").distinct(), "token"
    ).join(url_tokens_df, F.col("token"), "left_semi")
    counts_df = LookupTable(matched_tokens_df.groupBy("token").count(), "token").join(
        rule_tokens_df, F.col("token")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return counts_df.groupBy(*rule_tokens_df.drop("token").columns).agg(
        F.min_by("token", sort_key).alias("token")
    )


def _build_rules(
    source_df: DataFrame, kind: str, name: Column, regex: Column, tokens: Column
) -> DataFrame:
    columns = {
        "rule": name,
        "rule_kind": F.lit(kind),
        "verdict": F.col("action"),
        "expression": regex,
    }
    rules_df = source_df.select(
        *(column.alias(alias) for alias, column in columns.items()),
        tokens.alias("tokens"),
    )
    return rules_df.where("rule IS NOT NULL AND verdict IS NOT NULL")


def _escape_regex(text: Column, wildcards: str = "") -> Column:
    """Escape regex metacharacters in ``text``, except those listed in ``wildcards``."""
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^_{wildcards}]]", r"\\$0")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Return the pattern's tokens that are not adjacent to ``*``, and so are complete tokens of every matching URL."""
    tokens = F.split(pattern, "[^a-z0-9*]+")
    return F.array_distinct(
        F.filter(tokens, lambda token: (token != "") & ~token.contains("*"))
    )
