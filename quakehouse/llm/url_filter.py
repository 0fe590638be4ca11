"""Allow or block URLs by pattern rules, without evaluating every rule against every URL.

Each rule is indexed by its least frequent literal token, counted across all URLs. Joining on a
URL's tokens gives a small set of candidate rules, and only their regexes are evaluated.

Rules match a URL's *address*: the lowercased host and everything after it, without the scheme. In
a pattern, ``*`` matches any text and ``^`` matches one non-alphanumeric character or either end. A
leading ``||`` anchors the pattern to the start of the host or one of its labels, a leading ``|``
to the start of the address, and a trailing ``|`` to its end. All other characters are literals.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.operators.frames import create_local_df
from quakehouse.operators.joins import lookup_join
from quakehouse.operators.reuse import with_pushdown_barrier, materialize

# Precedence among matching rules: highest priority, then longest rule, then block over allow.
# The target is what the pattern is matched against: the ``address``, or only the ``host``.
RULES_SCHEMA = "rule STRING, pattern STRING, target STRING, action STRING, priority INT"

SITE_PRIORITY = 1

# Hostname keywords that indicate gambling, adult content, drug sales, link farms and trackers.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "betting",
    "slots",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "spam",
    "warez",
    "phishing",
    "malware",
    "ads",
    "adserver",
    "tracker",
)

_TOKEN_PATTERN = "[a-z0-9]+"
_WHOLE_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
_WILDCARD_TOKEN = ""
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_site_rules(
    spark: SparkSession, sites: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build rules from ``(action, host/path)`` pairs, each covering subdomains and subpaths.

    Hosts are ASCII case-insensitive. A site without a ``/`` matches every URL on its hosts.
    """
    rows = [
        (site, *_site_pattern(site), action, SITE_PRIORITY) for action, site in sites
    ]
    return create_local_df(spark, rows, RULES_SCHEMA)


def host_word_rules(
    spark: SparkSession, words: Iterable[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Build rules that block hosts containing any of ``words``. Site rules take precedence."""
    return create_local_df(
        spark, [(word, f"^{word}^", "host", "block", 0) for word in words], RULES_SCHEMA
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, key_col: str = "page_id"
) -> DataFrame:
    """Return each page's key, ``host``, ``path``, applied ``rule``, ``priority`` and ``verdict``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``; the path then ends
    before ``?`` or ``#``. If ``url`` is null or has no ``://``, both are empty. URLs that match no
    rule are allowed, and rules with a null pattern or action are ignored. Each input row produces
    one output row, including duplicates and rows with a null key. Long URLs are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    host = F.translate(_extract_url_part(1), _UPPER_CASE, _UPPER_CASE.lower())
    urls = with_pushdown_barrier(
        pages.select(F.col(key_col).alias("key"), "url"),
        host=host,
        path=_extract_url_part(2),
        address=F.concat(host, _extract_url_part(2), _extract_url_part(3)),
    )
    url_tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("address"), F.lit(_TOKEN_PATTERN), 0)
    )
    tokens = urls.withColumn(
        "token", F.explode(F.array_append(url_tokens, _WILDCARD_TOKEN))
    )

    literals = rules.select(
        F.explode(_extract_literal_tokens()).alias("token"), F.lit(1).alias("in_rule")
    )
    flagged_tokens = lookup_join(
        tokens.select("key", "token"), literals.distinct(), ["token"], spread_by="key"
    )
    rule_index = materialize(
        build_rule_index(
            rules, flagged_tokens.where("in_rule = 1").groupBy("token").count()
        )
    )
    match_target = F.when(F.col("target") == "host", F.col("host")).otherwise(
        F.col("address")
    )
    precedence = F.struct(
        "priority", F.length("rule").alias("length"), "action", "rule"
    )
    decisions = (
        lookup_join(tokens.drop("url", "path"), rule_index, ["token"], spread_by="key")
        .where(F.regexp_like(match_target, F.col("regex")))
        .groupBy(F.struct("key", "address").alias("page"))
        .agg(F.max(precedence).alias("decision"))
    )
    return (
        urls.withColumn("page", F.struct("key", "address"))
        .join(decisions, "page", "left")
        .select(
            F.col("key").alias(key_col),
            "host",
            "path",
            "decision.rule",
            "decision.priority",
            F.coalesce("decision.action", F.lit("allow")).alias("verdict"),
        )
    )


def build_rule_index(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and the ``token`` it is indexed by.

    The index key is the least frequent whole token that any matching URL must contain, with ties
    broken by longest token. Rules with no such token use the empty token, which joins to every URL.
    """
    columns = ["rule", "pattern", "target", "action", "priority"]
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rules.dropna(subset=["pattern", "action"])
        .select(*columns, F.explode_outer(_extract_literal_tokens()).alias("token"))
        .join(token_counts, "token", "left")
        .groupBy(*columns)
        .agg(
            F.coalesce(F.min_by("token", sort_key), F.lit(_WILDCARD_TOKEN)).alias(
                "token"
            )
        )
        .withColumn("regex", _pattern_to_regex(F.col("pattern")))
        .drop("pattern")
    )


def _site_pattern(site: str) -> tuple[str, str]:
    """Return a site's pattern and the target to match it against."""
    host, slash, path = site.partition("/")
    host = host.encode().lower().decode()
    return (f"||{host}/{path}", "address") if slash else (f"||{host}|", "host")


def _extract_literal_tokens() -> Column:
    return F.regexp_extract_all(F.lower("pattern"), F.lit(_WHOLE_TOKEN_PATTERN), 0)


def _extract_url_part(group: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", r"(?s)://([^/?#]*)([^?#]*)(.*)", group), F.lit("")
    )


def _pattern_to_regex(pattern: Column) -> Column:
    body = F.regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    body = F.regexp_replace(body, r"[\\.+?$|(){}\[\]]", r"\\$0")
    body = F.replace(body, F.lit("*"), F.lit(".*"))
    body = F.replace(body, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    start_anchor = (
        F.when(pattern.startswith("||"), r"\A(?:[^/?#]*\.)?")
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    return F.concat(
        F.lit("(?s)"),
        start_anchor,
        body,
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
