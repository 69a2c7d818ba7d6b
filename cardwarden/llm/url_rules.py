"""URL filtering with mined association rules.

Explicit host and path rules judge the URLs they fit.  Those verdicts label
the URLs' token sets, FP-growth mines which token combinations imply a
verdict, and the mined rules judge every other URL.
"""

from __future__ import annotations

import json

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOMAIN_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"
MAX_ANTECEDENT = 3
BASKET_TOKENS = 8

_AUTHORITY = r"(?s)://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _AUTHORITY, 1), _UPPER, _LOWER), F.regexp_extract(url, _AUTHORITY, 2)


def explicit_rule(host: Column, path: Column, rules=DOMAIN_RULES) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, prefix = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: all host labels from the last to the first, then all path segments, digits generalised."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "#")))
    return F.array_distinct(F.concat(labels, segments))


def baskets(tokens: Column) -> Column:
    """A URL's tokens as one basket, or as overlapping baskets if there are more than BASKET_TOKENS.

    Every token is mined, and so is every combination of tokens up to half a basket apart.
    """
    half = BASKET_TOKENS // 2
    last = F.ceil(F.greatest(F.size(tokens) - BASKET_TOKENS, F.lit(0)) / half).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(tokens, i * half + 1, BASKET_TOKENS))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules token set -> verdict from rows (tokens, verdict).

    Returns antecedent (at most MAX_ANTECEDENT tokens), verdict, confidence and
    support, the latter two by baskets.  A basket of 8 tokens has 92 such
    antecedents, so there are at most 92 / min_support rules, whatever the input.
    """
    items = labelled.select(F.explode(baskets(F.col("tokens"))).alias("basket"), "verdict").select(
        F.concat("basket", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    target = F.col("consequent")[0]
    return model.associationRules.where(target.startswith("verdict:") & (F.size("antecedent") <= MAX_ANTECEDENT)).select(
        "antecedent", F.substring(target, 9, 100).alias("verdict"), "confidence", "support")


def rule_index(rules: DataFrame) -> Column:
    """The rules as an inverted index: a constant map from a token to the rules filed under it.

    Each rule is filed under one of its tokens.  The rule count has a fixed
    bound (see ``mine_rules``), so the index travels with the query plan.
    """
    index: dict[str, list] = {}
    for r in rules.collect():
        index.setdefault(min(r["antecedent"]), []).append(r.asDict())
    schema = "map<string, array<struct<antecedent: array<string>, verdict: string, confidence: double, support: double>>>"
    return F.from_json(F.lit(json.dumps(index)), schema)


def mined_verdict(tokens: Column, index: Column) -> Column:
    """The verdict of the most confident mined rule whose tokens the URL has; null if there is none."""
    found = F.flatten(F.filter(F.transform(tokens, lambda t: index[t]), lambda rules: rules.isNotNull()))
    fits = F.filter(found, lambda r: F.size(F.array_except(r["antecedent"], tokens)) == 0)
    return F.array_max(F.transform(fits, lambda r: F.struct(r["confidence"], r["support"], r["verdict"].alias("verdict"))))["verdict"]


def judge_urls(pages: DataFrame, rules=DOMAIN_RULES, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Judge every page's URL: page_id, host, path, rule (the explicit one, or null) and verdict.

    One row per input row.  Null URLs and URLs without ``://`` have an empty
    host and path.  A URL that no rule of either kind fits gets the default
    verdict, as do all when no URL is labelled.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = urls.withColumn("explicit", explicit_rule(F.col("host"), F.col("path"), rules))
    labelled = judged.where(F.col("explicit").isNotNull()).select(
        url_tokens(F.col("host"), F.col("path")).alias("tokens"), F.col("explicit.verdict").alias("verdict"))
    index = rule_index(mine_rules(labelled, min_support, min_confidence))
    return judged.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))).select(
        "page_id", "host", "path", F.col("explicit.rule").alias("rule"),
        F.coalesce("explicit.verdict", mined_verdict(F.col("tokens"), index), F.lit(DEFAULT_VERDICT)).alias("verdict"))
