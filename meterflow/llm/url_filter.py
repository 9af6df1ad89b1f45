"""URL filtering by stated rules and by association rules learned from pages.

Stated rules name a host and a path, and judge the URLs that they fit.  For all
others, the pages themselves say which kinds of URL lead to junk: a page whose text
is full of stray symbols, or has no letter, counts as one to block.  Over all
pages, FP-growth finds the combinations of URL tokens that go with one verdict.
Combinations with enough support and confidence judge the remaining URLs, by way
of an inverted index from a token to the combinations that hold it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.staging import keep, read_table

#: Verdict and rule, written host/path.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
#: Share of stray symbols in a page's text from which it is junk.
JUNK_SYMBOLS = 0.05
#: Verdict of a URL that neither kind of rule judges.
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule fits its host and all subdomains, if the path starts with its path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of a URL's host and directories; digits are made equal."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    folders = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path "), F.regexp_replace(x, r"\d+", "0")))
    named = F.filter(F.concat(labels, folders), lambda x: ~x.isin("host ", "path "))
    return F.array_sort(F.array_distinct(named))


def page_verdict(html: Column) -> Column:
    """What a page's own text says: 'block' for junk, else 'allow'; null without a page."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", " "), r"&(?!amp;)#?\w+;", " ")
    text = F.regexp_replace(text, r"\s+", "")
    stray = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}.,;:!?'\"()/-]+", ""))
    junk = (stray >= JUNK_SYMBOLS * F.length(text)) | ~text.rlike(r"\p{L}")
    return F.when(junk, "block").when(html.isNotNull(), "allow")


def learn_token_rules(labelled: DataFrame) -> DataFrame:
    """Association rules from URL tokens to a verdict.

    ``labelled`` has ``tokens`` (distinct strings) and ``verdict``.  The result
    has ``rule_id``, ``needs`` (tokens that must all be there), ``verdict``,
    ``confidence``, ``lift`` (how many times the verdict's usual share) and ``support``.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict "), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets)
    outcome = F.element_at("consequent", 1)
    rules = model.associationRules.where(outcome.startswith("verdict "))
    return rules.select(
        F.xxhash64(F.array_sort("antecedent"), "consequent").alias("rule_id"),
        F.col("antecedent").alias("needs"),
        F.substring(outcome, len("verdict ") + 1, 1000).alias("verdict"),
        "confidence",
        "lift",
        "support",
    )


def judge_by_tokens(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict of each distinct array ``tokens`` that some rule fits.

    Of the rules whose tokens are all there, the one with the greatest lift decides,
    then the best supported, then the first by verdict.  Confidence would favour
    the verdict that most pages have anyway.
    """
    index = rules.select(F.explode("needs").alias("token"), F.size("needs").alias("needed"), "rule_id")
    hits = (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("tokens", "rule_id", "needed")
        .agg(F.count("*").alias("there"))
        .where("there = needed")
    )
    order = Window.partitionBy("tokens").orderBy(F.desc("lift"), F.desc("support"), "verdict")
    judged = hits.join(rules, "rule_id").withColumn("place", F.row_number().over(order))
    return judged.where("place = 1").select("tokens", F.col("verdict").alias("learned"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = SITE_RULES) -> DataFrame:
    """Judge every URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the stated rule that decided, or null if the learned ones or
    the default did.  A null URL, or one without ``://``, has an empty host and
    path.  Nothing is learned from a page whose ``html`` is null.  One row is
    returned for each row of ``pages``; other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    tokens = url_tokens(host, path).alias("tokens")
    # Kept, as mining goes through its rows several times and pages are long.
    seen = parts.where("html is not null").select(tokens, page_verdict(F.col("html")).alias("verdict"))
    learned = keep(learn_token_rules(keep(seen, "page-verdicts")), "url-rules")

    parsed = parts.select("page_id", "host", "path", fitting_rule(host, path, rules).alias("stated"))
    stated = parsed.where("stated is not null").select("page_id", "host", "path", "stated.rule", "stated.verdict")
    others = parsed.where("stated is null").select("page_id", "host", "path", tokens)
    judged = others.join(judge_by_tokens(others.select("tokens").distinct(), learned), "tokens", "left")
    verdict = F.coalesce("learned", F.lit(DEFAULT_VERDICT)).alias("verdict")
    return stated.unionByName(judged.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), verdict))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return filter_urls(read_table(spark, data_dir, "pages"))
