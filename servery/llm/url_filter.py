"""Allowing and blocking pages by URL: host and path rules first, then a list of exact URLs.

The list may be far larger than memory, so most pages must be cleared without
a join. A blocked Bloom filter holds one 64-bit word per few listed URLs, and
every URL sets its bits inside a single word. Pages that miss a bit are not
listed; only the others meet the list itself in an exact join, which removes
the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.text import UPPER
from servery.sources.tables import table_path

# Verdict, host and path start; a rule also holds for all subdomains of its host.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
TRACKING = "utm_[^=&]*|ref|fbclid|gclid"
# Words by which publishers of gambling, pharmacy, loan and forgery spam name themselves.
SPAM_TRADES = "casino|bets|pills|viagra|loans|replica"


def url_host(url: Column) -> Column:
    """Lower-cased host, from the first :// on; empty for null or other text."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty for null or other text."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page.

    Scheme, a leading www. or m., tracking parameters, the fragment and a
    closing slash go. Null for text without a host.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, f"(^|&)({TRACKING})(=[^&]*)?(?=&|$)", "")
    query = F.regexp_replace(query, "^&+", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], value) -> Column:
    """`value(rule)` of the longest fitting rule, null if none fits."""
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    chosen = [F.when(fits(r[1], r[2]), F.lit(value(r))) for r in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*chosen, F.lit(None).cast("string"))


def _bits(url: Column, bits: int = 6) -> Column:
    """The bits, within one 64-bit word, that stand for a URL."""
    seed = F.xxhash64(url, F.lit("bits"))
    one = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(seed, 8 * k), F.lit(64)).cast("int"))
           for k in range(bits)]
    return reduce(lambda a, b: a.bitwiseOR(b), one)


def _word(url: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(words))


def bloom_filter(listed: DataFrame, words: int) -> DataFrame:
    """(word, bits) of a blocked Bloom filter over the column `canonical`; words without a URL are left out."""
    return (listed.groupBy(_word(F.col("canonical"), words).alias("word"))
            .agg(F.bit_or(_bits(F.col("canonical"))).alias("bits")))


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = tuple(RULES), urls_per_word: int = 4,
               max_broadcast_words: int = 4_000_000) -> DataFrame:
    """(id, host, path, rule, verdict, listed) for every row of `pages`.

    The longest fitting rule decides; without one, a page is blocked if its
    canonical URL is in `listed` (column `url`), else allowed. Null urls and
    text without :// have an empty host and path, fit no rule and are allowed.
    Listed nulls and repeats have no effect; repeated pages are each judged.
    Very long URLs are read whole, and further columns of `pages` play no part.

    The Bloom filter is broadcast while it has at most `max_broadcast_words`
    words of 12 bytes, and joined by key beyond that.
    """
    listing = listed.select(canonical_url(F.col("url")).alias("canonical")).dropna().distinct()
    words = max(1, listing.count() // urls_per_word)
    bloom = bloom_filter(listing, words)
    if words <= max_broadcast_words:
        bloom = F.broadcast(bloom)
    url = F.col(url_col)
    named = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"),
                         canonical_url(url).alias("canonical"))
    judged = named.withColumns({
        "rule": longest_rule(F.col("host"), F.col("path"), rules, lambda r: r[1] + r[2]),
        "ruled": longest_rule(F.col("host"), F.col("path"), rules, lambda r: r[0])})
    own = _bits(F.col("canonical"))
    screened = (judged.withColumn("word", _word(F.coalesce("canonical", F.lit("")), words)).join(bloom, "word", "left")
                .withColumn("possible", F.coalesce(F.col("bits").bitwiseAND(own) == own, F.lit(False))))
    exact = listing.withColumn("listed", F.lit(True))
    cleared = screened.where(~F.col("possible")).withColumn("listed", F.lit(False))
    checked = screened.where("possible").join(exact, "canonical", "left").fillna(False, ["listed"])
    return cleared.unionByName(checked).select(
        id_col, "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def page_footer(html: Column) -> Column:
    """What a page's last footer says, without tags; null if it has none."""
    after = F.substring_index(html, "<footer", -1)
    return F.when(html.contains("<footer"), F.regexp_replace(F.substring_index(after, "</footer", 1), "^[^>]*>|<[^>]*>", " "))


def spam_urls(pages: DataFrame, trades: str = SPAM_TRADES) -> DataFrame:
    """URLs of pages whose footer names a spam trade as their publisher.

    The evidence is the page itself, not its address, so a crawl of one
    spelling of a URL also lists all others.
    """
    return pages.where(page_footer(F.col("html")).rlike(f"(?i){trades}")).select("url")


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every one of `pages`; the list holds those whose own text gives them away as spam."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return judge_urls(pages, spam_urls(pages))
