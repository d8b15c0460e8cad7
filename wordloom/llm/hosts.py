"""Allow or block pages by URL rules and, where none fits, by host reputation.

Reputation is an empirical-Bayes estimate of a host's share of good pages.
Few hosts have enough labelled pages of their own, so each host's counts are
shrunk towards its registered domain's rate, that towards its suffix's rate,
and that towards the overall rate.  Everything is a join or an aggregation
of built-in functions; counts are combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import ascii_lower

#: (verdict, host, path); a rule also holds for subdomains of its host.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Common suffixes of two labels under which sites are registered; any other suffix is one label.
TWO_PART_SUFFIXES = """
co.uk org.uk ac.uk gov.uk ltd.uk plc.uk com.au net.au org.au edu.au gov.au co.nz org.nz co.za org.za co.jp ne.jp or.jp
ac.jp go.jp co.kr or.kr com.br net.br org.br gov.br com.ar com.mx com.co com.pe com.tr com.cn net.cn org.cn gov.cn
com.hk com.tw com.sg com.my co.id co.th co.in net.in org.in co.il com.ua com.pl com.eg com.sa com.ng co.ke
""".split()


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; of equally long ones a block comes first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "block")):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _prior_weight(rate: Column) -> Column:
    """How many pages the parent's rate counts for, from the spread of the groups' own rates (method of moments).

    The more the groups differ, the less the parent says about them.  Bounded
    by 1 and 1,000 pages; 1,000 where the groups differ by chance only.
    """
    n, good = F.sum("n"), F.sum("good")
    p = good / n
    spread = F.sum(F.col("n") * rate * rate) - n * p * p
    pairs = n - F.sum(F.col("n") * F.col("n")) / n  # 0 if there is one group only
    between = F.try_divide(spread - p * (1 - p) * (F.count("*") - 1), pairs)
    weight = F.try_divide(p * (1 - p), between) - 1
    return F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), weight))).otherwise(F.lit(1000.0))


def host_reputation(pages: DataFrame, outcomes: DataFrame, suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """One row per host of ``pages`` (page_id, host): host, n, good, good_rate, rate_bound.

    ``outcomes`` has page_id and the boolean ``good``; pages without an
    outcome, or with a null one, count for nothing.  ``good_rate`` is the mean
    of the host's beta posterior and ``rate_bound`` a bound two standard
    deviations above it.  Without any outcome both are 1.  The registered
    domain of a host is one label more than its suffix, which is one of
    ``suffixes`` (of two labels each) or the last label.
    """
    two, three = (F.substring_index("host", ".", -n) for n in (2, 3))
    has_two = two.isin(list(suffixes))
    known = outcomes.where("good is not null and page_id is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    by_host = (
        pages.select("page_id", "host")
        .join(known, "page_id", "left")
        .groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good"))
        .select(
            "*",
            F.when(has_two, three).otherwise(two).alias("domain"),
            F.when(has_two, two).otherwise(F.substring_index("host", ".", -1)).alias("suffix"),
        )
    )
    by_domain = by_host.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    by_suffix = by_domain.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    # Three numbers a level: the overall rate and the weight of each level's prior.
    own = F.col("good") / F.col("n")
    stats = [
        level.where("n > 0").agg(_prior_weight(own), F.sum("good") / F.sum("n")).first()
        for level in (by_suffix, by_domain, by_host)
    ]
    if stats[0][1] is None:
        return by_host.select("host", "n", "good", F.lit(1.0).alias("good_rate"), F.lit(1.0).alias("rate_bound"))
    shrunk = lambda k, parent: (F.col("good") + stats[k][0] * parent) / (F.col("n") + stats[k][0])
    suffix_rates = by_suffix.select("suffix", shrunk(0, F.lit(stats[0][1])).alias("suffix_rate"))
    domains = by_domain.join(suffix_rates, "suffix").select("domain", shrunk(1, F.col("suffix_rate")).alias("domain_rate"))
    rate = F.col("good_rate")
    return (
        by_host.join(domains, "domain")
        .select("host", "n", "good", shrunk(2, F.col("domain_rate")).alias("good_rate"))
        .select("*", F.least(F.lit(1.0), rate + 2 * F.sqrt(rate * (1 - rate) / (F.col("n") + stats[2][0] + 1))).alias("rate_bound"))
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
    least_good: float = 0.5,
    suffixes: Sequence[str] = TWO_PART_SUFFIXES,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, good_rate.

    The longest fitting rule decides.  Without one, a page is blocked if its
    host's rate of good pages is below ``least_good`` even at the upper bound
    of the posterior, so a host about which little is known stays allowed.
    A null URL, or one without ``://``, has an empty host and path and is
    judged as the host named ''.  Repeated rows are judged alike.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.select("*", _fitting(rules, F.col("host"), F.col("path")).alias("found"))
    learned = F.when(F.col("rate_bound") < least_good, "block").otherwise("allow")
    return judged.join(host_reputation(parts, outcomes, suffixes), "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "good_rate",
    )
