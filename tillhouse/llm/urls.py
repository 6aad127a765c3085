"""URL filtering by explicit rules and by empirical-Bayes host reputation, in built-in functions only.

The share of bad pages on a host is taken to be drawn from a beta distribution around that of its registered domain,
the domain's around that of its suffix, and the suffix's around that of the whole crawl. How tightly is estimated from
the labelled pages at each level. A host with many labels is thus judged by its own record, and one with few or none
by its neighbourhood. Pages are reduced to one row per host before anything is shuffled.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import left_join_results
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# Common public suffixes of two labels. Under any other name, the last label is the suffix.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.sg",
    "com.tr",
    "edu.au",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

LEVELS = ("host", "domain", "suffix")

# A prior counts like this many pages at least and at most, and like the default where the labels cannot tell.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 1000.0


class UrlRule(NamedTuple):
    """Give ``verdict`` (allow or block) to the paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case. Empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``. Empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``bad_rate``, ``bad_rate_low``, ``rule`` and ``verdict`` to rows that have a ``url``.

    The longest rule that fits decides; of equally long ones, the first. Without one, a page is blocked if its host's
    share of bad pages exceeds ``max_bad_rate`` with the given ``confidence``. ``outcomes`` holds the labelled pages,
    as ``url`` and boolean ``bad``.

    Every row is returned, repeats included, and other columns stay unless they have one of the new names. Null urls
    and those without ``://`` share the empty host. Null labels are ignored, and with no labels only rules block.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation = compute_host_reputation(
        outcomes.select("url", "bad").union(unlabelled), confidence, suffixes
    )
    parsed = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    rated = left_join_results(
        parsed,
        materialize(reputation.select("host", "bad_rate", "bad_rate_low")),
        host=F.col("host"),
    )

    fitting = [
        (_matches_rule(rule), rule)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    by_reputation = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return rated.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(fits, rule.name) for fits, rule in fitting),
                F.lit(None).cast("string"),
            ),
            "verdict": F.coalesce(
                *(F.when(fits, rule.verdict) for fits, rule in fitting), by_reputation
            ),
        }
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """For each ``host`` of ``outcomes``: its ``domain``, ``suffix``, counts of ``labelled`` and ``bad`` pages, the
    posterior mean ``bad_rate`` and its one-sided lower bound ``bad_rate_low``, by the normal approximation.

    A row whose ``bad`` is null adds no evidence, but has its host rated.
    """
    counts = outcomes.groupBy(extract_host(F.col("url")).alias("host")).agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    evidence = counts.withColumns(_extract_domain_and_suffix(F.col("host"), suffixes))

    upwards = []
    for depth, level in enumerate(LEVELS):
        evidence = materialize(evidence)
        ancestors = LEVELS[depth + 1 :]
        strength = _estimate_prior_strength(evidence, ancestors)
        upwards.append((level, ancestors, evidence, strength))
        # Pages of one host are alike, so they tell its domain less than as many pages of different hosts would.
        worth = (strength + 1) / (strength + F.col("labelled"))
        evidence = evidence.groupBy(*ancestors).agg(
            *(F.sum(worth * F.col(n)).alias(n) for n in ("labelled", "bad"))
        )

    labelled, bad = evidence.first()
    prior = F.lit(((bad or 0) + 0.5) / ((labelled or 0) + 1))
    parents = None
    for level, ancestors, evidence, strength in reversed(upwards):
        if ancestors:
            evidence = skew_join(evidence, parents, ancestors)
            prior = F.col("prior")
        weight = F.col("labelled") + strength
        rated = evidence.withColumn(
            "bad_rate", (F.col("bad") + strength * prior) / weight
        )
        parents = rated.select(level, *ancestors, F.col("bad_rate").alias("prior"))

    rate = F.col("bad_rate")
    low = rate - NormalDist().inv_cdf(confidence) * F.sqrt(
        rate * (1 - rate) / (weight + 1)
    )
    return rated.select(
        *LEVELS,
        "labelled",
        "bad",
        rate,
        F.greatest(low, F.lit(0.0)).alias("bad_rate_low"),
    )


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> dict[str, Column]:
    """The registered domain and the suffix of a host. An IP address is its own domain, under the empty suffix."""
    name = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    is_address = name.rlike(r"^([\d.]+|\[.*\])$")
    last = {labels: F.substring_index(name, ".", -labels) for labels in (1, 2, 3)}
    has_two_labels = last[2].isin(*suffixes)
    return {
        "domain": F.when(is_address, name)
        .when(has_two_labels, last[3])
        .otherwise(last[2]),
        "suffix": F.when(is_address, "")
        .when(has_two_labels, last[2])
        .otherwise(last[1]),
    }


def _estimate_prior_strength(evidence: DataFrame, ancestors: Sequence[str]) -> float:
    """How many pages the parent's rate is worth, by the method of moments.

    Siblings differ by chance. The more they differ beyond that, the less their parent says about any one of them.
    """
    pages = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    rate = F.try_divide(F.sum(bad), F.sum(pages))
    variance = rate * (1 - rate)
    freedom = F.count("*") - 1
    spread = F.sum(bad * bad / pages) - rate * F.sum(bad)
    room = F.sum(pages) - F.try_divide(F.sum(pages * pages), F.sum(pages)) - freedom
    families = evidence.filter(pages > 0).groupBy(*ancestors)
    moments = families.agg(
        (spread - variance * freedom).alias("excess"),
        (variance * room).alias("possible"),
    )
    excess, possible = moments.agg(F.sum("excess"), F.sum("possible")).first()
    if possible is None or possible < 1e-9:
        return DEFAULT_PRIOR
    correlation = max(excess / possible, 1 / (STRONGEST_PRIOR + 1))
    return max(1 / correlation - 1, WEAKEST_PRIOR)
