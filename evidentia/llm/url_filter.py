"""Judge URLs by host and path rules, and by boosted trees where no rule fits.

The trees read lexical features only and learn which URLs the rules block among
all URLs. Rules often name only what to block under a host suffix; the other URLs
there count as not blocked, so that the suffix alone is no evidence against them.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
FEATURES = (
    "host_length",
    "path_length",
    "rest_length",
    "host_depth",
    "path_depth",
    "host_digits",
    "path_digits",
    "host_dashes",
    "host_entropy",
    "path_entropy",
    "parameters",
    "suffix_share",
    "suffix_blocked",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII letters in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits columns host and path, else null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, path = rule.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & F.col("path").startswith(slash + path), found))
    return F.coalesce(*fits)


def _entropy(text: str) -> Column:
    size = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(F.col(text), char))) / size
        return total - share * F.log2(share)

    return F.aggregate(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), F.lit(0.0), add)


def _share(text: str, pattern: str) -> Column:
    return F.coalesce(F.try_divide(F.regexp_count(text, F.lit(pattern)), F.length(text)), F.lit(0.0))


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` (url, host, path) plus the features of the URL's own characters and its host suffix."""
    return pages.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "rest_length": F.coalesce(F.length("url"), F.lit(0)) - F.length("host") - F.length("path"),
            "host_depth": F.regexp_count("host", F.lit(r"\.")),
            "path_depth": F.regexp_count("path", F.lit("/")),
            "host_digits": _share("host", "[0-9]"),
            "path_digits": _share("path", "[0-9]"),
            "host_dashes": F.regexp_count("host", F.lit("-")),
            "host_entropy": _entropy("host"),
            "path_entropy": _entropy("path"),
            "parameters": F.coalesce(F.regexp_count("url", F.lit("[?&][^=&#]*=")), F.lit(0)),
        }
    )


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    sample: int = 20_000,
    trees: int = 12,
    depth: int = 3,
    seed: int = 5,
) -> DataFrame:
    """``pages`` plus ``judged``: struct (host, path, rule, verdict).

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's; the longest wins. Boosted trees block another URL if rules block most
    of the URLs like it. They learn from at most ``sample`` URLs, picked by hash
    from one half of all, half of them blocked ones, weighted by their number.
    The shares of the host suffixes come from the other half, so no URL
    is learned with its own label. Without blocked URLs to learn from, the others
    are allowed. Null URLs and those without ``://`` have an empty host and path.
    Repeated rows are judged alike.
    """
    rows = pages.select(*(F.col(c).alias(f"__{c}") for c in pages.columns), F.col("url"))
    rows = rows.withColumns({"host": url_host("url"), "path": url_path("url")}).withColumn("found", matching_rule(rules))
    rows = rows.withColumn("label", F.coalesce(F.col("found.verdict") == "block", F.lit(False)).cast("double"))
    half = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(2))
    known, learned = rows.filter(half == 0), rows.filter(half == 1)
    counts = learned.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")).first()

    other = F.lit("allow")
    if 0 < counts.blocked < counts.n:
        total = known.agg(F.count("*").alias("n"), F.coalesce(F.avg("label"), F.lit(0.0)).alias("blocked")).first()
        suffixes = known.groupBy(F.substring_index("host", ".", -1).alias("__suffix")).agg(
            (F.count("*") / max(1, total.n)).alias("suffix_share"),
            ((F.sum("label") + total.blocked) / (F.count("*") + 1)).alias("suffix_blocked"),
        )

        def featured(urls: DataFrame) -> DataFrame:
            joined = lexical_features(urls).join(suffixes, F.col("suffix") == F.col("__suffix"), "left")
            filled = joined.fillna({"suffix_share": 0.0, "suffix_blocked": total.blocked})
            return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(filled)

        def chosen(label: float, n: float) -> DataFrame:
            most = sample // 2
            picked = learned.filter(F.col("label") == label).orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(most)
            return picked.select("url", "host", "path", "label", F.lit(max(1.0, n / most)).alias("weight"))

        examples = chosen(1.0, counts.blocked).union(chosen(0.0, counts.n - counts.blocked))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, maxBins=32, minInstancesPerNode=10, weightCol="weight").fit(featured(examples))
        rows = model.transform(featured(rows))
        other = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    verdict = F.coalesce(F.col("found.verdict"), other)
    judged = F.struct("host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
    return rows.select(*(F.col(f"__{c}").alias(c) for c in pages.columns), judged.alias("judged"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits, and whether to allow or block the URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict")
