"""Judge URLs by a curated list and, where it is silent, by boosted trees on lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Learning reads at most this many URLs, those of the least hashed text.
SAMPLE_URLS = 20_000
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_length", "host_labels", "suffix_share", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``: ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": ascii_lower, "path": path})


def matched_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as struct ``rule``, ``verdict``; or null.

    Of equally long ones the last in alphabetical order counts.
    """
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def _with_features(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    letters = F.split(url, "")
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)
    bits = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "length": length,
        "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": bits,
        "parameters": F.regexp_count(url, F.lit(r"[?&][^&#]")),
        "host_length": F.length("host"),
        "host_labels": F.size(F.split("host", r"\.")),
        "suffix": F.regexp_extract("host", r"[^.]*$", 0),
    })


class UrlModel:
    """Boosted trees and the statistics of host suffixes that they were learned with."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame | None, usual: float):
        self.trees, self.suffixes, self.usual = trees, suffixes, usual

    def score(self, urls: DataFrame) -> DataFrame:
        """Adds ``risk``, the likelihood that a URL (with ``host`` and ``path``) is to be blocked."""
        if self.trees is None:
            return urls.withColumn("risk", F.lit(self.usual))
        # One row per suffix of the learning sample: no more than SAMPLE_URLS.
        rows = _with_features(urls).join(F.broadcast(self.suffixes), "suffix", "left")
        rows = rows.fillna({"suffix_share": 0.0, "suffix_blocked": self.usual})
        scored = self.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        return scored.select(*(F.col(f"`{c}`") for c in urls.columns), vector_to_array("probability")[1].alias("risk"))


def learn(labelled: DataFrame, sample_urls: int = SAMPLE_URLS) -> UrlModel:
    """A model from ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).

    Half of the sample gives the statistics of host suffixes: their share of all URLs and how
    often they were blocked. The trees learn from the other half, as the statistics would give
    away the labels that they were made of. If all labels agree, they are the answer.
    """
    spark = labelled.sparkSession
    chosen = labelled.select("url", "host", "path", "blocked").orderBy(F.xxhash64("url"), "url").limit(sample_urls)
    sample = _with_features(chosen.coalesce(1)).persist()
    try:
        n, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
        if not 0 < blocked < n:
            return UrlModel(None, None, float(blocked > 0))
        usual, weight = blocked / n, 10
        first_half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2)) == 0
        sums = sample.where(first_half).groupBy("suffix").agg(F.count("*").alias("seen"), F.sum("blocked").alias("hits")).collect()
        counted = sum(r.seen for r in sums)
        suffixes = spark.createDataFrame(
            [(r.suffix, r.seen / counted, (r.hits + weight * usual) / (r.seen + weight)) for r in sums],
            "suffix string, suffix_share double, suffix_blocked double",
        )
        rows = sample.where(~first_half).join(F.broadcast(suffixes), "suffix", "left")
        rows = rows.fillna({"suffix_share": 0.0, "suffix_blocked": usual}).withColumn("blocked", F.col("blocked").cast("double"))
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        trees = GBTClassifier(labelCol="blocked", maxIter=15, maxDepth=4, seed=1).fit(rows)
        return UrlModel(trees, suffixes, usual)
    finally:
        sample.unpersist()


def judge(urls: DataFrame, rules: list[Rule], block_above: float = 0.5, sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``risk`` and ``verdict`` (allow or block) to ``url``.

    The longest rule that fits decides. Other URLs go by the trees, which learn the blocked part
    of the list against all other URLs: a site that nobody has put on the list counts as good,
    so only URLs much like listed ones are blocked. Null and malformed URLs have no host and
    match no rule. Other columns are passed through, but for those named like the added ones.
    """
    added = ["host", "path", "rule", "risk", "verdict"]
    # Packed, so that their names can't clash with those of features.
    rows = urls.select("url", F.struct(*(F.col(f"`{c}`") for c in urls.columns if c not in added)).alias("_row"))
    parted = with_parts(rows).withColumn("_match", matched_rule(rules))
    verdict = F.col("_match.verdict")
    model = learn(parted.withColumn("blocked", F.coalesce((verdict == "block").cast("int"), F.lit(0))), sample_urls)
    return (
        model.score(parted)
        .withColumns({
            "rule": F.col("_match.rule"),
            "verdict": F.coalesce(verdict, F.when(F.col("risk") > block_above, "block").otherwise("allow")),
        })
        .select("_row.*", *added)
    )
