"""Allow and block decisions for URLs.

Rules name a host and the start of a path; they hold for the host and its
subdomains, and the longest fitting rule decides. URLs that no rule fits are
judged by gradient-boosted trees on lexical features, trained on labelled URLs.
Only built-in SQL functions and Spark ML run on the data.

A null URL, or one without ``://``, has an empty host and path: no rule fits
and its features are those of an empty text.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.session import cut_lineage

ALLOW, BLOCK = "allow", "block"


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of a URL; columns of these names are replaced."""
    url = F.col(url_col)
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def fitting_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, as ``struct(rule, verdict)``; else null.

    A rule is a verdict and ``host/path``. Of equally long rules the last one given decides.
    """
    fitting = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


_SUFFIX = "substring_index(host, '.', -1)"
FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "depth": "size(filter(split(path, '/'), s -> s != ''))",
    "subdomains": "length(host) - length(replace(host, '.', ''))",
    "hyphens": "length(host) - length(replace(host, '-', ''))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "n_digits_path": "length(regexp_replace(path, '[^0-9]', ''))",
    "first_digit": "coalesce(try_cast(regexp_extract(path, '([0-9])', 1) as int), -1)",
    "n_parameters": "if(instr(url, '?') > 0, size(split(substring_index(url, '?', -1), '&')), 0)",
    "has_fragment": "int(instr(url, '#') > 0)",
    "secure": "int(startswith(url, 'https'))",
    "extension": "length(regexp_extract(path, '[.]([a-z0-9]+)$', 1))",
    "host_entropy": "{entropy_of_host}",
    "path_entropy": "{entropy_of_path}",
    "first_segment_length": "length(split_part(path, '/', 2))",
}


def _entropy(text: str) -> str:
    """SQL for the entropy, in bits, of the characters of a text."""
    count = "(length(t) - length(replace(t, c, '')))"
    return (f"transform(array({text}), t -> aggregate(array_distinct(filter(split(t, ''), c -> c != '')), 0D, "
            f"(e, c) -> e - {count} / length(t) * log2({count} / length(t))))[0]")


def _lexical(urls: DataFrame) -> DataFrame:
    text = {"entropy_of_host": _entropy("host"), "entropy_of_path": _entropy("path")}
    urls = urls.withColumn("url", F.coalesce("url", F.lit("")))
    return urls.withColumns({name: F.expr(sql.format(**text) if "{" in sql else sql).cast("double") for name, sql in FEATURES.items()})


class UrlClassifier:
    """Trees over lexical features and over how often each suffix and first path segment was blocked in training."""

    def __init__(self, model: PipelineModel | None, suffixes: DataFrame, segments: DataFrame, blocked: float):
        self.model, self.suffixes, self.segments, self.blocked = model, suffixes, segments, blocked

    @staticmethod
    def _keys(urls: DataFrame) -> DataFrame:
        return urls.withColumns({"suffix": F.expr(_SUFFIX), "segment": F.expr("concat(" + _SUFFIX + ", '/', split_part(path, '/', 2))")})

    @classmethod
    def fit(cls, labelled: DataFrame, most_rows: int = 20_000) -> UrlClassifier:
        """Fit on ``(url, host, path, blocked)``.

        Suffixes and first segments are counted over all URLs; the trees see
        at most ``most_rows``, chosen by a hash of the URL. The blocked share
        of a suffix is drawn towards the overall share as if by ten more URLs.
        With labels of one kind only, that kind is the answer.
        """
        labelled = labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("blocked"))
        rows = cut_lineage(cls._keys(labelled.orderBy(F.xxhash64("url"), "url").limit(most_rows)))
        counts = cut_lineage(cls._keys(labelled).groupBy("suffix", "segment").agg(F.count("blocked").alias("n"), F.sum("blocked").alias("b")))
        blocked = counts.agg(F.coalesce(F.sum("b") / F.sum("n"), F.lit(0.0))).first()[0]

        def shares(key: str) -> DataFrame:
            return cut_lineage(counts.groupBy(key).agg(F.sum("n").alias("n"), F.coalesce(F.sum("b"), F.lit(0.0)).alias("b"))
                               .select(key, F.log1p("n").alias(f"{key}_seen"), ((F.col("b") + 10 * blocked) / (F.col("n") + 10)).alias(f"{key}_blocked")))

        self = cls(None, shares("suffix"), shares("segment"), blocked)
        if 0 < blocked < 1:
            inputs = [*FEATURES, "suffix_seen", "suffix_blocked", "segment_seen", "segment_blocked"]
            trees = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=20, maxDepth=4, seed=7)
            ready = VectorAssembler(inputCols=inputs, outputCol="features")
            data = cut_lineage(self._features(rows).select("blocked", *inputs))
            self.model = PipelineModel([ready, trees.fit(ready.transform(data))])
        return self

    def _features(self, urls: DataFrame) -> DataFrame:
        """Add all features. Keys that no labelled URL has get the overall share."""
        for key, shares in (("suffix", self.suffixes), ("segment", self.segments)):
            urls = urls.join(shares, key, "left").fillna({f"{key}_seen": 0.0, f"{key}_blocked": self.blocked})
        return _lexical(urls)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with ``url, host, path``) and ``judged``, the verdict of the trees."""
        if self.model is None:
            return urls.withColumn("judged", F.lit(BLOCK if self.blocked == 1 else ALLOW))
        kept = urls.select("url", "host", "path", F.struct(*[urls[c] for c in urls.columns]).alias("row"))
        judged = self.model.transform(self._features(self._keys(kept)))
        return judged.select("row.*", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW).alias("judged"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``: the longest fitting rule's verdict, else that of the trees.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1). Without it the URLs of
    ``pages`` that a rule decides serve as labelled examples for the others.
    Columns of ``pages`` with one of the four names are replaced.
    """
    rows = pages.select("url", F.struct(*[pages[c] for c in pages.columns]).alias("page"))
    ruled = with_host_and_path(rows).withColumn("fit", fitting_rule(rules))
    if labelled is None:
        examples = ruled.where("fit is not null").select("url", "host", "path", (F.col("fit.verdict") == BLOCK).cast("int").alias("blocked"))
    else:
        examples = with_host_and_path(labelled)
    judged = UrlClassifier.fit(examples).judge(ruled)
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", "judged")}
    return judged.select(*[F.col("page")[c].alias(c) for c in pages.columns if c not in added], *[v.alias(k) for k, v in added.items()])
