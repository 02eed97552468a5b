"""Document quality from a text classifier and the record of the site it comes from.

A logistic regression over character patterns gives each document the odds of
being good. Grouped aggregation then gives every site, and every section of a
site, its expected share of good documents. Sparse sites are shrunk towards
the overall share and sparse sections towards their site; how strongly is
estimated from how much sites differ (empirical Bayes). A document's posterior
combines its own evidence with its section's share as the prior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huegraph.llm.words import shingle_codes, word_codes
from huegraph.session import cut_lineage

# Characters are told apart by kind; these marks are kinds of their own.
_MARKS = ".,'\"-|#$%&*!?:;"
_KINDS = 7 + len(_MARKS)


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80:
        return 0
    if char in _MARKS:
        return 7 + _MARKS.index(char)
    return 1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit() else 4 if char == "\n" else 5 if char.isspace() else 6


_KIND_OF = bytes(_kind(byte) for byte in range(256))
N_FEATURES = _KINDS * _KINDS + 4


def _features(text: bytes) -> np.ndarray:
    """Square roots of the shares of neighbouring character kinds, length, and how much the words repeat."""
    found = np.zeros(N_FEATURES)
    codes = word_codes(text)
    if not len(codes):
        return found
    kinds = np.frombuffer(text.translate(_KIND_OF), np.uint8)
    pairs = np.bincount(kinds[:-1].astype(np.int64) * _KINDS + kinds[1:], minlength=_KINDS * _KINDS)
    found[:-4] = np.sqrt(pairs / len(text))
    runs = shingle_codes(codes, 3)
    lines = text.split(b"\n")
    found[-4:] = (np.log(len(codes)) / 10, np.sqrt((codes[1:] == codes[:-1]).mean()) if len(codes) > 1 else 0,
                  np.sqrt(1 - len(np.unique(runs)) / len(runs)), np.sqrt(1 - len(set(lines)) / len(lines)))
    return found


def features(text: Column) -> Column:
    """The classifier's inputs for a whole text, all 0 for null or empty ones."""
    @F.arrow_udf("array<double>")
    def make(texts: pa.Array) -> pa.Array:
        rows = [_features(text.as_py() or b"") for text in texts]
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES, np.concatenate([np.zeros(0), *rows]))

    return make.asNondeterministic()(text.cast("binary"))


class TextClassifier:
    """Weights of the document classifier and the share of good documents among those it was fitted on."""

    def __init__(self, weights: np.ndarray, intercept: float, good_share: float):
        self.weights, self.intercept, self.good_share = weights, intercept, good_share

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "quality", most_rows: int = 20_000) -> TextClassifier:
        """Fit on at most ``most_rows`` labelled documents, chosen by a hash of their ids.

        The chosen labels are so few that every task gets them all; the texts
        stay where they are. Without labels of both kinds all texts look alike.
        """
        chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
                  .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
                  .orderBy(F.xxhash64("id"), "id", "label").limit(most_rows))
        rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
                           .select("label", features(F.col("text")).alias("features")))
        n, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if good in (0, n):
            return cls(np.zeros(N_FEATURES), 0.0, 0.5)
        model = LogisticRegression(regParam=1e-4, maxIter=60).fit(rows.select("label", array_to_vector("features").alias("features")))
        return cls(model.coefficients.toArray(), float(model.intercept), good / n)

    def log_odds(self, text: Column) -> Column:
        """Evidence of a text for being good: the log of how much more likely it is among good documents."""
        weights, base = self.weights, self.intercept - np.log(self.good_share / (1 - self.good_share))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array([float(_features(text.as_py() or b"") @ weights + base) for text in texts], pa.float64())

        return score.asNondeterministic()(text.cast("binary"))


def _strength(groups: DataFrame, share: str) -> float:
    """How many documents the parent's share counts for, by the method of moments.

    ``groups`` has ``n``, ``good`` and the parent's ``share`` per group. The
    less groups differ beyond chance, the more the parent counts.
    """
    spread = F.col("n") * F.pow(F.col("good") / F.col("n") - F.col(share), 2)
    k, n, squares, chance, seen = groups.agg(
        F.count("n"), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.avg(F.col(share) * (1 - F.col(share))), F.sum(spread)).first()
    if k < 2:
        return 1.0
    between = (seen - (k - 1) * chance) / max(n - squares / n, 1e-9)
    return float(min(max(chance / max(between, 1e-9) - 1, 1.0), 1e6))


def section_priors(scored: DataFrame, site_col: str, section_col: str, good_share: float) -> DataFrame:
    """``(site, section, prior)``: the shrunk share of good documents in each section of each site."""
    start = float(np.log(good_share / (1 - good_share)))
    good = 1 / (1 + F.exp(-(F.col("log_odds") + start)))
    sections = cut_lineage(scored.groupBy(F.col(site_col).alias("site"), F.col(section_col).alias("section"))
                           .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(good).alias("good")))
    sites = cut_lineage(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    overall = sites.agg(F.coalesce((F.sum("good") + 1) / (F.sum("n") + 2), F.lit(0.5))).first()[0]
    sites = sites.withColumn("overall", F.lit(overall))
    weight = _strength(sites, "overall")
    sites = cut_lineage(sites.select(F.col("site").alias("of"), ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("share")))
    sections = cut_lineage(sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of"))
    weight = _strength(sections, "share")
    return cut_lineage(sections.select("site", "section", ((F.col("good") + weight * F.col("share")) / (F.col("n") + weight)).alias("prior")))


def _judged_rows(docs: DataFrame, labels: DataFrame, columns: list[str], site_col: str, section_col: str, text_col: str, id_col: str) -> DataFrame:
    """``columns`` of every document as ``row``, with ``log_odds``, ``prior`` and ``posterior``."""
    classifier = TextClassifier.fit(docs, labels, id_col, text_col)
    scored = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[site_col].alias("site"), docs[section_col].alias("section"),
                         classifier.log_odds(docs[text_col]).alias("log_odds"))
    if text_col not in columns:
        scored = cut_lineage(scored)
    priors = section_priors(scored, "site", "section", classifier.good_share).withColumnsRenamed({"site": "of_site", "section": "of_section"})
    joined = scored.join(priors, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")), "left")
    return joined.withColumn("posterior", 1 / (1 + F.exp(-F.col("log_odds")) * (1 - F.col("prior")) / F.col("prior")))


def judge_documents(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None, site_col: str = "source", section_col: str = "lang",
                    text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``log_odds``, ``prior``, ``posterior`` and ``kept`` added, one row each.

    Documents without a site (or section) form one of their own. Columns of
    ``docs`` with one of the added names are replaced. Scores are needed
    twice: without the text among ``columns`` they are stored in between, with
    it they are computed again, which is cheaper than storing all texts. A
    document labelled twice counts twice in the fit. An empty table stays empty.
    """
    rows = _judged_rows(docs, labels, columns or docs.columns, site_col, section_col, text_col, id_col)
    added = {"log_odds": F.col("log_odds"), "prior": F.col("prior"), "posterior": F.col("posterior"), "kept": F.col("posterior") >= 0.5}
    return rows.select(*[F.col("row")[c].alias(c) for c in columns or docs.columns if c not in added], *[v.alias(k) for k, v in added.items()])


def keep_good(docs: DataFrame, labels: DataFrame, site_col: str = "source", section_col: str = "lang",
              text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that are good with a probability of one half or more, all columns as they were."""
    return _judged_rows(docs, labels, docs.columns, site_col, section_col, text_col, id_col).where("posterior >= 0.5").select("row.*")
