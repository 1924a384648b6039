"""Document quality from the text and from the site it comes from.

A logistic model of the text gives each document's own evidence.  Sites then speak
through hierarchical empirical Bayes: the documents of a section (host and path)
have a mean quality that is shrunk toward the host's, and the host's is shrunk
toward the corpus's.  How strongly is estimated from how much the means differ
beyond chance, so a section of few documents says little and a large, even one says
much.  A document's own evidence is left out of the means that judge it.

Sites enter through grouped sums only.  A hot host is summed before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpareto.llm.columns import ASCII_SPACE, let, space_words
from stockpareto.session import materialize

#: Labelled documents that the text model is fitted on, at most: those of the smallest hashed ids.
LABELLED = 20_000
#: Text evidence is kept within these log odds, so that no document is beyond doubt.
MOST_SURE = 8.0
#: Bounds of the documents that a prior is worth.
LEAST_WORTH, MOST_WORTH = 1e-3, 1e6


def text_features(text: Column) -> dict[str, Column]:
    """Shares and averages that tell prose from clutter; all are 0 for a text without words."""
    text = F.coalesce(text, F.lit(""))
    solid = F.greatest(F.length(F.regexp_replace(text, ASCII_SPACE + "+", "")), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / solid

    return {
        "symbols": share(r"[#*$%&|<>=_~^@\\{}\[\]]+"),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"\p{N}+"),
        "exclamations": share("[!?]+"),
        "distinct_words": let(space_words(text), lambda w: F.coalesce(F.try_divide(F.size(F.array_distinct(w)), F.size(w)), F.lit(0.0))),
        "log_words": F.log1p(F.size(space_words(text)).cast("double")),
    }


def fit_text_model(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                   labelled: int = LABELLED) -> Column:
    """Log odds of a good document, as an expression over the features.

    Without labels of both kinds there is nothing to learn, and the odds are even.
    """
    sample = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(labelled))
    features = text_features(F.col("text"))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(materialize(sample, "labels")), "id")
    rows = materialize(known.select("label", *[c.alias(n) for n, c in features.items()]), "labelled")
    if rows.select("label").distinct().count() < 2:
        return F.lit(0.0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors)
    return sum((F.col(n) * float(w) for n, w in zip(features, model.coefficients, strict=True)), F.lit(float(model.intercept)))


def _strength(groups: DataFrame, level: str, prior: Column) -> float:
    """How many documents the prior is worth, by the method of moments.

    Documents vary within their groups by w, which the sums of squares tell.  The mean
    of n documents then lies n (mean - prior)^2 = w + n b from its prior on average,
    where b is how much groups truly differ.  The prior is worth w / b documents.
    """
    total, n, squares = (F.col(f"{level}_{part}") for part in ("sum", "n", "squares"))
    row = groups.agg(F.sum(squares - total * total / n), F.sum(n - 1), F.sum(n * F.pow(total / n - prior, 2)), F.count("*"), F.sum(n)).first()
    within = max(row[0], 0.0) / row[1] if row[1] else 0.0
    between = (row[2] - row[3] * within) / row[4] if row[4] else 0.0
    return min(max(within / between, LEAST_WORTH), MOST_WORTH) if between > 0 else MOST_WORTH


def site_quality(docs: DataFrame, labels: DataFrame, label_col: str, host_col: str, path_col: str,
                 id_col: str = "doc_id", text_col: str = "text", labelled: int = LABELLED) -> DataFrame:
    """Per input row: ``id``, ``p_text`` from the text alone, ``p_site`` expected of its section, and ``p_quality`` of both.

    Rows without a host are judged by the corpus mean, those without a path
    together as one section of their host.  A null text counts as empty.
    """
    odds = fit_text_model(docs, labels, label_col, id_col, text_col, labelled)
    named = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                        F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                        *[c.alias(n) for n, c in text_features(F.col(text_col)).items()])
    bounded = F.greatest(F.least(odds, F.lit(MOST_SURE)), F.lit(-MOST_SURE))
    scored = materialize(named.select("id", "host", "path", (1 / (1 + F.exp(-bounded))).alias("p")), "text-quality")

    mean = F.lit(float(scored.agg(F.avg("p")).first()[0] or 0.5))
    paths = materialize(scored.filter("host IS NOT NULL").groupBy("host", "path")
                        .agg(F.sum("p").alias("path_sum"), F.count("*").alias("path_n"), F.sum(F.col("p") * F.col("p")).alias("path_squares")), "sections")
    hosts = paths.groupBy("host").agg(*[F.sum(f"path_{part}").alias(f"host_{part}") for part in ("sum", "n", "squares")])
    worth = _strength(hosts, "host", mean)
    sites = paths.join(hosts, "host")

    def shrunk(total: Column, n: Column, prior: Column, strength: float) -> Column:
        return (prior * strength + total) / (n + strength)

    path_worth = _strength(sites, "path", shrunk(F.col("host_sum"), F.col("host_n"), mean, worth))
    own = F.when(F.col("path_n").isNotNull(), F.col("p")).otherwise(0.0)
    one = F.when(F.col("path_n").isNotNull(), 1).otherwise(0)

    def without_own(level: str, prior: Column, strength: float) -> Column:
        total, n = (F.coalesce(F.col(f"{level}_{part}"), F.lit(0)) for part in ("sum", "n"))
        return shrunk(F.greatest(total - own, F.lit(0.0)), n - one, prior, strength)

    site = without_own("path", without_own("host", mean, worth), path_worth)

    def log_odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    both = log_odds(F.col("p")) + log_odds(F.col("p_site")) - log_odds(mean)
    return (scored.join(sites, ["host", "path"], "left").withColumn("p_site", site)
            .select("id", F.col("p").alias("p_text"), "p_site", (1 / (1 + F.exp(-both))).alias("p_quality")))
