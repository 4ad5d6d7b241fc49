"""Document quality from text evidence and hierarchical empirical Bayes site priors.

A small classifier turns the style of a text into evidence. Grouped sums of
that evidence give each host, and each path below it, a posterior share of
good documents; sparse sites shrink towards the level above, with a strength
estimated from how much sites really differ.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamworks.llm.samples import fit_logistic, labelled_sample, logistic
from streamworks.llm.scratch import Scratch

_CAPITALS = bytes(range(0x41, 0x5B))
_SMALL = bytes(range(0x61, 0x7B))
_SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
#: Site priors stay this far from 0 and 1, so that no site outweighs every text.
_FLOOR = 0.02


def style(text: bytes) -> list[float]:
    """Shares that tell prose from shouting, lists, tables and repetition."""
    words = text.split()
    count, size = max(1, len(words)), max(1, len(text))
    capitals, small = size - len(text.translate(None, _CAPITALS)), size - len(text.translate(None, _SMALL))
    return [
        capitals / max(1, capitals + small),
        (size - len(text.translate(None, _SIGNS))) / size,
        sum(map(eq, words, words[1:])) / count,
        len(set(words)) / count,
        len(set(zip(words, words[1:]))) / count,
        np.log1p(len(words)),
        size / count / 10,
        text.count(b"\n") / count,
    ]


def _styles(texts: pa.Array) -> np.ndarray:
    return np.array([style(t.as_py() or b"") for t in texts.cast(pa.binary())]).reshape(-1, 8)


def learn_style(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> np.ndarray:
    """Classifier weights from at most ``sample`` labelled documents; ``labels`` has ``(doc_id, quality)``."""
    rows = labelled_sample(docs, labels, "quality", sample).select("label", "text")

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(_styles(texts).tolist(), pa.list_(pa.float64()))

    found = rows.select("label", measured("text").alias("style")).collect()
    if not found:
        return np.zeros(9)
    return fit_logistic(np.array([r["style"] for r in found]), np.array([r["label"] for r in found]), ridge=0.01)


def text_quality(text: Column, weights: np.ndarray) -> Column:
    """The classifier's chance that a text is good; null counts as empty."""
    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(logistic(_styles(texts) @ weights[:-1] + weights[-1]), pa.float64())
    return run(text)


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _level(table: DataFrame, keys: list[str], above: str, name: str) -> DataFrame:
    """Add ``{name}_share``, the posterior share of good documents per ``keys``, shrunk towards the column ``above``.

    The weight of the level above, in documents, is the ratio of the variance
    within groups to that between them (method of moments). It comes along as
    ``{name}_weight``, with the group's sums ``{name}_n`` and ``{name}_good``.
    """
    groups = table.groupBy(*keys).agg(F.sum("n").alias("group_n"), F.sum("good").alias("group_good"),
                                      F.first(above).alias("prior"))
    n, share = F.col("group_n"), F.col("group_good") / F.col("group_n")
    within = F.sum(n * share * (1 - share)) / F.sum(n)
    spread = F.sum(n * (share - F.col("prior")) ** 2) / F.sum(n) - within * F.count("*") / F.sum(n)
    weight = groups.agg(F.greatest(within / F.greatest(spread, F.lit(1e-4)), F.lit(0.01)).alias("weight"))
    shrunk = groups.crossJoin(F.broadcast(weight)).select(  # one row
        *[F.col(k).alias(f"_{k}") for k in keys],
        n.alias(f"{name}_n"), F.col("group_good").alias(f"{name}_good"), F.col("weight").alias(f"{name}_weight"),
        ((F.col("group_good") + F.col("weight") * F.col("prior")) / (n + F.col("weight"))).alias(f"{name}_share"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return table.join(shrunk, same).drop(*[f"_{k}" for k in keys])


def quality(docs: DataFrame, weights: np.ndarray, host: str = "source", path: str = "lang",
            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document: ``(id_column, text_score, host_share, path_share, score, kept)``.

    ``score`` is the posterior chance that the document is good: the text's
    own odds times those by which its path's share exceeds the overall one. For
    that, the shares of its path and host are taken without the document.
    Documents of a score of 0.5 or more are kept. Null hosts and paths form
    sites of their own; null texts count as empty.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    scored = scratch.save(docs.select(F.col(id_column).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"),
                                      text_quality(F.col(text_column), weights).alias("text_score")))
    sites = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good"))
    overall = scored.agg(F.coalesce(F.avg("text_score"), F.lit(0.5)).alias("overall")).first()[0]
    hosts = _level(sites.withColumn("overall", F.lit(overall)), ["host"], "overall", "host")
    # Saved, so that the planner knows its size and sends it to all tasks while it is small.
    paths = scratch.save(_level(hosts, ["host", "path"], "host_share", "path").drop("n", "good", "overall")
                         .withColumnsRenamed({"host": "_host", "path": "_path"}))

    def bounded(share: Column) -> Column:
        return F.greatest(F.lit(_FLOOR), F.least(F.lit(1 - _FLOOR), share))

    def of_others(name: str, above: Column) -> Column:
        n, good, weight = (F.col(f"{name}_{part}") for part in ("n", "good", "weight"))
        return (good - F.col("text_score") + weight * above) / (n - 1 + weight)

    prior = of_others("path", of_others("host", F.lit(overall)))
    own = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("text_score")))
    odds = _logit(own) + _logit(bounded(prior)) - _logit(bounded(F.lit(overall)))
    return (scored.join(paths, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(F.col("id").alias(id_column), "text_score", "host_share", "path_share", "score",
                    (F.col("score") >= 0.5).alias("kept")))
