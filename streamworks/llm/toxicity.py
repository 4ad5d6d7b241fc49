"""Toxic spans by a linear-chain conditional random field.

Word forms (whole words and word beginnings) that toxic documents hold and
clean ones lack label the tokens of a training sample. A two-state chain
learns from these how strong a form must be, and how toxic words follow each
other. Forward-backward marginals tag the words of every document; they give
its score and the offsets of the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamworks.llm.batches import byte_slices, release_memory
from streamworks.llm.samples import fit_logistic, labelled_sample, logistic

_WORD = re.compile(r"\w+")
#: Cells of the padded table in which documents of similar length are tagged together.
_CELLS = 1 << 20
_REMEMBERED = 300_000


def forms(word: str) -> list[str]:
    """The word in lower case and its beginnings of three to five letters."""
    word = word.lower()
    return [word, *(f"{word[:n]}*" for n in (3, 4, 5) if len(word) > n)]


@dataclass
class ToxicityModel:
    """Form strengths, the chain's weights and the weights that turn tagged words into a score."""

    strengths: dict[str, float]
    emission: tuple[float, float] = (1.0, -3.0)
    moves: tuple[float, float] = (0.01, 0.3)  # chance of a toxic word after a clean and after a toxic one
    document: tuple[float, float] = (2.0, -2.0)
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_strengths(self, words: list[str]) -> np.ndarray:
        known, strengths = self._known, self.strengths
        if len(known) > _REMEMBERED:
            known.clear()
        for word in {w for w in words if w not in known}:
            known[word] = max((strengths.get(f, 0.0) for f in forms(word)))
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))

    def forget(self) -> None:
        """Free the remembered words."""
        self._known.clear()

    def marginals(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """The chance that each word is toxic, given all words of its document."""
        out: list[np.ndarray] = [np.zeros(0)] * len(texts)
        order = sorted((i for i, t in enumerate(texts) if len(t)), key=lambda i: len(texts[i]))
        while order:
            longest = len(texts[order[-1]])
            group = order[-max(1, _CELLS // longest):]
            del order[-len(group):]
            odds = np.zeros((longest, len(group)))
            for column, i in enumerate(group):
                odds[:len(texts[i]), column] = texts[i]
            inside = np.arange(longest)[:, None] < np.array([len(texts[i]) for i in group])
            # Behind a text's end the evidence is neutral, which leaves the words before it as they are.
            odds = np.where(inside, np.exp(np.clip(self.emission[0] * odds + self.emission[1], -30, 30)), 1.0)
            begin, stay = self.moves
            ahead, state = np.empty_like(odds), np.zeros(len(group))
            for t in range(longest):
                prior = begin + (stay - begin) * state
                state = prior * odds[t] / (prior * odds[t] + 1 - prior)
                ahead[t] = state
            behind = np.ones(len(group))  # likelihood of what follows, toxic against clean
            for t in range(longest - 1, -1, -1):
                ahead[t] = ahead[t] * behind / (ahead[t] * behind + 1 - ahead[t])
                seen = odds[t] * behind
                behind = (stay * seen + 1 - stay) / (begin * seen + 1 - begin)
            for column, i in enumerate(group):
                out[i] = ahead[:len(texts[i]), column]
        return out

    def score(self, tagged: np.ndarray) -> np.ndarray:
        """Document scores from their sums of marginals over tagged words."""
        return logistic(self.document[0] * np.log1p(tagged) + self.document[1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000, forms_kept: int = 5_000) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled documents; ``labels`` has ``(doc_id, toxic)``.

    Without labelled documents of both kinds nothing counts as toxic.
    """
    train = labelled_sample(docs, labels, "toxic", sample).cache()
    try:
        sizes = dict(train.groupBy("label").count().collect())
        if not sizes.get(0) or not sizes.get(1):
            return ToxicityModel({})
        strengths = _form_strengths(train, sizes[1], sizes[0], forms_kept)
        model = ToxicityModel(strengths)
        rows = train.orderBy(F.xxhash64("id", F.lit(1))).select("text", "label").limit(sample // 10).collect()
        texts = [model.word_strengths(_WORD.findall(r.text)) for r in rows]
        model.forget()  # tasks that get the model learn the words they meet
        toxic = np.array([r.label for r in rows])
    finally:
        train.unpersist()
    _fit_chain(model, texts, toxic)
    tagged = np.array([m[m > 0.5].sum() for m in model.marginals(texts)])
    if 0 < toxic.sum() < len(toxic):
        model.document = tuple(fit_logistic(np.log1p(tagged)[:, None], toxic, ridge=0.1))
    return model


def _form_strengths(train: DataFrame, toxic: int, clean: int, kept: int) -> dict[str, float]:
    """Log-odds of the forms that mark toxic documents beyond chance."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label].update({f for w in set(_WORD.findall(text)) for f in forms(w)})
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([seen[k][n] for n in names], pa.int64()) for k in (1, 0))],
                ["form", "toxic", "clean"])

    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    # Twice the log-likelihood gain of a rate of its own over the common one: chance alone seldom reaches 20.
    both = F.col("toxic") + F.col("clean")
    share = toxic / (toxic + clean)
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / both / share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both / (1 - share))).otherwise(0))
    rows = (train.select("text", "label").mapInArrow(count, "form string, toxic long, clean long")
            .groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where("toxic > 0").withColumn("odds", odds).withColumn("gain", gain)
            .where("gain >= 20 AND odds >= 2").orderBy(F.desc("gain"), "form").limit(kept).select("form", "odds").collect())
    return dict(map(tuple, rows))


def _fit_chain(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray) -> None:
    """Fit the chain to words labelled toxic: those with a marking form in a toxic document.

    Starts from the labels' own transition rates; a few rounds then bring the
    marginals' expected evidence to that of the labels.
    """
    tags = [(t > 0) & bool(y) for t, y in zip(texts, toxic)]
    strength, tag = np.concatenate(texts or [np.zeros(0)]), np.concatenate(tags or [np.zeros(0, bool)])
    if not tag.any():
        return
    after = [np.concatenate([t[:-1][t[1:]], [False]]) for t in tags if len(t)]
    follow = sum(map(np.sum, after))
    model.moves = ((tag.sum() - follow + 0.5) / ((~tag).sum() + 1), (follow + 0.5) / (tag.sum() + 1))
    prior = np.log(tag.mean() / (1 - tag.mean()))
    weight, offset = fit_logistic(strength[:, None], tag, ridge=0.1)
    scale, shift = weight, offset - prior
    for _ in range(10):
        model.emission = (scale, shift)
        gap = tag - np.concatenate(model.marginals(texts))
        width = max(1.0, np.abs(gap).sum())
        scale += 0.5 * (gap * strength).sum() / (width * max(1.0, strength.max()))
        shift += 0.5 * gap.sum() / width
    model.emission = (scale, shift)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``struct<score double, spans array<struct<start int, end int>>>`` of whole texts.

    ``score`` grows from 0 to 1; spans are code point offsets of neighbouring
    words tagged toxic. Null texts count as empty and get the score of a text
    without toxic words.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def tag(column: pa.Array) -> pa.Array:
        scores, spans = [np.zeros(0)], []
        for part in byte_slices(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            texts = [t or "" for t in part.column(0).to_pylist()]
            chances = model.marginals([model.word_strengths(_WORD.findall(t)) for t in texts])
            scores.append(model.score(np.array([m[m > 0.5].sum() for m in chances])))
            spans += [_spans(t, m > 0.5) for t, m in zip(texts, chances)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(span))],
                                          ["score", "spans"])

    @F.arrow_udf("score double, spans array<struct<start int, end int>>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(tag, columns)
        model.forget()
        release_memory()
    return run(text)


def _spans(text: str, tagged: np.ndarray) -> list[dict[str, int]]:
    found: list[dict[str, int]] = []
    if tagged.any():
        last = -2
        for i, word in enumerate(_WORD.finditer(text)):
            if tagged[i]:
                if last == i - 1:
                    found[-1]["end"] = word.end()
                else:
                    found.append({"start": word.start(), "end": word.end()})
                last = i
    return found
