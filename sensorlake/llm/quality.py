"""Scoring document quality with two classifiers that teach each other.

One classifier sees the text's content: its words, how its characters follow each other and how it
repeats itself. The other sees the page's metadata: language, source, length and layout. Both
start from the labelled documents. In each round either one scores all unlabelled documents, and
the other learns from those that it is surest of. Held-out labels then calibrate both views and
weigh them against each other, and every document is scored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import remove_written, texts, words_of, written

#: Labelled documents that the classifiers are fitted on, at most.
SAMPLE = 6000
#: Documents that one view teaches the other in a round, about; they are drawn by hash from all that it is sure of.
TAUGHT = 2000
#: Log odds from which a view may be sure of a document, and the steps in which log odds are counted.
SURE, STEP = 2.0, 0.1
#: ASCII characters that are alike in what they say about a text; letters by case, digits and control characters follow.
ALIKE = ("\n", " ", ".", ",", "!?", ":;-/", "\"'`", "()[]{}<>", "#*$%&@+=", "|~^_\\")
#: Slots for hashed language and source names in the metadata view.
SLOTS = 32
#: Slots for hashed words in the content view.
WORD_SLOTS = 256
#: What the two classifiers see.
VIEWS = ("content", "metadata")


def _classes() -> np.ndarray:
    """Class of each byte: a group of ALIKE, lower case, upper case, digit, other ASCII, or part of a character beyond ASCII."""
    classes = np.full(256, len(ALIKE) + 3)
    classes[128:] = len(ALIKE) + 4
    for code in range(128):
        c = chr(code)
        group = next((i for i, group in enumerate(ALIKE) if c in group), None)
        if group is not None:
            classes[code] = group
        elif c.isalnum():
            classes[code] = len(ALIKE) + (0 if c.islower() else 1 if c.isupper() else 2)
    return classes


CLASSES = _classes()
WIDTH = len(ALIKE) + 5


def content_features(text: str | None) -> np.ndarray:
    """How often each class of characters follows each other, which words the text has, and how much it repeats them."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    kinds = CLASSES[data]
    pairs = np.bincount(kinds[:-1] * WIDTH + kinds[1:], minlength=WIDTH * WIDTH) if len(data) > 1 else np.zeros(WIDTH * WIDTH)
    words = words_of(text)
    n = max(1, len(words))
    counts = Counter(words)
    named = np.bincount([zlib.crc32(w) % WORD_SLOTS for w in counts], list(counts.values()), WORD_SLOTS)
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    top = max(counts.values(), default=0) / n
    return np.r_[np.sqrt(pairs / max(1, len(data))), np.sqrt(named / n), again, top, len(counts) / n ** 0.9, min(20, len(data) / n)].astype(np.float32)


def metadata_features(text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source, length, and the lengths of lines."""
    named = np.zeros(2 * SLOTS, np.float32)
    for i, name in enumerate((lang, source)):
        named[i * SLOTS + zlib.crc32((name or "").encode("utf-8", "surrogatepass")) % SLOTS] = 1
    text = text or ""
    lines = text.count("\n") + 1
    return np.r_[named, np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines)].astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, safe for large values."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """A logistic regression on standardized features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 300) -> "Logistic":
        """Fitted by accelerated gradient descent, both classes counting alike."""
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.c_[(x - mean) / scale, np.ones(len(x))]
        share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
        rate = 4 / max(1e-9, np.linalg.eigvalsh((z * share[:, None]).T @ z)[-1] + decay)
        w = ahead = np.zeros(z.shape[1])
        for step in range(steps):
            new = ahead - rate * (z.T @ (share * (sigmoid(z @ ahead) - y)) + decay * ahead)
            w, ahead = new, new + step / (step + 3) * (new - w)
        return cls(mean, scale, w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        return ((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]


@dataclass
class CoTrained:
    """Both views' classifiers and the one that joins their log odds."""

    views: list[Logistic]
    joint: Logistic

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality."""
        return sigmoid(self.joint.logit(np.stack([np.clip(m.logit(x), -12, 12) for m, x in zip(self.views, views)], axis=1)))


#: For either view, features of the documents that the other is sure of, and what it says of them.
Lessons = list[tuple[np.ndarray, np.ndarray]]


def co_train(known: list[np.ndarray], labels: np.ndarray, teach: Callable[[list[Logistic], float, float], Lessons], rounds: int = 3, share: float = 0.1) -> CoTrained:
    """Fit both views. ``known`` holds each view's features of the labelled rows; every fourth row calibrates.

    ``teach`` takes both classifiers and the shares of all unlabelled documents that either may
    call bad and good. These shares are in the proportion of the labels and grow by ``share`` in each round.
    """
    held = np.arange(len(labels)) % 4 == 3
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    learn = ~held
    models = [Logistic.fit(x[learn], labels[learn]) for x in known]
    for turn in range(1, rounds + 1):
        lessons = teach(models, share * turn * (1 - labels.mean()), share * turn * labels.mean())
        models = [Logistic.fit(np.r_[x[learn], more], np.r_[labels[learn], given]) for x, (more, given) in zip(known, lessons)]
    judge = held if held.any() else learn
    logits = np.stack([np.clip(m.logit(x[judge]), -12, 12) for m, x in zip(models, known)], axis=1)
    return CoTrained(models, Logistic.fit(logits, labels[judge]))


def _views(rows: Iterable[tuple]) -> list[np.ndarray]:
    rows = list(rows)
    return [np.array([content_features(t) for t, _, _ in rows]).reshape(len(rows), -1), np.array([metadata_features(*r) for r in rows]).reshape(len(rows), -1)]


def _features(docs: DataFrame) -> DataFrame:
    """Both views of each row as 16-bit floats, next to its doc_id and label."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            rows = [(content_features(t).astype(np.float16).tobytes(), metadata_features(t, langs[i], sources[i]).astype(np.float16).tobytes()) for i, t in texts(batch)]
            if rows:
                columns = [pa.array(c, pa.binary()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), *columns], ["doc_id", "quality", *VIEWS])

    plain = docs.select(F.col("doc_id").cast("string"), F.col("quality").cast("int"), *[F.col(c).cast("string") for c in ("text", "lang", "source")])
    return plain.mapInArrow(run, "doc_id string, quality int, content binary, metadata binary")


def _matrix(values: Iterable[bytes]) -> np.ndarray:
    """Stored features, a row for each document."""
    values = list(values)
    return np.frombuffer(b"".join(values), np.float16).reshape(len(values), -1).astype(np.float32)


def _judged(features: DataFrame, models: list[Logistic]) -> DataFrame:
    """``features`` with ``steps``: the log odds that each view gives, in whole steps away from zero."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                logits = [np.clip(m.logit(_matrix(batch.column(v).to_pylist())), -30, 30) for m, v in zip(models, VIEWS)]
                steps = np.trunc(np.stack(logits, axis=1) / STEP).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("pick", *VIEWS)), pa.array(steps.tolist(), pa.list_(pa.int32()))], ["pick", *VIEWS, "steps"])

    return features.select("pick", *VIEWS).mapInArrow(run, "pick long, content binary, metadata binary, steps array<int>")


def surest(counts: dict[int, int], most: float) -> tuple[int, int]:
    """The least step, from SURE on, from which at most ``most`` documents lie, and their number; the last step if all have too many."""
    least, n = max(counts, default=0), 0
    for step in sorted((s for s in counts if s * STEP >= SURE), reverse=True):
        if n and n + counts[step] > most:
            break
        least, n = step, n + counts[step]
    return least, n


def lessons_from(features: DataFrame, taught: int = TAUGHT) -> Callable[[list[Logistic], float, float], Lessons]:
    """What views teach each other from all rows of ``features``; rows with equal features count once.

    Log odds are counted in steps over all rows, which shows from where on a view's surest rows
    lie. About ``taught`` of these, half of them good, are drawn by hash.
    """
    total = features.agg(F.approx_count_distinct("pick", 0.02)).first()[0]

    def teach(models: list[Logistic], bad: float, good: float) -> Lessons:
        judged = _judged(features, models)
        counted = judged.select("pick", F.posexplode("steps").alias("view", "step")).groupBy("view", "step").agg(F.approx_count_distinct("pick", 0.02).alias("n")).collect()
        lessons: Lessons = []
        wanted = []
        for view in range(len(VIEWS)):
            for sign, share in ((-1, bad), (1, good)):
                least, n = surest({sign * r.step: r.n for r in counted if r.view == view and sign * r.step > 0}, share * total)
                drawn = F.pmod("pick", F.lit(1 << 20)) < int((1 << 20) * min(1.0, taught / 2 / max(1, n)))
                wanted.append(F.when(drawn & (sign * F.col("steps")[view] >= least) & F.lit(n > 0), F.lit(sign)))
        said = F.array(*[F.coalesce(wanted[2 * v], wanted[2 * v + 1], F.lit(0)) for v in range(len(VIEWS))])
        rows = (judged.withColumn("said", said).where(F.exists("said", lambda x: x != 0))
                .groupBy("pick").agg(F.min(F.struct("content", "metadata", "said")).alias("row")).select("pick", "row.*").toPandas().sort_values("pick"))
        for view, name in enumerate(VIEWS):
            # Either view learns from what the other says.
            given = np.array([s[1 - view] for s in rows["said"]], int)
            lessons.append((_matrix(rows[name])[given != 0] if len(rows) else np.zeros((0, len(models[view].mean)), np.float32), (given[given != 0] > 0).astype(float)))
        return lessons

    return teach


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, taught: int = TAUGHT) -> CoTrained | None:
    """Co-train on at most ``sample`` labelled documents, picked by a hash of doc_id, and on all others as unlabelled ones.

    Either view scores every unlabelled document in each round and teaches the other about
    ``taught`` of those that it is surest of. Where rows share a labelled doc_id, the one with the
    least features counts; where labels do, the lower one. Rows without a doc_id are unlabelled. The
    result doesn't depend on the order of rows. None if the labels (doc_id, quality) don't name
    documents of both good (1) and bad (0) quality.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    own = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(picked), "doc_id", "left")
    features, folder = written(_features(own).withColumn("pick", F.xxhash64(*VIEWS)), "features")
    rows = (features.where("quality is not null").groupBy("doc_id").agg(F.min(F.struct("content", "metadata", "quality")).alias("row"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("row.*").toPandas())
    target = rows["quality"].to_numpy(float)
    model = None
    if len(set(target)) == 2:
        model = co_train([_matrix(rows[v]) for v in VIEWS], target, lessons_from(features.where("quality is null"), taught))
    remove_written(docs.sparkSession, folder)
    return model


def good_quality(docs: DataFrame, model: CoTrained) -> Column:
    """Probability of good quality of each row of ``docs``; null texts, languages and sources count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text, lang, source):
        import pandas as pd

        out = []
        for at in range(0, len(text), 512):
            some = slice(at, at + 512)
            rows = [tuple(v if isinstance(v, str) else None for v in r) for r in zip(text[some], lang[some], source[some])]
            out.append(shared.value.score(_views(rows)))
        return pd.Series(np.concatenate(out) if out else np.array([], float))

    return score(F.col("text"), F.col("lang"), F.col("source"))


def score_quality(docs: DataFrame, model: CoTrained | None, least: float = 0.5) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of good quality, and ``keep``, set from ``least`` on.

    Every row is scored. Columns of those names in ``docs`` are replaced.
    Without a model nothing speaks against a document, so all score 1.
    """
    score = F.lit(1.0) if model is None else good_quality(docs, model)
    return docs.withColumn("quality_score", score).withColumn("keep", F.col("quality_score") >= least)


def keep_good(docs: DataFrame, model: CoTrained | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns as they are, that score at least ``least``; all without a model."""
    return docs if model is None else docs.where(good_quality(docs, model) >= least)
