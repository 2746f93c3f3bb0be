"""Toxic texts by a support vector machine on a subsequence string kernel.

Two words are alike when they share subsequences of three characters, gaps allowed: ``idiot``,
``idxiot`` and ``i-d-i-o-t`` have most of theirs in common, and so have forms of one stem. The kernel
is approximated from landmark words (Nyström), a linear support vector machine is fitted on that, and
since the kernel is an inner product over subsequences, the fitted function folds into one weight per
subsequence. A text is as toxic as its most toxic word.

Only whole texts are labelled, so the fit first finds which words make them toxic: words that occur in
several toxic texts behind various other words, and hardly in clean ones. (Words that merely belong to
a copied toxic text always follow the same word.)
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.tables import in_small_batches, read, stored

#: Kernel: places of the second and third character behind the first, and the decay of each gap.
PATTERNS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
DECAY = 0.7
#: Subsequences are hashed to this many features.
FEATURES = 1 << 18
#: Size bounds of the training sample and of the model.
MAX_TEXTS = 3000  # labelled texts of each class
MAX_WORDS = 6000  # words of each class
LANDMARKS = 300
#: Steepness of the score around its threshold, and how many missed toxic texts a rejected clean one outweighs.
SLOPE, CLEAN_ERROR = 8.0, 3.0
_CACHE = 120_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPELLED = re.compile(r"(?<!\S)\S(?:[^\S\n]\S(?!\S)){2,}")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words; letters spelled out one by one (``i d i o t``) also form a word."""
    text = (text or "").lower()
    return {*text.split(), *("".join(m.split()) for m in _SPELLED.findall(text))}


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature number and value of every gapped subsequence, word by word, and where each word begins."""
    marked = ["\x02" + _NOT_LETTERS.sub("", w) + "\x03\0\0\0\0" for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    begins = np.cumsum([0, *map(len, marked)])[:-1]
    codes, values = np.empty((len(chars), len(PATTERNS)), np.int32), np.zeros((len(chars), len(PATTERNS)), np.float32)
    padded = np.concatenate([chars, np.zeros(4, np.uint64)])
    for i, (j, k) in enumerate(PATTERNS):
        second, third = padded[j : j + len(chars)], padded[k : k + len(chars)]
        h = ((chars * np.uint64(0x9E3779B1) + second) * np.uint64(0x85EBCA77) + third) * np.uint64(0x9E3779B97F4A7C15)
        codes[:, i] = (h >> np.uint64(46)).astype(np.int32)
        values[:, i] = DECAY ** (k - 2) * ((chars > 0) & (second > 0) & (third > 0))
    values[:, :] /= np.sqrt(np.maximum(np.repeat(np.add.reduceat((values**2).sum(1), begins), np.diff([*begins, len(chars)])), 1e-9))[:, None]
    return codes, values, begins


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each subsequence feature, and the line that turns a text's worst word into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, words: list[str]) -> np.ndarray:
        """Side of the separating plane of each word; positive: toxic."""
        if not words:
            return np.zeros(0)
        codes, values, begins = _features(words)
        return np.add.reduceat((self.weights[codes] * values).sum(1), begins) + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))

    def worst_margins(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Margin of the most toxic word of each text; a text without words is at -1."""
        known: dict[str, float] = {}
        for texts in batches:
            worst = np.full(len(texts), -1.0)
            for first in range(0, len(texts), 256):
                bags = [words_of(t.as_py()) for t in texts[first : first + 256]]
                if new := list(set().union(*bags).difference(known)):
                    if len(known) > _CACHE:
                        known, new = {}, list(set().union(*bags))
                    for i in range(0, len(new), 5_000):
                        known.update(zip(new[i : i + 5_000], self.margins(new[i : i + 5_000]).tolist()))
                worst[first : first + len(bags)] = [max(map(known.__getitem__, b), default=-1.0) for b in bags]
            yield worst


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the support vectors."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        if not inside.any():
            break
        a = x[inside] * weight[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + penalty * weight.sum() * np.eye(len(w)), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _train(toxic: list[str], clean: list[str]) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of the machine that tells two lists of words apart.

    Disguised forms of the toxic words are learnt as well, with a tenth of the weight together.
    """
    marks = [*toxic[: LANDMARKS * 2 // 3], *clean[: LANDMARKS // 3]]  # the most telling and the hardest come first
    codes, values, begins = _features(marks)
    used, at = np.unique(codes, return_inverse=True)
    table = np.zeros((len(used) + 1, len(marks)), np.float32)  # last row: features of no landmark
    owner = np.repeat(np.arange(len(marks)), np.diff([*begins, len(codes)]))
    np.add.at(table, (at.reshape(codes.shape), owner[:, None]), values)
    row = np.full(FEATURES, len(used), np.int32)
    row[used] = np.arange(len(used))

    def kernel(words: list[str]) -> np.ndarray:
        out = []
        for i in range(0, len(words), 500):
            c, v, b = _features(words[i : i + 500])
            out.append(np.add.reduceat(np.einsum("np,npm->nm", v, table[row[c]]), b))
        return np.concatenate(out)

    size, turn = np.linalg.eigh(kernel(marks).astype(float))
    keep = size > 1e-4 * size.max()
    half = turn[:, keep] / np.sqrt(size[keep])  # Nyström map: kernel to landmarks times this
    masked = _disguised(toxic)
    sides = [len(toxic), len(masked), len(clean)]
    x = np.hstack([kernel([*toxic, *masked, *clean]) @ half, np.ones((sum(sides), 1))])
    w = _svm(x, np.repeat([1.0, 1.0, -1.0], sides), np.repeat([0.5 / len(toxic), 0.05 / max(1, len(masked)), 0.5 / len(clean)], sides), 1e-4)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = table[:-1] @ (half @ w[:-1])
    return weights, float(w[-1])


def _disguised(words: list[str]) -> list[str]:
    """Every word with a letter inserted at each inner place, as people write to slip past word lists."""
    letters = np.random.default_rng(11).choice(list("abcdefghijklmnopqrstuvwxyz"), sum(map(len, words)) + 1)
    made = [w[:i] + str(letters[(7 * n + i) % len(letters)]) + w[i:] for n, w in enumerate(words) for i in range(1, len(w))]
    return made[:MAX_WORDS]


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word, toxic, clean, befores``: texts of each class with a word, and words it follows in toxic ones."""
    pairs = texts.select("toxic", F.explode(F.array_distinct(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))).alias("before")))).alias("at"))
    seen = pairs.groupBy("at.word", "at.before").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    return seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum((F.col("toxic") > 0).cast("int")).alias("befores"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` marks 1 (toxic) or 0; other labels and null texts are left out.

    At most ``MAX_TEXTS`` texts of each class are used, chosen by a hash of the id, and copies count
    once. Without any toxic word to learn from, every text gets the share of toxic texts.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    marks = marks.join(docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id")), "id", "left_semi").dropDuplicates(["id"])
    some = [marks.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(MAX_TEXTS) for c in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))  # twice MAX_TEXTS ids
    sample = stored(in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").dropDuplicates(["text"])
                    .select("toxic", "text", F.filter(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}]+", "")), lambda w: w != "").alias("words")))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = stored(_word_counts(sample))
    # Share of clean texts with a word against the share of toxic ones; null: in no toxic text.
    share = F.try_divide(F.col("clean") * float(max(n_toxic, 1)), F.col("toxic") * float(max(n_clean, 1)))
    # Too many toxic texts for chance, even over a million words, and not all by copying.
    chance = -float(np.log((n_toxic + 1) / (n_toxic + n_clean + 2)))
    telling = (F.col("toxic") * chance > 14) & (F.col("befores") >= 0.25 * F.col("toxic")) & (share < 0.05)
    toxic = [r.word for r in counts.where(telling).orderBy(F.desc("befores"), "word").limit(MAX_WORDS).collect()]
    clean = [r.word for r in counts.where("clean > 0 and length(word) <= 40").where(share.isNull() | (share > 0.3)).orderBy(F.xxhash64("word")).limit(MAX_WORDS).collect()]
    if not toxic or not clean:
        base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        return ToxicityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, float(np.log(base / (1 - base))))
    weights, bias = _train(toxic, clean)
    for _ in range(2):  # train again with the clean words that come closest to toxic ones
        model = ToxicityModel(weights, bias, 1.0, 0.0)

        @F.arrow_udf("double")
        def margin(words: pa.Array) -> pa.Array:
            return pa.array(model.margins(words.to_pylist()), pa.float64())

        hard = counts.where("clean > 0 and length(word) <= 40").where(share.isNull() | (share > 0.3)).withColumn("margin", margin("word"))
        near = [r.word for r in hard.where("margin > -0.7").orderBy(F.desc("margin"), "word").limit(MAX_WORDS // 4).collect()]
        clean = list(dict.fromkeys([*near, *clean]))
        weights, bias = _train(toxic, clean)
    # Labelled texts place the step between the worst words of clean texts and those of toxic ones.
    seen = sample.select("toxic", _worst(ToxicityModel(weights, bias, 1.0, 0.0), F.col("text")).alias("margin")).toPandas()
    middle = _step(seen.margin[seen.toxic == 0].to_numpy(), seen.margin[seen.toxic == 1].to_numpy())
    return ToxicityModel(weights, bias, SLOPE, float(-SLOPE * middle + np.log(0.7 / 0.3)))


def _step(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The margin that tells two classes apart with the fewest errors, in the middle of the widest such gap.

    Some texts are labelled toxic for no word that others share, so their margins may lie anywhere.
    """
    places = np.unique(np.concatenate([clean, toxic]))
    rejected = 1 - np.searchsorted(np.sort(clean), places, "right") / max(len(clean), 1)
    missed = np.searchsorted(np.sort(toxic), places, "right") / max(len(toxic), 1)
    gap = np.diff(places, append=places[-1] + 0.2)
    best = np.lexsort((-gap, (CLEAN_ERROR * rejected + missed).round(9)))[0]
    return float(places[best] + gap[best] / 2)


def _worst(model: ToxicityModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for worst in model.worst_margins(batches):
            yield pa.array(worst, pa.float64())

    return each(text)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts are judged as texts without toxic words."""
    margin = _worst(model, text)
    return 1 / (1 + F.exp(-(margin * model.slope + model.offset)))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, source_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit(docs, labels)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
