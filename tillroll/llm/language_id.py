"""Tell the language of texts with interpolated Kneser-Ney character models.

Each language has a model of the letters of its words, given the letters before them. All
models share sorted arrays of n-gram hashes with a column per language. A text belongs to the
language whose model needs the fewest bits for each of its letters, and is rejected if even
that is more than texts of the language need.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = 5
# Learning reads at most this many documents of each language, half to count and half to calibrate.
DOCUMENTS_PER_LANGUAGE = 1000
# Beyond so many letters, a text's bits per letter tell of its style, not of chance.
STEADY_LETTERS = 400
# Words held per Python process; the dictionary starts anew when it is full.
CACHED_WORDS = 300_000
LETTERS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Codes of all words, a space on both sides of each, and hashes of the n-grams ending there.

    Returns the word of each place, the place within it, and for n from 1 to ORDER the hashes,
    which are meaningful from place n - 1 on.
    """
    text = "".join(f" {w} " for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = [codes * np.uint64(0x9E3779B97F4A7C15)]
    for _ in range(ORDER - 1):
        before = np.concatenate((np.zeros(1, np.uint64), hashes[-1][:-1]))
        hashes.append((before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[0])
    return word, place, codes, hashes


@dataclass
class Models:
    """Kneser-Ney models of several languages and how to judge their cross-entropies."""

    languages: list[str]
    keys: list[np.ndarray]  # per order: sorted hashes of n-grams
    direct: list[np.ndarray]  # per order: discounted probability, a column per language
    passed: list[np.ndarray]  # per order: weight of the shorter context after this n-gram
    floor: float  # probability of a letter that no language has
    limit: np.ndarray | None = None  # bits a letter above which a long text is none of the language
    slack: np.ndarray | None = None  # what chance adds to that, times the root of the letters
    sharpness: float = 1.0

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits that each model needs for each word and the space after it."""
        word, place, _, hashes = _grams(words)
        chance = np.full((len(word), len(self.languages)), self.floor)
        weight = np.broadcast_to(self.passed[0][:1], chance.shape)  # after no letters at all
        for n in range(1, ORDER + 1):
            keys = self.keys[n - 1]
            at = np.minimum(np.searchsorted(keys, hashes[n - 1]), len(keys) - 1)
            seen = (keys[at] == hashes[n - 1]) & (place >= n - 1)
            mixed = weight * chance + np.where(seen[:, None], self.direct[n - 1][at], 0)
            chance = np.where((place >= n - 1)[:, None], mixed, chance)
            after = np.where(seen[:, None], self.passed[n][at], 1.0)
            weight = np.concatenate((np.ones((1, len(self.languages))), after[:-1]))
        cost = np.where((place > 0)[:, None], -np.log2(np.maximum(chance, 1e-12)), 0)
        starts = np.flatnonzero(place == 0)
        return np.add.reduceat(cost, starts, axis=0) if len(words) else np.zeros((0, len(self.languages)))

    def judge(self, bits: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the best language's position, its probability, and whether it is accepted."""
        best = bits.argmin(axis=1)
        likely = np.exp2(-self.sharpness * (bits - bits.min(axis=1, keepdims=True)))
        allowed = self.limit[best] + self.slack[best] / np.sqrt(np.clip(letters, 1, STEADY_LETTERS))
        return best, 1 / likely.sum(axis=1), bits.min(axis=1) <= allowed


def _fit(counts: list[dict[str, int]], languages: list[str]) -> Models:
    """Models from the word counts of each language."""
    grams = []
    for of in counts:
        words = list(of)
        times = np.fromiter(of.values(), np.int64, len(words))
        word, place, codes, hashes = _grams(words)
        grams.append((times[word], place, hashes))
    letters = {h for _, _, hashes in grams for h in np.unique(hashes[0]).tolist()}
    keys = [np.unique(np.concatenate([h[n][p >= n] for _, p, h in grams])) for n in range(ORDER)]
    direct = [np.zeros((len(k), len(languages))) for k in keys]
    passed = [np.ones((1, len(languages)))] + [np.ones((len(k), len(languages))) for k in keys]
    for column, (times, place, hashes) in enumerate(grams):
        for n in range(1, ORDER + 1):
            here = place >= max(n - 1, 1)
            at = np.searchsorted(keys[n - 1], hashes[n - 1][here])
            count = np.bincount(at, times[here], len(keys[n - 1]))
            if n < ORDER:
                # Shorter n-grams count how many different letters stand before them; those at
                # the start of a word, where nothing does, keep their own count.
                inner = place >= n
                _, one = np.unique(hashes[n][inner], return_index=True)
                kinds = np.bincount(np.searchsorted(keys[n - 1], hashes[n - 1][inner][one]), minlength=len(count))
                count = np.where(kinds > 0, kinds, count)
            ones, twos = (count == 1).sum(), (count == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            # The context of each n-gram: the n-gram of one letter less that ends before it.
            known, first = np.unique(at, return_index=True)
            if n == 1:
                context = np.zeros(len(known), np.int64)
            else:
                context = np.searchsorted(keys[n - 2], hashes[n - 2][np.flatnonzero(here)[first] - 1])
            size = len(passed[n - 1])
            total = np.bincount(context, count[known], size)
            different = np.bincount(context, minlength=size)
            direct[n - 1][known, column] = np.maximum(count[known] - discount, 0) / total[context]
            used = total > 0
            passed[n - 1][used, column] = discount * different[used] / total[used]
    return Models(languages, keys, direct, passed, 1 / (4 * len(letters) + 256))


class _Scorer:
    """Bits per letter of whole texts; words are judged once per process."""

    def __init__(self, models: Models):
        self.models = models
        self._clear()

    def _clear(self) -> None:
        self.number = defaultdict(int)
        self.number.default_factory = self.number.__len__
        # Bits for each language, then letters, of each known word.
        self.scores = np.zeros((0, len(self.models.languages) + 1), np.float32)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits per letter for each language (0 if there are no letters), and the letters."""
        if len(self.number) > CACHED_WORDS:
            self._clear()
        known, number = len(self.number), self.number
        ids = [np.array([number[w] for w in LETTERS.findall((t or "").lower())], np.int64) for t in texts]
        new = list(number)[known:]
        for start in range(0, len(new), 20_000):
            some = new[start : start + 20_000]
            lengths = np.fromiter(map(len, some), np.float32, len(some)) + 1
            self.scores = np.vstack([self.scores, np.column_stack([self.models.bits(some), lengths]).astype(np.float32)])
        total = np.array([self.scores[i].sum(axis=0, dtype=float) for i in ids]).reshape(len(ids), -1)
        return total[:, :-1] / np.maximum(total[:, -1:], 1), total[:, -1]


def learn(documents: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Models:
    """Models of every ``lang`` in ``documents`` (``text``, ``lang``).

    Reads at most ``documents_per_language`` different texts a language, whole, those of the least
    hashes; copies of a text teach no more than one. Half of them give the counts. The other half
    calibrate: how sure a lead in bits makes, and how many bits a text may need before it is
    rejected. Rows without text or language teach nothing; without any other rows, the models know
    no language.
    """
    texts = documents.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    texts = texts.withColumn("place", F.pmod("hash", F.lit(2**31)))
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct("hash").alias("size"))
    # The least hashes of a language lie below this mark, so few texts are moved however many there are.
    near = F.col("place").cast("double") * F.col("size") < 4.0 * 2**31 * documents_per_language
    different = texts.join(F.broadcast(sizes), "lang").where(near).groupBy("lang", "place", "hash").agg(F.first("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("place", "hash")
    ranked = different.withColumns({"rank": F.row_number().over(order), "n": F.count("*").over(Window.partitionBy("lang"))})
    counting = (F.col("rank") % 2 == 1) | (F.col("n") == 1)
    sample = ranked.where(F.col("rank") <= documents_per_language).select("lang", "text", counting.alias("counting"))
    words: dict[str, defaultdict] = {}
    kept = []
    for lang, text, is_counting in sample.toLocalIterator():
        if is_counting:
            count = words.setdefault(lang, defaultdict(int))
            for word in LETTERS.findall(text.lower()):
                count[word] += 1
        else:
            kept.append((lang, text))
    languages = sorted(lang for lang, count in words.items() if count)
    if not languages:
        return Models([], [], [], [], 1.0)
    models = _fit([words[lang] for lang in languages], languages)
    return _calibrated(models, [(lang, text) for lang, text in kept if lang in languages and LETTERS.search(text)])


def _calibrated(models: Models, texts: list[tuple[str, str]]) -> Models:
    count = len(models.languages)
    models.limit, models.slack = np.full(count, np.inf), np.zeros(count)
    if not texts:
        return models
    bits, letters = _Scorer(models)([text for _, text in texts])
    own = np.array([models.languages.index(lang) for lang, _ in texts])
    root = np.sqrt(np.minimum(letters, STEADY_LETTERS))
    for i in np.unique(own):
        mine = bits[own == i, i]
        usual = np.median(mine)
        foreign = np.median(bits[own != i, i]) if (own != i).any() else 2 * usual
        # Texts with foreign passages stay; what reads three quarters like a foreign text goes.
        models.limit[i] = usual + 0.75 * max(foreign - usual, 0)
        models.slack[i] = max(np.quantile((mine - usual) * root[own == i], 0.999), 0)
    gap = bits - bits.min(axis=1, keepdims=True)
    loss = lambda s: np.mean(s * gap[np.arange(len(own)), own] + np.log2(np.exp2(-s * gap).sum(axis=1)))
    models.sharpness = min((2.0**i for i in range(-2, 7)), key=loss)
    return models


def identify(documents: DataFrame, models: Models) -> DataFrame:
    """The language of every whole text of ``documents`` (``doc_id`` of any type, ``text``).

    Returns ``doc_id``, ``language`` (``und`` for a text without letters), ``score`` (how
    likely it is among the known languages, 0 for ``und``), ``bits`` (a letter) and
    ``accepted``, false for texts without letters and for those that fit none of the languages.
    Models that know no language call every text ``und`` and reject only those without letters.
    """
    if not models.languages:
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"), letters.alias("accepted"))
    shared = documents.sparkSession.sparkContext.broadcast(models)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        names = np.array(shared.value.languages, object)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                bits, letters = scorer(part.column(1).to_pylist())
                best, score, accepted = shared.value.judge(bits, letters)
                some = letters > 0
                yield pa.record_batch(
                    [part.column(0), pa.array(np.where(some, names[best], UNDETERMINED), pa.string()),
                     pa.array(np.where(some, score, 0.0)), pa.array(bits.min(axis=1)), pa.array(accepted & some)],
                    ["doc_id", "language", "score", "bits", "accepted"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, language string, score double, bits double, accepted boolean")
