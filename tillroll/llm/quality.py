"""Tell good documents from bad ones by statistics of their text.

Fixed limits come first: too few words, or too many in passages that repeat. For the rest,
boosted trees learn from labelled documents what bad statistics look like. More symbols, repeated
lines or repeated passages never speak for a document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boosted_trees import Trees, fit_trees
from tillroll.session import stage

# Learning reads the statistics of at most this many labelled documents, those of the least hashed ids.
SAMPLE_DOCUMENTS = 20_000
# Words in a row that make up a passage.
PASSAGE = 5
SLICE_DOCUMENTS = 500

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_marks": b".,;:!?",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
}
STATISTICS = ["n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", *CHARACTERS]

# Features, and whether a rise can only speak against a document (-1) or for and against it (0).
FEATURES = {
    "symbols": (lambda s: s["n_symbols"] / s["word_chars"], -1),
    "repeated_lines": (lambda s: s["n_dup_lines"] / s["n_lines"], -1),
    "repeated_passages": (lambda s: s["n_repeat_words"] / s["n_words"], -1),
    "words": (lambda s: np.log(s["n_words"]), 0),
    "word_length": (lambda s: s["word_chars"] / s["n_words"], 0),
    "line_length": (lambda s: s["n_words"] / s["n_lines"], 0),
    "distinct_words": (lambda s: s["n_distinct_words"] / s["n_words"], 0),
    "marks": (lambda s: s["n_marks"] / s["n_words"], 0),
    "capitals": (lambda s: s["n_capitals"] / s["word_chars"], 0),
    "digits": (lambda s: s["n_digits"] / s["word_chars"], 0),
}


def _words_in_repeated_passages(words: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the words in passages that occur in it twice or more, the first time included.

    ``words`` and ``text`` number the words of all texts in order.
    """
    if len(words) < PASSAGE:
        return np.zeros(texts, np.int64)
    different = int(words.max()) + 1
    # Numbers for runs of 2, 4 and 5 words from each place on; the first word's text sets texts apart.
    two = np.unique((text[:-1] * different + words[:-1]) * different + words[1:], return_inverse=True)[1]
    four = np.unique(two[:-2] * len(words) + two[2:], return_inverse=True)[1]
    repeated = text[:-4] == text[4:]
    _, five, times = np.unique((four[:-1] * different + words[4:])[repeated], return_inverse=True, return_counts=True)
    repeated[repeated] = times[five] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:-PASSAGE] += repeated
    edge[PASSAGE:] -= repeated
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=texts)


def _statistics_of(column: pa.Array) -> dict[str, np.ndarray]:
    texts = pc.fill_null(column, "").cast(pa.binary()).to_pylist()
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    found = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    words = []
    for i, text in enumerate(texts):
        mine = [number[w] for w in text.split()]  # bytes are split at white space of ASCII only
        words.append(np.array(mine, np.int64))
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        found["n_words"][i], found["n_distinct_words"][i] = len(mine), len(set(mine))
        found["n_lines"][i], found["n_dup_lines"][i] = len(lines), len(lines) - len(set(lines))
        found["word_chars"][i] = len(text.translate(None, WHITE_SPACE))
        for name, characters in CHARACTERS.items():
            found[name][i] = len(text) - len(text.translate(None, characters))
    chars = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False)
    # The bytes of words, less those that a code point has besides its first.
    found["word_chars"] -= np.fromiter(map(len, texts), np.int64, len(texts)) - chars
    owner = np.repeat(np.arange(len(texts)), found["n_words"])
    found["n_repeat_words"] = _words_in_repeated_passages(np.concatenate(words), owner, len(texts))
    return found


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts named in ``STATISTICS`` for every whole text of ``documents``.

    Words are parted by white space of ASCII. A line counts if it has a word, and as repeated if
    it equals an earlier one. A null text counts as empty, and repeated rows or ids each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_DOCUMENTS):
                part = batch.slice(start, SLICE_DOCUMENTS)
                found = _statistics_of(part.column(1))
                yield pa.record_batch([part.column(0), *found.values()], ["doc_id", *found])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"{s} long" for s in STATISTICS)]))


def _features(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    counts = {s: np.maximum(batch.column(s).to_numpy(), 1 if s in ("n_words", "word_chars", "n_lines") else 0) for s in STATISTICS}
    return np.column_stack([of(counts) for of, _ in FEATURES.values()])


def learn(statistics: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Trees:
    """Trees for the chance that a document is good, from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels without an id or a quality teach nothing, nor do those of unknown documents. Where ids
    repeat, each label counts for each of their texts. Without any label, every document is as
    likely good as bad.
    """
    place = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = known.orderBy(place, "doc_id", "quality").limit(sample_documents)
    labelled = statistics.join(F.broadcast(chosen), "doc_id")
    sample = labelled.orderBy(place, "doc_id", "quality", *STATISTICS).limit(sample_documents).toArrow()
    return fit_trees(_features(sample), sample.column("quality").to_numpy().astype(float), [way for _, way in FEATURES.values()])


def judge(documents: DataFrame, labels: DataFrame, least_words: int = 10, most_repeated_percent: int = 20, keep_from: float = 0.5) -> DataFrame:
    """Whether to keep each of ``documents`` (``doc_id``, ``text``), and the statistics behind it.

    Adds to :func:`text_statistics`: ``base_failed`` for texts of fewer than ``least_words`` words
    or with more than that percentage of words in repeated passages, ``goodness`` (the trees'
    chance that the text is good) and ``kept``, for texts that pass both. Other columns of
    ``documents`` are not carried along.
    """
    statistics = stage(text_statistics(documents), "text-statistics")
    trees = learn(statistics, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(trees.chance(_features(batch)))], [*batch.schema.names, "goodness"])

    scored = statistics.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in [*statistics.dtypes, ("goodness", "double")]))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("goodness") >= keep_from))
