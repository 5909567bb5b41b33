"""Exact token counts of texts and of every prefix of them, for budgets and truncation.

A SentencePiece model whose pieces never cross from a word into the following space encodes
the text word by word. The count up to any place is therefore the count up to the start of its
word, already known, plus that of the word's beginning: one pass over the words gives a table
of counts from which any prefix is answered without encoding it.

Within a word, too, one pass gives the count of every beginning. In byte-pair encoding, what
stands before the last token of a text is encoded as it is alone, and a sequence of tokens is
the encoding of its text if that holds for each two neighbours. So the last token of each
beginning is the piece that stays apart from the last token before it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

# Words held per Python process; the dictionary starts anew when it is full.
CACHED_WORDS = 400_000
SPACE = "▁"
# A character for private use, which pieces do not hold: what follows is encoded as within a word.
APART = "\ue000"


class PrefixCounter:
    """Counts tokens of prefixes, without begin or end tokens.

    For byte-pair models of SentencePiece that leave characters as they are.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        model, ids = self.model, range(self.model.vocab_size())
        self.pieces = {model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces):
            raise ValueError(f"{path} has pieces that cross words")
        self.longest = max(map(len, self.pieces))
        self.has_bytes = any(map(model.is_byte, ids))
        self.before = len(model.encode(APART))
        self.known: dict[str, int] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def _count(self, chunk: str) -> int:
        """Tokens of a word with the spaces before it (the model adds the first one itself)."""
        return len(self.model.encode(chunk[1:])) if len(chunk) > 1 else 1

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces in a row are encoded as these two."""
        pair = (left, right)
        if pair not in self.neighbours:
            if len(self.neighbours) > CACHED_WORDS:
                self.neighbours.clear()
            found = self.model.encode(APART + left + right, out_type=str)[self.before :]
            self.neighbours[pair] = found == [piece for piece in pair if piece]
        return self.neighbours[pair]

    def _beginnings(self, chunk: str, budget: float = math.inf) -> list[int]:
        """Tokens of the beginnings of a word by their length, as far as any keeps to ``budget``."""
        text = chunk.replace(" ", SPACE)
        counts, last, within = [0], [""], 0
        for end in range(1, len(text) + 1):
            # Each count builds on one of the ``longest`` before it.
            if end - within > self.longest:
                break
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in self.pieces and self._stay_apart(last[start], piece):
                    tokens = 1
                    break
            else:  # An unknown character: its bytes, or one token for all in a row.
                piece = ""
                tokens = len(text[start].encode()) if self.has_bytes else int(start == 0 or last[start] != "")
            counts.append(counts[start] + tokens)
            last.append(piece)
            if counts[end] <= budget:
                within = end
        return counts

    def table(self, text: str) -> tuple[list[str], np.ndarray]:
        """The words of a text, each with the spaces before it, and the tokens up to their ends.

        The first word has a space more than the text, which the model puts there.
        """
        if not text:
            return [], np.zeros(0, np.int64)
        chunks = re.findall(" +[^ ]*", " " + text.replace(SPACE, " "))
        known = self.known
        counts = list(map(known.get, chunks))
        if None in counts:
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set(chunks).difference(known))
            known.update(zip(new, map(self._count, new)))
            counts = [known[c] for c in chunks]
        return chunks, np.cumsum(counts)

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of every prefix of the text, from the first character to the whole."""
        chunks, ends = self.table(text)
        out, before = [0], 0
        for chunk, end in zip(chunks, ends.tolist()):
            out += [before + n for n in self._beginnings(chunk)[1:]]
            before = end
        return out[2:]

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of the text with at most ``budget`` tokens."""
        chunks, ends = self.table(text)
        if not chunks or ends[-1] <= budget:
            return len(text)
        # A longer prefix may have fewer tokens, but counts at the ends of words only grow.
        whole = int(np.searchsorted(ends, budget, "right"))
        before = int(ends[whole - 1]) if whole else 0
        inside = max((i for i, n in enumerate(self._beginnings(chunks[whole], budget - before)) if n <= budget - before), default=0)
        return max(0, sum(map(len, chunks[:whole])) + inside - 1)


@lru_cache(1)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per Python process, with its dictionary."""
    return PrefixCounter(path)


def count_tokens(documents: DataFrame, model_path: str, budget: int = 4096) -> DataFrame:
    """Tokens of every whole text of ``documents`` (``doc_id``, ``text``; null text: empty).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chars_within``: the length of
    the longest prefix that keeps to ``budget`` tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model_path)
        for batch in batches:
            tokens, within = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                _, ends = counter.table(text)
                tokens.append(int(ends[-1]) if len(ends) else 0)
                within.append(len(text) if tokens[-1] <= budget else counter.longest_prefix(text, budget))
            size = [len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0).cast(pa.int64()), *(pa.array(x, pa.int64()) for x in (size, tokens, within))],
                ["doc_id", "n_bytes", "n_tokens", "n_chars_within"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, n_chars_within long")
