"""Token ids of whole texts at the speed of a dictionary, word by word.

A tokenizer that parts texts into words first gives a word the same ids wherever it stands.
Words are looked up in a dictionary, and only new ones go through the tokenizers library.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words held per Python process; the dictionary starts anew when it is full.
CACHED_WORDS = 400_000
# Normalisation and letter classes of these characters (up to Latin Extended-A, without the
# dotted capital I) are the same in every version of Unicode and every library.
PLAIN = re.compile(r"[\t\n\r -~¡-įı-ſ]*")


def _plain_pattern(pattern: str) -> re.Pattern:
    """The pattern with its Unicode classes written out for plain text, which ``re`` searches faster."""
    for name in "LN":
        members = "".join(c for c in map(chr, range(0x180)) if unicodedata.category(c)[0] == name)
        pattern = pattern.replace(rf"\p{{{name}}}", members)
    return re.compile(pattern)


class WordTokenizer:
    """Encodes texts with a tokenizers file as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        config = json.loads(self.tokenizer.to_str())
        self.words = None
        steps = (config.get("normalizer") or {}).get("normalizers", [])
        if [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["content"] == " ":
            split = config["pre_tokenizer"].get("pretokenizers", [{}])[0]
            if split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]:
                self.words = _plain_pattern(split["pattern"]["Regex"]).findall
        # Special strings in a text are taken by the library before words are parted.
        self.special = [t["content"].lower() for t in config.get("added_tokens", [])]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, without added special tokens."""
        low = text.lower()
        if self.words is None or not PLAIN.fullmatch(text) or any(s in low for s in self.special):
            return self._whole(text)
        words = self.words(low)
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set(words).difference(known))
            found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            ids, starts = np.array(found.ids, "<u4"), np.searchsorted(found.word_ids, range(len(new) + 1))
            known.update((w, ids[a:b].tobytes()) for w, a, b in zip(new, starts.tolist(), starts[1:].tolist()))
            return b"".join([known[w] for w in words])


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, with its dictionary."""
    return WordTokenizer(path)
