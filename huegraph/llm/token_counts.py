"""Token counts of texts under a word-level BPE vocabulary, without making ids.

A word's count is its number of initial symbols less the merges that a heap
over linked symbols performs. Texts are counted whole; a null text is empty.
"""

from __future__ import annotations

import json
import unicodedata
import uuid

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from huegraph.llm.merging import Memo, merge_pairs, once_per_worker, pair_key


def read_tokenizer(path: str) -> dict:
    """The parsed tokenizer file, small enough to ship to every task."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCounter:
    """Counts tokens by the model, pre-tokenizer and added tokens of a tokenizer file.

    Covers the kind of file that normalises to NFC and lower case, drops white
    space, splits by one pattern and marks the end of each word by a suffix.
    """

    def __init__(self, config: dict):
        model = config["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = _byte_symbols()
        self.inner = [vocabulary.get(symbols[b], -1) for b in range(256)]
        self.last = [vocabulary.get(symbols[b] + suffix, -1) for b in range(256)]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks: dict[int, int] = {}
        self.merged = [vocabulary[left + right] for left, right in merges]
        for rank, (left, right) in enumerate(merges):
            self.ranks[pair_key(vocabulary[left], vocabulary[right])] = rank
        parts = config["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in parts if p["type"] == "Split")).findall
        special = [token["content"] for token in config["added_tokens"]]
        self.special = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or "(?!)")
        self.by_word = Memo(self.count_word)
        self.by_segment = Memo(self.count_segment)

    def count_word(self, word: str) -> int:
        """Tokens of one pre-token."""
        data = word.encode()
        found = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        found = [s for s in found if s >= 0]
        return len(found) - merge_pairs(found, self.ranks, self.merged)

    def count_segment(self, segment: str) -> int:
        """Tokens of a stretch without spaces; added tokens inside count one each."""
        if segment.isalpha() and segment.isascii():
            return self.count_word(segment.lower())
        plain = self.special.split(segment)
        # Each character lower-cases alone: a final capital sigma becomes the ordinary small one.
        lowered = (unicodedata.normalize("NFC", part).replace("Σ", "σ").lower() for part in plain)
        return len(plain) - 1 + sum(self.by_word[w] for part in lowered for w in self.words(part))

    def count(self, text: str) -> int:
        return sum(map(self.by_segment.__getitem__, text.replace("\n", " ").split(" ")))


def count_column(spark: SparkSession, text: Column, tokenizer: dict) -> Column:
    """Number of tokens (``bigint``) of a text column; 0 for null."""
    shipped, key = spark.sparkContext.broadcast(tokenizer), uuid.uuid4().hex

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = once_per_worker(key, lambda: WordCounter(shipped.value))
        return pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return count.asNondeterministic()(text)
