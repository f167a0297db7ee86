"""Token counts of whole texts under a word-level byte-pair vocabulary.

Every text is cut at white space.  The distinct chunks of a batch go through
normalisation and the vocabulary's split pattern, and the resulting
pre-tokens are merged together as ragged numpy arrays; what survives is
counted.  Counts of chunks are kept per worker, since most words repeat.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import bounded_slices, cached_model
from epiweek.llm.pair_merging import PairTable, merge_all
from epiweek.llm.sentence_pieces import MAX_CACHED_UNITS, default_model
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

# str.split() also cuts at these four, which are not white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"
CHUNKS = re.compile("[^\t\n\x0b\x0c\r \x85\xa0  -     　]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else one from U+0100 upwards."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordCounter:
    """Counts tokens as the vocabulary file describes them: NFC, lower case,
    a split pattern, byte-level letters and a word-end suffix."""

    def __init__(self, data: bytes):
        import regex

        spec = json.loads(data)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not split["invert"] or model["type"] != "BPE":
            raise ValueError("only lower-casing word-level byte-pair vocabularies are supported")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        rows = [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])]
        self.pairs = PairTable(*np.array(rows, np.int64).reshape(-1, 4).T, n_symbols=len(vocab))
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + end] for c in letters])
        self.cache: dict[str, int] = {}

    def _learn(self, chunks: list[str]) -> None:
        # Lower-casing goes letter by letter: no special form of a last sigma.
        lower = [unicodedata.normalize("NFC", c).replace("Σ", "σ").lower() for c in chunks]
        tokens = [self.words.findall(c) for c in lower]
        flat = [t.encode("utf-8", "surrogatepass") for ts in tokens for t in ts]
        sizes = np.array([len(t) for t in flat], np.int64)
        codes = np.frombuffer(b"".join(flat), np.uint8)
        symbols = self.inner[codes]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[codes[last]]
        _, left = merge_all(symbols, sizes, self.pairs)
        total = np.r_[0, np.cumsum(left)]
        stops = np.r_[0, np.cumsum([len(ts) for ts in tokens])]
        self.cache.update(zip(chunks, np.diff(total[stops]).tolist(), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; none for a null or empty text.  Special
        strings inside a text count as one token each."""
        cut, extra = [], []
        for t in texts:
            n = 0
            if t and "<" in t and (n := len(self.special.findall(t))):
                t = self.special.sub(" ", t)
            extra.append(n)
            cut.append([] if not t else CHUNKS.findall(t) if any(c in t for c in SEPARATORS) else t.split())
        if len(self.cache) > MAX_CACHED_UNITS:
            self.cache.clear()
        if new := list(set().union(*cut).difference(self.cache)):
            self._learn(new)
        find = self.cache.__getitem__
        return [n + sum(map(find, chunks)) for n, chunks in zip(extra, cut, strict=True)]


def count_tokens(text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of ``text`` (0 for null or empty)."""
    with open(vocabulary_file, "rb") as f:
        data = f.read()

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = cached_model("words", data, WordCounter)
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([n for a, b in bounded_slices(texts) for n in counter.count(texts[a:b])], dtype="int64")

    return run(text)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than
    ``limit`` tokens."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    tokens = count_tokens(F.col("text"), vocabulary_file or default_model("word_bpe_49k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
