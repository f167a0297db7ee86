"""SentencePiece encoding and decoding of whole texts in numpy.

Texts are cut where no piece of the vocabulary can reach across (before a
run of spaces, and around line breaks).  Each distinct unit is encoded once
per worker by vectorised merge rounds and then looked up; decoding gathers
the bytes of all pieces in one indexed copy.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiweek.llm.common import bounded_slices, cached_model
from epiweek.llm.pair_merging import PairTable, merge_all
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MAX_CACHED_UNITS = 150_000

codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """Tables of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        model.ParseFromString(data)
        spec, pieces = model.normalizer_spec, model.pieces
        if (model.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces
                or not spec.add_dummy_prefix or {p.type for p in pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only byte-pair models that keep the text as it is are supported")
        self.bos, self.eos = (next(i for i, p in enumerate(pieces) if p.piece == x) for x in ("<s>", "</s>"))
        self.size = len(pieces)
        self.byte_ids = np.zeros(256, np.int64)
        ids, chars = {}, set()
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
            elif p.type == NORMAL:
                ids[p.piece] = i
                chars.update(p.piece)
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that span several words are not supported")
        breaks = "\n" if "\n" not in chars else ""
        self.units = re.compile(f"{SPACE}+[^{SPACE}{breaks}]*|[^{SPACE}{breaks}]+|{breaks or '(?!)'}+")

        # A character without a piece of its own is symbol size + code point.
        symbol = lambda s: ids.get(s, self.size + ord(s) if len(s) == 1 else None)
        ranks = {s: r for r, s in enumerate(sorted({pieces[i].score for i in ids.values()}, reverse=True))}
        rows = [(a, b, ranks[pieces[i].score], i) for p, i in ids.items() for k in range(1, len(p))
                if (a := symbol(p[:k])) is not None and (b := symbol(p[k:])) is not None]
        self.pairs = PairTable(*np.array(rows, np.int64).reshape(-1, 4).T, n_symbols=self.size + 0x110000)
        self.char_symbols = self.size + np.arange(0x110000)
        for p, i in ids.items():
            if len(p) == 1:
                self.char_symbols[ord(p)] = i
        self.cache: dict[str, bytes] = {}

        raw = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else " ⁇ ".encode() if p.type == UNKNOWN
               else b"" if p.type == CONTROL else p.piece.replace(SPACE, " ").encode() for p in pieces]
        self.opens_word = [p.type == NORMAL and p.piece.startswith(SPACE) for p in pieces]
        self.silent = {i for i, p in enumerate(pieces) if p.type == CONTROL}
        self.piece_sizes = np.array([len(x) for x in raw])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(raw), np.uint8)

    def _learn(self, units: list[str]) -> None:
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, lengths = merge_all(self.char_symbols[chars], np.array([len(u) for u in units]), self.pairs)
        encoded = symbols.astype("<u4").tobytes()
        ends = np.cumsum(lengths)
        odd = np.add.reduceat(symbols >= self.size, ends - lengths) > 0
        for unit, end, n, fallback in zip(units, ends.tolist(), lengths.tolist(), odd.tolist(), strict=True):
            if fallback:
                ids = [x for s in symbols[end - n:end].tolist() for x in (
                    [s] if s < self.size else self.byte_ids[list(chr(s - self.size).encode("utf-8", "surrogatepass"))])]
                self.cache[unit] = np.array(ids, "<u4").tobytes()
            else:
                self.cache[unit] = encoded[4 * (end - n):4 * end]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, begin and end included, as little-endian
        unsigned 32-bit integers; a null text counts as empty."""
        cut = [self.units.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.cache) > MAX_CACHED_UNITS:
            self.cache.clear()
        if new := list(set().union(*cut).difference(self.cache)):
            self._learn(new)
        first, last = (np.array([x], "<u4").tobytes() for x in (self.bos, self.eos))
        find = self.cache.__getitem__
        return [first + b"".join(map(find, units)) + last for units in cut]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The texts that lists of ids stand for.  The space that encoding
        puts before the first word is taken away again."""
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
        sizes = self.piece_sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.piece_starts[ids] - (ends - sizes), sizes)
        flat = self.piece_bytes[shift + np.arange(len(shift))].tobytes()
        counts = np.cumsum([len(x) // 4 for x in encoded])
        stops = np.r_[0, ends][counts].tolist()
        out, start = [], 0
        position = 0
        for own, stop in zip(encoded, stops, strict=True):
            end = position + len(own) // 4
            while position < end and int(ids[position]) in self.silent:
                position += 1
            added = position < end and self.opens_word[ids[position]]
            out.append(flat[start + added:stop].decode("utf-8", "replace_each_byte"))
            start, position = stop, end
        return out


def encode_and_decode(text: Column, model_file: str) -> Column:
    """Encode ``text`` and decode the ids again.

    Returns a struct: ``ids`` (binary, little-endian unsigned 32-bit, with
    begin and end ids) and ``decoded`` (the text that the ids give back).  A
    null or empty text has just the begin and end ids and decodes to "".
    """
    with open(model_file, "rb") as f:
        data = f.read()

    @F.pandas_udf("ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = cached_model("pieces", data, PieceModel)
        for batch in batches:
            texts, ids, decoded = batch.tolist(), [], []
            for a, b in bounded_slices(texts):
                ids += model.encode(texts[a:b])
                decoded += model.decode(ids[a:b])
            yield pd.DataFrame({"ids": ids, "decoded": decoded})

    return run(text)


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids`` (as :func:`encode_and_decode`) and
    ``exact``: whether the ids give back the text (a null one: "").

    Rows go through in small pieces, so ids never pile up in a worker."""
    with open(model_file, "rb") as f:
        data = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = cached_model("pieces", data, PieceModel)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts, ids, exact = part.column(text_col).to_pylist(), [], []
                for a, b in bounded_slices(texts):
                    new = model.encode(texts[a:b])
                    exact += [d == (t or "") for d, t in zip(model.decode(new), texts[a:b], strict=True)]
                    ids += new
                found = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, "n_tokens", "ids", "exact"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("exact", T.BooleanType())])
    return docs.mapInArrow(run, schema)


def digests(text: Column, model_file: str) -> Column:
    """As :func:`encode_and_decode`, reduced in the workers to the number of
    ids and the SHA-256 of the ids and of the decoded text."""
    with open(model_file, "rb") as f:
        data = f.read()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = cached_model("pieces", data, PieceModel)
        for batch in batches:
            texts, rows = batch.tolist(), []
            for a, b in bounded_slices(texts):
                ids = model.encode(texts[a:b])
                rows += [(len(i) // 4, hashlib.sha256(i).hexdigest(), hashlib.sha256(d.encode()).hexdigest())
                         for i, d in zip(ids, model.decode(ids), strict=True)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(text)


def piece_digests(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and round-trip digests of every document."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    found = digests(F.col("text"), model_file or default_model("piece_bpe_32k.model"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def default_model(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)
