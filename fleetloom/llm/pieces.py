"""SentencePiece encoding that knows where in the text each piece stands."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.segment_cache import SegmentCache
from fleetloom.llm.textarrays import text_slices
from fleetloom.session import read_table

_SPACE = "▁"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and raw bytes of each field of a protocol buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value, at

    at = 0
    while at < len(message):
        begin = at
        tag, at = number(at)
        if tag & 7 == 0:
            value, at = number(at)
        else:
            size, at = number(at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value, message[begin:at]


class CharacterMap:
    """The compiled map of a model: a double-array trie of prefixes, and their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]``, and what replaces it."""
        if not self.units:
            return None
        found, unit = None, self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units) or (unit := self.units[node]) & 0x800000FF != text[end]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start : self.texts.index(b"\0", start)]
        return found


class PieceEncoder:
    """A model's encoder with spans: normalise by longest prefix, keep the alignment, encode, project."""

    def __init__(self, model: bytes):
        spec = {n: v for n, v, _ in _fields(next((v for n, v, _ in _fields(model) if n == 3), b""))}
        self.map, self.prefix, self.trim = CharacterMap(spec.get(2, b"")), spec.get(3, 1), spec.get(4, 1)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same pieces without normalisation, for text that is normalised already.
        plain = b"".join(raw for n, _, raw in _fields(model) if n != 3) + bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=plain)
        pieces = [self.plain.id_to_piece(i) for i in range(self.plain.get_piece_size())]
        self.sizes = np.array([1 if self.plain.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        # Source bytes of a piece when only spaces were replaced.
        self.source_sizes = self.sizes - 2 * np.array([p.count(_SPACE) for p in pieces])
        self.simple = not self.map.units and self.prefix and not self.trim
        self.cache = SegmentCache(lambda parts: self.library.encode(parts, num_threads=1), drop_space=True)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes (and the end) the source byte it comes from."""
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size, new = self.map.longest(text, at) or (0, b"")
            if not size:
                size = 1
                while at + size < len(text) and text[at + size] & 0xC0 == 0x80:
                    size += 1
                new = text[at : at + size]
            for byte in new:
                if not (self.trim and byte == 32 and (not out or out[-1] == 32)):
                    out.append(byte)
                    source.append(at)
            at += size
        while self.trim and out and out[-1] == 32:
            at = source.pop()
            out.pop()
        source.append(at)
        if self.prefix and out:
            out.insert(0, 32)
            source.insert(0, source[0])
        marked = out.replace(b" ", _SPACE.encode())
        widths = np.where(np.frombuffer(bytes(out), np.uint8) == 32, 3, 1)
        return bytes(marked), np.append(np.repeat(source[:-1], widths), source[-1])

    def encode_one(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text, and first and last-but-one byte of each in the text."""
        marked, source = self.normalise(text)
        ids = np.array(self.plain.encode(marked.decode()), np.int32)
        sizes = self.sizes[ids]
        if (ids == self.plain.unk_id()).any():  # an unknown piece is as long as the text between its neighbours
            pieces = self.plain.encode(marked.decode(), out_type="immutable_proto").pieces
            sizes = np.array([len(p.surface.encode()) for p in pieces])
        ends = np.cumsum(sizes)
        return ids, source[ends - sizes].astype(np.int32), source[ends].astype(np.int32)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, starts and ends of all texts of a slice, and where each text's ids begin (and the end)."""
        if self.simple and _SPACE.encode() not in data.tobytes():
            ids, at = self.cache(data, offsets)
            sizes = self.source_sizes[ids]
            sizes[at[:-1][np.diff(at) > 0]] -= 1  # the space put before each text has no source
            ends = np.cumsum(sizes) - np.repeat(offsets[:-1], np.diff(at))
            return ids, (ends - sizes).astype(np.int32), ends.astype(np.int32), at
        raw = data.tobytes()
        found = [self.encode_one(raw[a:b]) for a, b in zip(offsets, offsets[1:])]
        return *(np.concatenate(c) for c in zip(*found)), np.cumsum([0, *(len(f[0]) for f in found)])


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            ids, starts, ends, at = encoder(data, offsets)
            texts = encoder.library.decode([ids[a:b].tolist() for a, b in zip(at, at[1:])], num_threads=1)
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x, pa.int32())) for x in (ids, starts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *lists, pa.array(texts, pa.string())], ["doc_id", "ids", "starts", "ends", "decoded"])


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts with a SentencePiece BPE ``model``, and decode them again.

    Returns one row per input row: ``doc_id`` (as given; null and repeated ids too), ``ids``,
    ``starts`` and ``ends`` (the UTF-8 bytes ``[start, end)`` of the text as given that each
    piece covers; bytes of a split character have one each) and ``decoded``. A null or empty
    text has no pieces. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(lambda b: _encode(b, model), schema)


def read_model(path: str | None = None) -> bytes:
    """A model's file; by default the one of 32,000 pieces in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_digests(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's pieces, and digest of the text they decode to."""
    encoded = encode_pieces(read_table(spark, base_dir, "documents"), read_model(model_path))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
