"""Packing of tokenised documents into windows of several lengths, without padding."""

from __future__ import annotations

import json
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.session import read_table

#: Window lengths that documents are routed to, each half of the one before.
TIERS = 3
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1 << 20
#: Sequences of a training step.
STEP_SEQUENCES = 8
END_ID = 1

_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window long, step_id long"


@lru_cache(maxsize=1)
def byte_level_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON text. Its ids are also the ranks of its merges."""
    # Visible bytes stand for themselves in the vocabulary, the others for characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    spec = json.loads(tokenizer)
    special = {t["content"] for t in spec["added_tokens"]}
    if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})


def fill_windows(pieces: list[tuple[int, int, int]], window: int, last: bool, tiers: int = TIERS) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Fill windows with ``(document, start, length)``; return them, and what is left for later.

    Pieces of a whole window go first. Then each piece longer than half a window begins one, and its
    gap takes the longest pieces that fit, all of them shorter; what remains of the gap is cut from the
    shortest piece. Shorter pieces that no gap takes go to windows of half the length, and so on for
    ``tiers`` lengths; the shortest windows take all that is left. With ``last``, the rest goes to
    still shorter windows, so nothing is padded.
    """
    windows, by_size = [], []
    for doc, start, length in pieces:
        while length >= window:
            windows.append([(doc, start, window)])
            start, length = start + window, length - window
        if length:
            by_size.append((length, doc, start))
    by_size.sort()
    left = sum(p[0] for p in by_size)
    while left >= window and (tiers == 1 or by_size[-1][0] > window // 2):
        filled, gap = [], window
        while gap:
            fits = bisect_right(by_size, (gap, float("inf"), 0))
            length, doc, start = by_size.pop(fits - 1 if fits else 0)
            filled.append((doc, start, min(length, gap)))
            if length > gap:
                insort(by_size, (length - gap, doc, start + gap))
            gap -= min(length, gap)
        windows.append(filled)
        left -= window
    rest = [(doc, start, length) for length, doc, start in by_size]
    if rest and window > 1 and (last or left >= window):
        shorter, rest = fill_windows(rest, window // 2, last, max(1, tiers - 1))
        windows += shorter
    return windows, rest


def step_numbers(windows: list[list[tuple[int, int, int]]]) -> list[int]:
    """Steps of windows of one length and like attention cost in all: dealt to and fro by cost."""
    lengths = [sum(p[2] for p in w) for w in windows]
    steps, first = [0] * len(windows), 0
    for size in sorted(set(lengths), reverse=True):
        tier = sorted((i for i, n in enumerate(lengths) if n == size), key=lambda i: -sum(p[2] ** 2 for p in windows[i]))
        count = -(-len(tier) // STEP_SEQUENCES)
        for k, i in enumerate(tier):
            turn, at = divmod(k, count)
            steps[i] = first + (count - 1 - at if turn % 2 else at)
        first += count
    return steps


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int) -> Iterator[pa.RecordBatch]:
    encoding = byte_level_encoding(tokenizer)
    base = TaskContext.get().partitionId() << 32
    pool: dict[int, np.ndarray] = {}
    names: dict[int, pa.Scalar] = {}
    waiting: list[tuple[int, int, int]] = []
    held = sequence = step = number = 0

    def flush(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal waiting, held, sequence, step
        windows, waiting = fill_windows(waiting, window, last)
        steps = step_numbers(windows)
        docs, rows = [], []
        for filled, at in zip(windows, steps):
            offset, total = 0, sum(p[2] for p in filled)
            for doc, start, length in filled:
                docs.append(names[doc])
                rows.append((start, length, pool[doc][start : start + length].tobytes(), len(pool[doc]), base + sequence, offset, total, base + step + at))
                offset += length
            sequence += 1
        step += max(steps, default=-1) + 1
        kept = {p[0] for p in waiting}
        for doc in pool.keys() - kept:
            del pool[doc], names[doc]
        held = sum(p[2] for p in waiting)
        if rows:
            columns = [pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([pa.array([d.as_py() for d in docs], docs[0].type), *columns], ["doc_id", *(c.split()[0] for c in _SCHEMA.split(", "))])

    for batch in batches:
        for name, text in zip(batch.column(0), batch.column(1)):
            ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
            pool[number], names[number] = ids, name
            waiting.append((number, 0, len(ids)))
            number, held = number + 1, held + len(ids)
            if held >= POOL_TOKENS:
                yield from flush(False)
    yield from flush(True)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lay the tokens of all documents into windows of ``window`` (a power of two) or shorter.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Each document is its ids and
    an end id; a null or empty text is the end id alone. The text of an added token, such as
    ``<|endoftext|>``, is that token's id. Every partition packs its own
    documents, so nothing is shuffled. Documents go to windows of 2048, 1024 or 512 tokens by
    their length, short ones also fill the gaps of long windows, and what is left at the end
    goes to windows of 256, 128 and so on. All windows are full.

    Returns one row per piece: ``doc_id`` (as given; null and repeated ids too), ``start`` in
    the document, ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``window`` (its length) and ``step_id`` (sequences of one
    length that make a training step). Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(lambda b: _pack(b, tokenizer, window), f"doc_id {kind}, {_SCHEMA}")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, with a checksum of each piece."""
    packed = pack_documents(read_table(spark, base_dir, "documents"), read_tokenizer(tokenizer_path))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id")
