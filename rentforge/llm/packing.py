"""Packing documents into training sequences by order-preserving dynamic programming.

Documents are laid end to end as token ids, in the order of the table. Windows
are cut where a document or a sentence ends, so that padding plus penalties for
cutting documents is least. Padding is linear in a window's length, so the best
earlier cut is a sliding minimum, kept in a monotone queue: each possible cut
costs constant time. Windows whose length is a power of two need no padding and
are tried besides.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rentforge.llm.text import utf8_texts

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SENTENCE_ENDS = (b".", b"!", b"?", b"\n")
TOKENS_AT_ONCE = 1 << 20


class ByteTokenizer:
    """Byte-level BPE from a rank file and the added tokens of the ``.json`` file beside it.

    A text that spells an added token, such as an end-of-text mark, gets that token's one id.
    """

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as file:
            tokens = json.load(file)["added_tokens"]
        if any(token[rule] for token in tokens for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        added = {token["content"]: token["id"] for token in tokens}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.added = set(added)
        self.ends_sentence = np.zeros(self.encoding.n_vocab, bool)
        self.ends_sentence[[r for token, r in ranks.items() if token.endswith(SENTENCE_ENDS)]] = True

    def ids(self, text: str) -> bytes:
        """Token ids as unsigned 32-bit numbers in the machine's (little-endian) order."""
        return array("I", self.encoding.encode(text, allowed_special=self.added)).tobytes()


@dataclass(frozen=True)
class PackingCosts:
    """Costs in tokens of padding: a cut inside a document at a sentence end, a cut
    inside a sentence, and every further window."""

    sentence_cut: float = 4.0
    word_cut: float = 24.0
    window: float = 16.0


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, width: int,
                  costs: PackingCosts) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, ascending from 0, and the penalty of each.

    Sentence ends count once per ``width / 64`` tokens. Where none is near, and in
    the last window, places inside a sentence are offered too.
    """
    n, step = len(ids), max(1, width // 64)
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    sentences = sentences[np.diff(sentences // step, append=-1) != 0]
    allowed = np.zeros(n + 1, bool)
    allowed[0] = allowed[doc_ends] = allowed[sentences] = True
    near = np.flatnonzero(allowed)
    room = np.maximum(np.diff(near) - 1, 0) // (2 * step)
    nth = np.arange(room.sum()) - np.repeat(room.cumsum() - room, room) + 1
    allowed[np.repeat(near[:-1], room) + 2 * step * nth] = True
    allowed[max(0, n - width):] = True
    penalty = np.full(n + 1, costs.word_cut, np.float32)
    penalty[sentences] = costs.sentence_cut
    penalty[doc_ends] = 0.0
    cuts = np.flatnonzero(allowed)
    return cuts, penalty[cuts]


def best_cuts(cuts: np.ndarray, penalty: np.ndarray, width: int, window_cost: float) -> np.ndarray:
    """The cheapest chain of cuts from the first to the last position.

    cost(j) = penalty(j) + window_cost + min over i of cost(i) + padding(j - i),
    where j - i is at most ``width`` and padding is width - (j - i), or nothing
    at a power of two. Consecutive positions must be at most ``width`` apart.
    """
    where = np.full(int(cuts[-1]) + 1, -1, np.int64)
    where[cuts] = np.arange(len(cuts))
    exact_to, exact_from = [], []
    size = 1 << max(0, width.bit_length() - 5)  # shorter windows cost more than they save
    while size < width:  # a full window has no padding anyway
        reach = np.flatnonzero(cuts >= size)
        start = where[cuts[reach] - size]
        exact_to.append(reach[start >= 0])
        exact_from.append(start[start >= 0])
        size *= 2
    to, start = np.concatenate(exact_to or [[]]).astype(int), np.concatenate(exact_from or [[]]).astype(int)
    order = np.argsort(to, kind="stable")
    start = start[order].tolist()
    first = np.searchsorted(to[order], np.arange(len(cuts) + 1)).tolist()

    position, extra = cuts.tolist(), (penalty + window_cost).tolist()
    cost, came = [0.0] * len(position), [0] * len(position)
    queue: deque[tuple[float, int, int]] = deque([(0.0, position[0], 0)])
    for j in range(1, len(position)):
        at = position[j]
        while queue[0][1] < at - width:
            queue.popleft()
        least, _, i = queue[0]
        least += width - at
        for k in start[first[j]:first[j + 1]]:
            if cost[k] < least:
                least, i = cost[k], k
        cost[j] = least = least + extra[j]
        came[j] = i
        key = least + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, j))
    chain, j = [], len(position) - 1
    while j:
        chain.append(position[j])
        j = came[j]
    return np.array(chain[::-1], np.int64)


@dataclass
class _Waiting:
    """Documents that wait to be packed together."""

    ids: list[bytes] = field(default_factory=list)
    keys: list[pa.Array] = field(default_factory=list)
    tokens: int = 0


def pack_documents(docs: DataFrame, rank_file: str | None = None, width: int = 1024, end_id: int = 0,
                   costs: PackingCosts = PackingCosts(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``width`` tokens.

    ``rank_file`` is a byte-level BPE rank file, by default ``byte_bpe_50k.tiktoken``
    in the folder that TOKENIZER_DIR names; every executor must hold it and the
    ``.json`` file of the same name. Returns a
    row per piece of a document: the id, ``start`` (tokens of the document before
    the piece), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token
    lies in one piece. Null and empty texts consist of ``end_id`` alone; rows that
    repeat an id are packed as documents of their own. Partitions are packed
    independently, about a million tokens at a time, which bounds memory.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([end_id], "<u4").tobytes()
    key_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, key_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(waiting: _Waiting, tokenizer: ByteTokenizer, sequence: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.fromiter(map(len, waiting.ids), np.int64, len(waiting.ids)) // 4
        data = b"".join(waiting.ids)
        ids = np.frombuffer(data, "<u4")
        ends = sizes.cumsum()
        cuts, penalty = possible_cuts(ids, ends, tokenizer.ends_sentence, width, costs)
        cuts = best_cuts(cuts, penalty, width, costs.window)
        stops = np.union1d(ends, cuts)
        starts = np.concatenate([[0], stops[:-1]])
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        window_start = np.concatenate([[0], cuts])[window]
        offsets = np.concatenate([starts, stops[-1:]]).astype(np.int64) * 4
        tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                                  [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        keys = pa.chunked_array(waiting.keys).combine_chunks()
        return pa.RecordBatch.from_arrays([
            keys.take(pa.array(doc)), pa.array(starts - (ends - sizes)[doc]), pa.array(stops - starts),
            tokens.cast(pa.binary()), pa.array(sizes[doc]), pa.array(sequence + window),
            pa.array(starts - window_start)], names=[f.name for f in schema]), sequence + len(cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(rank_file)
        waiting, sequence = _Waiting(), TaskContext.get().partitionId() << 40
        for batch in batches:
            first = 0
            for row, text in enumerate(utf8_texts(batch.column(1))):
                ids = tokenizer.ids(text.decode()) + end
                waiting.ids.append(ids)
                waiting.tokens += len(ids) // 4
                if waiting.tokens >= TOKENS_AT_ONCE:
                    waiting.keys.append(batch.column(0).slice(first, row + 1 - first))
                    out, sequence = pack(waiting, tokenizer, sequence)
                    yield out
                    waiting, first = _Waiting(), row + 1
            waiting.keys.append(batch.column(0).slice(first))
        if waiting.ids:
            yield pack(waiting, tokenizer, sequence)[0]

    return docs.select(id_col, text_col).mapInArrow(run, schema)
