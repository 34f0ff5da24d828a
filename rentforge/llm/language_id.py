"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text byte by byte in both directions and gives every
position a distribution over the known languages; a document's probabilities
are the mean over its positions. It is trained in numpy by backpropagation
through time. Texts are read in stretches of a fixed number of bytes, so cost and
memory grow in proportion to their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge.llm.text import ROWS_AT_ONCE as TEXTS_AT_ONCE
from rentforge.llm.text import one_per_id, unused, utf8_list

STRETCH = 64
HIDDEN = 8
ROWS_AT_ONCE = 4096
MAX_DOCUMENTS = 8_000
ASCII_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))


def sigmoid(z: np.ndarray) -> np.ndarray:
    """In place: 1 / (1 + exp(-z))."""
    z *= 0.5
    np.tanh(z, out=z)
    z *= 0.5
    z += 0.5
    return z


def run_direction(w: dict[str, np.ndarray], steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (time, row, unit) of one direction over bytes (time, row)."""
    n = w["u"].shape[0]
    gates_in, state_in = np.ascontiguousarray(w["u"][:, :2 * n]), np.ascontiguousarray(w["u"][:, 2 * n:])
    h = np.zeros((steps.shape[1], n), np.float32)
    out = np.empty((*steps.shape, n), np.float32)
    for t, byte in enumerate(steps):
        x = w["e"].take(byte, axis=0)
        g = h @ gates_in
        g += x[:, :2 * n]
        sigmoid(g)
        update, reset = g[:, :n], g[:, n:]
        c = (h * reset) @ state_in
        c += x[:, 2 * n:]
        np.tanh(c, out=c)
        if trace is not None:
            trace.append((h, update, reset, c))
        h = h + update * (c - h)
        out[t] = h
    return out


def back_direction(w: dict[str, np.ndarray], steps: np.ndarray, trace: list,
                   d_out: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of one direction from those of its hidden states."""
    n = w["u"].shape[0]
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    dh = np.zeros_like(d_out[0])
    for t in range(len(steps) - 1, -1, -1):
        h, update, reset, c = trace[t]
        dh = dh + d_out[t]
        dc = dh * update * (1 - c * c)
        du = dh * (c - h) * update * (1 - update)
        dhr = dc @ w["u"][:, 2 * n:].T
        dr = dhr * h * reset * (1 - reset)
        dz = np.concatenate([du, dr, dc], axis=1)
        np.add.at(grad["e"], steps[t], dz)
        grad["u"][:, :2 * n] += h.T @ dz[:, :2 * n]
        grad["u"][:, 2 * n:] += (h * reset).T @ dc
        dh = dh * (1 - update) + dhr * reset + dz[:, :2 * n] @ w["u"][:, :2 * n].T
    return grad


def softmax(z: np.ndarray) -> np.ndarray:
    """In place over the last axis."""
    z -= z.max(axis=-1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=-1, keepdims=True)
    return z


@dataclass
class ByteTagger:
    """Weights of both directions and of the output layer, and the languages in order."""

    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    out: np.ndarray

    def positions(self, steps: np.ndarray) -> np.ndarray:
        """Language probabilities (time, row, language) at every byte."""
        n = self.out.shape[0] // 2
        z = run_direction(self.forward, steps) @ self.out[:n]
        z += run_direction(self.backward, steps[::-1])[::-1] @ self.out[n:]
        return softmax(z)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over the bytes of each text; even ones for empty texts."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), rows)
        total = np.zeros((len(texts), len(self.languages)))
        data = np.frombuffer(b"".join(t.ljust(int(r) * STRETCH, b"\0") for t, r in zip(texts, rows)), np.uint8)
        data = data.reshape(-1, STRETCH)
        for at in range(0, len(data), ROWS_AT_ONCE):
            part = data[at:at + ROWS_AT_ONCE]
            p = self.positions(np.ascontiguousarray(part.T))
            p *= (part.T != 0)[:, :, None]
            sums = p.sum(axis=0)
            who = owner[at:at + ROWS_AT_ONCE]
            first = np.flatnonzero(np.diff(who, prepend=-1))
            total[who[first]] += np.add.reduceat(sums, first, axis=0)
        weight = total.sum(axis=1, keepdims=True)
        return np.where(weight > 0, total / np.maximum(weight, 1e-9), 1 / max(1, len(self.languages)))


def fit_tagger(stretches: np.ndarray, labels: list[str], steps: int = 260, batch: int = 192,
               rate: float = 0.02, seed: int = 3) -> ByteTagger:
    """Train on rows of STRETCH bytes by Adam on the mean loss over positions."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    normal = lambda *shape, by: (rng.normal(size=shape) * by).astype(np.float32)
    side = lambda: {"e": normal(256, 3 * HIDDEN, by=0.3), "u": normal(HIDDEN, 3 * HIDDEN, by=HIDDEN**-0.5)}
    model = ByteTagger(languages, side(), side(), normal(2 * HIDDEN, len(languages), by=0.3))
    weights = [model.forward["e"], model.forward["u"], model.backward["e"], model.backward["u"], model.out]
    means, squares = [np.zeros_like(v) for v in weights], [np.zeros_like(v) for v in weights]
    by_language = [np.flatnonzero(y == k) for k in range(len(languages))]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        rows = np.concatenate([rng.choice(own, batch // len(languages) + 1) for own in by_language])
        x, target = np.ascontiguousarray(stretches[rows].T), y[rows]
        traces: tuple[list, list] = ([], [])
        hf = run_direction(model.forward, x, traces[0])
        hb = run_direction(model.backward, x[::-1], traces[1])[::-1]
        h = np.concatenate([hf, hb], axis=2)
        d = softmax(h @ model.out)
        d[:, np.arange(len(rows)), target] -= 1
        d *= (x != 0)[:, :, None] / np.float32(max(1, (x != 0).sum()))
        d_out = h.reshape(-1, 2 * HIDDEN).T @ d.reshape(-1, len(languages))
        dh = d @ model.out.T
        gf = back_direction(model.forward, x, traces[0], dh[:, :, :HIDDEN])
        gb = back_direction(model.backward, x[::-1], traces[1], dh[::-1, :, HIDDEN:])
        now = rate * min(1.0, 3 * (1 - step / (steps + 1)))
        for v, g, m, s in zip(weights, [gf["e"], gf["u"], gb["e"], gb["u"], d_out], means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language_model(docs: DataFrame, keep: Column | None = None, max_rows: int = MAX_DOCUMENTS,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteTagger:
    """Train on at most ``max_rows`` documents with a language, chosen by the hash of their ids.

    Each gives a few stretches from its start, middle and end. The order in which the
    table is stored does not matter; of rows with equal ids, one is learned from.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    if keep is not None:
        known = known.where(keep)
    ids = known.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_rows).distinct()
    stretches = F.array_distinct(F.array(*(
        F.substring(F.col(text_col), F.greatest(F.lit(1), (F.length(text_col) * at).cast("int")), STRETCH)
        for at in (F.lit(0.0), F.lit(0.45), F.lit(0.8)))))
    sample = known.join(F.broadcast(ids), id_col).select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("draw"), F.col(lang_col).alias("lang"),
        stretches.alias("pieces"))
    rows = one_per_id(sample, "lang", "pieces").toPandas().explode("pieces")
    if rows.empty:
        return ByteTagger([], {}, {}, np.zeros((2 * HIDDEN, 0), np.float32))
    data = b"".join(p.encode()[:STRETCH].ljust(STRETCH, b"\0") for p in rows["pieces"])
    return fit_tagger(np.frombuffer(data, np.uint8).reshape(-1, STRETCH), rows["lang"].tolist())


def has_letter(text: bytes) -> bool:
    if len(text.translate(None, ASCII_LETTERS)) < len(text):
        return True
    return any(c.isalpha() for c in text.decode(errors="replace"))


def identify_language(docs: DataFrame, model: ByteTagger, text: Column | None = None,
                      lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the likeliest language of the whole text and its probability.

    Null texts, texts without a letter and a model without languages give ``und``
    with score 0. Existing columns of the same names are replaced.
    """
    schema = T.StructType([T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())])

    def judge(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lettered = np.array([has_letter(t) for t in texts], bool) & bool(model.languages)
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        if lettered.any():
            p = model.documents([t for t, ok in zip(texts, lettered) if ok])
            names[lettered] = np.array(model.languages, object)[p.argmax(axis=1)]
            scores[lettered] = p.max(axis=1)
        return names, scores

    def evaluate(texts: pa.Array) -> pa.Array:
        blocks = [judge(utf8_list(texts.slice(at, TEXTS_AT_ONCE))) for at in range(0, max(1, len(texts)), TEXTS_AT_ONCE)]
        names, scores = (np.concatenate(column) for column in zip(*blocks))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                          names=[lang_col, score_col])

    udf = F.arrow_udf(evaluate, schema).asNondeterministic()
    found = unused(docs, "_language")
    return docs.withColumn(found, udf(F.col("text") if text is None else text)).withColumns(
        {c: F.col(found)[c] for c in (lang_col, score_col)}).drop(found)
