"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Each word of a document, with the white space around it, is a window; a window
that compresses better with the toxic dictionary by at least a calibrated number
of bytes counts as a hit. The share of hits gives the score.

Most words of a toxic text are ordinary ones. The toxic dictionary is therefore
trained on the parts of words that toxic texts hold far more often than others, and
the ordinary one on whole texts and, once more, on ordinary words that resemble
those parts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge.llm.text import ASCII_LOWER, labelled_sample, one_per_id, with_text_columns

MAX_LABELLED_ROWS = 12_000
MAX_LEARNED_CHARS = 32_000
MATCH = 5  # shortest match that the compressor is told to use
PART_BYTES = range(6, 11)
MIN_TEXTS, MIN_TEXT_SHARE, MIN_RATIO = 6, 0.003, 40
EDGE = b".,;:!?\"'()"
PAD = bytes(12)  # matches cannot start within the last bytes of an input
CACHED_WINDOWS = 400_000


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text without surrounding punctuation."""
    return [w.strip(EDGE) for w in text.translate(ASCII_LOWER).split()]


def parts(word: bytes) -> Iterator[tuple[int, bytes]]:
    """All byte sequences of a word with a space on either side, with their places."""
    window = b" " + word + b" "
    for size in PART_BYTES:
        for at in range(len(window) - size + 1):
            yield at, window[at:at + size]


def typical_parts(toxic: list[set[bytes]], ordinary: Counter, n_ordinary: int) -> set[bytes]:
    """Byte sequences whose share among toxic texts is ``MIN_RATIO`` times that among others.

    ``toxic`` has the words of each text, ``ordinary`` the number of other texts per word.
    """
    held = Counter()
    for words in toxic:
        held.update({part for word in words for _, part in parts(word)})
    often = {part: n for part, n in held.items() if n >= max(MIN_TEXTS, MIN_TEXT_SHARE * len(toxic))}
    elsewhere = Counter()
    for word, n in ordinary.items():
        for part in {part for _, part in parts(word)} & often.keys():
            elsewhere[part] += n
    return {part for part, n in often.items()
            if n / len(toxic) >= MIN_RATIO * (elsewhere[part] + 0.5) / max(1, n_ordinary)}


def typical_stretches(word: bytes, typical: set[bytes]) -> list[bytes]:
    """The stretches of a word that typical parts cover."""
    window, covered = b" " + word + b" ", set()
    for at, part in parts(word):
        if part in typical:
            covered.update(range(at, at + len(part)))
    kept = bytes(c if i in covered else 10 for i, c in enumerate(window))
    return [stretch for stretch in kept.split(b"\n") if stretch]


def trained(samples: list[bytes], size: int, stretch: int, shared: int) -> bytes:
    """A dictionary of at most ``size`` bytes, trained by zstandard; few samples are repeated.

    It is put together from stretches of the given length, chosen by how many byte
    sequences of length ``shared`` they have in common with many samples.
    """
    samples = samples * -(-2000 // len(samples))
    return zstandard.train_dictionary(size, samples, k=stretch, d=shared).as_bytes()


@dataclass
class CompressionModel:
    """Both dictionaries, the byte margin of a hit and the calibrated share of hits."""

    toxic: bytes
    ordinary: bytes
    margin: int = 1
    share: float = 0.001
    slope: float = 1.0

    def __post_init__(self):
        self._gains: dict[bytes, int] = {}
        self._compressors = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def gain(self, window: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one."""
        known = self._gains.get(window)
        if known is not None:
            return known
        if self._compressors is None:
            params = zstandard.ZstdCompressionParameters(
                window_log=16, hash_log=15, chain_log=14, min_match=MATCH, strategy=zstandard.STRATEGY_DFAST,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            self._compressors = []
            for content in (self.ordinary, self.toxic):
                dictionary = zstandard.ZstdCompressionDict(content)
                dictionary.precompute_compress(compression_params=params)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params))
        padded = b" " + window + b" " + PAD
        plain, toxic = (len(c.compress(padded)) for c in self._compressors)
        if len(self._gains) >= CACHED_WINDOWS:
            self._gains.clear()
        self._gains[window] = plain - toxic
        return plain - toxic

    def gains(self, text: bytes) -> np.ndarray:
        found = [self.gain(w) for w in words_of(text)] if self.toxic else []
        return np.array(found or [0], np.int32)

    def score(self, text: bytes) -> float:
        """Between 0 and 1; one half at the calibrated share of hits. No words: 0 hits."""
        hits = float((self.gains(text) >= self.margin).mean())
        distance = np.log((hits + 1e-5) / (self.share + 1e-5))
        return float(1 / (1 + np.exp(-self.slope * np.clip(distance, -20, 20))))


def fit_compression_model(texts: list[bytes], toxic: np.ndarray, toxic_size: int = 4096,
                          ordinary_size: int = 16384) -> CompressionModel:
    """Train both dictionaries and calibrate margin and share of hits.

    Texts repeated word for word count once, as toxic if any copy is. A third of the
    texts, drawn by their checksum, calibrate only, so that thresholds don't rest on
    texts that the dictionaries were built from. The order of the texts does not
    matter. Without toxic texts that have something in common, or without ordinary
    ones, nothing is ever scored above one half.
    """
    distinct: dict[bytes, bool] = {}
    for text, y in zip(texts, toxic):
        distinct[text] = distinct.get(text, False) or bool(y)
    ordered = sorted((zlib.crc32(text), text, y) for text, y in distinct.items())
    learned = [(set(words_of(text)), y) for draw, text, y in ordered if draw % 3]
    bags = {kind: [words for words, y in learned if y == kind] for kind in (True, False)}
    ordinary = Counter()
    for words in bags[False]:
        ordinary.update(words)
    typical = typical_parts(bags[True], ordinary, len(bags[False])) if bags[True] else set()
    stretches = {word: typical_stretches(word, typical) for word in sorted(set().union(*bags[True]))}
    samples = [b"".join(s for word in sorted(words) for s in stretches[word]) for words in bags[True]]
    samples = [s for s in samples if s]
    held = [(text, y) for draw, text, y in ordered if draw % 3 == 0]
    y = np.array([label for _, label in held], bool)
    if not samples or not ordinary or not y.any() or y.all():
        return CompressionModel(b"", b"", share=1.0)
    cores = {s[i:i + MATCH] for s in samples for i in range(len(s) - MATCH + 1)}
    resembling = []
    for word, n in sorted(ordinary.items()):
        window = b" " + word + b" "
        if any(window[i:i + MATCH] in cores for i in range(len(window) - MATCH + 1)):
            resembling += [window] * n
    plain = [b" ".join(sorted(words)) for words in bags[False] if words]
    model = CompressionModel(trained(samples, toxic_size, 24, 6), trained(resembling + plain, ordinary_size, 16, 8))

    gains, best = [model.gains(text) for text, _ in held], -1.0
    for margin in range(1, 9):
        shares = np.array([(g >= margin).mean() for g in gains])
        cuts = np.unique(shares)
        cuts = cuts[:: max(1, len(cuts) // 200)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            hit = shares >= high
            # Ordinary texts are many; one wrongly marked weighs twice as much as one missed.
            worth = hit[y].mean() + 2 * (~hit)[~y].mean()
            if worth > best + 1e-9:
                best, model.margin, model.share = worth, margin, float(np.sqrt((low + 1e-5) * (high + 1e-5)))
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, keep: Column | None = None,
                       max_rows: int = MAX_LABELLED_ROWS) -> CompressionModel:
    """Fit on at most ``max_rows`` labelled documents (``labels.toxic``).

    Only texts of up to ``MAX_LEARNED_CHARS`` characters are learned from, which
    bounds what the driver holds; scoring reads every text whole.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, keep)
    rows = one_per_id(sample.where(F.length("text").between(1, MAX_LEARNED_CHARS)), "text", "label")
    texts, toxic = [], []
    for row in rows.toLocalIterator():
        texts.append(row["text"].encode())
        toxic.append(row["label"] > 0.5)
    return fit_compression_model(texts, np.array(toxic, bool))


def score_toxicity(docs: DataFrame, model: CompressionModel, text: Column | None = None,
                   score_col: str = "score") -> DataFrame:
    """Add the toxicity score of the whole text; null and empty texts have no hits."""
    schema = T.StructType([T.StructField(score_col, T.DoubleType())])
    return with_text_columns(docs, F.col("text") if text is None else text, schema,
                             lambda texts: [np.array([model.score(t) for t in texts], float)])
