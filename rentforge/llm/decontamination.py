"""Benchmark decontamination with a distributed positional inverted index.

The training documents are indexed in segments of a few megabytes. A segment
holds every word of its documents with the ascending positions where it occurs.
A phrase is found by starting from the positions of its rarest word and keeping
those where each further word stands at its own offset. Segments are searched
independently: no postings are shuffled, and a word that a third of all
documents contain is spread over all segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentforge.llm.text import utf8_texts, written

SEGMENT_BYTES = 6 << 20
QUERY_WORDS = 500_000

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                   for b in range(256))


def index_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def index_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("words", T.BinaryType()),
        T.StructField("counts", T.BinaryType()), T.StructField("postings", T.BinaryType())])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional index of all words of all documents, one row per segment.

    ``ids`` and ``lengths`` (in words) list the documents, ``words`` the sorted
    vocabulary, a line each. ``postings`` holds 32-bit positions word after word,
    ``counts`` how many each has. Positions run through the segment with one left
    free after each document, so no phrase spans two. Null texts have no words.
    """
    schema = index_schema(docs.schema[id_col].dataType)

    def segment(ids: list[pa.Array], texts: list[bytes], name: str) -> pa.RecordBatch:
        codes: dict[bytes, int] = {}
        found = [[codes.setdefault(w, len(codes)) for w in index_words(t)] for t in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((c for doc in found for c in doc), np.int32, int(lengths.sum()))
        positions = np.arange(len(flat), dtype="<u4") + np.repeat(np.arange(len(found), dtype="<u4"), lengths)
        words = sorted(codes)
        rank = np.empty(len(words), np.int32)
        rank[np.fromiter((codes[w] for w in words), np.int64, len(words))] = np.arange(len(words))
        flat = rank[flat]
        postings = positions[np.argsort(flat, kind="stable")]
        counts = np.bincount(flat, minlength=len(words)).astype("<u4")
        keys = pa.chunked_array(ids).combine_chunks()
        return pa.RecordBatch.from_arrays([
            pa.array([name]), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            pa.array([lengths]), pa.array([b"\n".join(words)], pa.binary()),
            pa.array([counts.tobytes()], pa.binary()), pa.array([postings.tobytes()], pa.binary())],
            names=[f.name for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, made = TaskContext.get().partitionId(), 0
        ids: list[pa.Array] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            first = 0
            for row, text in enumerate(utf8_texts(batch.column(1))):
                texts.append(text)
                size += len(text)
                if size >= SEGMENT_BYTES:
                    ids.append(batch.column(0).slice(first, row + 1 - first))
                    yield segment(ids, texts, f"{part}-{made}")
                    ids, texts, size, first, made = [], [], 0, row + 1, made + 1
            ids.append(batch.column(0).slice(first))
        if texts:
            yield segment(ids, texts, f"{part}-{made}")

    return docs.select(id_col, text_col).mapInArrow(run, schema)


@dataclass
class Segment:
    """One segment, opened for search."""

    starts: np.ndarray
    words: dict[bytes, int]
    bounds: np.ndarray
    postings: np.ndarray

    @classmethod
    def open(cls, row: dict, wanted: set[bytes]) -> Segment:
        lengths = np.array(row["lengths"], np.int64)
        words = row["words"].split(b"\n") if row["words"] else []
        counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        return cls(np.concatenate([[0], (lengths + 1).cumsum()]),
                   {w: i for i, w in enumerate(words) if w in wanted},
                   np.concatenate([[0], counts.cumsum()]), np.frombuffer(row["postings"], "<u4"))

    def where(self, word: bytes) -> np.ndarray | None:
        i = self.words.get(word)
        return None if i is None else self.postings[self.bounds[i]:self.bounds[i + 1]]

    def phrase(self, words: Sequence[bytes]) -> np.ndarray:
        """Positions at which the words stand one after the other."""
        lists = [(self.where(w), at) for at, w in enumerate(words)]
        if not lists or any(p is None for p, _ in lists):
            return np.zeros(0, np.int64)
        lists.sort(key=lambda entry: len(entry[0]))
        found = lists[0][0].astype(np.int64) - lists[0][1]
        for postings, at in lists[1:]:
            if not len(found):
                break
            near = np.minimum(np.searchsorted(postings, found + at), len(postings) - 1)
            found = found[postings[near] == found + at]
        return found

    def near(self, words: Sequence[bytes], within: int, missing: int = 0) -> np.ndarray:
        """Where the words stand in one document, each at most ``within`` words from its place
        in the phrase, all but ``missing`` of them. A match is given by the position of a rare word."""
        nowhere = np.zeros(0, "<u4")
        lists = sorted(((nowhere if (p := self.where(w)) is None else p, at) for at, w in enumerate(words)),
                       key=lambda entry: len(entry[0]))
        # At least one of the rarest words is there, as only ``missing`` may be absent.
        rarest = lists[:missing + 1]
        found = np.concatenate([nowhere, *(p for p, _ in rarest)]).astype(np.int64)
        start = found - np.repeat([at for _, at in rarest], [len(p) for p, _ in rarest]).astype(np.int64)
        absent = np.zeros(len(found), np.int64)
        for postings, at in lists:
            if not len(found):
                break
            doc = np.searchsorted(self.starts, found, side="right")
            low = np.maximum(start + at - within, self.starts[doc - 1]).astype("<u4")
            high = np.minimum(start + at + within, self.starts[doc] - 1).clip(0).astype("<u4")
            absent += np.searchsorted(postings, low) >= np.searchsorted(postings, high, side="right")
            left = absent <= missing
            found, start, absent = found[left], start[left], absent[left]
        return np.unique(found)


def search(index: DataFrame, queries: Sequence[tuple[str, list[bytes]]], within: int | None = None,
           missing: int = 0) -> DataFrame:
    """Find word sequences in an index: exact phrases, or words near their places in the phrase.

    ``queries`` pairs a name with words; they are sent to every task, so callers
    pass large sets in blocks (see :func:`query_blocks`). Returns a row per
    document and name with a match: ``segment``, ``row`` (the document's place in
    it), the id as ``id``, ``query`` and ``spans``, the matched stretches of the
    document as disjoint (start, end) word positions in ascending order. With
    ``within``, each word may stand that far from its place and ``missing`` words may
    be absent; a span is then the position of a rare word.
    """
    wanted = {w for _, words in queries for w in words}
    # The windows of an item stay together, so that their matches merge.
    by_words: dict[tuple[bytes, ...], list[int]] = {}
    names = sorted({name for name, _ in queries})
    place = {name: i for i, name in enumerate(names)}
    for name, words in queries:
        if words:
            own = by_words.setdefault(tuple(words), [])
            if place[name] not in own:
                own.append(place[name])
    id_type = index.schema["ids"].dataType.elementType
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("row", T.LongType()), T.StructField("id", id_type),
        T.StructField("query", T.StringType()), T.StructField("spans", T.ArrayType(span))])

    # All words of all windows in one row, so that a segment can rule out most windows at once.
    windows = list(by_words.items())
    vocabulary = {w: i for i, w in enumerate(sorted(wanted))}
    flat = np.fromiter((vocabulary[w] for words, _ in windows for w in words), np.int64)
    first = np.concatenate([[0], np.cumsum([len(words) for words, _ in windows])[:-1]]).astype(np.int64)

    def matches(segment: Segment) -> Iterator[tuple[int, int, list[dict]]]:
        starts, ends, owners = [], [], []
        present = np.fromiter((w in segment.words for w in vocabulary), bool, len(vocabulary))
        absent = np.add.reduceat(~present[flat], first, dtype=np.int64) if windows else np.zeros(0)
        for i in np.flatnonzero(absent <= missing):
            words, own = windows[i]
            found = segment.phrase(words) if within is None else segment.near(words, within, missing)
            if len(found):
                for name in own:
                    starts.append(found)
                    ends.append(found + (len(words) if within is None else 1))
                    owners.append(np.full(len(found), name))
        if not starts:
            return
        start, end, owner = map(np.concatenate, (starts, ends, owners))
        order = np.lexsort((start, owner))
        start, end, owner = start[order], end[order], owner[order]
        doc = np.searchsorted(segment.starts, start, side="right") - 1
        # Ends must rise within a document and name for neighbours to merge.
        group = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        for a, b in zip(group, np.append(group[1:], len(start))):
            e = np.maximum.accumulate(end[a:b])
            fresh = np.flatnonzero(np.append(True, start[a + 1:b] > e[:-1]))
            base = segment.starts[doc[a]]
            yield int(doc[a]), int(owner[a]), [
                {"start": int(s - base), "end": int(t - base)}
                for s, t in zip(start[a:b][fresh], e[np.append(fresh[1:], b - a) - 1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = {n: one.column(n)[0].as_py() for n in ("segment", "lengths", "words", "counts", "postings")}
                found = list(matches(Segment.open(row, wanted)))
                if found:
                    docs = pa.array([d for d, _, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["segment"]] * len(found)), docs, one.column("ids")[0].values.take(docs),
                        pa.array([names[q] for _, q, _ in found], pa.string()),
                        pa.array([s for _, _, s in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                        names=[f.name for f in schema])

    return index.mapInArrow(run, schema)


def query_blocks(items: DataFrame, id_col: str, text_col: str, window: int,
                 step: int = 1) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The windows of all items, in blocks of about QUERY_WORDS words, so that no task gets more at once.

    A window starts every ``step`` words; the last one ends with the item. An item with
    fewer words than a window is one window; one without words has none.
    """
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    for item in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = index_words((item[1] or "").encode())
        last = max(0, len(words) - window)
        windows = [words[i:i + window] for i in (*range(0, last, step), last)] if words else []
        block += [(item[0] or "", w) for w in windows]
        size += len(words)
        if size >= QUERY_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = 10, within: int | None = None) -> DataFrame:
    """How much of each document occurs in benchmark items.

    Returns a row per input row: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence of ``window`` consecutive words of an item), ``items`` (sorted ids,
    as text, of the items that occur) and ``spans`` (the disjoint word ranges
    hit). An item without an id goes by the empty name. Repeated items and rows
    change nothing but their own rows.

    With ``within``, ``near_items`` also names items that occur with small changes:
    the item is read in passages of ``window`` words, and in one of them every word
    but one stands at most ``within`` words from its place. Passages shorter than a
    window must be complete.
    """
    index = written(spark, build_index(docs, id_col, text_col), "positional-index")
    documents = index.select("segment", F.posexplode(F.arrays_zip("ids", "lengths")).alias("row", "doc")).select(
        "segment", F.col("row").cast("long").alias("row"), F.col("doc.ids").alias("id"),
        F.col("doc.lengths").alias("n_words"))
    found = [search(index, block).select("segment", "row", "query", "spans")
             for block in query_blocks(items, item_col, item_text_col, window)]
    if within is not None:
        for block in query_blocks(items, item_col, item_text_col, window, step=window):
            for missing, passages in ((1, [q for q in block if len(q[1]) == window]),
                                      (0, [q for q in block if len(q[1]) < window])):
                if passages:
                    found.append(search(index, passages, within, missing).select(
                        "segment", "row", F.col("query").alias("near")))
    near = [] if within is None else ["near_items"]
    no_items = F.array().cast("array<string>")
    if not found:
        return documents.select(F.col("id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"),
                                no_items.alias("items"),
                                F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
                                *[no_items.alias(c) for c in near])
    hits = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    merged = F.expr("""aggregate(array_sort(flatten(collect_list(spans))),
        cast(array() as array<struct<start:bigint,end:bigint>>),
        (done, s) -> if(size(done) > 0 and element_at(done, -1).end >= s.start,
            concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                'end', greatest(element_at(done, -1).end, s.end)))),
            concat(done, array(s))))""")
    by_doc = hits.groupBy("segment", "row").agg(
        F.array_sort(F.collect_set("query")).alias("items"), merged.alias("spans"),
        *[F.array_sort(F.collect_set("near")).alias(c) for c in near])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return documents.join(by_doc, ["segment", "row"], "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(n_hit, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", no_items).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        *[F.coalesce(c, no_items).alias(c) for c in near])
