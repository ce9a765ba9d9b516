"""Pack documents into training sequences of a fixed number of tokens.

The packing is found on the histogram of lengths, whose size is the sequence
length and not the corpus. Patterns of up to three lengths that fill a
sequence are enumerated; non-negative least squares fits how often to repeat
each so that together they use up the histogram; the rounded repeats are laid
out, and what is left goes, longest first, where it fits best. The plan says
which ranks of each length go where, and a join applies it to the documents.

Defined results: a null or empty text is a document of one token, the end
mark. Only documents longer than a sequence are cut. Repeated rows are packed
each. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dockflow.llm.running import hash_part, running_total
from dockflow.llm.stored import written
from dockflow.session import ship_package, sized_broadcast

SEQUENCE = 4096
END_ID = 1
#: Lengths are grouped by so many tokens when patterns are fitted.
STEP = 8
TOKENIZER = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of texts as little-endian bytes, with words cached.

    With a byte-level BPE that only lower-cases and never joins words across
    white space, a text's ids are those of its words in order. Texts whose
    characters all lie in Latin-1 are handled that way; others, and all texts
    under other tokenizers, are encoded whole.
    """

    NORMALIZERS, SPLITTERS = ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]

    def __init__(self, path: str, cached: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.whole = Tokenizer.from_str(json.dumps(spec))
        splitters = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.by_word = (steps, [x["type"] for x in splitters]) == (self.NORMALIZERS, self.SPLITTERS)
        if self.by_word:
            self.parts_of = regex.compile(splitters[0]["pattern"]["Regex"]).findall
            to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
            self.bytes_of = {i: to_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(256)}
        self.special = [x["content"].lower() for x in spec.get("added_tokens", [])]
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.cached = cached

    def _split(self, text: str) -> list[str] | None:
        """The text's lower-cased words, or None if it must be encoded whole."""
        if not self.by_word or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return None
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        text = text.lower()
        return None if any(x in text for x in self.special) else text.split()

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            ids = [t.id for t in self.whole.model.tokenize(part.translate(self.bytes_of))]
            found = self.parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, four bytes each; a null text has none."""
        for i in range(0, len(texts), 100):
            some = [t if isinstance(t, str) else "" for t in texts[i:i + 100]]
            split = [self._split(t) for t in some]
            for cache in (self.words, self.parts):
                if len(cache) > self.cached:
                    cache.clear()
            for word in set().union(*filter(None, split)):
                if word not in self.words:
                    self.words[word] = b"".join(map(self._part, self.parts_of(word)))
            for text, own in zip(some, split, strict=True):
                if own is None:
                    yield np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                else:
                    yield b"".join(map(self.words.__getitem__, own))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process, so that later tasks find its words cached."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's tokens
    and end mark, cut where it exceeds ``size``; ``ids`` as bytes if asked."""
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"], encoder.encode(batch["text"].tolist()), strict=True):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    own = data[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), *([own] if keep_ids else [])))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": batch["doc_id"].dtype})

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def patterns(units: int) -> np.ndarray:
    """All ways to fill ``units`` with one to three whole parts, longest
    first, absent parts 0."""
    a, b = np.meshgrid(np.arange(1, units + 1), np.arange(units + 1), indexing="ij")
    c = units - a - b
    good = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[good], b[good], c[good]], axis=1)


def fit_repeats(parts: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often to
    repeat each pattern so that the parts' counts come close to
    ``histogram``, whose entry 0 is ignored."""
    want = np.append(0.0, histogram[1:])
    used = parts > 0
    x = np.full(len(parts), want.sum() / max(1, len(parts)))
    top = (want[parts] * used).sum(axis=1)
    for _ in range(rounds):
        made = np.bincount(parts.ravel(), np.repeat(x, 3), len(want))
        x *= top / np.maximum((made[parts] * used).sum(axis=1), 1e-12)
    return x


class Plan:
    """Which ranks of each length go to which sequences, as runs of rows
    ``(length, first rank, count, first sequence, offset)``."""

    def __init__(self, histogram: np.ndarray):
        self.left = histogram.astype(np.int64).copy()
        self.rank = np.zeros_like(self.left)
        self.size = len(histogram) - 1
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence, count

    def place(self, length: int, count: int, sequence: int, free: int) -> None:
        """Put the next ``count`` pieces of a length into as many sequences."""
        self.runs.append((length, int(self.rank[length]), count, sequence, self.size - free))
        self.rank[length] += count
        self.left[length] -= count
        if free > length:
            self.open[free - length].append((sequence, count))

    def repeat(self, units: tuple[int, ...], times: int) -> None:
        """Lay out a pattern: for each part the longest pieces in its group,
        for the last one the longest that still fit."""
        while times > 0:
            lengths: list[int] = []
            for i, unit in enumerate(units):
                most = self.size - sum(lengths) if i == len(units) - 1 else unit * STEP
                found = next((n for n in range(most, (unit - 1) * STEP, -1) if self.left[n] > lengths.count(n)), None)
                if found is None:
                    return
                lengths.append(found)
            count = min(times, *(int(self.left[n]) // lengths.count(n) for n in lengths))
            free, first = self.size, self.sequences
            self.sequences += count
            for n in lengths:
                if free < self.size:
                    self.open[free].pop()
                self.place(n, count, first, free)
                free -= n
            times -= count

    def best_fit(self) -> None:
        """Place all that is left, longest first, into the fullest sequences
        that still have room; open new ones where none has."""
        room = np.zeros(self.size + 1, bool)
        for free, groups in self.open.items():
            room[free] = bool(groups)
        for length in range(self.size, 0, -1):
            while self.left[length] > 0:
                n = int(self.left[length])
                free = length + int(np.argmax(room[length:]))
                if room[free]:
                    first, count = self.open[free].pop()
                    if count > n:
                        self.open[free].append((first + n, count - n))
                        count = n
                    room[free] = bool(self.open[free])
                else:
                    free, first, count = self.size, self.sequences, -(-n // (self.size // length))
                    self.sequences += count
                self.place(length, count, first, free)
                if free > length:
                    room[free - length] = True


def plan_sequences(histogram: np.ndarray) -> Plan:
    """A packing of ``histogram[n]`` pieces of each length ``n``; the last
    entry is a full sequence."""
    plan = Plan(histogram)
    size = plan.size
    if size % STEP == 0 and size > STEP:
        grouped = np.append(0, plan.left[1:].reshape(-1, STEP).sum(axis=1))
        parts = patterns(size // STEP)
        repeats = np.rint(fit_repeats(parts, grouped)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[:int((repeats > 0).sum())]:
            plan.repeat(tuple(int(u) for u in parts[i] if u), int(repeats[i]))
    plan.best_fit()
    return plan


def runs_by_stretch(plan: Plan) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The plan's runs, found by length and stretch of ranks, and the ``wide``
    of a length's stretches. Stretches are as wide as the length's runs on
    average, so that all lie in at most twice as many rows as there are runs."""
    runs = pd.DataFrame(plan.runs, columns=["length", "first", "count", "sequence", "offset"], dtype="int64")
    wide = runs.groupby("length")["count"].mean().apply(np.ceil).astype("int64").rename("wide").reset_index()
    runs = runs[runs["count"] > 0].merge(wide, on="length")
    begin = runs["first"] // runs["wide"]
    parts = (runs["first"] + runs["count"] - 1) // runs["wide"] - begin + 1
    spread = runs.loc[runs.index.repeat(parts)]
    stretch = begin.loc[spread.index] + spread.groupby(level=0).cumcount()
    return spread.assign(stretch=stretch)[["length", "stretch", "first", "count", "sequence", "offset"]], wide


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of a given ``length``.

    Ranks within a length are counted in parts, so a length that very many
    pieces share is spread over tasks. A piece is compared only with the runs in
    its stretch of ranks. ``pieces`` is read twice and should be a stored table.
    """
    spark = pieces.sparkSession
    histogram = np.zeros(size + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        histogram[length] = count
    runs, wide = runs_by_stretch(plan_sequences(histogram))
    table = sized_broadcast(spark.createDataFrame(runs, "_length long, _stretch long, _first long, _count long, _sequence long, offset long"))
    widths = F.broadcast(spark.createDataFrame(wide, "_of long, _wide long"))  # a row per length
    dealt = pieces.withColumns({"_hash": F.xxhash64("doc_id", "piece"), "_one": F.lit(1)}).withColumn("_part", hash_part(F.col("_hash")))
    ranked = running_total(dealt, "_one", ["_hash", "doc_id", "piece"], "_part", ["length"], "_nth")
    ranked = ranked.join(widths, F.col("length") == F.col("_of")).withColumn("_at", F.expr("(_nth - 1) div _wide"))
    nth = F.col("_nth") - 1 - F.col("_first")
    placed = ranked.join(table, (F.col("length") == F.col("_length")) & (F.col("_at") == F.col("_stretch")) & (nth >= 0) & (nth < F.col("_count")))
    return placed.select(*pieces.columns, (F.col("_sequence") + nth).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All documents' token pieces and their places in sequences."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(written(token_pieces(docs, path)))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole corpus."""
    ship_package(spark)
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
