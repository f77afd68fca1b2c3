"""Scoring texts with a word-pair language model learnt from the corpus itself.

Every word goes to its shard with the word before it.  There the pairs of
training texts become a trie of counts, and the same pairs of all texts are
looked up in it, so neither the counts nor the trie are ever in one place.  A
pair never seen falls back on the count of its second word, which that word's
shard knows.  What a word lends to the pair that it begins depends on its own
count alone, so the same shard adds that too.  The most frequent words make up
more than a fair share of all pairs; they are known to every task and their
pairs are spread over all shards.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import groups, offsets, text_slices
from callqa.llm.ngram_trie import NgramTrie
from callqa.llm.staging import staged

FREQUENT_SHARE = 20_000
SHARD_PAIRS = 2_000_000
BACKOFF_COUNTS = 4.0
SLICE_ROWS = 60_000
SLICE_BYTES = 3 << 20
END = np.uint64(1)
_RARE, _RARE_WORD = np.uint64(1 << 63), np.uint32(1 << 31)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case (A-Z), with an end after each text, and the number of tokens of each."""
    words = [t.lower().split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    tokens = np.full(int(lengths.sum()) + len(texts), END)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(lengths + 1) - 1] = False
    tokens[inside] = np.fromiter((xxhash.xxh3_64_intdigest(w) | 2 for some in words for w in some), np.uint64, int(lengths.sum()))
    return tokens, lengths + 1


@dataclass
class WordCounts:
    """Size of the training corpus, and its most frequent words in order of their hash."""

    tokens: int
    words: int
    hashes: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        """Add-one counts: all words never seen score as one that was seen no time."""
        self.smoothed = float(np.log10(self.tokens + self.words + 1))
        self.end = int(np.searchsorted(self.hashes, END))

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words with these counts, whatever stands before them."""
        return np.log10(counts + 1) - self.smoothed

    def place(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the frequent words, and whether it is one."""
        place = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return place, self.hashes[place] == tokens


def count_words(df: DataFrame) -> tuple[DataFrame, WordCounts, int]:
    """Counts of ``(text, learns)``: a table of all words, the totals with the frequent ones, and the tokens of all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", limit=SLICE_BYTES, rows=SLICE_ROWS):
            tokens, lengths = _tokens(texts)
            learns = np.repeat(part.column("learns").to_numpy(zero_copy_only=False), lengths)
            words, index = np.unique(tokens, return_inverse=True)
            known = np.bincount(index, learns, minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(known), pa.array(np.bincount(index))], ["word", "known", "all"])

    counted = df.mapInArrow(count, "word long, known long, all long").groupBy("word").agg(F.sum("known").alias("known"), F.sum("all").alias("all"))
    counted = staged(counted)
    tokens, words, everything = counted.agg(F.sum("known"), F.count_if(F.col("known") > 0), F.sum("all")).first()
    # At most FREQUENT_SHARE words can reach this share of all tokens, whatever the corpus.
    frequent = counted.where((F.col("known") * FREQUENT_SHARE >= (tokens or 0)) & (F.col("known") > 0) | (F.col("word") == int(END)))
    rows = sorted((np.uint64(r[0] & 0xFFFFFFFFFFFFFFFF), r[1]) for r in frequent.select("word", "known").collect()) or [(END, 0)]
    hashes, counts = np.array([r[0] for r in rows], np.uint64), np.array([max(r[1], 1e-9) for r in rows], np.float64)
    return counted, WordCounts(int(tokens or 0), int(words or 0), hashes, counts), int(everything or 0)


def score_texts(df: DataFrame, learns: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model and under plain word counts.

    Rows where ``learns`` is true train the model.  Returns ``(id, n_tokens,
    n_known, train_tokens, base_score, score)``: the tokens with the end of the
    text, those seen in training, the size of the training corpus, and the log
    probabilities with add-one word counts and with the model.  A null or empty
    text is its end alone.  Each row is scored for itself, also those that
    repeat an id or have none.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    _, counts, everything = count_words(rows)
    shards = everything // SHARD_PAIRS + 1
    shared = df.sparkSession.sparkContext.broadcast(counts)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the pairs of each slice of texts by shard; what needs no look-up goes along with the first."""
        known = shared.value
        for turn, (part, texts) in enumerate(text_slices(batches, "text", limit=SLICE_BYTES, rows=SLICE_ROWS)):
            tokens, lengths = _tokens(texts)
            row = np.repeat(np.arange(len(texts)), lengths)
            place, frequent = known.place(tokens)
            first = offsets(lengths)[:-1]
            seen = frequent & (known.counts[place] >= 1)
            base = np.bincount(row, np.where(frequent, np.log10(np.where(seen, known.counts[place], 0) + 1), 0), len(texts))
            # Frequent words that open a text need no look-up.
            opens = place[first]
            lent = np.where(opens == known.end, 0, np.log10(known.counts[opens] + BACKOFF_COUNTS))
            start = np.where(frequent[first], known.alone(known.counts[opens]) - lent, 0)

            word = np.where(frequent, place.astype(np.uint64), tokens | _RARE)
            before = np.where(frequent, place.astype(np.uint32), (tokens >> np.uint64(32)).astype(np.uint32) | _RARE_WORD)
            before = np.roll(before, 1)  # an end stands before the first word of each text
            asked = np.ones(len(tokens), bool)
            asked[first[frequent[first]]] = False
            word, before, owner = word[asked], before[asked], row[asked].astype(np.uint16)
            mixed = (np.where(word >= _RARE, word, word * _MIX ^ before) * _MIX) >> np.uint64(16)
            shard = (mixed % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((word, shard.astype(np.min_scalar_type(shards))))
            shard, word, before, owner = shard[order], word[order], before[order], owner[order]
            bounds = np.searchsorted(shard, np.arange(shards + 1))
            learning = np.packbits(part.column("learns").to_numpy(zero_copy_only=False)).tobytes()
            name, carrier, out = (TaskContext.get().partitionId() << 32) + turn, turn % shards, []
            for k in np.union1d(np.flatnonzero(np.diff(bounds)), carrier).tolist():
                a, b = bounds[k], bounds[k + 1]
                run = np.flatnonzero(np.r_[True, word[a + 1 : b] != word[a : b - 1]]) if a < b else np.zeros(0, np.int64)
                runs = np.diff(np.r_[run, b - a]).astype(np.uint32)
                ids = own = None
                if k == carrier:
                    ids, own = part.column("id").to_pylist(), np.concatenate([lengths, np.bincount(row, seen, len(texts)), base, start]).tobytes()
                out.append((k, name, learning, word[a:b][run].tobytes(), runs.tobytes(), before[a:b].tobytes(), owner[a:b].tobytes(), ids, own))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PACKED.types, strict=True)], schema=_PACKED)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in groups(batches, "shard"):
            yield _score_shard(parts, shared.value)

    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What all shards say of the texts of one slice."""
        for parts in groups(batches, "slice"):
            whole = next(p for p in parts if p["own"])
            sums = np.frombuffer(whole["own"]).reshape(4, -1).copy()
            for p in parts:
                owner = np.frombuffer(p["owners"], np.uint16)
                for total, name, kind in zip(sums[1:], ("known", "base", "score"), (np.uint32, np.float64, np.float32), strict=True):
                    total[owner] += np.frombuffer(p[name], kind)
            yield pa.RecordBatch.from_arrays([pa.array(whole["ids"], pa.int64()), *map(pa.array, sums)], ["id", "tokens", "known", "base", "score"])

    packed = rows.mapInArrow(deal, "shard int, slice long, learns binary, words binary, runs binary, before binary, owners binary, ids array<long>, own binary")
    parts = packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        score, "slice long, owners binary, known binary, base binary, score binary, ids array<long>, own binary"
    )
    sums = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(sum_up, "id long, tokens double, known double, base double, score double")
    return sums.select(
        F.col("id").alias(id),
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * counts.smoothed).alias("base_score"),
        "score",
    )


_PACKED = pa.schema([
    ("shard", pa.int32()), ("slice", pa.int64()), ("learns", pa.binary()), ("words", pa.binary()), ("runs", pa.binary()),
    ("before", pa.binary()), ("owners", pa.binary()), ("ids", pa.list_(pa.int64())), ("own", pa.binary()),
])
_PARTS = pa.schema([
    ("slice", pa.int64()), ("owners", pa.binary()), ("known", pa.binary()), ("base", pa.binary()), ("score", pa.binary()),
    ("ids", pa.list_(pa.int64())), ("own", pa.binary()),
])


def _score_shard(parts: list[dict], known: WordCounts) -> pa.RecordBatch:
    """Build the trie of one shard from its training pairs, and sum up what its pairs give each text."""
    read = lambda name, kind: np.concatenate([np.frombuffer(p[name], kind) for p in parts])
    sizes = np.array([8 * len(p["learns"]) for p in parts])
    learns = np.unpackbits(read("learns", np.uint8)).astype(bool)
    pairs = [len(p["before"]) // 4 for p in parts]
    word, before = np.repeat(read("words", np.uint64), read("runs", np.uint32)), read("before", np.uint32)
    owner = read("owners", np.uint16) + np.repeat(offsets(sizes)[:-1].astype(np.int32), pairs)
    order = np.lexsort((before, word))
    word, before, owner = word[order], before[order], owner[order]
    weight = learns[owner]

    new = np.r_[True, (word[1:] != word[:-1]) | (before[1:] != before[:-1])] if len(word) else np.zeros(0, bool)
    pair = np.cumsum(new, dtype=np.int32) - 1
    word, before = word[new], before[new]
    times = np.bincount(pair, weight, len(word))
    # How often each word was seen: frequent words bring the count along, others are all in this shard.
    group = np.cumsum(np.r_[True, word[1:] != word[:-1]]) - 1 if len(word) else np.zeros(0, np.int64)
    rare = word >= _RARE
    whole = np.bincount(group, times)[group] if len(word) else times
    whole[~rare] = known.counts[word[~rare].astype(np.int64)]

    opens = before == known.end
    learnt = (times > 0) & ~opens
    trie = NgramTrie.build(word[learnt], before[learnt], np.log10(times[learnt]))
    with tempfile.TemporaryDirectory() as folder:
        trie.save(folder)
        found, log = NgramTrie.open(folder).find(word, before)
    log = np.where(found, log, known.alone(whole) + np.where(opens, 0, np.log10(BACKOFF_COUNTS)))
    # The pair that a word begins is divided by the word's count, whether it was seen or not; an end begins none.
    log -= np.where(word == known.end, 0, np.log10(whole + BACKOFF_COUNTS))

    total = int(sizes.sum())
    touched = np.bincount(owner, minlength=total) > 0
    known_rare = np.bincount(owner, (rare & (whole > 0))[pair], total).astype(np.uint32)
    base = np.bincount(owner, np.where(rare, np.log10(whole + 1), 0)[pair], total)
    score = np.bincount(owner, log[pair], total).astype(np.float32)
    out = []
    for p, a, size in zip(parts, offsets(sizes), sizes, strict=False):
        some = np.flatnonzero(touched[a : a + size])
        sums = (x[a + some].tobytes() for x in (known_rare, base, score))
        out.append((p["slice"], some.astype(np.uint16).tobytes(), *sums, p["ids"], p["own"]))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PARTS.types, strict=True)], schema=_PARTS)
