"""Mining phrases that are used far more often than their words suggest.

Phrases are counted by dynamic itemset counting.  The corpus is cut into shards,
which are scanned in turn.  Words are counted from the first scan on; a longer
phrase joins as soon as both its parts without the last and without the first
word have reached the threshold in what was scanned so far, and is counted
until it has seen every shard once.  Scans so serve phrases of all lengths at a
time, and phrases that cannot reach the threshold are never counted.

During the scans, phrases are counted in hashed counters that a few may share,
and a table of bits says which have reached the threshold.  Bits are only ever
added, so a phrase joins once and stays.  Sharing can only make a phrase join in
vain: a last scan counts the phrases themselves wherever a counter is full.

A phrase has seen every shard as many scans after it joined as there are shards.
So counters are kept for that many scans only, and what a scan sends and stores
follows the number of phrases that joined lately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callqa.llm.batches import groups, text_slices
from callqa.llm.staging import new_folder, staged

SLICE_BYTES = 4 << 20
LARGEST_TABLE_BITS = 1 << 27
PART_COUNTERS = 1 << 22
COUNTED_AT_ONCE = 1 << 23
MERGED_AT_ONCE = 1 << 19
WORDS_A_PART = 1 << 23
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BREAK = b"."
_FOLDED = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FOLDED = _FOLDED.translate(bytes.maketrans(b".,;:!?\n\v\f\r", _BREAK * 10))
_PACKED = "shard int, groups array<string>, words array<binary>, owners binary, hashes binary, codes binary"


def _packed(df: DataFrame, by: str, text: str, shards: int) -> DataFrame:
    """The words of slices of texts as numbers.

    ``words``, ``owners`` and ``hashes`` list the distinct words with the group
    each was found in, ``codes`` the text as positions in that list, with -1
    between pieces.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (part, texts) in enumerate(text_slices(batches, "text", limit=SLICE_BYTES)):
            found = [t.translate(_FOLDED).replace(_BREAK, b" . ").split() for t in texts]
            names = part.column("group").dictionary_encode()
            owner = np.repeat(names.indices.to_numpy(), [len(f) + 1 for f in found])
            words = pa.array([w for f in found for w in (*f, _BREAK)], pa.binary()).dictionary_encode()
            numbers = words.indices.to_numpy()
            codes, distinct = pd.factorize(owner.astype(np.int64) * len(words.dictionary) + numbers)
            codes[words.dictionary.to_numpy(zero_copy_only=False)[numbers] == _BREAK] = -1
            owners, entries = np.divmod(distinct, len(words.dictionary))
            listed = words.dictionary.take(pa.array(entries))
            hashes = _word_hashes(names.dictionary.take(pa.array(owners)).to_pylist(), listed.to_pylist())
            row = {
                "shard": pa.array([turn % shards], pa.int32()),
                "groups": pa.array([names.dictionary.to_pylist()], pa.list_(pa.string())),
                "words": pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), listed),
                "owners": pa.array([owners.astype(np.int32).tobytes()]),
                "hashes": pa.array([hashes.tobytes()]),
                "codes": pa.array([codes.astype(np.int32).tobytes()]),
            }
            yield pa.RecordBatch.from_pydict(row)

    rows = df.select(F.coalesce(F.col(by).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    return rows.where("text is not null").mapInArrow(pack, _PACKED)


def _word_hashes(names: list[str], words: list[bytes]) -> np.ndarray:
    seeds = {name: xxhash.xxh32_intdigest(name) for name in set(names)}
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seeds[name]) for name, w in zip(names, words, strict=True)), np.uint64, len(words))


def _active(now: np.ndarray, before: np.ndarray | None, hashes: np.ndarray, words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 1 on: the places where phrases to count start, their hashes, which were counted ``before``, and which have their bit set ``now``."""
    at, whole = np.flatnonzero(words), hashes
    known = np.full(len(at), before is not None)
    for length in range(1, longest + 1):
        here = whole[at]
        held = _held(now, here)
        yield at, here, known, held
        known = known & _held(before, here) if known.any() else known
        at, known = at[held], known[held]
        # A longer phrase starts where this one and the one a word later are both frequent.
        both = np.flatnonzero(at[1:] == at[:-1] + 1)
        at, known = at[both], known[both] & known[both + 1]
        whole = whole[:-1] * _BASE + hashes[length:]


def _held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each phrase has its bit set."""
    bits = hashes & np.uint64(64 * len(table) - 1)
    return (table[(bits >> np.uint64(6)).view(np.int64)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, pa.Scalar]]]:
    """Of each slice, the text as positions in its list of words, the hash of every word of the text, and the row itself."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            codes = np.frombuffer(row["codes"].as_buffer(), np.int32)
            yield codes, np.append(np.frombuffer(row["hashes"].as_buffer(), np.uint64), np.uint64(0))[codes], row


def _as_bytes(steps: np.ndarray) -> bytes:
    """Differences as bytes below 255, after a 255 for each time that this fits in before."""
    long, rest = np.divmod(steps, 255)
    out = np.full(len(steps) + int(long.sum()), 255, np.uint8)
    out[np.cumsum(long + 1) - 1] = rest
    return out.tobytes()


def _sums(steps: bytes) -> np.ndarray:
    """The running sums of differences that are stored as bytes."""
    numbers = np.frombuffer(steps, np.uint8)
    return np.cumsum(numbers, dtype=np.int64)[numbers < 255]


def _add_counts(recent: list[DataFrame], slices: DataFrame, before: np.ndarray | None, now: np.ndarray, size: int, longest: int, least: int) -> DataFrame:
    """The counters of a scan of ``slices`` for the phrases that are active ``now`` and were not ``before``.

    ``full`` has a bit for each counter that reaches ``least`` together with
    those of the ``recent`` scans.  Phrases with their bit set need no more
    counting.  Counters stop at ``least``.  Tasks send the sorted numbers of
    counters as differences, one byte for most, and a counter as often as it
    was hit.
    """
    sent = slices.sparkSession.sparkContext.broadcast((before, now))
    part, kind = min(size, PART_COUNTERS), np.min_scalar_type(least)

    def dealt(found: list[np.ndarray]) -> pa.RecordBatch:
        places, times = np.unique(np.concatenate(found), return_counts=True)
        ends = np.searchsorted(places, np.arange(0, size + 1, part))
        rows = [(k, np.repeat(places[i:j], np.minimum(times[i:j], least))) for k, (i, j) in enumerate(zip(ends, ends[1:], strict=False)) if i < j]
        steps = [_as_bytes(np.diff(hit.astype(np.int64), prepend=k * part)) for k, hit in rows]
        columns = [pa.array([k for k, _ in rows], pa.int32()), pa.array(steps, pa.binary()), pa.nulls(len(rows), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "steps", "counts"])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = sent.value
        found: list[np.ndarray] = []
        for codes, hashes, _ in _texts(batches):
            for _, whole, known, held in _active(now, before, hashes, codes >= 0, longest):
                found.append((whole[~(known | held)] & np.uint64(size - 1)).astype(np.min_scalar_type(size)))
            if sum(map(len, found)) > COUNTED_AT_ONCE:
                yield dealt(found)
                found = []
        if found:
            yield dealt(found)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "part"):
            hits, earlier = np.zeros(part, np.uint32), np.zeros(part, np.uint32)
            for row in rows:
                if row["steps"] is None:
                    earlier += np.frombuffer(row["counts"], kind)
                else:
                    hits += np.bincount(_sums(row["steps"]), minlength=part).astype(np.uint32)
            if hits.any():
                counts, full = np.minimum(hits, least).astype(kind), np.packbits(hits + earlier >= least, bitorder="little")
                yield pa.RecordBatch.from_arrays([pa.array([rows[0]["part"]], pa.int32()), pa.array([counts.tobytes()]), pa.array([full.tobytes()])], ["part", "counts", "full"])

    together = slices.select("hashes", "codes").mapInArrow(scan, "part int, steps binary, counts binary")
    for counters in recent:
        together = together.unionByName(counters.select("part", F.lit(None).cast("binary").alias("steps"), "counts"))
    return staged(together.repartition("part").sortWithinPartitions("part").mapInArrow(add, "part int, counts binary, full binary"))


def _reached(counters: DataFrame, size: int, numbers: int) -> np.ndarray:
    """A table of ``numbers`` 64-bit numbers with the bits of all full counters; no more than it comes to the driver."""
    part = min(size, PART_COUNTERS)

    def bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, full in zip(batch.column("part").to_pylist(), batch.column("full"), strict=True):
                whole = np.frombuffer(full.as_buffer(), np.uint64)
                at = np.flatnonzero(whole)
                yield pa.RecordBatch.from_arrays([pa.array((at + k * part // 64) % numbers), pa.array(whole[at].view(np.int64))], ["place", "bits"])

    found = counters.select("part", "full").mapInArrow(bits, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(numbers, np.uint64)
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _count_exactly(slices: DataFrame, table: np.ndarray, longest: int, parts: int) -> DataFrame:
    """Counts of all phrases with a bit in the table, as ``(group, phrase, size, times)``; size 0 has the words of a group.

    A task adds up its slices and sends the phrases of a group in ``parts``, as
    compressed sorted lists.  Phrases with the same first two words share a part,
    so that most of a list repeats what stands before.
    """
    sent = slices.sparkSession.sparkContext.broadcast(table)

    def found(codes: np.ndarray, hashes: np.ndarray, row: dict[str, pa.Scalar]) -> Iterator[pa.Table]:
        words = row["words"].values
        names = row["groups"].values.take(pa.array(np.frombuffer(row["owners"].as_buffer(), np.int32)))
        total = names.take(pa.array(codes[codes >= 0])).value_counts()
        yield _counted(np.zeros(len(total), np.int32), total.field("values"), pa.array([b""] * len(total), pa.binary()), total.field("counts"))
        for size, (at, _, _, held) in enumerate(_active(sent.value, None, hashes, codes >= 0, longest), 1):
            at = at[held]
            phrase = codes[at].astype(np.int64)
            for further in range(1, size):
                phrase = pd.factorize(phrase)[0] * len(words) + codes[at + further]
            _, first, times = np.unique(phrase, return_index=True, return_counts=True)
            at = at[first]
            taken = [words.take(pa.array(codes[at + j])) for j in range(size)]
            text = pc.binary_join_element_wise(*taken, pa.scalar(b" ", pa.binary())) if size > 1 else taken[0]
            start = hashes[at] * _BASE + hashes[at + 1] if size > 1 else hashes[at]
            part = (start >> np.uint64(32)) % np.uint64(parts)
            yield _counted(part.astype(np.int32), names.take(pa.array(codes[at])), text, times.astype(np.int64))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = (table for text in _texts(batches) for table in found(*text))
        for counts in _added_up(counted, MERGED_AT_ONCE // 2):
            counts = counts.sort_by([("part", "ascending"), ("group", "ascending"), ("phrase", "ascending")]).combine_chunks()
            part, group, phrase, times = (column.chunk(0) for column in counts.columns)
            number = group.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
            ends = np.append(starts[1:], len(counts))
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(counts)), pa.int32()), phrase), b"\n")
            times = [zlib.compress(_as_bytes(times.to_numpy()[i:j])) for i, j in zip(starts, ends, strict=True)]
            columns = [part.take(pa.array(starts)), group.take(pa.array(starts)), pa.array([zlib.compress(x.as_buffer()) for x in lines]), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "group", "phrases", "times"])

    def listed(row: dict) -> pa.Table:
        phrases, times = zlib.decompress(row["phrases"]).split(b"\n"), zlib.decompress(row["times"])
        return _counted(np.full(len(phrases), row["part"], np.int32), pa.array([row["group"]] * len(phrases)), pa.array(phrases, pa.binary()), np.diff(_sums(times), prepend=0))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, "part"):
            for counts in _added_up(map(listed, rows)):
                for batch in counts.to_batches():
                    phrase = batch.column("phrase")
                    size = pc.if_else(pc.equal(phrase, b""), 0, pc.add(pc.count_substring(phrase, " "), 1)).cast(pa.int32())
                    yield pa.RecordBatch.from_arrays([batch.column("group"), phrase.cast(pa.string()), size, batch.column("times")], ["group", "phrase", "size", "times"])

    lists = slices.mapInArrow(count, "part int, group string, phrases binary, times binary")
    return lists.repartition("part").sortWithinPartitions("part").mapInArrow(add, "group string, phrase string, size int, times long")


def _counted(part: np.ndarray, group: pa.Array, phrase: pa.Array, times: pa.Array | np.ndarray) -> pa.Table:
    return pa.table({"part": part, "group": group, "phrase": phrase, "times": times})


def _added_up(tables: Iterable[pa.Table], most: float = np.inf) -> Iterator[pa.Table]:
    """Tables of counts added up, into several if there are more than ``most`` different phrases."""
    held, rows, merged = [], 0, 0
    for table in tables:
        held.append(table)
        rows += len(table)
        if rows > max(MERGED_AT_ONCE, 2 * merged):
            held = [_sum_times(held)]
            rows = merged = len(held[0])
            if merged > most:
                yield held[0]
                held, rows, merged = [], 0, 0
    if rows:
        yield _sum_times(held)


def _sum_times(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(["part", "group", "phrase"]).aggregate([("times", "sum")]).rename_columns(["part", "group", "phrase", "times"])


def count_phrases(df: DataFrame, by: str, text: str, longest: int, least: int, shards: int = 2) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more in a group.

    Returns ``(group, phrase, size, times)``; rows of size 0 have all words of a group.
    """
    spark = df.sparkSession
    folder = new_folder(spark)
    _packed(df, by, text, shards).write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    slices = spark.read.schema(_PACKED).parquet(folder)
    # At a few active phrases a word, counters then stand at a fifth of the threshold on average.
    words = (df.agg(F.sum(F.octet_length(text))).first()[0] or 0) / 6
    size = 1 << max(12, round(np.log2(10 * words / least + 1)))
    now = np.zeros(min(size, LARGEST_TABLE_BITS) // 64, np.uint64)
    scanned: list[np.ndarray | None] = [None] * shards
    recent, step = [], 0
    while any(table is not now for table in scanned):
        shard = step % shards
        step += 1
        if scanned[shard] is not now:
            counters = _add_counts(recent, slices.where(F.col("shard") == shard), scanned[shard], now, size, longest, least)
            recent = [counters, *recent][: shards - 1]
            scanned[shard] = now
            grown = now | _reached(counters, size, len(now))
            now = now if (grown == now).all() else grown
    return _count_exactly(slices, now, longest, 64 + int(words / WORDS_A_PART)).where((F.col("times") >= least) | (F.col("size") == 0))


def mine_collocations(
    df: DataFrame, by: str = "lang", text: str = "text", longest: int = 5, least: int = 100, first: int = 2000, absorbed: int = 100
) -> DataFrame:
    """The ``first`` phrases of two words or more in each group, by how much more often they occur than their parts suggest.

    Texts are taken with A-Z in lower case.  Phrases lie between punctuation
    marks (``.,;:!?``) and line ends, and occur at least ``least`` times in
    their group; a null group is ``und``.  A phrase is cut into two parts where
    that gives the lowest score, ``1000 * times * words / (times of the first
    part * times of the second)``, rounded down.  Phrases with at least
    ``absorbed`` percent of their occurrences inside one longer phrase are left
    out.  Returns ``(group, rank, phrase, a, l, r, n, score)``: the counts of
    the phrase and its parts, and the words of the group.  Ties go to the more
    frequent phrase, then to the one whose bytes sort first.  Null and empty
    texts have no words, and repeated rows count as often as they occur.
    """
    counted = staged(count_phrases(df, by, text, longest, least))
    words = counted.where("size = 0").select("group", F.col("times").alias("n"))
    frequent = counted.where("size > 0")
    candidates = frequent.where("size > 1").withColumn("parts", F.split("phrase", " "))
    inner = candidates.where("size > 2").select(
        "group", "times", F.explode(F.array(*(F.array_join(F.expr(f"slice(parts, {at}, size - 1)"), " ") for at in (1, 2)))).alias("phrase")
    )
    longer = inner.groupBy("group", "phrase").agg(F.max("times").alias("longer"))
    kept = candidates.join(longer, ["group", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("times"), F.lit(True)))
    cuts = kept.select("group", "phrase", F.col("times").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "group", "phrase", "a", "cut", F.expr("array_join(slice(parts, 1, cut), ' ')").alias("head"), F.expr("array_join(slice(parts, cut + 1, size(parts)), ' ')").alias("tail")
    )
    part = lambda name, count: frequent.select("group", F.col("phrase").alias(name), F.col("times").alias(count))
    cuts = cuts.join(part("head", "l"), ["group", "head"]).join(part("tail", "r"), ["group", "tail"]).join(words, "group")
    # Decimals of 38 digits hold the products, which pass 64 bits.
    score = F.expr("(1000BD * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.withColumn("score", score).groupBy("group", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    scored = scored.select("group", "phrase", "best.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each of many parts of a group is cut to the first phrases before the group comes together.
    for keys in ([F.col("group"), F.pmod(F.xxhash64("phrase"), F.lit(64))], [F.col("group")]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= first)
    return scored.select("group", "rank", "phrase", "a", "l", "r", "n", "score")
