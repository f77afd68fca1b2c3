"""Finding benchmark questions in documents, also when their numbers, names or units were changed.

Words become templates: numbers, names and units turn into typed placeholders,
all others into their lower-case form.  Windows of five template words from
documents and questions meet in a hash join.  A document holds a question if
enough of the question's windows are found and the placeholders agree: the same
value in the question must stand for the same value throughout the passage.  A
document may hold several versions of a question, each with values of its own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import text_slices
from callqa.llm.staging import staged

WINDOW_WORDS = 5
FIXED_WORDS = 3
KNOWN_WORDS = 500_000
LARGEST_SCREEN = 1 << 25
#: Kinds of words, in the low bits of a word's code.
NUMBER, UNIT, NAME, FIXED = 1, 2, 3, 4
_KIND = np.uint64(7)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Units of measure and money.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur gbp percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres".split()
)
#: Words that often open a sentence and so are capitalised without being names.
OPENERS = frozenset(
    "a an the this that these those there here it its he she they we you i his her their our your my if when while after before since "
    "because although what which who whom whose where why how is are was were do does did can could will would should in on at by for "
    "from with of to as and or but not no each every all some any both one two then so now let find given suppose calculate".split()
)
_EDGES = re.compile(r"^\W+|[^\w%]+$")
_NUMBER = re.compile(r"[0-9][0-9.,:/]*%?")


def _bare(word: bytes) -> str:
    return _EDGES.sub("", word.decode())


class Templates(dict):
    """Code of each word: a placeholder's kind, or a hash with the kind; 0 for mere punctuation."""

    def __missing__(self, word: bytes) -> int:
        bare = _bare(word)
        lower = bare.lower()
        if not bare.strip("%"):
            code = 0
        elif _NUMBER.fullmatch(bare):
            code = NUMBER
        elif lower in UNITS:
            code = UNIT
        else:
            name = bare[0].isupper() and bare[1:].islower() and lower not in OPENERS
            code = xxhash.xxh3_64_intdigest(lower.strip("%")) & ~7 | (NAME if name else FIXED)
        self[word] = code
        return code


def _value(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(_bare(word).lower()) >> 1


def _windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of words, and how many of them are no placeholders."""
    size = max(0, len(codes) - WINDOW_WORDS + 1)
    window, fixed = np.zeros(size, np.uint64), np.zeros(size, np.int8)
    for k in range(WINDOW_WORDS if size else 0):
        window = window * _BASE + codes[k : k + size]
        fixed += codes[k : k + size] > _KIND
    return window, fixed


def template_windows(df: DataFrame, id: str, text: str, screen: np.ndarray | None = None) -> DataFrame:
    """Windows of each whole text: ``(id, window, at, slots)``, the last being the values behind the placeholders.

    Windows with fewer than three fixed words say too little and are left out.
    ``screen`` marks by hash the windows that matter; others are left out too.
    """
    sent = None if screen is None else df.sparkSession.sparkContext.broadcast(screen)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for part, texts in text_slices(batches, "text"):
            if len(templates) > KNOWN_WORDS:
                templates.clear()
            words = [t.split() for t in texts]
            row = np.repeat(np.arange(len(words)), [len(w) for w in words])
            flat = [w for some in words for w in some]
            codes = np.fromiter(map(templates.__getitem__, flat), np.uint64, len(flat))
            real = np.flatnonzero(codes)
            codes, row = codes[real], row[real]
            named = codes & _KIND == NAME
            as_words = np.where(named, codes ^ np.uint64(NAME ^ FIXED), codes)
            same = row[: max(0, len(row) - WINDOW_WORDS + 1)] == row[WINDOW_WORDS - 1 :]
            first = np.searchsorted(row, np.arange(len(words)))
            # Capitals tell names only in ordinary writing, so windows with names also count with these as words.
            for form in (as_words, np.where(named, np.uint64(NAME), codes)):
                window, fixed = _windows(form)
                good = (fixed >= FIXED_WORDS) & same
                if form is not as_words:
                    good &= _windows(as_words)[0] != window
                if sent is not None:
                    good &= sent.value[_place(window, len(sent.value))]
                found = np.flatnonzero(good)
                slots = [[_value(flat[real[i]]) for i in range(at, at + WINDOW_WORDS) if form[i] <= _KIND] for at in found.tolist()]
                columns = [
                    part.column("id").take(pa.array(row[found])),
                    pa.array(window[found].view(np.int64)),
                    pa.array((found - first[row[found]]).astype(np.int32)),
                    pa.array(slots, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "window", "at", "slots"])

    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    return rows.mapInArrow(run, "id long, window long, at int, slots array<long>")


def _screen(questions: DataFrame, size: int) -> np.ndarray:
    """A table that marks the windows of all questions, which spares most windows of documents the join.

    With very many questions it lets more windows pass, but neither it nor what comes to the driver grows beyond ``size``.
    """

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_place(part.column("window").to_numpy().view(np.uint64), size))], ["place"])

    screen = np.zeros(size, bool)
    screen[questions.select("window").mapInArrow(places, "place long").distinct().toArrow().column("place").to_numpy()] = True
    return screen


def _place(window: np.ndarray, size: int) -> np.ndarray:
    return ((window * _BASE) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def agreeing_windows(pairs: list[dict]) -> int:
    """How many of a question's windows match with placeholder values that agree over the whole passage."""
    votes = Counter(vw for p in pairs for vw in zip(p["theirs"], p["slots"], strict=True))
    there: dict[int, int] = {}
    back: dict[int, int] = {}
    for (theirs, own), _ in sorted(votes.items(), key=lambda x: (-x[1], x[0])):
        if theirs not in there and own not in back:
            there[theirs], back[own] = own, theirs
    return len({p["question_at"] for p in pairs if all(there.get(v) == w for v, w in zip(p["theirs"], p["slots"], strict=True))})


def best_passage(pairs: list[dict], least: float) -> int:
    """The most windows of a question that agree in one passage; 0 if no passage has ``least``.

    Matches belong together if they put the start of the question at the same
    word, or nearly so, since a changed value may have more words.  The whole
    document counts as a passage too, for questions with text put in between.
    """
    slack = max(1, (max(p["question_at"] for p in pairs) + WINDOW_WORDS) // 3)
    passages = defaultdict(list)
    for p in pairs:
        start = p["at"] - p["question_at"]
        # Stretches of twice the slack overlap by half, so that one of them holds all of a passage.
        for key in ("all", 0), ("exact", start), ("near", start // slack), ("near", start // slack + 1):
            passages[key].append(p)
    return max((agreeing_windows(some) for some in passages.values() if len(some) >= least), default=0)


def find_benchmark_leaks(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark question: ``(id, item, found)`` with the share of its windows found.

    A question is held if at least ``share`` of its distinct windows are.  One
    with fewer than five words has no window and is never found.  Null texts
    hold nothing; repeated rows count once; rows without an id are left out.
    """
    questions = template_windows(benchmark.where(F.col(item_text).isNotNull()).dropDuplicates([item]), item, item_text)
    questions = questions.select("window", F.col("id").alias("item"), F.col("at").alias("question_at"), F.col("slots").alias("theirs"))
    questions = staged(questions.join(questions.groupBy("item").agg(F.countDistinct("question_at").alias("windows")), "item"))
    screen = _screen(questions, min(1 << max(16, (questions.count() * 64).bit_length()), LARGEST_SCREEN))
    matches = template_windows(df, id, text, screen).join(questions, "window")
    pairs = matches.groupBy("id", "item", "windows").agg(F.collect_set(F.struct("question_at", "at", "theirs", "slots")).alias("pairs"))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            agreeing = [best_passage(p, share * n) for p, n in zip(part.column("pairs").to_pylist(), part.column("windows").to_pylist(), strict=True)]
            found = np.array(agreeing, np.float64) / part.column("windows").to_numpy()
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("item"), pa.array(found)], ["id", "item", "found"])

    held = pairs.mapInArrow(check, "id long, item long, found double").where(F.col("found") >= share)
    return held.select(F.col("id").alias(id), F.col("item").alias(item), "found")
