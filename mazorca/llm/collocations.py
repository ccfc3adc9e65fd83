"""Phrases whose words keep company: exact counts over the whole corpus, per language.

A phrase can only be frequent if all its parts are. So the words, pairs and triples that are
frequent are found first, as hashed counts, and noted in bitmaps of a fixed size; what they let
through by chance costs time but changes no count. Then each task counts the remaining phrases of
its texts and builds a weighted automaton from them in sorted order. Automata are united by ranges
of first words, and the counts of a phrase's parts are looked up by composing automata.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.llm.count_automata import CountAutomaton, build, compose, union
from mazorca.llm.tables import groups_by_size, table
from mazorca.llm.word_keys import chained, keys_of, mixed, spans
from mazorca.session import written

LONGEST = 4  # words of a phrase
LEAST = 30  # occurrences of a phrase
COVERED = 80  # percent of a phrase's occurrences within a longer one that make it superfluous
BEST = 2000  # phrases reported per language
FILTER_BITS = 26  # each bitmap has two to this power bits: 8 MB, also when it is broadcast
_GROUP = 1 << 23  # bytes of text counted together
_KEPT = 500_000  # phrases that a task counts before it passes them on
_AT_ONCE = 32  # automata united in one go
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_GAPS, _BREAKS = np.zeros(256, bool), np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAPS[[*b" \t.,;:!?\n\x0b\x0c\r"]] = True


class Words(NamedTuple):
    """The words of several texts. Words of one piece of text have the same number in ``piece``."""
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    keys: np.ndarray


def _words(batches: Iterator[pa.RecordBatch], langs: list[str]) -> Iterator[Words]:
    """Words with keys that differ by language; new languages are added to ``langs``."""
    for batch in batches:
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        names = batch["lang"].to_pylist()
        langs += sorted({*names}.difference(langs))
        code = {name: i for i, name in enumerate(langs)}
        salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)
        for a, b in groups_by_size(texts, _GROUP):
            joined = b"\n".join(texts[a:b]).translate(_LOWER)
            data = np.frombuffer(joined, np.uint8)
            starts, ends = spans(~_GAPS[data])
            lang = np.repeat(np.array([code[x] for x in names[a:b]], np.int32),
                             np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts[a:b])]))))
            piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts)
            yield Words(joined, starts, ends, piece, lang, mixed(keys_of(data, starts, ends) ^ salt[lang]))


def _phrases(words: Words, filters: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two words and so on: the key of the phrase at each word, and where one stands
    whose parts all pass the filters."""
    keys = words.keys
    good = np.ones(len(keys), bool)
    for size in range(1, longest + 1):
        if size > 1:
            keys = chained(keys[:-1], words.keys[size - 1:])
            good = good[:-1] & good[1:] & (words.piece[:len(keys)] == words.piece[size - 1:])
        if size <= len(filters):
            bit = keys >> np.uint64(64 - FILTER_BITS)
            good = good & (filters[size - 1][bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        yield keys, good


def _frequent(docs: DataFrame, filters: list, least: int) -> np.ndarray:
    """A bitmap of the keys of all frequent phrases that are one word longer than ``filters`` is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in filters]
        for words in _words(batches, []):
            *_, (keys, good) = _phrases(words, known, len(known) + 1)
            found, n = np.unique(keys[good], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    often = docs.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    blocks = often.groupBy(F.shiftright(bit, 15).alias("block")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in blocks.toLocalIterator():  # at most 2048 rows of 4 KB
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _range(word: str, ranges: int) -> int:
    return zlib.crc32(word.encode()) % ranges


def _by_range(phrases: dict[str, object], ranges: int) -> Iterator[tuple[int, bytes]]:
    """Automata of the phrases, one for each range of first words. Phrases are split into words one
    range at a time, since tuples of words take much more memory than joined ones."""
    parts = defaultdict(list)
    for phrase in phrases:
        parts[_range(phrase.split(" ", 1)[0], ranges)].append(phrase)
    for number, part in parts.items():
        yield number, build(sorted((tuple(p.split(" ")), phrases[p]) for p in part)).dump()


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


_SHARDS = pa.schema([("lang", pa.string()), ("range", pa.int32()), ("n", pa.int64()), ("automaton", pa.binary())])
_ASKS = pa.schema([("lang", pa.string()), ("range", pa.int32()), ("asks", pa.int32()), ("automaton", pa.binary())])
_CUTS = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("cut", pa.int32()), ("a", pa.int64()),
                   ("l", pa.int64()), ("r", pa.int64())])
_DDL = {_SHARDS: "lang string, range int, n bigint, automaton binary",
        _ASKS: "lang string, range int, asks int, automaton binary",
        _CUTS: "lang string, words array<string>, cut int, a bigint, l bigint, r bigint"}


def _shards(docs: DataFrame, filters: list, longest: int, ranges: int) -> DataFrame:
    """Each task's counts as automata, and in rows without one its number of words per language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, langs = [f.value for f in filters], []
        counts: dict[int, Counter] = defaultdict(Counter)

        def passed_on() -> pa.RecordBatch:
            rows = [(langs[i], r, 0, automaton) for i, c in counts.items() for r, automaton in _by_range(c, ranges)]
            counts.clear()
            return _rows(rows, _SHARDS)

        for words in _words(batches, langs):
            n = np.bincount(words.lang, minlength=len(langs)).tolist()
            yield _rows([(langs[i], -1, k, None) for i, k in enumerate(n) if k], _SHARDS)
            for size, (keys, good) in enumerate(_phrases(words, known, longest), 1):
                at = np.flatnonzero(good)
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                for i, s, e, k in zip(words.lang[at].tolist(), words.starts[at].tolist(),
                                      words.ends[at + size - 1].tolist(), n.tolist()):
                    counts[i][b" ".join(words.data[s:e].split()).decode("utf-8", "replace")] += k
            if sum(map(len, counts.values())) > _KEPT:
                yield passed_on()
        yield passed_on()

    return docs.mapInArrow(run, _DDL[_SHARDS])


def _sorted_groups(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("lang", "range").sortWithinPartitions("lang", "range", *order)


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _united(shards: DataFrame, least: int, ranges: int) -> DataFrame:
    """One automaton with the full counts for each language and range, and beside it the questions
    to all ranges about the second parts of its phrases. A question's weight is the cut, the count of
    the phrase and that of its first part, which begins alike and so lies in the same automaton."""
    def answered(lang: str, number: int, automata: list[CountAutomaton]) -> pa.RecordBatch:
        whole = union(automata, least)
        counts = dict(whole.items())
        asked = {" ".join((*p[k:], "", *p[:k])): (a, counts[p[:k]]) for p, a in counts.items() for k in range(1, len(p))}
        return _rows([(lang, number, 0, whole.dump()), *((lang, r, 1, q) for r, q in _by_range(asked, ranges))], _ASKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for row in _single(batches):
            group = row["lang"], row["range"]
            if group != now and held:
                yield answered(*now, held)
                held = []
            now = group
            held.append(CountAutomaton.load(row["automaton"]))
            if len(held) >= _AT_ONCE:
                held = [union(held)]
        if held:
            yield answered(*now, held)

    return _sorted_groups(shards.filter("automaton IS NOT NULL")).mapInArrow(run, _DDL[_ASKS])


def _cuts(asks: DataFrame) -> DataFrame:
    """Every phrase with every cut and the counts of both parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for row in _single(batches):
            automaton = CountAutomaton.load(row["automaton"])
            if not row["asks"]:
                counts = automaton
                continue
            yield _rows([(row["lang"], [*left, *right], len(left), a, l, r)
                         for right, left, (a, l), r in compose(automaton, counts)], _CUTS)

    return _sorted_groups(asks, "asks").mapInArrow(run, _DDL[_CUTS])


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED, best: int = BEST,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Return each language's ``best`` phrases: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A to Z) and separated by spaces and tabs; phrases don't cross
    punctuation or line ends. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest
    cut, ``n`` all words of the language. The score is 2,000,000 a / (l + r), rounded down. A phrase is
    left out if a longer one holds at least ``covered`` percent of its occurrences. Ties go to the
    more frequent phrase, then by byte order. Null texts are empty, a null language is ``und``,
    repeated rows count each time, other columns are not read; without frequent phrases the
    result is empty."""
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    filters: list = []
    for _ in range(longest - 1):
        filters.append(spark.sparkContext.broadcast(_frequent(source, filters, least)))
    shards = written(_shards(source, filters, longest, ranges), "phrase-shards")
    totals = shards.groupBy("lang").agg(F.sum("n").alias("n"))

    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (l + r)")
    cuts = _cuts(_united(shards, least, ranges)).withColumn("score", score)
    phrases = written(cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low")), "phrases")
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> "
                   "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    longer = phrases.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), F.col("a").alias("longer")).groupBy(
        "lang", "words").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, ["lang", "words"], "left").filter(
        F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {covered} * CAST(a AS DECIMAL(20, 0))"))
    flat = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "low.l", "low.r", "low.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return flat.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best).join(
        totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(table(spark, base_dir, "documents"))
