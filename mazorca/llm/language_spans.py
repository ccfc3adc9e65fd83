"""Languages of a text, also where it switches between them.

Every word gets a score for each language from the Kneser-Ney models of short expressions.
The word's script, read off its UTF-8 lead bytes, leaves only languages written in it.
A Viterbi path over the words then labels spans: it may change the language at any word but
pays a penalty for it, so a borrowed word does not cut a sentence in two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.llm.byte_models import GROUP, ORDER, Scores, fit_models, letters, sequences
from mazorca.llm.tables import groups_by_size, held_out, table, texts_of

SWITCH_PENALTY = 25.0  # log-likelihood that a change of language must gain
PER_LANGUAGE = 2000  # documents of each language that its model is fitted on, at most
UNKNOWN = "und"
# Scripts by the first byte of a letter's UTF-8 form; a later entry wins within a word.
SCRIPTS = {"latin": (0x61, 0xCD), "greek": (0xCE, 0xCF), "cyrillic": (0xD0, 0xD4), "armenian": (0xD5, 0xD5),
           "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDB), "indic and thai": (0xE0, 0xE0), "georgian": (0xE1, 0xE1),
           "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED)}
_SCRIPT_OF = np.zeros(256, np.int64)
for _i, (_first, _last) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT_OF[_first:_last + 1] = _i
_SCRIPT_OF[0x80:0xC3] = 0  # inner bytes and symbols belong to no script
_NOT_USED = -20.0


class LanguageModel(NamedTuple):
    names: list[str]
    table: Scores  # score of the sample's expressions in each language
    scripts: np.ndarray  # 0 where a language uses a script, else a negative score


def fit(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
        per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit one model for each language on at most ``per_language`` documents, picked by a hash of
    their ids, so rare languages keep all of theirs. The shared counts cover all documents that
    have a language and lie outside the held-out fold; others are never learned from."""
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.filter(F.col("lang").isNotNull() & ~held_out())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit("language")), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).filter(
        F.col("place") <= per_language).select("doc_id", "lang").distinct().toArrow()  # bounded for each language
    names = sorted(set(picked["lang"].to_pylist()))
    if not names:
        none = np.zeros((0, 0))
        return LanguageModel([], Scores(np.zeros(0), none, np.zeros(0), none, none), np.zeros((len(SCRIPTS) + 1, 0)))
    kinds = pa.array(map({name: i for i, name in enumerate(names)}.get, picked["lang"].to_pylist()), pa.int32())
    chosen = F.broadcast(docs.sparkSession.createDataFrame(picked.append_column("kind", kinds)))
    models = fit_models(known.join(chosen, ["doc_id", "lang"]).select("text", "kind"), known, len(names))
    use = np.zeros((len(SCRIPTS) + 1, len(names)))
    np.add.at(use, _SCRIPT_OF, models.sizes)
    rare = use < 0.005 * use.sum(axis=0)
    rare[0] = False
    rare[rare.all(axis=1)] = False
    return LanguageModel(names, models.compared(lambda logs: logs - logs.mean(axis=1, keepdims=True)),
                         np.where(rare, _NOT_USED, 0.0))


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of the best path through ``scores`` (words x languages)."""
    n, k = scores.shape
    came, best = np.empty((n, k), np.int32), scores[0].copy()
    same = np.arange(k)
    for i in range(1, n):
        top = int(best.argmax())
        stay = best >= best[top] - penalty
        came[i] = np.where(stay, same, top)
        best = np.where(stay, best, best[top] - penalty) + scores[i]
    path = np.empty(n, np.int32)
    path[-1] = best.argmax()
    for i in range(n - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def _single_language(scores: np.ndarray, first: np.ndarray, owner: np.ndarray, penalty: float):
    """The best single language of each text, and whether no path with a switch can beat it:
    so if no stretch of words gains more than half the penalty in any other language."""
    best = np.add.reduceat(scores, first).argmax(axis=1)
    gain = scores - np.take_along_axis(scores, best[owner][:, None], axis=1)
    after = np.cumsum(gain, axis=0)
    apart = (2 * np.abs(after).max() + 1.0) * owner[:, None]  # keeps the running minimum within a text
    lowest = np.minimum.accumulate(after - gain - apart, axis=0)
    rise = np.maximum.reduceat((after - apart - lowest).max(axis=1), first)
    return best, rise <= penalty / 2


def label_texts(texts: list[str], names: list[str], known: Scores, script_scores: np.ndarray,
                penalty: float = SWITCH_PENALTY) -> list[tuple]:
    """(language, score, spans) of each text. Spans are (start, end, language) in characters and
    cover the text; the language is the one with the most letters and the score its share."""
    none = (UNKNOWN, 0.0, [])
    out = [none] * len(texts)
    if not names:
        return out
    for a, b in groups_by_size(texts, max(1 << 14, GROUP * 4 // (3 + len(names)))):
        data, starts, ends = letters(texts[a:b], ORDER)
        word = np.flatnonzero(np.diff(data != 32, prepend=False))
        word, stop = word[::2], word[1::2]
        if not len(word):
            continue
        owner = np.searchsorted(starts, word, side="right") - 1
        total = np.zeros((len(data) + 1, len(names)))
        total[ORDER:] = np.cumsum(known.of(sequences(data)), axis=0, dtype=np.float64)
        scripts = np.maximum.reduceat(_SCRIPT_OF[data], word)
        scores = total[stop + 1] - total[word] + script_scores[scripts]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        best, single = _single_language(scores, first, np.cumsum(np.diff(owner, prepend=owner[0]) > 0), penalty)
        sizes = stop - word
        for lang, alone, i, j in zip(best.tolist(), single.tolist(), first.tolist(), [*first[1:].tolist(), len(word)]):
            at = int(owner[i])
            text = texts[a + at]
            if not any(map(str.isalpha, text)):
                continue
            if alone:
                out[a + at] = (names[lang], 1.0, [(0, len(text), names[lang])])
                continue
            path = viterbi(scores[i:j], penalty)
            share = np.bincount(path, sizes[i:j], len(names))
            turns = np.flatnonzero(np.diff(path)) + 1
            inner = data[starts[at]:ends[at]]
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            chars = np.cumsum((raw & 0xC0) != 0x80) if len(raw) == len(inner) else np.arange(1, len(inner) + 1)
            cuts = [0, *(chars[word[i + turns] - starts[at]] - 1).tolist(), len(text)]
            langs = [names[path[t]] for t in (0, *turns.tolist())]
            top = int(share.argmax())
            out[a + at] = (names[top], float(share[top] / share.sum()), list(zip(cuts, cuts[1:], langs)))
    return out


def languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
              penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Return doc_id, lang_pred, score (0 to 1) and spans for every row. Null texts and texts
    without letters are ``und`` with score 0 and no spans. Repeated rows each keep a row."""
    source = texts_of(docs, id_col, text_col)
    names, script_scores = model.names, model.scripts
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    known = docs.sparkSession.sparkContext.broadcast(model.table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = label_texts([t or "" for t in batch["text"].to_pylist()], names, known.value, script_scores, penalty)
            langs, scores, parts = zip(*found) if found else ((), (), ())
            parts = [[{"start": s, "end": e, "lang": x} for s, e, x in p] for p in parts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(parts, spans)], ["doc_id", "lang_pred", "score", "spans"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, "
                                  "spans array<struct<start:int,end:int,lang:string>>")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language and language spans of every document."""
    docs = table(spark, base_dir, "documents")
    return languages(docs, fit(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
