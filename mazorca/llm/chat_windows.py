"""Chat formatting in windows of a token budget.

A conversation is written out as one or more training texts. Prefix sums of turn tokens cut it
between turns into windows that fill the budget. Every later window starts with the system turn
and a limited stretch of the turns before it. These repeated turns give context only: the loss
mask covers each assistant text exactly once, in the window where it is new. A turn longer than
the budget gets a window of its own and stays whole.

A turn is written as ``<|role|>text<|end|>``. The characters ``&``, ``<`` and ``>`` and the
markers ``[INST]`` and ``[/INST]`` are escaped inside roles and texts, so no text can open or
close a turn, and ``unescaped`` restores them exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from mazorca.llm.tables import cut_lineage

BUDGET = 1024  # tokens of a window
HISTORY = 128  # tokens of earlier turns that a window repeats, at most
STRETCH = 64  # budgets of a conversation that one task cuts into windows
MARKUP_TOKENS = 3
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[INST]", "&#91;INST]"), ("[/INST]", "&#91;/INST]"))
TURN = r"<\|([^<>]*)\|>([^<>]*)<\|end\|>"


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def turn_tokens(text: Column) -> Column:
    """Words and signs of a text and the markup around it."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + MARKUP_TOKENS


def _with_offsets(turns: DataFrame) -> DataFrame:
    """Turns with ``stop``, the tokens of the conversation up to their end, and ``system``, its
    first system turn. Turns are dealt out by ranges of their order, so a conversation of any
    length is spread over tasks; what is carried over is one row per range and conversation."""
    order = ["turn", "role", "tie"]
    fixed = turns.withColumn("tie", F.xxhash64("text")).withColumn("salt", F.rand(1)).repartitionByRange(
        "conv_id", *order, "salt").withColumn("part", F.spark_partition_id())
    fixed = cut_lineage(fixed)
    inside = Window.partitionBy("conv_id", "part").orderBy(*order, "salt").rowsBetween(Window.unboundedPreceding, 0)
    is_system = F.when(F.col("role") == "system", F.struct(*order, "salt"))
    parts = fixed.groupBy("conv_id", "part").agg(
        F.sum("tokens").alias("sum"), F.min(is_system).alias("at"),
        F.min_by(F.struct("role", "text", "tokens"), is_system).alias("system"))
    of_conv = Window.partitionBy("conv_id").orderBy("part")
    whole = of_conv.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = parts.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"),
        F.coalesce(F.sum("sum").over(of_conv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.first("system", ignorenulls=True).over(whole).alias("system"),
        F.first("at", ignorenulls=True).over(whole).alias("at"))
    local = fixed.withColumn("stop", F.sum("tokens").over(inside))
    joined = local.join(carried, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
    return joined.select("conv_id", "role", "text", "tokens", (F.col("stop") + F.col("before")).alias("stop"), "system",
                         F.coalesce(F.struct(*order, "salt") == F.col("at"), F.lit(False)).alias("is_system"))


def _in_windows(rows: DataFrame, budget: int, history: int) -> DataFrame:
    """``rows`` with ``window``, the tokens in front of its first new turn, and ``old``, true for
    the copies of earlier turns that a window repeats.

    Each window takes turns until the next one no longer fits. The turns of a conversation pass
    by in order for that, in stretches of ``STRETCH`` budgets, so that a very long conversation
    is spread over tasks; only the last window of a stretch can end early."""
    size, begin = STRETCH * budget, F.col("stop") - F.col("tokens")
    stretch = F.floor(begin / size)
    ahead = (begin >= (stretch + 1) * size - history) & ~F.col("is_system")
    copies = F.when(ahead, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    dealt = rows.withColumn("stretch", stretch).withColumn("old", F.explode(copies)).withColumn(
        "stretch", F.col("stretch") + F.col("old").cast("int"))
    dealt = dealt.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "stop")
    dealt = dealt.withColumn("reserved", F.coalesce("system.tokens", F.lit(0)).cast("long"))
    keys = ["conv_id", "stretch", "old", "stop", "tokens", "reserved", "is_system"]
    kept = ["conv_id", "stop", "role", "text", "system", "is_system"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, recent, carried = None, [], None  # recent: place and tokens of turns that can be repeated
        for batch in batches:
            first = len(carried) if carried is not None else 0
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([carried, table]) if first else table
            places, windows, olds = [], [], []
            for at, (conv, part, old, stop, tokens, reserved, is_system) in enumerate(
                    zip(*(batch[k].to_pylist() for k in keys)), first):
                if (conv, part) != last:
                    last, recent, window, used = (conv, part), [], None, 0
                if not old:
                    if window is None or used + tokens > budget:
                        window = stop - tokens
                        used = reserved if window and not is_system else 0
                        room, again = min(history, budget - used - tokens), []
                        for place, n in reversed(recent):
                            if n > room:
                                break
                            room, used = room - n, used + n
                            again.append(place)
                        places += again
                        windows += [window] * len(again)
                        olds += [True] * len(again)
                    used += tokens
                    places.append(at)
                    windows.append(window)
                    olds.append(False)
                if not is_system:
                    recent.append((at, tokens))
                    while recent and sum(n for _, n in recent) > history:
                        recent.pop(0)
            out = table.select(kept).take(pa.array(places, pa.int64()))
            out = out.append_column("window", pa.array(windows, pa.int64())).append_column("old", pa.array(olds, pa.bool_()))
            yield from out.combine_chunks().to_batches()
            carried = table.take(pa.array([place for place, _ in recent], pa.int64()))
            recent = [(i, n) for i, (_, n) in enumerate(recent)]

    types = {f.name: f.dataType.simpleString() for f in dealt.schema}
    return dealt.mapInArrow(run, ", ".join(f"{k} {types[k]}" for k in kept) + ", window bigint, old boolean")


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and return one row per window: conv_id,
    window (rising, with gaps), text, loss (spans of characters, start and end, that a model
    is trained on) and repeated (how many turns at the front are context only).

    Turns are ordered by turn, then role and text; repeated rows are turns of their own. Null
    roles and texts count as empty. An empty table gives no rows; other columns are ignored."""
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    rows = _with_offsets(clean.withColumn("tokens", turn_tokens(F.col("text")).cast("long")))
    rows = _in_windows(rows, budget, history)
    turn = F.struct("stop", "old", "role", "text")
    windows = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.max("system").alias("system"),
        F.max("is_system").alias("has_system")).filter(F.exists("turns", lambda t: ~t["old"]))
    system = F.struct(F.lit(0).cast("long").alias("stop"), F.lit(True).alias("old"),
                      F.col("system.role").alias("role"), F.col("system.text").alias("text"))
    windows = windows.withColumn("turns", F.when(
        F.col("system").isNotNull() & ~F.col("has_system") & (F.col("window") > 0),
        F.concat(F.array(system), F.col("turns"))).otherwise(F.col("turns")))
    head = lambda t: F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(head(t), escaped(t["text"]), F.lit("<|end|>")).alias("all"), F.char_length(head(t)).alias("head"),
        F.char_length(escaped(t["text"])).alias("size"), ((t["role"] == "assistant") & ~t["old"]).alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + t["head"]
        span = F.array(F.struct(begin.alias("start"), (begin + t["size"]).alias("end")))
        return F.struct((done["at"] + F.char_length(t["all"])).alias("at"), F.when(
            t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return windows.withColumn("written", written).select(
        "conv_id", "window", F.array_join(F.col("written.all"), "").alias("text"),
        F.aggregate("written", start, add)["spans"].alias("loss"),
        F.size(F.filter("turns", lambda t: t["old"])).alias("repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: for each, the number of new turns, ``said`` (their roles and
    texts, each followed by a line feed) and ``learned`` (the text under the loss mask)."""
    new = lambda group: F.slice(F.regexp_extract_all("text", F.lit(TURN), F.lit(group)), F.col("repeated") + 1,
                                F.greatest(F.size(F.regexp_extract_all("text", F.lit(TURN), F.lit(1))), F.lit(1)))
    pairs = F.zip_with(new(1), new(2), lambda r, t: F.concat(unescaped(r), F.lit("\n"), unescaped(t), F.lit("\n")))
    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", F.size(pairs).cast("long").alias("n_turns"),
                          F.array_join(pairs, "").alias("said"), F.array_join(learned, "").alias("learned"),
                          F.char_length("text").cast("long").alias("n_chars"))


def conversation_digests(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format all conversations, read the result back and return per conversation how many turns
    and characters it holds, with digests of its turns and of the text that is trained on. The
    windows of a conversation pass by one after the other; none are kept."""
    windows = read_windows(format_conversations(turns, budget, history))
    kind = windows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return [conv, n, said.hexdigest(), size, learned.hexdigest(), chars]

        began = False
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if not began or r["conv_id"] != conv:
                    if began:
                        done.append(row())
                    began, conv, n, size, chars = True, r["conv_id"], 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                n, size, chars = n + r["n_turns"], size + len(r["learned"]), chars + r["n_chars"]
                said.update(r["said"].encode("utf-8", "surrogatepass"))
                learned.update(r["learned"].encode("utf-8", "surrogatepass"))
            yield _batch(done, batch.schema.field("conv_id").type)
            last = batch.schema.field("conv_id").type
        if began:
            yield _batch([row()], last)

    def _batch(rows: list, id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")
