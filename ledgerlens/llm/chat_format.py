"""Chat transcripts formatted for training, in windows that fit a token budget.

Every turn becomes `<|im_start|>role`, a line break, its text, `<|im_end|>` and a
line break.  Control strings inside a text get a backslash after their first
character (one more if they have some), so a text can neither open nor close a
turn and is read back unchanged.

A conversation that fits the budget is one window.  Of others, prefix sums of the
turns' tokens place the turns in windows: turns are never split, and windows start
so far apart that the conversation's longest turn still fits behind any other.  If
that turn takes more than half the room that the budget leaves, a turn that would
overrun the budget goes to a window of its own.  Each window repeats
the conversation's opening system turn and the last turns before it, as far as
they fit the history allowance.  The loss covers assistant texts, each in the
one window where it is not a repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What may follow the first character of a control string: of this template and of two common others.
_CONTROL = r"\||/?s>|/?INST\]"
HISTORY_TURNS = 2


def escape(text: Column) -> Column:
    """Put one backslash more after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def estimated_tokens(rendered: Column) -> Column:
    """Tokens of a rendered turn, at four bytes each."""
    return F.ceil(F.octet_length(rendered) / 4).cast("long")


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256,
                         tokens=estimated_tokens) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) into training windows.

    Returns conv_id, window (long, rising with the turns), text, context_turns
    (how many turns at the start are repetitions) and loss_spans (array of start,
    from 0, and length in characters of `text`).

    Turns are ordered by number, then role and text; a turn without a number comes
    last.  A null role or text counts as empty, null conversation ids form one
    conversation, repeated rows are turns of their own, and other columns are
    ignored.  No rows give no windows.  Only a single turn longer than the budget
    can exceed it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    in_order = Window.partitionBy("conv_id").orderBy("n")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    rows = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("n", F.row_number().over(by_turn))
            .withColumn("opening", (F.col("n") == 1) & (F.col("role") == "system"))
            .withColumn("body", escape(F.col("text"))))
    rows = rows.withColumn("part", F.struct(
        F.concat(head, "body", F.lit(END)).alias("text"), F.char_length(head).alias("head"),
        F.when(F.col("role") == "assistant", F.char_length("body")).alias("target")))
    rows = rows.withColumn("cost", tokens(F.col("part.text"))).drop("text", "body", "role")

    system = F.first(F.when(F.col("opening"), F.struct("part", "cost")), ignorenulls=True).over(so_far)
    rows = (rows.withColumn("system", system)
            .withColumn("begin", F.sum(F.when(F.col("opening"), 0).otherwise(F.col("cost"))).over(so_far)
                        - F.when(F.col("opening"), 0).otherwise(F.col("cost")))
            .withColumn("room", F.greatest(F.lit(2), budget - history - F.coalesce("system.cost", F.lit(0)))))
    whole = Window.partitionBy("conv_id")
    longest = F.max(F.when(~F.col("opening"), F.col("cost"))).over(whole)
    rows = rows.withColumn("fits", F.sum("cost").over(whole) <= budget).withColumn(
        "step", F.greatest(F.floor(F.col("room") / 2), F.col("room") - F.coalesce(longest, F.lit(0))))
    step = F.col("step")
    cell = F.when(F.col("fits"), 0).otherwise(F.floor(F.col("begin") / step))
    overruns = ~F.col("fits") & ~F.col("opening") & (F.col("begin") + F.col("cost") > cell * step + F.col("room"))
    rows = rows.withColumn("window", 2 * cell + overruns.cast("long"))

    before = [F.lag(F.when(~F.col("opening"), F.struct("part", "cost")), k).over(in_order)
              for k in range(1, HISTORY_TURNS + 1)]
    rows = rows.withColumn("before", F.when(
        F.coalesce(F.lag("window").over(in_order) != F.col("window"), F.lit(False)), F.array(*before)))
    spent, repeated = F.lit(0), []
    for k in range(HISTORY_TURNS):
        spent = spent + F.col("before")[k]["cost"]
        repeated.insert(0, F.when(spent <= history, F.col("before")[k]["part"]))
    context = F.filter(F.array(F.col("system.part"), *repeated), lambda p: p.isNotNull())
    rows = rows.withColumn("context", F.when(F.col("before").isNotNull(), context))

    windows = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("n", "part"))).alias("own"),
        F.first("context", ignorenulls=True).alias("context"))
    masked = F.transform("context", lambda p: p.withField("target", F.lit(None).cast("int")))
    parts = F.concat(F.coalesce(masked, F.array()), F.transform("own", lambda x: x["part"]))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("parts", begin, lambda done, p: F.struct(
        (done["at"] + F.char_length(p["text"])).alias("at"),
        F.when(p["target"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
            (done["at"] + p["head"]).alias("start"), p["target"].alias("length"))))).alias("spans")))
    return (windows.withColumn("parts", parts)
            .select("conv_id", "window", F.concat_ws("", F.transform("parts", lambda p: p["text"])).alias("text"),
                    F.coalesce(F.size("context"), F.lit(0)).alias("context_turns"),
                    spans["spans"].alias("loss_spans")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted window, as an array of role and text."""
    closed = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(closed, 1, F.size(closed) - 1), lambda t: F.struct(
        F.url_decode(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def read_targets(text: Column, spans: Column) -> Column:
    """The texts under the loss mask of a formatted window, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substr(text, s["start"] + 1, s["length"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: counts and SHA-256 digests of each conversation's turns and targets.

    A digest needs its conversation's text in order, so one row per window is
    gathered for each conversation.
    """
    new = F.filter(read_turns(F.col("text")), lambda _, at: at >= F.col("context_turns"))
    read = windows.select(
        "conv_id", "window", F.size(new).alias("turns"), F.char_length("text").alias("chars"),
        F.concat_ws("", F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("said"),
        F.concat_ws("", read_targets(F.col("text"), F.col("loss_spans"))).alias("learnt"))
    whole = read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learnt"))).alias("w"))
    said, learnt = (F.concat_ws("", F.col(f"w.{k}")) for k in ("said", "learnt"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars")
