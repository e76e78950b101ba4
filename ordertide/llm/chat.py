r"""Chat formatting: conversations as one training text each, with the spans to learn from.

Every run of turns by one role becomes a block::

    <turn user>
    first text
    <next>
    second text
    </turn>

A control string inside a text gets a backslash in front (``\</turn>``).  The
template's own markers always follow a line break, never a backslash, so
:func:`read_turns` gets the exact turns back from the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = "(</?turn|<next>)"
_NEXT = "\n<next>\n"
_END = "\n</turn>\n"


def escape(text: Column) -> Column:
    """Put a backslash before each control string."""
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def _merge(groups: Column, turn: Column) -> Column:
    """Add a turn to the last group if the role is the same, else begin a group."""
    last = F.element_at(groups, -1)
    begun = F.array(F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")))
    longer = F.array(F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts")))
    same = (F.size(groups) > 0) & (F.try_element_at(groups, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.concat(F.slice(groups, 1, F.size(groups) - 1), longer)).otherwise(F.concat(groups, begun))


def _pieces(group: Column) -> Column:
    """The texts of a group in order, each with the markers before and after it."""
    last = F.size(group["texts"]) - 1
    return F.transform(
        group["texts"],
        lambda text, i: F.struct(
            F.when(i == 0, F.concat(F.lit("<turn "), F.url_encode(group["role"]), F.lit(">\n"))).otherwise("").alias("before"),
            escape(text).alias("text"),
            F.when(i == last, _END).otherwise(_NEXT).alias("after"),
            (group["role"] == "assistant").alias("learn"),
        ),
    )


def _spans(pieces: Column) -> Column:
    """Where the assistant's texts lie in the formatted text (code points, end exclusive)."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        end = begin + F.length(piece["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + F.length(piece["after"])).alias("at"),
            F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` text and ``learn``, the spans of the assistant's texts.

    ``turns`` has conv_id, turn, role and text; turns are taken in order of
    turn (null last), ties by role and text, and repeated rows are kept.  A
    null text or role counts as empty; rows with a null conv_id are one
    conversation.  An empty table gives no rows; other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    no_groups = F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)")
    pieces = ordered.select(
        "conv_id", F.flatten(F.transform(F.aggregate("turns", no_groups, _merge), _pieces)).alias("pieces")
    )
    text = F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"]))
    return pieces.select("conv_id", F.array_join(text, "").alias("formatted"), _spans(F.col("pieces")).alias("learn"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, exactly as they went in."""
    blocks = F.filter(F.split(formatted, _END), lambda block: block != "")

    def turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.regexp_extract(header, "^<turn (.*)>$", 1))
        texts = F.split(F.substring(block, F.length(header) + 2, F.length(block)), _NEXT)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, learn: Column) -> Column:
    """All text under the spans to learn from, in order and unescaped."""
    return F.array_join(
        F.transform(learn, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: number of turns, their hash, and size and hash of the learned text."""
    read = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("learn")).alias("learned"),
    )
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
