"""Chat transcripts as training text, proved to read back.

A transcript holds ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each turn.
A text can contain these marks, or control strings of other chat templates,
and would then read as markup.  So each rendered turn is parsed again by the
grammar and compared with its source.  Where they differ, each control string
in the content is escaped by a backslash after its first character, which is
reversible, also for text that looks escaped already.  The finished transcript
is parsed and compared as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the transcript: before a role, between role and text, after a text.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings that must not occur inside a text: these marks and those of common templates.
CONTROL = (START, SEPARATOR, END, "<|system|>", "<|user|>", "<|assistant|>", "<|endoftext|>", "<s>", "</s>",
           "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_ANY = "|".join(re.escape(c) for c in CONTROL)
_REST = f"(?={'|'.join(re.escape(c[1:]) for c in CONTROL)})"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2")


def rendered(role: Column, text: Column) -> Column:
    """One turn of a transcript."""
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's own lambdas read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def parsed(transcript: Column) -> Column:
    """The turns of a transcript, an array of (role, text), or null where it breaks the grammar."""
    def turns(parts: Column) -> Column:
        marks, between = parts["marks"], parts["between"]
        n = F.floor(F.size(marks) / 3).cast("int")
        valid = ((marks == F.flatten(F.array_repeat(F.array(F.lit(START), F.lit(SEPARATOR), F.lit(END)), n)))
                 & F.forall(F.sequence(F.lit(0), n), lambda i: F.get(between, i * 3) == ""))
        return F.when((n > 0) & valid, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
            unescaped(F.get(between, i * 3 + 1)).alias("role"), unescaped(F.get(between, i * 3 + 2)).alias("text"))))

    return _bound(F.struct(F.regexp_extract_all(transcript, F.lit(_ANY), F.lit(0)).alias("marks"),
                           F.split(transcript, _ANY, -1).alias("between")), turns)


def _spans(turns: Column) -> Column:
    """Where the assistant's texts lie in the transcript: an array of (start from 0, length)."""
    kind = "struct<at:bigint,spans:array<struct<start:bigint,length:bigint>>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start:bigint,length:bigint>>)").alias("spans"))

    def step(seen: Column, turn: Column) -> Column:
        at = seen["at"] + len(START) + F.length(turn["shown_role"]) + len(SEPARATOR)
        length = F.length(turn["shown"]).cast("long")
        span = F.array(F.struct(at.alias("start"), length.alias("length")))
        return F.struct((at + length + len(END)).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(seen["spans"], span)).otherwise(seen["spans"])
                        .alias("spans")).cast(kind)

    return F.aggregate(turns, start.cast(kind), step, lambda seen: seen["spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by turn, then role and text; repeated rows
    are turns of their own.  A missing role or text counts as empty, and rows
    without a conv_id form one conversation.  ``loss_spans`` has the place of
    each assistant text in ``formatted``, in characters.  A conversation is one
    string, so its turns meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain = parsed(rendered(role, text)).eqNullSafe(source)
    shown = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), text.alias("text"),
        F.when(plain, role).otherwise(escaped(role)).alias("shown_role"),
        F.when(plain, text).otherwise(escaped(text)).alias("shown")).alias("turn"))
    chats = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    chats = chats.select("conv_id", "turns", F.array_join(
        F.transform("turns", lambda t: rendered(t["shown_role"], t["shown"])), "").alias("formatted"))
    same = parsed(F.col("formatted")).eqNullSafe(F.transform("turns", lambda t: F.struct(t["role"], t["text"])))
    return chats.select("conv_id", F.when(same, F.col("formatted"))
                        .otherwise(F.raise_error(F.lit("a transcript does not read back as its source")))
                        .alias("formatted"), _spans(F.col("turns")).alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted transcripts say and of the text under their loss spans."""
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    said = chats.select("conv_id", "formatted", parsed(F.col("formatted")).alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


#: What ``read_back`` returns, from the turns themselves; without ``formatted_chars``.
CHATS_READ_BACK = r"""
select conv_id, count(*) as n_turns,
       sha256(string_agg(coalesce(role, '') || chr(10) || coalesce(text, '') || chr(10), '' order by turn nulls first, coalesce(role, ''), coalesce(text, ''))) as turns_sha256,
       coalesce(sum(length(text)) filter (role = 'assistant'), 0)::bigint as loss_chars,
       sha256(coalesce(string_agg(coalesce(text, ''), '' order by turn nulls first, coalesce(role, ''), coalesce(text, '')) filter (role = 'assistant'), '')) as loss_sha256
from conversations group by conv_id
"""
