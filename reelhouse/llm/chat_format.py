r"""Conversations as marked-up training text, in DataFrame operations only.

A turn reads ``### role: text</turn>`` and a line end. Texts may hold the same
control strings, so every turn is parsed back after rendering; where the parser
does not return the turn as it was, its role and text are escaped:
``\`` as ``\b``, ``### `` as ``\h## ``, ``</turn>`` as ``\l/turn>`` and, in roles,
``:`` as ``\c``. The parser undoes these escapes in all turns, so a text that holds
one of them by itself is a conflict too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"


def escape(text: Column) -> Column:
    """Replace control strings reversibly."""
    for plain, coded in (("\\", "\\b"), (HEAD, "\\h## "), (END, "\\l/turn>")):
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape`` in texts and roles."""
    for coded, plain in (("\\l", "<"), ("\\h", "#"), ("\\c", ":"), ("\\b", "\\")):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def render(role: Column, text: Column) -> Column:
    """One turn as marked-up text."""
    return F.concat(F.lit(HEAD), role, F.lit(": "), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """Read marked-up text back into an array of ``role, text``."""

    def turn(x: Column) -> Column:
        role = F.substring_index(x, ": ", 1)
        text = F.substring_index(F.substr(x, F.length(role) + 3), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, HEAD)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments`` for every conversation of ``turns``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. Turns
    are in order of ``turn`` (null first), ties in order of role and text; repeated
    rows stay. A null role or text counts as empty. ``segments`` (``text, loss``) cut
    ``formatted`` into stretches; ``loss`` marks the texts of role ``learn_from``.
    A null ``conv_id`` is a conversation of its own; no rows give no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    same = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain = parse(render(role, text)) == same
    coded_role = F.when(plain, role).otherwise(F.replace(escape(role), F.lit(":"), F.lit("\\c")))
    coded_text = F.when(plain, text).otherwise(escape(text))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), coded_role.alias("head"), coded_text.alias("body")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))

    def stretches(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            part(F.concat(F.lit(HEAD), t.head, F.lit(": ")), F.lit(False)), part(t.body, t.role == learn_from), part(F.lit(END + "\n"), F.lit(False))
        )

    chats = chats.select("conv_id", F.flatten(F.transform("t", stretches)).alias("segments"))
    return chats.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text and its loss mask alone."""
    turns = F.transform(parse(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    return chats.select("conv_id", "formatted", turns.alias("turns"), F.array_join(loss, "").alias("loss")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
