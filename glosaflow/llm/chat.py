r"""Format conversations as training text with a loss mask, in Spark expressions only.

A block of the template holds adjacent turns of one role::

    ### role:
    first text<next/>second text</turn>

Inside texts and roles a backslash breaks every control string and doubles
every backslash, so removing one backslash before each character gives the
text back, whatever it holds. The mask is a list of pieces: the formatted text is
their concatenation, and the loss covers those flagged, which are the
assistant's texts alone, without marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, COLON, NEXT, END = "### ", ":\n", "<next/>", "</turn>\n"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    """Text in which no control string stands."""
    for plain, safe in (("\\", "\\\\"), ("##", "#\\#"), ("<next/>", "<\\next/>"), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(turns: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` text and ``pieces`` (text, loss) of every conversation.

    Turns are sorted by turn, then role and text, nulls first; repeated rows
    stay turns of their own. A null text or role is empty. Conversations with a
    null conv_id form one. An empty table gives no rows. Other columns are
    ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.flatten(F.transform(_same_role_runs(F.col("turns")), _block))
    return (gathered.select("conv_id", pieces.alias("pieces"))
            .select("conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces"))


def _same_role_runs(turns: Column) -> Column:
    """Sorted turns cut into arrays of adjacent turns with the same role."""
    firsts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                      lambda i: (i == 0) | (F.get(turns, i - 1)["role"] != F.get(turns, i)["role"]))
    return F.transform(F.arrays_zip(firsts.alias("first"),
                                    F.concat(F.slice(firsts, 2, F.size(firsts)), F.array(F.size(turns))).alias("next")),
                       lambda run: F.slice(turns, run["first"] + 1, run["next"] - run["first"]))


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block(run: Column) -> Column:
    """The pieces of one block: its head, its texts with marks between them, its end."""
    role = F.get(run, F.lit(0))["role"]
    head = F.concat(F.lit(HEAD), F.replace(escaped(role), F.lit(COLON), F.lit(":\\\n")), F.lit(COLON))
    texts = F.transform(run, lambda turn, i: F.array(
        _piece(F.when(i == 0, "").otherwise(NEXT), F.lit(False)),
        _piece(escaped(turn["text"]), role == ASSISTANT)))
    return F.concat(F.array(_piece(head, F.lit(False))), F.flatten(texts), F.array(_piece(F.lit(END), F.lit(False))))


def parsed(text: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    def turns(block: Column) -> Column:
        colon = F.instr(block, COLON)
        role = unescaped(F.substring(block, len(HEAD) + 1, colon - len(HEAD) - 1))
        texts = F.split(F.substring(block, colon + len(COLON), F.length(block)), NEXT, -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(text, END, -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the text and the mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` all text under the loss mask, joined without anything between.
    """
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.select("conv_id", parsed(F.col("formatted")).alias("turns"), loss.alias("loss"),
                                 F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
