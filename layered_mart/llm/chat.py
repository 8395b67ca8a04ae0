"""Chat transcripts for training, rebuilt from event logs with built-in functions only.

A log has one row per event: ``conv_id``, ``seq`` (its place in the conversation's log), ``turn``
(the place of the message that it concerns), ``kind``, ``role``, ``text``, and optionally a
``message_id`` that tells the messages of one turn apart. The kinds are:

* ``message`` begins a message, and ``delta`` appends streamed text to it;
* ``edit`` replaces its text and leaves the other turns alone;
* ``regenerate`` begins it anew, and discards the later turns that had been begun before;
* ``delete`` removes it.

The log is shuffled once, by conversation and block of turns, so that a very long conversation is
spread over tasks. Sorting, folding and rendering all use that partitioning. A block that is hot
all the same first loses its superseded and redelivered events, in many tasks.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    greatest,
    instr,
    lag,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from layered_mart.operators.lookup import join_lookup
from layered_mart.operators.running import running_max, with_running_aggregates
from layered_mart.operators.skew import is_hot_key
from layered_mart.storage.scratch import ScratchSpace, materialize

TURNS_PER_PART = 128
START, END = "<|im_start|>", "<|im_end|>\n"

_EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
_MESSAGE_KEY = ("block", "turn", "message_id")
_MIN_SEQ = -(2**63)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """The log of finished ``turns`` (``conv_id``, ``turn``, ``role``, ``text``). Each row is a message, repeats too."""
    event = (
        "turn AS seq",
        "monotonically_increasing_id() AS message_id",
        "'message' AS kind",
    )
    return turns.selectExpr("conv_id", "turn", *event, "role", "text")


def resolve_final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into the messages that stand at its end: ``conv_id``, ``turn``, ``role`` and ``text``.

    An event that is delivered twice counts once. A null ``seq`` comes first, and ties go by the order
    message, edit, regenerate, delta, delete, and then by text. A null or unknown kind is a ``message``.
    A message has the first role that its events name. Null roles and texts are empty, null ids and
    turns are values like any other, and other columns are ignored.
    """
    return _resolve_events(events, TURNS_PER_PART).select(
        "block.conv_id", "turn", "role", "text"
    )


def format_conversations(
    events: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the ``final_messages`` of a log as ``<|im_start|>role\\ntext<|im_end|>\\n``, turn by turn.

    Returns ``conv_id``, ``part``, ``is_whole``, ``n_turns``, ``formatted`` and ``loss_spans``: where
    the texts of the ``loss_roles`` lie, as ``start`` (from 0) and ``length`` in code points. A
    conversation is its parts in ascending order. Unless its turns reach ``turns_per_part`` there is
    one, which ``is_whole``. Null turns come first, and the messages of one turn go by role and text.
    No text can forge a marker, and ``parse_turns`` gives every role and text back as it was.
    """
    header = concat(lit(START), url_encode("role"), lit("\n"))
    messages = _resolve_events(events, turns_per_part).withColumns(
        {"header": header, "body": escape(col("text"))}
    )
    so_far = (
        Window.partitionBy("block")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = concat("header", "body", lit(END))
    turn = struct(
        (F.sum(length(rendered)).over(so_far) - len(END) - length("body")).alias(
            "start"
        ),
        length("body").cast("bigint").alias("length"),
        col("role").isin(list(loss_roles)).alias("has_loss"),
        rendered.alias("rendered"),
    )
    parts = messages.select("block", "is_whole", turn.alias("turn")).groupBy(
        "block", "is_whole"
    )
    spans = expr(
        "transform(filter(turns, turn -> turn.has_loss), turn -> struct(turn.start, turn.length))"
    )
    return parts.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "block.*",
        "is_whole",
        size("turns").cast("bigint").alias("n_turns"),
        array_join("turns.rendered", "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|`` wherever only backslashes part them. All else stays."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted part."""

    def parsed(turn: Column) -> Column:
        header_length = instr(turn, "\n")
        text = substring(
            turn, header_length + 1, length(turn) - header_length - len(END)
        )
        return struct(
            url_decode(substring_index(turn, "\n", 1)).alias("role"),
            unescape(text).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{START}\E"), ""), parsed)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask of a formatted part, unescaped."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def _resolve_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    part = expr(
        f"coalesce((turn - pmod(turn, {turns_per_part})) DIV {turns_per_part}, {_MIN_SEQ})"
    )
    step = greatest(array_position(lit(list(_EVENT_KINDS)), col("kind")), lit(1)) - 1
    log = events.select(
        struct("conv_id", part.alias("part")).alias("block"),
        "turn",
        (col("message_id") if "message_id" in events.columns else lit(0)).alias(
            "message_id"
        ),
        coalesce(col("seq").cast("bigint"), lit(_MIN_SEQ)).alias("seq"),
        step.cast("tinyint").alias("kind"),
        coalesce("text", lit("")).alias("text"),
        "role",
    )
    event = struct("seq", "kind", "text")
    # Walking a message's events backwards, all that lies beyond the first one that is no delta has been superseded.
    backwards = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        *map(desc, ("seq", "kind", "text"))
    )
    superseded = (
        count_if(~_is_kind("delta")).over(
            backwards.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    redelivered = event.eqNullSafe(lag(event).over(backwards))
    marked = (
        _compact_hot_blocks(log)
        .repartition("block")
        .withColumn("counts", ~superseded & ~redelivered)
    )
    messages = marked.groupBy(*_MESSAGE_KEY).agg(
        coalesce(
            F.min(when(col("role").isNotNull(), struct("seq", "role")))["role"], lit("")
        ).alias("role"),
        array_join(
            sort_array(collect_list(when(col("counts"), event)))["text"], ""
        ).alias("text"),
        F.min(when(col("counts"), col("seq"))).alias("begun"),
        bool_or(col("counts") & _is_kind("delete")).alias("deleted"),
        _max_seq_where(_is_kind("regenerate")).alias("regenerated"),
    )
    # A message goes if it was begun before an earlier turn was regenerated, in its own block or in one before.
    earlier_turns = (
        Window.partitionBy("block")
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    within = when(col("turn").isNotNull(), F.max("regenerated").over(earlier_turns))
    messages = messages.withColumn("within", within).join(
        _get_multi_block_metadata(log), "block", "left"
    )
    standing = messages.filter(
        "NOT deleted AND begun >= greatest(begun, within, carried)"
    )
    return standing.selectExpr(
        "block", "blocks IS NULL AS is_whole", "turn", "role", "text"
    )


def _compact_hot_blocks(log: DataFrame) -> DataFrame:
    """The log with only those events of hot blocks that can still matter, each once."""
    hot = is_hot_key(log, ["block"])
    crowded = log.filter(hot).withColumn("message", struct(*_MESSAGE_KEY))
    milestones = crowded.groupBy("message").agg(
        coalesce(_max_seq_where(~_is_kind("delta")), lit(_MIN_SEQ)).alias("begun"),
        _max_seq_where(_is_kind("regenerate")).alias("regenerated"),
        F.min(when(col("role").isNotNull(), col("seq"))).alias("named"),
    )
    needed = join_lookup(crowded, milestones, ["message"], "inner").filter(
        "seq >= begun OR seq IN (regenerated, named)"
    )
    return log.filter(~hot).union(needed.select(*log.columns).distinct())


def _get_multi_block_metadata(log: DataFrame) -> DataFrame:
    """The blocks of conversations that have several, each with the last regeneration before it as ``carried``.

    Turns that are numbered far apart have a block each, so a conversation can be hot even among the blocks.
    """
    blocks = log.groupBy("block").agg(
        _max_seq_where(_is_kind("regenerate")).alias("regenerated")
    )
    with ScratchSpace(log.sparkSession) as scratch:
        blocks = scratch.stage(
            blocks.selectExpr(
                "*", "struct(block.conv_id) AS conversation", "block.part"
            )
        ).rows
        sizes = (
            blocks.groupBy("conversation")
            .agg(count("*").alias("blocks"))
            .filter("blocks > 1")
        )
        blocks = materialize(join_lookup(blocks, sizes, ["conversation"], "inner")).rows
    blocks = with_running_aggregates(
        blocks, ["conversation"], ["part"], carried=running_max(col("regenerated"))
    )
    return blocks.select("block", "blocks", "carried")


def _max_seq_where(condition: Column) -> Column:
    return F.max(when(condition, col("seq")))


def _is_kind(kind: str) -> Column:
    return col("kind") == _EVENT_KINDS.index(kind)
