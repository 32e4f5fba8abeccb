"""Convert a chat event log into training text using only built-in Spark functions.

The log has the columns ``conv_id``, ``seq`` (event order), ``turn`` (the position of the event's
message in the conversation), ``kind``, ``role`` and ``text``. The supported event kinds are:

=============  ==================================================================
``message``    starts a turn with its role and initial text
``delta``      appends streamed text
``edit``       replaces the text
``regenerate`` discards the current response and restarts it with the given text
``delete``     deletes the turn, unless a later non-delta event restores it
=============  ==================================================================

To mitigate skew, the log is partitioned by conversation and *part* (a range of turn numbers), so a
very large conversation is split across multiple tasks and output rows.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = EVENT_KINDS
TURNS_PER_PART = 256

_ESCAPE = "\\"
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``divider``, text, ``closing`` and a newline.

    In roles and text, a backslash is escaped as ``\\0`` and the three delimiters as ``\\1`` to
    ``\\3``. This prevents message content from injecting a turn and makes rendering reversible.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self):
        tags = astuple(self)
        if len(set(tags)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", tag) for tag in tags
        ):
            raise ValueError(
                "control strings must be three different tags, such as <turn>"
            )

    def escape(self, text: Column) -> Column:
        """Replace backslashes and delimiters with escape sequences."""
        for raw, escaped in self._codes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for raw, escaped in reversed(self._codes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(segment: Column) -> Column:
            role = F.substring_index(
                F.substring_index(segment, self.divider, 1), self.opening, -1
            )
            text = F.substring_index(segment, self.divider, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.array_remove(F.split(formatted, f"\\Q{self.closing}\\E\n"), "")
        return F.transform(segments, parse_turn)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss spans."""
        texts = F.transform(
            loss_spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])
        )
        return self.unescape(F.array_join(texts, ""))

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (raw, f"{_ESCAPE}{n}") for n, raw in enumerate((_ESCAPE, *astuple(self)))
        ]


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events to get the final ``role``, ``text`` and ``part`` per ``conv_id`` and ``turn``.

    Redelivered events are deduplicated and unknown kinds are dropped. A null kind defaults to
    ``message`` and null text to an empty string. A null ``conv_id``, ``turn`` or ``seq`` is treated
    as a regular value and sorts first. For equal ``seq``, deltas sort last and the text breaks
    remaining ties. The role is the latest non-null one, or an empty string if there is none.
    """
    kind = F.coalesce(F.col("kind"), F.lit(MESSAGE))
    text = F.coalesce(F.col("text"), F.lit(""))
    event = F.struct(
        F.col("seq"),
        (kind == DELTA).alias("appends"),
        (kind == DELETE).alias("deletes"),
        text.alias("text"),
    )
    part = F.floor(F.col("turn") / turns_per_part)
    event_log = (
        events.where(kind.isin(*EVENT_KINDS))
        .select("conv_id", part.alias("part"), "turn", "role", event.alias("event"))
        .groupBy(*_PART_KEYS, "turn", "event")
        .agg(F.max("role").alias("role"))
        .repartition(*_PART_KEYS)
    )
    turn_window = Window.partitionBy(*_PART_KEYS, "turn")
    seq_and_role = F.when(F.col("role").isNotNull(), F.struct("event.seq", "role"))
    event_log = event_log.withColumns(
        {
            "restart": F.max(F.when(~F.col("event.appends"), F.col("event"))).over(
                turn_window
            ),
            "role": F.coalesce(
                F.max(seq_and_role).over(turn_window)["role"], F.lit("")
            ),
        }
    )
    active_events = event_log.where(
        "restart IS NULL OR (event >= restart AND NOT restart.deletes)"
    )
    final_text = F.array_join(F.sort_array(F.collect_list("event"))["text"], "")
    return active_events.groupBy(*_PART_KEYS, "turn", "role").agg(
        final_text.alias("text")
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Render reconstructed messages as ``formatted`` and ``loss_spans`` per conversation part.

    Each span's ``start`` (0-based) and ``length`` are measured in code points of ``formatted``. The
    spans cover exactly the escaped text of the ``target_role`` messages. The output has one row per
    ``conv_id`` and ``part``; concatenate the parts in order to get the full conversation.
    """
    prefix = F.concat(
        F.lit(template.opening), template.escape(F.col("role")), F.lit(template.divider)
    )
    body = template.escape(F.col("text"))
    suffix = F.lit(f"{template.closing}\n")
    turns = messages.select(
        *_PART_KEYS,
        "turn",
        F.concat(prefix, body, suffix).alias("piece"),
        F.length(prefix).alias("lead"),
        F.when(F.col("role") == target_role, F.length(body)).alias("length"),
    )
    preceding_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(
        F.sum(F.length("piece")).over(preceding_window), F.lit(0)
    ) + F.col("lead")
    segments = F.sort_array(F.collect_list(F.struct("turn", "piece")))["piece"]
    spans = F.collect_list(
        F.when(F.col("length").isNotNull(), F.struct("start", "length"))
    )
    return (
        turns.withColumn("start", start.cast("int"))
        .groupBy(*_PART_KEYS)
        .agg(
            F.array_join(segments, "").alias("formatted"),
            F.sort_array(spans).alias("loss_spans"),
        )
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Reconstruct and render messages from an event log, omitting fully deleted conversations."""
    return render_messages(reconstruct_messages(events, turns_per_part), template)
