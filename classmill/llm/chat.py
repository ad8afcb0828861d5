"""Convert multi-party dialogues into training examples, one from each participant's perspective.

Implemented entirely with DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.columns import prefix_scan, text_or_empty
from classmill.operators.lookup import Lookup
from classmill.operators.ordering import running_totals
from classmill.runtime.scratch import stored

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"

_MIN_TURN_ORDER = -1e300


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, the role, `` name=<speaker>`` for user turns, a newline, the content and ``end``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, message: Column) -> Column:
        """Render the header that precedes a message's content."""
        name = F.concat(
            F.lit(" name="), F.regexp_replace(self.defused(message["name"]), r"\s", "_")
        )
        return F.concat_ws("", F.lit(self.start), message.role, name, F.lit("\n"))

    def defused(self, text: Column) -> Column:
        """Escape start and end markers by inserting a space, so that a speaker cannot inject a fake turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
    id_col: str = "conv_id",
    order_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the rest as named users.

    Each output row has the dialogue ID, ``part``, ``assistant``, ``n_turns``, ``messages`` as ``(role, name,
    content)`` structs, the rendered ``text``, and ``loss_spans``: the code point ranges of the assistant's content,
    including end markers. The ``system`` speaker keeps its role and is not a participant. Other columns are ignored.

    Dialogues longer than ``max_turns`` are split into parts so that no task or row has to hold one in full.
    Leading system turns are repeated at the start of every later part, in addition to its ``max_turns``, and are
    excluded from the loss. Each part is rendered once per participant in that part; a part with only system turns
    is rendered once, with a null assistant and no loss spans.

    Turns are sorted by turn number (nulls first), then by speaker and text. Ties that span a part boundary are
    distributed by hash. Identical rows are deduplicated. Null speakers become ``unknown``, null text becomes an empty
    string, and turns with a null ID form one dialogue. Text is never truncated, and empty input yields no rows.
    """
    turn = F.struct(
        F.col(order_col).alias("number"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty(text_col).alias("content"),
    )
    parts_df = _with_part(
        turns_df.select(F.col(id_col).alias("id"), turn.alias("turn")), max_turns
    )
    dialogues_df = parts_df.groupBy("id", "part").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)

    def to_message(turn: Column) -> Column:
        is_assistant = turn.speaker == F.col("assistant")
        role = (
            F.when(turn.speaker == SYSTEM, SYSTEM)
            .when(is_assistant, ASSISTANT)
            .otherwise(USER)
        )
        name = F.when(role == USER, turn.speaker)
        return F.struct(
            role.alias("role"),
            name.alias("name"),
            template.defused(turn.content).alias("content"),
        )

    def render_message(message: Column) -> Column:
        return F.concat(
            template.header(message),
            message.content,
            F.lit(template.end + template.separator),
        )

    def get_loss_span(message: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.separator)
        start = end - len(template.end) - F.length(message.content)
        return F.when(
            message.role == ASSISTANT, F.struct(start.alias("start"), end.alias("end"))
        )

    turn_ends = prefix_scan(F.transform("rendered", lambda turn: F.length(turn)))
    return (
        dialogues_df.withColumn("assistant", F.explode_outer(participants))
        .withColumn("messages", F.transform("turns", to_message))
        .withColumn("rendered", F.transform("messages", render_message))
        .select(
            F.col("id").alias(id_col),
            "part",
            "assistant",
            F.size("messages").cast("long").alias("n_turns"),
            "messages",
            F.array_join("rendered", "").alias("text"),
            F.array_compact(F.zip_with("messages", turn_ends, get_loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def _with_part(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column, deduplicating and numbering turns only in dialogues with more than ``max_turns`` rows.

    Running counts are computed without the text content. Join keys are wrapped in structs so that null IDs match.
    """
    keyed_df = turns_df.select("*", F.struct("id").alias("dialogue"))
    oversized = Lookup.of(
        stored(keyed_df.groupBy("dialogue").count().where(F.col("count") > max_turns)),
        ["dialogue"],
    )
    if oversized.table.count() == 0:
        return turns_df.withColumn("part", F.lit(0).cast("long"))

    joined_df = oversized.attach(keyed_df)
    short_df = joined_df.where(F.isnull("count")).select(
        "id", "turn", F.lit(0).cast("long").alias("part")
    )
    deduped_df = stored(
        joined_df.where(F.isnotnull("count"))
        .select("dialogue", "id", "turn")
        .distinct()
    )
    deduped_df = deduped_df.withColumn(
        "place", F.coalesce(F.col("turn.number").cast("double"), F.lit(_MIN_TURN_ORDER))
    )
    counts_df = running_totals(
        deduped_df.select("dialogue", "place"), ["dialogue"], "place", n=F.count("*")
    ).drop("n_total")
    position = F.col("n_running") - F.col("n") + F.pmod(F.xxhash64("turn"), "n")
    part = F.coalesce(F.floor(position / max_turns), F.lit(0))
    parts_df = (
        Lookup.of(stored(counts_df), ["dialogue", "place"])
        .attach(deduped_df)
        .withColumn("part", part)
    )
    return short_df.union(parts_df.select("id", "turn", "part")).union(
        _repeat_system_prompts(parts_df, deduped_df)
    )


def _repeat_system_prompts(parts_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Return each dialogue's leading system turns once per part, from the first part with a non-system turn onward."""
    is_participant = F.col("turn.speaker") != SYSTEM
    summary_df = parts_df.groupBy("dialogue").agg(
        F.min(F.when(is_participant, F.struct("turn.number", "turn.speaker"))).alias(
            "first_speech"
        ),
        F.min(F.when(is_participant, F.col("part"))).alias("first_part"),
        F.collect_set("part").alias("parts"),
    )
    return (
        Lookup.of(stored(summary_df), ["dialogue"])
        .attach(turns_df.where(~is_participant))
        .where(F.struct("turn.number", "turn.speaker") < F.col("first_speech"))
        .select(
            "id",
            "turn",
            F.explode(
                F.filter("parts", lambda part: part >= F.col("first_part"))
            ).alias("part"),
        )
    )
