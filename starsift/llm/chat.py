"""Chat formatting by prefix-target expansion, using only DataFrame functions."""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import any_of
from starsift.llm.frames import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start + role + separator + text + turn_end``.

    These three markers and the ``reserved`` markers of other chat formats are *control strings*.
    Inside a role or text, a control string is escaped by inserting a backslash after its first
    character, even if it is already escaped. Nothing else changes, so source code stays intact.
    """

    turn_start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "a control string needs two characters or more and no backslash, "
                "and a character that opens one may not stand inside any"
            )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.separator, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return self._replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return self._replace(text, self._opener() + r"\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        start, separator, end = map(
            F.lit, (self.turn_start, self.separator, self.turn_end)
        )
        return F.concat(start, self.escape(role), separator, self.escape(text), end)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` turns."""

        def parse_turn(segment: Column) -> Column:
            header = F.substring_index(segment, self.separator, 1)
            role = F.substr(header, F.lit(len(self.turn_start) + 1))
            text = F.substring_index(segment, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _replace(self, text: Column, pattern: str, replacement: str) -> Column:
        """Apply the regex only to text with a control string's first character; most has none."""
        may_match = any_of(
            map(text.contains, sorted({control[0] for control in self.controls}))
        )
        return F.when(
            may_match, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)

    def _opener(self) -> str:
        """Build a regex matching the first character of a control string at any escape depth."""
        alternatives = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        return f"({'|'.join(alternatives)})"


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    assistant: str = "assistant",
    train_turn_end: bool = False,
    turns_per_task: int = 128,
) -> DataFrame:
    """Build one example per assistant turn, with earlier turns as context and the reply as target.

    Takes ``(conv_id, turn, role, text)``; other columns are ignored. Returns ``conv_id``,
    ``n_turns`` (in the example), ``is_last``, ``text``, and the loss span in code points,
    ``text[loss_start:loss_end]``: the reply, plus its end marker if ``train_turn_end`` is set.
    A conversation that doesn't end in a reply gets a final example with null loss offsets, so that
    no turn is dropped.

    A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, then by
    role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation, and empty input produces no examples.

    Each example is a single string, so a conversation must fit in one row. Output size is quadratic
    in conversation length, so long conversations are repartitioned in chunks of ``turns_per_task``
    turns and their examples are flagged ``is_dealt``. The examples of any other conversation stay
    in one partition.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    total_turns = F.size("rendered")
    n_turns = F.col("n_turns")
    chunk_offset = F.col("done")
    rendered_df = _split_into_chunks(conversations, turns_per_task).select(
        "conv_id",
        "done",
        "is_dealt",
        F.transform("turns", lambda t: template.render(t["role"], t["text"])).alias(
            "rendered"
        ),
    )
    # A rendered turn starts with this prefix if and only if it is an assistant reply.
    reply_prefix = F.concat(
        F.lit(template.turn_start),
        template.escape(F.lit(assistant)),
        F.lit(template.separator),
    )
    last_turn = F.element_at("rendered", n_turns)
    turn_numbers = F.sequence(
        chunk_offset + 1, F.least(chunk_offset + turns_per_task, total_turns)
    )
    examples = (
        rendered_df.withColumn("n_turns", F.explode(turn_numbers))
        .filter(last_turn.startswith(reply_prefix) | (n_turns == total_turns))
        .withColumn("text", F.array_join(F.slice("rendered", 1, n_turns), ""))
        .withColumn(
            "reply_end", F.when(last_turn.startswith(reply_prefix), F.length("text"))
        )
    )
    reply_end = F.col("reply_end")
    return examples.select(
        "conv_id",
        "n_turns",
        (n_turns == total_turns).alias("is_last"),
        "text",
        (reply_end - F.length(last_turn) + F.length(reply_prefix)).alias("loss_start"),
        (reply_end - (0 if train_turn_end else len(template.turn_end))).alias(
            "loss_end"
        ),
        "is_dealt",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and hash each conversation's turns and trainable text.

    ``turns_sha256`` covers role, newline, text and newline of every turn of the last example.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text of all loss spans, in order.
    """
    # Aggregate co-located examples separately, since they can be grouped without a shuffle.
    colocated_df = examples.filter("NOT is_dealt")
    repartitioned_df = examples.filter("is_dealt")
    return _compute_digests(colocated_df, template).union(
        _compute_digests(repartitioned_df, template)
    )


def _compute_digests(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    start = F.col("loss_start")
    end = F.col("loss_end")
    extracted_df = examples.select(
        "conv_id",
        "n_turns",
        F.length("text").alias("chars"),
        template.unescape(F.substr(F.col("text"), start + 1, end - start)).alias(
            "loss"
        ),
        F.when(F.col("is_last"), F.col("text")).alias("whole"),
    )
    loss_texts = F.sort_array(F.collect_list(F.struct("n_turns", "loss")))["loss"]
    conversations = extracted_df.groupBy("conv_id").agg(
        template.parse(F.max("whole")).alias("turns"),
        F.array_join(loss_texts, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_into_chunks(conversations: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Return a row per chunk with its turn offset in ``done``; shuffle only multi-chunk ones."""
    step = F.lit(turns_per_chunk)
    total_turns = F.size("turns")
    short_df = conversations.filter(total_turns <= step).withColumn("done", F.lit(0))
    chunk_offsets = F.explode(F.sequence(F.lit(0), total_turns - 1, step))
    long_df = conversations.filter(total_turns > step).withColumn("done", chunk_offsets)
    repartitioned_df = long_df.repartition("conv_id", "done").withColumn(
        "is_dealt", F.lit(True)
    )
    return short_df.withColumn("is_dealt", F.lit(False)).union(repartitioned_df)
