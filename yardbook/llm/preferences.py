"""Build preference pairs for alignment training using only native Spark expressions.

Chosen and rejected conversations usually start with the same turns. Their longest common prefix is
rendered once as the prompt, and the remaining turns as two completions in which only the
assistant's output is left unmasked.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.documents import text_or_empty
from yardbook.operators.joins import join_summary
from yardbook.operators.ordered import order_groups
from yardbook.runtime import materialize_table

TURNS_PER_PART = 1024
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A template for rendering conversation turns. Defaults to the ChatML markers."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(turns, lambda turn: F.concat(*self._pieces(turn))), ""
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the unmasked spans of the :meth:`render` output.

        Each span covers the text and end marker of one turn of the trained role. ``start`` and
        ``stop`` are zero-based code point offsets.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            prefix_len, body_len, suffix_len = map(F.length, self._pieces(turn))
            start = acc["length"] + prefix_len
            spans = acc["spans"]
            span = F.struct(start.alias("start"), (start + body_len).alias("stop"))
            is_trained_role = turn["role"] == self.trained_role
            spans = F.when(is_trained_role, F.array_append(spans, span)).otherwise(
                spans
            )
            return F.struct(
                (start + body_len + suffix_len).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

    def _pieces(self, turn: Column) -> list[Column]:
        return [
            F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role)),
            F.concat(turn["text"], F.lit(self.end_of_turn)),
            F.lit(self.after_turn),
        ]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by conversation.

    Returns ``conv_id``, ``part``, ``parts``, ``prompt_turns``, ``prompt``, the completions
    ``chosen`` and ``rejected``, and their :meth:`~ChatTemplate.loss_spans` as ``chosen_spans`` and
    ``rejected_spans``. A conversation normally produces one row (part 0 of 1), regardless of how
    its turns are numbered. Conversations with more than ``turns_per_part`` turns are split into
    parts of that size, so no task collects an unbounded conversation; concatenate the parts in
    order to get the full prompt and completions. Both sides must use the same turn numbering.

    Identical sides produce two empty completions, and a missing side produces an empty prompt and
    one empty completion. Null text is treated as empty, a null role is masked, and a null turn
    number sorts first in part 0. Rows are deduplicated, and turns with the same number are ordered
    by role and text. Rows with a null ``conv_id`` are dropped. Other columns are ignored. Texts are
    never truncated, and empty input returns no rows.
    """
    turns = _prepare_turns(chosen, "chosen", template).unionByName(
        _prepare_turns(rejected, "rejected", template)
    )
    parts = _group_turns_by_part(turns, turns_per_part)
    turn_matches = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_len = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )
    prompt_turns = F.col("prompt_turns")
    parts = parts.withColumn(
        "prompt_turns", F.when(F.col("after_fork"), 0).otherwise(prefix_len)
    )
    completions = {
        side: F.slice(side, prompt_turns + 1, F.size(side)) for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        "parts",
        prompt_turns,
        template.render(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(
            template.loss_spans(completions[side]).alias(f"{side}_spans")
            for side in _SIDES
        ),
    )


def _prepare_turns(df: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    role = F.coalesce("role", F.lit(template.missing_role))
    return df.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.lit(side).alias("side"),
        F.struct(
            F.col("turn").alias("number"), role.alias("role"), text_or_empty()
        ).alias("turn"),
    )


def _group_turns_by_part(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect both sides' turns for each part, ranking turns only in oversized conversations."""
    # Wrap the turn number in a struct to make it a null-safe join key.
    turns = turns.withColumn("number", F.struct("turn.number"))
    turn_numbers = turns.select("conv_id", "number").distinct()
    part_counts = turn_numbers.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_part).alias("parts")
    )
    oversized = materialize_table(part_counts.filter(F.col("parts") > 1))
    defaults = {"part": F.lit(0).cast("long"), "parts": F.lit(1).cast("long")}
    if oversized.isEmpty():
        pairs = turns.groupBy("conv_id").agg(*_collect_per_side(F.col("turn")))
        return pairs.withColumns(defaults | {"after_fork": F.lit(False)})

    ranked = order_groups(
        join_summary(turn_numbers, oversized, ["conv_id"]), ["conv_id"], ["number"]
    ).rows
    ranked = ranked.withColumn("part", F.floor((F.col("place") - 1) / turns_per_part))
    turns = join_summary(turns, ranked, ["conv_id", "number"], "left")
    turns = turns.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    parts = turns.groupBy("conv_id", "part", "parts").agg(
        *_collect_per_side(F.col("turn"))
    )
    return parts.join(_find_parts_after_divergence(turns), ["conv_id", "part"], "left")


def _collect_per_side(value: Column) -> list[Column]:
    return [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, value))).alias(side)
        for side in _SIDES
    ]


def _find_parts_after_divergence(turns: DataFrame) -> DataFrame:
    """Find the parts after the first one in which the sides differ, by comparing turn hashes."""
    parts = turns.groupBy("conv_id", "part").agg(*_collect_per_side(F.xxhash64("turn")))
    divergences = parts.filter(F.col("chosen") != F.col("rejected")).groupBy("conv_id")
    divergences = divergences.agg(F.min("part").alias("fork"))
    later_parts = join_summary(parts, divergences, ["conv_id"]).filter(
        F.col("part") > F.col("fork")
    )
    return later_parts.select("conv_id", "part", F.lit(True).alias("after_fork"))
