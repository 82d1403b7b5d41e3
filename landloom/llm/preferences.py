"""Format chosen/rejected conversation pairs for preference training using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.llm.expressions import cumulative_sums


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: opening marker, role, newline, text, closing marker, separator. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turn: Column) -> Column:
        """Render one turn as text."""
        suffix = self.closing + self.separator
        return F.concat(
            F.lit(self.opening), turn["role"], F.lit("\n"), turn["text"], F.lit(suffix)
        )


def collect_turns(turns: DataFrame) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows by ``conv_id`` into ``turns``, an ordered array of ``(role, text)``.

    Duplicate rows are removed. Turns are sorted by turn number, then role, then text, with nulls first.
    Rows with a null ``conv_id`` are dropped.
    """
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    messages = F.transform(sorted_turns, lambda turn: turn.dropFields("turn"))
    return (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(messages.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split ``(pair_id, chosen, rejected)`` pairs of ``(role, text)`` arrays into a prompt and two completions.

    The prompt is the longest common prefix of turns. Returns one row per input row, without a shuffle: ``pair_id``,
    ``n_prompt_turns``, the rendered ``prompt``, ``chosen`` and ``rejected``, and the loss masks ``chosen_mask`` and
    ``rejected_mask``. A mask lists the ``(start, end)`` spans of its completion that contribute to the loss: the text
    and closing marker of each turn of the trained role. Offsets are in code points, 0-based and end-exclusive.

    ``status`` is ``ok`` if the pair is valid for training. Otherwise it is ``identical``, ``no_answer`` (a completion
    has no turn of the trained role) or ``has_markup`` (a turn contains template markers and could inject extra turns).

    Null conversations are treated as empty and null turns are skipped. A null role becomes ``unknown`` and null text
    becomes an empty string. Nothing is truncated, IDs are passed through, and empty input returns no rows.
    """
    normalized = pairs.select(
        "pair_id",
        _fill_null_turns(F.col("chosen")).alias("good"),
        _fill_null_turns(F.col("rejected")).alias("bad"),
    )
    turn_matches = F.zip_with(
        "good", "bad", lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    n_prompt_turns = F.col("n_prompt_turns")
    split_pairs = normalized.withColumn(
        "n_prompt_turns",
        (F.array_position(F.array_append(turn_matches, False), False) - 1).cast("int"),
    )
    split_pairs = split_pairs.select(
        "pair_id",
        n_prompt_turns,
        F.slice("good", 1, n_prompt_turns).alias("shared"),
        *(
            F.slice(column, n_prompt_turns + 1, F.size(column)).alias(column)
            for column in ("good", "bad")
        ),
    )

    def has_answer(column: str) -> Column:
        return F.array_contains(F.col(column)["role"], template.trained_role)

    def has_markup(turn: Column) -> Column:
        content = F.concat_ws("\n", turn["role"], turn["text"])
        return content.contains(template.opening) | content.contains(template.closing)

    status = (
        F.when(F.size("good") + F.size("bad") == 0, "identical")
        .when(~has_answer("good") | ~has_answer("bad"), "no_answer")
        .when(F.exists(F.concat("shared", "good", "bad"), has_markup), "has_markup")
        .otherwise("ok")
    )
    source_columns = {"prompt": "shared", "chosen": "good", "rejected": "bad"}
    return split_pairs.select(
        "pair_id",
        n_prompt_turns,
        *(
            F.array_join(F.transform(column, template.render), "").alias(name)
            for name, column in source_columns.items()
        ),
        _build_loss_mask(F.col("good"), template).alias("chosen_mask"),
        _build_loss_mask(F.col("bad"), template).alias("rejected_mask"),
        status.alias("status"),
    )


def _fill_null_turns(turns: Column) -> Column:
    def fill_defaults(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        text = F.coalesce(turn["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.coalesce(F.transform(F.array_compact(turns), fill_defaults), F.array())


def _build_loss_mask(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss spans from turn lengths, so markers inside the text cannot shift the offsets."""

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.separator)
        start = end - len(template.closing) - F.length(turn["text"])
        return F.when(
            turn["role"] == template.trained_role,
            F.struct(start.alias("start"), end.alias("end")),
        )

    turn_ends = cumulative_sums(
        F.transform(turns, lambda turn: F.length(template.render(turn)))
    )
    return F.array_compact(F.zip_with(turns, turn_ends, build_span))
