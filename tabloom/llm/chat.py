r"""Render normalised turns as training text with a loss mask, using only built-in Spark functions.

    <s>[SYS]Be brief.[/SYS][INST]What ends a turn?[/INST][BOT]The string <\/s> does.</s>

Turn text is escaped by doubling backslashes and inserting one after the first character of each
control string. Every control string in the output is thus a real marker, and parsing is lossless.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.llm.expressions import bind

BOS_TOKEN = "<s>"
ROLE_START_TOKENS = {"system": "[SYS]", "user": "[INST]", "assistant": "[BOT]"}
ROLE_END_TOKENS = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}
# Any other role is written as [ROLE]name[/ROLE]text[/TURN].
ROLE_OPENER = "[ROLE]"
ROLE_CLOSER = "[/ROLE]"
TURN_CLOSER = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *ROLE_START_TOKENS.values(),
    *ROLE_END_TOKENS.values(),
    ROLE_OPENER,
    ROLE_CLOSER,
    TURN_CLOSER,
)

_ROW_KEY_COLUMNS = ("conv_id", "segment")
_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS),
    ]
)
_NAMED_ROLE_PATTERN = f"{re.escape(ROLE_OPENER)}(.*?){re.escape(ROLE_CLOSER)}"
_TURN_START_PATTERN = "|".join(
    [*map(re.escape, ROLE_START_TOKENS.values()), _NAMED_ROLE_PATTERN]
)
_TURN_END_PATTERN = "|".join(map(re.escape, [*ROLE_END_TOKENS.values(), TURN_CLOSER]))
_TURN_PATTERN = f"(?s)({_TURN_START_PATTERN})(.*?)(?:{_TURN_END_PATTERN})"


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", positions_per_row: int | None = None
) -> DataFrame:
    """Format `normalize_turns` output as rows of `conv_id`, `segment`, `formatted`, `loss_spans`.

    A loss span covers the escaped text of one `loss_role` turn, excluding its markers. Offsets are
    zero-based and end-exclusive: `start`/`end` in code points, `byte_start`/`byte_end` in UTF-8.

    Turns are ordered by position (nulls last), then part, role and text; duplicates are kept.
    Empty turns keep their markers. Other columns are ignored, and empty input gives empty output.
    By default each conversation is a single row (segment 0), so it must fit in one Spark string.
    Set `positions_per_row` to split long conversations into segments formatted by separate tasks.
    """
    segment = (
        F.floor(F.col("position") / positions_per_row)
        if positions_per_row
        else F.lit(0)
    )
    role = F.col("role")
    custom_role_tag = F.concat(F.lit(ROLE_OPENER), escape(role), F.lit(ROLE_CLOSER))
    start_token = F.coalesce(_map_lookup(ROLE_START_TOKENS, role), custom_role_tag)
    end_token = F.coalesce(_map_lookup(ROLE_END_TOKENS, role), F.lit(TURN_CLOSER))
    sort_key = F.struct(
        F.col("position").isNull().alias("last"), "position", "part", "role", "text"
    )
    rendered = turns.select(
        "conv_id",
        segment.cast("bigint").alias("segment"),
        "role",
        sort_key.alias("order"),
        F.concat(start_token, escape(F.col("text")), end_token).alias("written"),
    )
    conversation_window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("order")
    cumulative_window = conversation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bounds = []
    for prefix, length in (("", F.length), ("byte_", F.octet_length)):
        turn_end = len(BOS_TOKEN) + F.sum(length("written")).over(cumulative_window)
        bounds.append(
            (turn_end - length("written") + length(start_token)).alias(f"{prefix}start")
        )
        bounds.append((turn_end - length(end_token)).alias(f"{prefix}end"))
    with_spans = rendered.select(
        *_ROW_KEY_COLUMNS, "role", "written", F.struct(*bounds).alias("span")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("span", "written")))["written"]
    loss_span = F.when(role == loss_role, F.col("span"))
    return with_spans.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.concat(F.lit(BOS_TOKEN), F.array_join(sorted_turns, "")).alias("formatted"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""
    start_tokens, names, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), n) for n in (1, 2, 3)
    )
    role_by_token = {token: role for role, token in ROLE_START_TOKENS.items()}
    roles = F.zip_with(
        start_tokens,
        names,
        lambda token, name: F.coalesce(
            _map_lookup(role_by_token, token), unescape(name)
        ),
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(role.alias("role"), unescape(text).alias("text")),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(data: Column, span: Column) -> Column:
        span_bytes = F.substring(
            data, span.byte_start + 1, span.byte_end - span.byte_start
        )
        return unescape(span_bytes.cast("string"))

    return bind(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda s: extract_span(data, s)),
    )


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(collection_literal(mapping, "map<string,string>"), key)
