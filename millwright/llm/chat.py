r"""A lossless chat template with a loss mask over the assistant's messages.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Which oil?[/INST][ROLE]tool[/ROLE]15W-40[/TURN]Use 15W-40.</s>

Control strings inside a text or role are escaped with a backslash after their first character, as in ``<\/s>``.
If there are already backslashes at that position, one more is added. All other text is unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.batches import Columns, slice_texts, with_batch_columns

BOS_TOKEN = "<s>"
# Opening and closing tags for the standard roles, followed by the three tags used for custom roles.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *filter(None, chain(*ROLE_DELIMITERS.values())),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)

# Matches just after the first character of a control string, even if backslashes follow that character.
_CONTROL_ESCAPE_POSITION = "|".join(
    rf"(?<={re.escape(tag[0])})(?=\\*{re.escape(tag[1:])})" for tag in CONTROL_STRINGS
)
_UNESCAPED = rf"([<\[])(?:{_CONTROL_ESCAPE_POSITION})"
_ESCAPED = re.compile(rf"([<\[])(?:{_CONTROL_ESCAPE_POSITION})\\")
_ROLE_BY_CLOSING_TAG = {
    closing_tag: role for role, (_, closing_tag) in ROLE_DELIMITERS.items()
}
_TURN_END = re.compile(
    "(" + "|".join(map(re.escape, [*_ROLE_BY_CLOSING_TAG, TURN_CLOSE])) + ")"
)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Apply the chat template to the output of :func:`~millwright.llm.reply_trees.select_top_branches`.

    Returns one row per ``conv_id`` and ``branch``. ``formatted`` holds the full conversation, and ``loss_spans``
    holds the half-open code point ranges of the assistant's messages, excluding tags. Each conversation must fit
    in a single string value.
    """
    opening_tag = F.concat(F.lit(ROLE_OPEN), _escape("role"), F.lit(ROLE_CLOSE))
    closing_tag = F.lit(TURN_CLOSE)
    for role, tags in ROLE_DELIMITERS.items():
        opening_tag = F.when(F.col("role") == role, tags[0]).otherwise(opening_tag)
        closing_tag = F.when(F.col("role") == role, tags[1]).otherwise(closing_tag)
    tagged = turns.withColumns(
        {"opening": opening_tag, "text": _escape("text"), "closing": closing_tag}
    )
    tagged = tagged.withColumn("piece", F.concat("opening", "text", "closing"))
    tagged = tagged.select(
        *["conv_id", "branch", "branch_score", "turn", "role", "piece"],
        *[
            F.length(name).alias(f"{name}_chars")
            for name in ("piece", "text", "closing")
        ],
    )
    window = Window.partitionBy("conv_id", "branch").orderBy("turn")
    with_offsets = tagged.withColumn(
        "end",
        len(BOS_TOKEN) + F.sum("piece_chars").over(window) - F.col("closing_chars"),
    )
    span = F.struct((F.col("end") - F.col("text_chars")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "piece")))["piece"]
    return with_offsets.groupBy("conv_id", "branch", "branch_score").agg(
        F.concat_ws("", F.lit(BOS_TOKEN), sorted_turns).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias(
            "loss_spans"
        ),
    )


def with_audit_columns(conversations: DataFrame) -> DataFrame:
    r"""Parse ``formatted`` and ``loss_spans``, and add counts and checksums to reconcile against the source.

    ``n_turns`` counts the turns, and ``turns_sha256`` hashes role, ``\n``, text, ``\n`` for each turn.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text covered by the loss mask.
    """

    def audit_batch(batch: pa.StructArray) -> Iterator[Columns]:
        for chunk in slice_texts(batch.field("formatted")):
            yield pa.RecordBatch.from_pylist(
                [_compute_digests(**row) for row in batch[chunk].to_pylist()]
            )

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    return with_batch_columns(
        conversations, F.struct("formatted", "loss_spans"), audit_batch, schema
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into the original ``(role, text)`` pair of each turn."""
    parts = _TURN_END.split(formatted.removeprefix(BOS_TOKEN))
    turns = []
    for content, closing_tag in zip(parts[0::2], parts[1::2]):
        if closing_tag == TURN_CLOSE:
            role, text = content.removeprefix(ROLE_OPEN).split(ROLE_CLOSE)
        else:
            role = _ROLE_BY_CLOSING_TAG[closing_tag]
            text = content.removeprefix(ROLE_DELIMITERS[role][0])
        turns.append((unescape(role), unescape(text)))
    return turns


def unescape(text: str) -> str:
    """Restore the original text by unescaping its control strings."""
    return _ESCAPED.sub(r"\1", text)


def _escape(col_name: str) -> Column:
    return F.regexp_replace(col_name, _UNESCAPED, r"$1\\")


def _compute_digests(
    formatted: str, loss_spans: list[dict[str, int]]
) -> dict[str, object]:
    turns = parse_turns(formatted)
    loss_text = "".join(
        unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
    )
    return {
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
    }
