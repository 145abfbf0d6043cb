"""Chat formatting: one training text per conversation, with a loss mask over assistant turns.

A turn is serialised as ``<s>role``, a newline, its text and ``</s>``. Control strings in a role or
text are escaped by replacing their first character with a numeric HTML entity. This prevents
turn-marker injection and is fully reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import evaluate_once
from tillworks.llm.columns import null_to_empty, other_columns
from tillworks.llm.reply_trees import BRANCH_COLUMNS, select_top_branches

TURN_START = "<s>"
ROLE_END = "\n"
TURN_END = "</s>"
LOSS_ROLE = "assistant"

# The entity prefix must be escaped first. The rest are markers of this and other common templates.
CONTROL_STRINGS = (
    "&#",
    TURN_START,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|",
)

_PAGE_CHARS = 1024


def format_reply_trees(messages: DataFrame, num_branches: int = 1) -> DataFrame:
    """Format each reply tree branch chosen by ``select_top_branches`` as one conversation."""
    # Repartitioning by all keys would shuffle the texts twice: Spark normalises a floating-point
    # key for the window, then no longer recognises that partitioning as valid for the aggregation.
    turns = select_top_branches(messages, num_branches).repartition(
        "tree_id", "leaf_id"
    )
    return format_conversations(turns, BRANCH_COLUMNS)


def format_conversations(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and build the ``formatted`` text, in ``turn`` order, and ``loss_spans``.

    Each span is a half-open code point range ``[start, end)`` covering one assistant text,
    excluding markers. A null role or text is treated as an empty string.
    """
    role = _replace(_escape(null_to_empty("role")), ROLE_END, _html_entity(ROLE_END))
    body = _escape(null_to_empty("text"))
    header = F.concat(F.lit(TURN_START), role, F.lit(ROLE_END))
    formatted_turns = turns.select(
        *keys,
        "turn",
        F.concat(header, body, F.lit(TURN_END)).alias("written"),
        F.when(F.col("role") == LOSS_ROLE, F.length(header)).alias("loss_from"),
    )
    window = Window.partitionBy(*keys).orderBy("turn", "written")
    end = F.sum(F.length("written")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = end - F.length("written") + F.col("loss_from")
    span = F.struct(start.alias("start"), (end - len(TURN_END)).alias("end"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "written")))
    return (
        formatted_turns.withColumn("span", F.when(F.col("loss_from").isNotNull(), span))
        .groupBy(*keys)
        .agg(
            F.array_join(sorted_turns["written"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add ``turns`` (``role`` and ``text`` structs) and ``loss_text`` (the text in the loss spans).

    Both are derived only from ``formatted`` and ``loss_spans``, so they show what a trainer sees.
    """

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            F.floor(span[field] / _PAGE_CHARS) for field in ("start", "end")
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return F.substr(
            page_text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
        )

    def extract_loss_text(pages: Column) -> Column:
        texts = F.transform(
            "loss_spans", lambda span: _unescape(extract_span(pages, span))
        )
        return F.array_join(texts, "")

    turns = F.transform(F.array_remove(F.split("formatted", TURN_END), ""), parse_turn)
    # Indexing by code point scans from the start of the string, so split the text into pages once.
    pages = F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return conversations.select(
        *other_columns(conversations, "turns", "loss_text"),
        evaluate_once(turns).alias("turns"),
        F.transform(F.array(pages), extract_loss_text)[0].alias("loss_text"),
    )


def _html_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _escape(text: Column) -> Column:
    for control in CONTROL_STRINGS:
        text = _replace(text, control, _html_entity(control[0]) + control[1:])
    return text


def _unescape(text: Column) -> Column:
    for character in reversed(
        dict.fromkeys(marker[0] for marker in (*CONTROL_STRINGS, ROLE_END))
    ):
        text = _replace(text, _html_entity(character), character)
    return text
