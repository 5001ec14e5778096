r"""Chat formatting and loss masks for training, using only built-in Spark functions.

Each turn is rendered as ``<turn><role>ROLE</role>TEXT</turn>`` plus a newline. If a role or text
contains one of these tags, even an escaped one, a backslash is inserted after its ``<``, so
``</turn>`` becomes ``<\/turn>``. This prevents turn injection and leaves all other text unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    decode,
    encode,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from shelfcast.llm.reply_trees import select_best_paths

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"

_TAG_SUFFIX_PATTERN = r"(\\*/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """Escape chat template tags in ``text``."""
    return regexp_replace(text, "<" + _TAG_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\" + _TAG_SUFFIX_PATTERN, "<$1")


def format_conversations(
    messages: DataFrame,
    *,
    paths_per_tree: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each of the best paths through the reply trees of ``messages`` as one conversation.

    See ``select_best_paths`` for the input schema, the ranking, and the handling of nulls, ties and
    duplicate rows. The result has ``conv_id``, ``branch``, ``leaf_id``, ``path_score``, the text
    ``formatted``, and ``loss_spans``: the zero-based, end-exclusive code point offsets of the texts
    from ``trained_roles``. An empty text has an empty span. Texts and paths are never truncated.
    """
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    paths = select_best_paths(messages, paths_per_tree).withColumn(
        "body", escape(col("text"))
    )
    turns = paths.withColumn("turn", concat(header, "body", lit(TURN_END)))
    is_trained = col("role").isin(*trained_roles)
    turns = turns.withColumn("trained", when(is_trained, F.length("body")))

    cumulative_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    end = F.sum(F.length("turn")).over(cumulative_window) - len(TURN_END)
    span = struct((end - col("trained")).alias("start"), end.alias("end"))
    with_spans = turns.withColumn("span", when(col("trained").isNotNull(), span))
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return with_spans.groupBy("conv_id", "branch", "leaf_id", "path_score").agg(
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse(turn: Column) -> Column:
        role = substring_index(substring_index(turn, ROLE_END, 1), TURN_START, -1)
        text = substring_index(turn, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def decode_span(utf32: Column, span: Column) -> Column:
        # Decode one extra character so a leading U+FEFF is not mistaken for a byte-order mark.
        start = 4 * span["start"] - 3
        length = 4 * (span["end"] - span["start"] + 1)
        decoded = decode(
            substring(utf32, start.cast("int"), length.cast("int")), "UTF-32"
        )
        return unescape(substr(decoded, lit(2)))

    # Fixed-width UTF-32 allows slicing by offset. UTF-8 would need a scan from the start per span.
    encoded_once = array(encode(formatted, "UTF-32"))
    texts = transform(
        encoded_once,
        lambda utf32: transform(loss_spans, lambda s: decode_span(utf32, s)),
    )
    return texts[0]
