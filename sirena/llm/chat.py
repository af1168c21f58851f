"""Reconstruct reply-ordered conversations from messages that quote one another, and strip the quotes.

Lines starting with ``>`` are quoted, with one level per marker. Quoted and unquoted passages are normalized and
hashed, and an equi-join links each quoted passage to the message where it first appeared. A message's parent is the
one it quotes most at its shallowest quote level. Only hashes and ids are shuffled until the texts are ordered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sirena.functions.expressions import let
from sirena.llm.documents import WHITE_SPACE
from sirena.llm.reply_order import with_depth_first_order
from sirena.operators.columns import with_pushdown_barrier
from sirena.operators.skew import with_group_stats
from sirena.session import shuffle_cleanup_scope
from sirena.storage import materialize, materialized

MESSAGES_PER_PART = 512
MESSAGE_TEMPLATE = "<|%s|>\n%s\n"

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
# Matches the end of a quote attribution line in English, German, Spanish and French email.
_ATTRIBUTION_PATTERN = (
    r"(?iu)\b(wrote|writes|schrieb[^:]{0,200}|escribió|a écrit) ?:\s*$"
)
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|(?<=[。！？])|\n[ \t]*\n"


def parse_quote_levels(text: Column) -> Column:
    """Split a text into lines, each with its quote ``level`` and its ``content`` without quote markers.

    Attribution lines that introduce a deeper quote ("On Monday, Ana wrote:") are not message content and are dropped.
    """

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        quoted = struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("content"),
        )
        unquoted = struct(lit(0).alias("level"), line.alias("content"))
        return when(line.rlike(r"^[ \t]*>"), quoted).otherwise(unquoted)

    def drop_attributions(lines: Column) -> Column:
        def is_content_line(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            level_after_blank = when(
                next_line.content == "", get(lines, index + 2).level
            )
            precedes_quote = (
                greatest(next_line.level, level_after_blank, lit(0)) > line.level
            )
            return ~(precedes_quote & line.content.rlike(_ATTRIBUTION_PATTERN))

        return F.filter(lines, is_content_line)

    return let(
        transform(split(coalesce(text, lit("")), "\r?\n"), parse_line),
        drop_attributions,
    )


def _parsed(messages_df: DataFrame) -> DataFrame:
    """Parse each message into ``lines`` and add the ``message`` key that sorts it within its conversation."""
    key = struct(
        isnull("turn").alias("undated"),
        "turn",
        xxhash64("role", lit(0), "text").alias("content"),
    )
    parsed_df = messages_df.select(
        "conv_id",
        key.alias("message"),
        "role",
        parse_quote_levels(col("text")).alias("lines"),
    )
    return with_pushdown_barrier(parsed_df, ["message", "lines"])


def _normalize_passage(passage: Column) -> Column:
    return lower(
        regexp_replace(replace(passage, lit(" "), lit("")), r"[^\p{L}\p{N}]+", "")
    )


def _hash_passages(parsed_df: DataFrame) -> DataFrame:
    """Return the hash and length of each sentence and its lines, per quote level. Sentence hashes ignore wrapping."""
    levels_df = parsed_df.withColumn("level", explode(array_distinct("lines.level")))
    level_lines = transform(
        "lines",
        lambda line: when(line.level == col("level"), line.content).otherwise(""),
    )
    passages = let(
        split(array_join(level_lines, "\n"), _SENTENCE_BREAK_PATTERN),
        lambda sentences: array_union(
            sentences, flatten(transform(sentences, lambda s: split(s, "\n")))
        ),
    )
    normalized = array_distinct(transform(passages, _normalize_passage))
    passages_df = levels_df.select(
        "conv_id", "message", "level", explode(normalized).alias("letters")
    ).filter("letters != ''")
    return passages_df.select(
        "conv_id",
        "message",
        "level",
        xxhash64("letters").alias("passage"),
        length("letters").alias("letters"),
    )


def _find_quote_links(passages_df: DataFrame) -> DataFrame:
    """Sum the ``letters`` that each message quotes from each ``original`` message, per quote level."""
    source_message = F.min(when(col("level") == 0, col("message")))
    with_source_df = with_group_stats(
        passages_df,
        ["conv_id", "passage"],
        {"original": source_message},
        spread_by="message",
        having=F.max("level") > 0,
    )
    quotes_df = with_source_df.filter("level > 0 AND original < message")
    return quotes_df.groupBy("conv_id", "message", "level", "original").agg(
        F.sum("letters").alias("letters")
    )


def _build_reply_forest(parsed_df: DataFrame) -> DataFrame:
    """Return each message as a ``node`` in its conversation's ``tree``, with the ``parent`` it replies to."""
    parent_rank = struct(
        (-col("level")).alias("shallowness"), "letters", "original"
    ).alias("choice")
    with materialized(_hash_passages(parsed_df)) as passages_df:
        candidates_df = _find_quote_links(passages_df).select(
            "conv_id", "message", parent_rank
        )
        return materialize(
            parsed_df.select("conv_id", "message")
            .unionByName(candidates_df, allowMissingColumns=True)
            .groupBy(col("conv_id").alias("tree"), col("message").alias("node"))
            .agg(F.max("choice").original.alias("parent"))
        )


def thread_messages(messages_df: DataFrame) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) into reply trees, returning one row per message.

    Quotes are stripped from ``text``, ``reply_to`` is the parent's turn, and ``position`` is the depth-first order:
    each message follows its parent or an earlier sibling's subtree. A message that quotes no earlier message in its
    conversation starts a thread at ``depth`` 0, so a chat without quotes stays in turn order. If several messages
    are quoted equally, the latest is the parent.

    Duplicate rows count as one message. Ties on turn are broken by content hash, and null turns sort last.
    Null ids form one conversation, null text is treated as empty, and a null role stays null. Texts and
    conversations may have any length. Other columns are ignored, and empty input gives empty output.
    """
    parsed_df = _parsed(messages_df)
    with shuffle_cleanup_scope(messages_df.sparkSession):
        positions_df = with_depth_first_order(_build_reply_forest(parsed_df))
    unquoted_lines = F.filter("lines", lambda line: line.level == 0)
    content_df = parsed_df.select(
        struct(col("conv_id").alias("tree"), col("message").alias("node")).alias("key"),
        "role",
        btrim(array_join(unquoted_lines.content, "\n"), lit(WHITE_SPACE)).alias("text"),
        (size("lines") - size(unquoted_lines)).alias("quoted_lines"),
    ).dropDuplicates(["key"])
    threaded_df = content_df.join(positions_df, col("key") == struct("tree", "node"))
    return threaded_df.selectExpr(
        "tree AS conv_id",
        "position",
        "node.turn",
        "parent.turn AS reply_to",
        "depth",
        "role",
        "text",
        "quoted_lines",
    )


def format_conversations(
    threaded_df: DataFrame,
    template: str = MESSAGE_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render each conversation from ``thread_messages`` as a ``transcript`` with ordered ``messages`` metadata.

    ``template`` takes the role and the text. A null role is rendered as ``unknown``, and a message with no unquoted
    text is listed in ``messages`` but not rendered. Long conversations are split into rows numbered by ``part``.
    """
    formatted = when(
        col("text") != "",
        format_string(template, coalesce("role", lit("unknown")), "text"),
    )
    entry = struct(
        struct("position", "turn", "reply_to", "depth", "role").alias("place"),
        formatted.alias("written"),
    )
    parts_df = threaded_df.groupBy(
        "conv_id", expr(f"position div {messages_per_part}").alias("part")
    ).agg(
        sort_array(collect_list(entry)).alias("entries"),
        count("*").alias("n_messages"),
        count_if(col("depth") > 0).alias("n_replies"),
        F.sum("quoted_lines").alias("quoted_lines"),
    )
    return parts_df.withColumns(
        {
            "messages": col("entries.place"),
            "transcript": array_join("entries.written", ""),
        }
    ).drop("entries")
