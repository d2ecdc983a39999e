"""Reconstruct reply threads from e-mail or forum-style quotations, and strip the quoted text.

Lines starting with ``>`` are quoted, and the number of markers gives the nesting level. Quoted lines and sentences
are normalised, hashed and joined to the hashes of the unquoted text in the same conversation. A message's parent is
the source of its outermost quotation. Nested levels identify that source's own parent if it quotes nothing itself.
All other messages default to the previous turn.

Only DataFrame operations are used, and none collects a whole conversation, so heavy skew is tolerated. Ordering uses
hashes only. Texts are shuffled once to build the transcripts, or twice for long conversations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgauge.llm.corpus import with_row_index, text_or_empty
from airgauge.operators.skew import lookup_join
from airgauge.session import MAX_BROADCAST_ROWS
from airgauge.sources.scratch import materialize, materialize_and_clean_up

# Shorter passages, such as "Thanks.", are too ambiguous to identify the quoted message.
MIN_PASSAGE_CHARS = 12

_END_OF_TURN = "<|end|>"

_FENCED_CODE = r"^```(?s:.*?)^```"
_QUOTE_MARKS = r"^(?:[ \t]*+>)++"
_ATTRIBUTION = (
    r"^.{0,200}?\b(?:wrote|writes|said|schrieb[^:\n]{0,80}|a écrit|escribió) ?:\s*\n"
)


def _strip_quotations(text: Column) -> Column:
    """Remove quoted lines and their attribution line. Quote markers inside fenced code blocks are ignored."""
    unquoted = F.regexp_replace(
        text,
        rf"(?md)({_FENCED_CODE})|(?:{_ATTRIBUTION})?{_QUOTE_MARKS}.*(?:\s*\n)?",
        "$1",
    )
    return F.when(text.contains(">"), F.btrim(unquoted, F.lit("\r\n"))).otherwise(text)


def _extract_quotes_by_level(messages: DataFrame) -> DataFrame:
    """Return one row per message and quote nesting ``level``, with that level's lines in ``quoted``."""
    lines = F.regexp_extract_all(
        "text", F.lit(rf"(?md){_FENCED_CODE}|({_QUOTE_MARKS}.*)"), 1
    )

    def parse_line(line: Column) -> Column:
        level = F.length(
            F.translate(F.regexp_extract(line, _QUOTE_MARKS, 0), " \t", "")
        )
        return F.struct(
            level.alias("level"), F.regexp_replace(line, _QUOTE_MARKS, "").alias("text")
        )

    with_quotes = messages.filter(F.col("text").contains(">")).select(
        "*", F.transform(lines, parse_line).alias("lines")
    )
    levels = with_quotes.withColumn(
        "level", F.explode(F.array_remove(F.array_distinct("lines.level"), 0))
    )
    level_lines = F.filter("lines", lambda line: line.level == F.col("level"))
    return levels.select(
        "conversation",
        "key",
        "level",
        F.array_join(level_lines["text"], "\n").alias("quoted"),
    )


def _split_passages(df: DataFrame, text: Column) -> DataFrame:
    """Explode text into lines and sentences, each with a ``passage`` hash that ignores line wrapping and case."""
    df = df.withColumn("whole", text)
    segments = F.concat(F.split("whole", "\n"), F.split("whole", r"(?<=[.!?])\s+"))
    normalised = F.transform(
        segments,
        lambda segment: F.lower(F.regexp_replace(segment, r"[^\p{L}\p{N}]+", "")),
    )
    exploded = df.withColumn(
        "piece", F.explode(F.array_distinct(normalised))
    ).withColumn("chars", F.length("piece"))
    return exploded.filter(F.col("chars") >= MIN_PASSAGE_CHARS).withColumn(
        "passage", F.xxhash64("conversation", "piece")
    )


def _infer_parents_from_quotes(messages: DataFrame, indexed: DataFrame) -> DataFrame:
    """Infer the ``parent`` of each ``message`` from quotations where possible, along with the ``link`` type."""
    message_ids = indexed.select("key", "message")
    quotes = _split_passages(_extract_quotes_by_level(messages), F.col("quoted"))
    quotes = materialize(
        quotes.select("conversation", "key", "level", "passage", "chars").join(
            message_ids, "key"
        )
    )
    convs_with_quotes = materialize(quotes.select("conversation").distinct())
    unquoted = _split_passages(
        lookup_join(messages, convs_with_quotes, ["conversation"]),
        _strip_quotations(F.col("text")),
    )
    unquoted = unquoted.select("key", "passage").join(message_ids, "key")
    passage_sources = unquoted.groupBy("passage").agg(F.min("message").alias("parent"))

    matches = lookup_join(quotes, materialize(passage_sources), ["passage"]).filter(
        "parent < message"
    )
    matches = matches.groupBy("message", "level", "parent").agg(
        F.sum("chars").alias("chars")
    )
    levels = matches.groupBy("message", "level").agg(
        F.max_by("parent", F.struct("chars", "parent")).alias("parent")
    )
    outer_source = F.lag("parent").over(Window.partitionBy("message").orderBy("level"))
    link_type = F.when(outer_source.isNull(), "quote").otherwise("nested_quote")
    candidates = levels.select(
        F.coalesce(outer_source, "message").alias("message"),
        link_type.alias("link"),
        "parent",
    )
    best = F.max_by(
        F.struct("link", "parent"), F.struct(F.col("link") == "quote", "parent")
    )
    return (
        candidates.filter("parent < message")
        .groupBy("message")
        .agg(best.alias("best"))
        .select("message", "best.*")
    )


def _compute_euler_tour(tree: DataFrame) -> DataFrame:
    """For each ``message``, compute its ``depth`` and the messages ``left`` in depth-first order, including itself.

    The Euler tour enters and exits each message once. Its steps form a linked list whose suffix sums are computed by
    pointer doubling, so the number of passes is logarithmic in the size of the longest conversation.
    """
    replies = with_row_index(
        tree.filter("parent IS NOT NULL").select("message", "parent"),
        ["parent", "message"],
        "rank",
    )
    next_replies = replies.select(
        "parent", (F.col("rank") - 1).alias("rank"), F.col("message").alias("sibling")
    )
    siblings = replies.join(next_replies, ["parent", "rank"]).select(
        "message", "sibling"
    )
    children = replies.groupBy("parent").agg(F.min("message")).toDF("message", "child")
    message, parent, child, sibling = map(
        F.col, ("message", "parent", "child", "sibling")
    )

    def make_step(step_id: Column, next_id: Column, is_entry: int) -> Column:
        counts = (
            F.lit(is_entry).cast("long").alias("left"),
            F.lit(1 - 2 * is_entry).cast("long").alias("depth"),
        )
        return F.struct(step_id.alias("step"), next_id.alias("next"), *counts)

    entry_step = make_step(2 * message, F.coalesce(2 * child, 2 * message + 1), 1)
    exit_step = make_step(2 * message + 1, F.coalesce(2 * sibling, 2 * parent + 1), 0)
    nodes = tree.join(siblings, "message", "left").join(children, "message", "left")
    steps = materialize(nodes.select(F.inline(F.array(entry_step, exit_step))))
    while not (pending := steps.filter("next IS NOT NULL")).isEmpty():
        successors = steps.toDF("next", "beyond", "more_left", "more_depth")
        advanced = pending.join(successors, "next").selectExpr(
            "step", "beyond", "left + more_left", "depth + more_depth"
        )
        steps = materialize(steps.filter("next IS NULL").union(advanced))
    return steps.filter("step % 2 = 0").selectExpr(
        "step DIV 2 AS message", "left", "depth"
    )


def _compute_reply_order(messages: DataFrame) -> DataFrame:
    message_keys = messages.select("conversation", "conv_id", "turn", "key").distinct()
    indexed = with_row_index(
        message_keys, ["conversation", F.asc_nulls_last("turn"), "key"], "message"
    )
    linked = materialize(
        indexed.join(_infer_parents_from_quotes(messages, indexed), "message", "left")
    )
    message, first = F.col("message"), F.col("first")
    conversation_stats = linked.groupBy("conversation").agg(
        F.min(message).alias("first"),
        F.count("*").alias("size"),
        F.bool_or(F.col("parent") < message - 1).alias("branches"),
    )
    tree = lookup_join(
        linked, materialize(conversation_stats), ["conversation"]
    ).withColumns(
        {
            "parent": F.coalesce("parent", F.when(message > first, message - 1)),
            "link": F.coalesce("link", F.when(message > first, "order")),
        }
    )
    with_tour = tree.join(
        _compute_euler_tour(
            materialize(tree.filter("branches").select("message", "parent"))
        ),
        "message",
        "left",
    )
    return with_tour.select(
        *("conv_id", "key"),
        F.coalesce(F.col("size") - F.col("left"), message - first).alias("position"),
        F.coalesce("depth", message - first).alias("depth"),
        (message - first).alias("number"),
        (F.col("parent") - first).alias("reply_to"),
        "link",
    )


def _with_parts(
    messages: DataFrame, reply_order: DataFrame, part_messages: int
) -> DataFrame:
    """Add each message's ``part``. Short conversations fit entirely in part 0 and need no shuffle."""

    def join_parts(df: DataFrame) -> DataFrame:
        later_parts = reply_order.filter("part > 0").select("key", "part")
        return (
            df.dropDuplicates(["key"])
            .join(later_parts, "key", "left")
            .withColumn("part", F.zeroifnull("part"))
        )

    sizes = messages.groupBy("conversation").count()
    long_convs = materialize(sizes.filter(F.col("count") > part_messages).drop("count"))
    if long_convs.count() > MAX_BROADCAST_ROWS.of(messages.sparkSession):
        return join_parts(messages)
    single_part = messages.join(
        F.broadcast(long_convs), "conversation", "left_anti"
    ).withColumn("part", F.lit(0).cast("long"))
    return single_part.unionByName(
        join_parts(messages.join(F.broadcast(long_convs), "conversation", "left_semi"))
    )


def link_replies(conversations: DataFrame, part_messages: int = 128) -> DataFrame:
    """Return one row per message in ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), quotations removed.

    ``number`` is the message's 0-based index by turn within its conversation, and ``reply_to`` is its parent's number.
    ``link`` records how the parent was inferred: "quote", "nested_quote" or "order". ``position`` is the index in
    reply order (a pre-order traversal of the reply tree), and ``depth`` is the distance from the root message.
    Every ``part_messages`` positions form a ``part``, and the result is partitioned by conversation and part.

    A passage found in several messages is attributed to the earliest. A quotation with no earlier source is removed
    without creating a link. Null texts are treated as empty, and texts are never truncated. Null ids form one
    conversation, null turns sort last, and ties on turn are broken by row hash. Identical rows are deduplicated.
    Other columns are ignored, and empty input produces no rows.
    """
    messages = conversations.select(
        "conv_id", "turn", "role", text_or_empty().alias("text")
    )
    null_safe_id = (F.isnull("conv_id"), "conv_id")
    key = F.xxhash64(
        *null_safe_id, F.isnull("turn"), "turn", F.isnull("role"), "role", "text"
    )
    messages = messages.withColumns(
        {"conversation": F.xxhash64(*null_safe_id), "key": key}
    )
    reply_order = materialize_and_clean_up(lambda: _compute_reply_order(messages))
    reply_order = reply_order.withColumn(
        "part", F.expr(f"position DIV {int(part_messages)}")
    )
    # Union and aggregate: a join would partition by message, forcing another shuffle of all texts for the transcripts.
    unioned = _with_parts(messages, reply_order, part_messages).unionByName(
        reply_order, allowMissingColumns=True
    )
    columns = (
        "position",
        "number",
        "reply_to",
        "link",
        "depth",
        "turn",
        "role",
        "text",
    )
    by_message = unioned.repartition("conv_id", "part").groupBy(
        "conv_id", "part", "key"
    )
    merged = by_message.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in columns)
    )
    return merged.drop("key").withColumn("text", _strip_quotations(F.col("text")))


def _escape_chat_markup(text: Column) -> Column:
    """Replace ``<|`` with ``< |`` so that message content cannot inject a chat turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def build_transcripts(linked: DataFrame) -> DataFrame:
    """Build transcripts from :func:`link_replies` output: ``messages`` in reply order and ``text`` in chat markup.

    Each message's ``start`` and ``end`` (exclusive) are the 0-based code point offsets of its content in ``text``, for
    role masking during training. Long conversations span multiple rows, one per ``part``. A message with no text of
    its own is listed with null offsets and not rendered, a null role is rendered as "unknown", and ``<|`` in a role or
    a message is escaped as ``< |``.
    """
    role_header = F.concat(
        F.lit("<|"),
        _escape_chat_markup(F.coalesce("role", F.lit("unknown"))),
        F.lit("|>\n"),
    )
    rendered = F.when(
        F.col("text") != "", F.concat(role_header, "text", F.lit(_END_OF_TURN))
    )
    turns = linked.withColumn("text", _escape_chat_markup(F.col("text"))).withColumn(
        "rendered", rendered
    )
    entry_struct = F.struct(
        F.struct(
            "position", "number", "reply_to", "link", "depth", "turn", "role"
        ).alias("about"),
        F.length(role_header).alias("opening"),
        F.length("rendered").alias("length"),
        "rendered",
    )

    def add_offsets(entry: Column, index: Column) -> Column:
        preceding_lengths = F.slice("entries.length", 1, index)
        offset = F.aggregate(
            preceding_lengths,
            F.lit(0),
            lambda acc, length: acc + F.coalesce(length + 1, F.lit(0)),
        )
        start = F.when(entry["length"].isNotNull(), offset + entry["opening"])
        return (
            entry["about"]
            .withField("start", start)
            .withField("end", offset + entry["length"] - len(_END_OF_TURN))
        )

    parts = turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(entry_struct)).alias("entries")
    )
    return parts.select(
        *("conv_id", "part"),
        F.size("entries").alias("n_messages"),
        F.transform("entries", add_offsets).alias("messages"),
        F.array_join("entries.rendered", "\n").alias("text"),
    )
