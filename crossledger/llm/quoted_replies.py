"""Conversations from messages that quote each other, as in mail: who answers whom, without the quotes.

A line that starts with '>' is quoted, and each further '>' is a level deeper. Every quoted passage
is normalised, hashed and joined to the latest earlier message that wrote it itself, wherever in the
table that is. The passage that the fewest messages wrote decides which one is answered; deeper
levels tell what that one answered in turn. Messages linked this way form a conversation, so the
input needs no conversation ids. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossledger.llm.common import cut

#: Parts of equal size that all messages are split into by id, so a line that many wrote is spread over tasks.
BLOCKS = 256

# Level and content of each line; the marks may have a space behind them.
_PARSED = r"""transform(split(text, '\\r?\\n'), line -> struct(
    length(replace(regexp_extract(line, '^(?:> ?)*+', 0), ' ', '')) AS level,
    regexp_replace(line, '^(?:> ?)++', '') AS words))"""
_HASHED = r"""transform(filter(lines, x -> trim(x.words) <> ''), x -> struct(
    x.level AS level, xxhash64(trim(regexp_replace(lower(x.words), '\\s+', ' '))) AS hash))"""
# A passage is a line, two neighbouring ones, or a whole message with its own quotes. Short answers are
# common, but rarely stand at the same question. What is '> a' over 'b' in a message is '>> a' over '> b' in its answer.
_PASSAGES = """array_distinct(concat(
    known,
    transform(slice(known, 2, size(known)), (b, i) -> struct(
        least(known[i].level, b.level) AS level, xxhash64(known[i].hash, b.hash, known[i].level - b.level) AS hash)),
    transform(filter(array(known, answered), x -> size(x) > 0), (x, i) -> struct(i AS level, xxhash64(x) AS hash))))"""
_ANSWERED = "transform(filter(known, x -> x.level > 0), x -> struct(x.level - 1 AS level, x.hash AS hash)) AS answered"


def _sources(passages: DataFrame) -> DataFrame:
    """(message, level, source, holders) per quoted passage: its latest earlier writer, and how many wrote it.

    Writers are first looked for in the message's own block, then in the newest block before it.
    """
    passages = passages.repartition("hash", "block")  # One exchange for both steps, so texts are parsed once.
    order = Window.partitionBy("hash", "block").orderBy("message", F.col("level") == 0)
    writer = F.when(F.col("level") == 0, F.col("message"))
    near = F.max(writer).over(order.rowsBetween(Window.unboundedPreceding, -1))
    quoted = passages.withColumn("near", near).where("level > 0")
    # At most one row a block and passage.
    blocks = passages.groupBy("hash", "block").agg(F.max(writer).alias("newest"), F.count(writer).alias("n"))
    older = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "hash", "block", F.max("newest").over(older).alias("far"), F.sum("n").over(Window.partitionBy("hash")).alias("holders")
    )
    found = quoted.join(blocks, ["hash", "block"]).selectExpr("message", "level", "coalesce(near, far) AS source", "holders")
    return found.where("source < message")


def _answers(passages: DataFrame) -> DataFrame:
    """(message, parent): the earlier message that each message answers."""
    votes = _sources(passages).groupBy("message", "level", "source").agg(
        F.min("holders").alias("holders"), F.count("*").alias("n")
    )
    best = votes.groupBy("message", "level").agg(F.expr("max_by(source, struct(-holders, n, source)) AS source"))
    chains = best.withColumn("older", F.lead("source").over(Window.partitionBy("message").orderBy("level")))
    direct = chains.where("level = 1").selectExpr("message", "source AS parent", "1 AS is_direct")
    told = chains.where("older < source").selectExpr("source AS message", "older AS parent", "0 AS is_direct")
    return direct.union(told).groupBy("message").agg(F.expr("max(struct(is_direct, parent)).parent AS parent"))


def _conversations(answers: DataFrame) -> DataFrame:
    """(message, parent, conversation, depth): each answer's first message and its distance to it.

    Every step doubles the distance looked back, so a chain of a thousand answers takes ten.
    """
    state = cut(answers.selectExpr("*", "parent AS conversation", "1L AS depth"))
    while True:
        further = state.selectExpr("message AS conversation", "conversation AS next", "depth AS more")
        joined = state.join(further, "conversation", "left")
        if not joined.where("next IS NOT NULL").take(1):
            return state
        state = cut(
            joined.selectExpr("message", "parent", "coalesce(next, conversation) AS conversation", "depth + coalesce(more, 0L) AS depth")
        )


def reply_ordered(messages: DataFrame, message: str = "message_id", role: str = "role", text: str = "text") -> DataFrame:
    """One row per row of ``messages``: conversation, message_id, reply_to, depth, role, text, n_quoted.

    ``message`` names whole numbers that rise with the time of sending. conversation is the id of the
    message that started it, reply_to that of the answered message (NULL if none is found) and depth
    the number of answers between. text is what the author wrote, without quoted lines and trimmed.
    Rows come in reply order: by conversation, depth and id.

    NULL texts are empty; a quote that no earlier message wrote links nothing. If several messages
    wrote all that is quoted, the latest one counts. Messages without an id stand alone, with a NULL
    conversation; rows that share an id are linked alike.
    """
    rows = messages.select(
        F.col(message).cast("long").alias("message"),
        F.col(role).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    cuts = [i / BLOCKS for i in range(1, BLOCKS)]
    bounds = rows.agg(F.percentile_approx("message", cuts)).first()[0] or []
    known = rows.where("message IS NOT NULL").select(
        "message",
        F.size(F.filter(F.lit(sorted(set(bounds))).cast("array<bigint>"), lambda b: b < F.col("message"))).alias("block"),
        F.expr(_PARSED).alias("lines"),
    )
    known = known.selectExpr("message", "block", f"{_HASHED} AS known").selectExpr("*", _ANSWERED)
    passages = known.selectExpr("message", "block", f"inline({_PASSAGES})")
    found = _conversations(_answers(passages))
    clean = rows.selectExpr("*", f"{_PARSED} AS lines").selectExpr(
        "message",
        "role",
        r"regexp_replace(array_join(transform(filter(lines, x -> x.level = 0), x -> x.words), '\n'), '^\\s+|\\s+$', '') AS text",
        "CAST(size(filter(lines, x -> x.level > 0)) AS long) AS n_quoted",
    )
    return (
        clean.join(found, "message", "left")
        .selectExpr(
            "coalesce(conversation, message) AS conversation",
            "message AS message_id",
            "parent AS reply_to",
            "coalesce(depth, 0L) AS depth",
            "role",
            "text",
            "n_quoted",
        )
        .orderBy("conversation", "depth", "message_id")
    )
