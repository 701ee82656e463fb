"""Convert messages that quote each other, such as emails and forum posts, into chat conversations without the quotes.

A line's quote level is its number of leading ``>``. Quoted and unquoted passages are normalised and hashed the same way,
then joined on the hash to find each message's parent. The resulting reply trees are split into chains: a message's first
reply continues its conversation, and each further reply starts a new one.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import content_hash, map_texts
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.operators.timeline import previous_value, scan
from playledger.runtime import materialize

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s|(?<=[。！？])")
_WORD_PATTERN = re.compile(r"\w+")
_CODE_FENCE = "```"
_PARSED_SCHEMA = (
    "body string, passages array<struct<level: int, hash: long, size: int>>"
)
_PASSAGES_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "hash": pa.int64(), "size": pa.int32()})
)
_MESSAGE_KEYS = ("conv_id", "message")
_NULL_TURN_SENTINEL = 2**63 - 1


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message (conv_id, turn, role, text) to its parent and reply chain, and strip quotes from its ``body``.

    ``conv_id`` is the mailing list, forum or thread within which quotes are matched, and ``turn`` is the posting order.
    A quoted passage matches the latest earlier message that contains it unquoted, ignoring case, punctuation and line
    wrapping. ``parent_turn`` is the turn of the message whose whole paragraphs make up most of the direct quotes. If
    there is none, matching falls back to sentences and lines at the lowest quote level with any match, so trimmed quotes
    still link and nested quotes can skip a missing message. ``position`` is the zero-based index in the conversation,
    which is identified by the ``opening_turn`` and ``opening_key`` of its first message.

    Ties go to the later message. A null or empty text has an empty body, and long texts are not truncated. A null
    ``conv_id`` forms its own group, and null turns sort last. Duplicate rows are removed; different messages with the
    same turn are ordered by content hash. Empty input produces no rows, and other columns are ignored.
    """
    turn = F.col("turn").cast("long")
    message_key = F.struct(
        F.coalesce(turn, F.lit(_NULL_TURN_SENTINEL)).alias("turn"),
        content_hash("role", "text").alias("key"),
    )
    posts = messages.select(
        "conv_id", message_key.alias("message"), F.col("role").cast("string"), "text"
    )
    parsed = materialize(_parse_posts(posts, finely=False))
    parents = _find_parents(posts, _deduplicate_passages(parsed))
    linked = _merge_by_message(
        parsed.drop("passages"), parents, _resolve_reply_chains(parents)
    )
    chain_root = F.coalesce("above", "message")
    return linked.select(
        "conv_id",
        _get_turn(F.col("message")).alias("turn"),
        "role",
        "body",
        _get_turn(F.col("parent")).alias("parent_turn"),
        _get_turn(chain_root).alias("opening_turn"),
        chain_root["key"].alias("opening_key"),
        F.coalesce("distance", F.lit(0)).alias("position"),
    )


def format_conversations(linked: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate ``link_replies`` output to one row per conversation, with ``messages`` in reply order and chat ``text``.

    Conversations longer than ``max_messages`` are split into multiple rows, numbered by ``part``. ``answers_turn`` is
    the parent turn of the row's first message, if any. A null role is rendered as ``unknown`` in the text.
    """
    message_struct = F.struct("position", "turn", "role", "body")

    def render_message(message: Column) -> Column:
        return F.format_string(
            "<|%s|>\n%s<|end|>\n",
            F.coalesce(message["role"], F.lit("unknown")),
            message["body"],
        )

    return (
        linked.groupBy(
            "conv_id",
            "opening_turn",
            "opening_key",
            F.expr(f"position div {max_messages}").alias("part"),
        )
        .agg(
            F.min_by("parent_turn", "position").alias("answers_turn"),
            F.collect_list(message_struct).alias("messages"),
        )
        .withColumn(
            "messages",
            F.transform(
                F.sort_array("messages"), lambda message: message.dropFields("position")
            ),
        )
        .withColumn("text", F.array_join(F.transform("messages", render_message), ""))
    )


def _get_turn(message_key: Column) -> Column:
    return F.nullif(message_key["turn"], F.lit(_NULL_TURN_SENTINEL))


def _parse_posts(posts: DataFrame, finely: bool) -> DataFrame:
    parsed = map_texts(partial(_parse_batch, finely=finely), _PARSED_SCHEMA)
    return posts.withColumn("parsed", parsed).select(*_MESSAGE_KEYS, "role", "parsed.*")


def _deduplicate_passages(parsed: DataFrame) -> DataFrame:
    """Return one row of hashed passages per distinct message. Bodies are excluded to avoid shuffling them."""
    return materialize(parsed.select(*_MESSAGE_KEYS, "passages").distinct())


def _merge_by_message(*dfs: DataFrame) -> DataFrame:
    """Return one row per message with the columns of all inputs, joining and deduplicating in a single shuffle."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in _MESSAGE_KEYS
    )
    return unioned.groupBy(*_MESSAGE_KEYS).agg(*agg_exprs)


def _find_parents(posts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Find each reply's parent. Paragraphs resolve most, so only threads with unresolved replies are split more finely."""
    direct_quote_sizes = F.filter("passages", lambda passage: passage["level"] == 1)[
        "size"
    ]
    replies = parsed.filter(F.exists("passages", lambda passage: passage["level"] > 0))
    quote_totals = replies.select(
        *_MESSAGE_KEYS,
        F.aggregate(direct_quote_sizes, F.lit(0), lambda acc, size: acc + size).alias(
            "quoted"
        ),
    )
    candidates = materialize(
        lookup_join(
            quote_totals,
            _select_most_quoted_parent(
                parsed.select(*_MESSAGE_KEYS, F.inline("passages"))
            ),
            _MESSAGE_KEYS,
        )
    )
    is_resolved = (
        (F.col("level") == 1) & (2 * F.col("size") > F.col("quoted"))
    ).eqNullSafe(True)
    parents = candidates.filter(is_resolved).select(*_MESSAGE_KEYS, "parent")
    unresolved = candidates.filter(~is_resolved).select(*_MESSAGE_KEYS)
    if unresolved.isEmpty():
        return parents
    posts_to_reparse = lookup_join(
        posts,
        broadcast_if_small(unresolved.select("conv_id").distinct()),
        ["conv_id"],
        "left_semi",
    )
    passages = _deduplicate_passages(
        _parse_posts(posts_to_reparse, finely=True)
    ).select(*_MESSAGE_KEYS, F.inline("passages"))
    fallback_parents = lookup_join(
        _select_most_quoted_parent(passages), unresolved, _MESSAGE_KEYS, "left_semi"
    )
    return materialize(parents.union(fallback_parents.select(*parents.columns)))


def _select_most_quoted_parent(passages: DataFrame) -> DataFrame:
    """Select each message's best ``parent``. An as-of join matches each quote to one original, avoiding fan-out."""
    level = F.col("level")
    passages = passages.withColumn("is_own", level == 0)
    scan_columns = {"parent": previous_value(F.when(F.col("is_own"), F.col("message")))}
    return (
        scan(
            passages,
            ["conv_id", "hash"],
            ["message", "is_own"],
            scan_columns,
            second=F.col("message.turn"),
        )
        .filter((level > 0) & F.col("parent").isNotNull())
        .groupBy(*_MESSAGE_KEYS, "level", "parent")
        .agg(F.sum("size").alias("size"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            F.max_by(
                F.struct("level", "size", "parent"), F.struct(-level, "size", "parent")
            ).alias("best")
        )
        .select(*_MESSAGE_KEYS, "best.*")
    )


def _resolve_reply_chains(parents: DataFrame) -> DataFrame:
    """Find each first reply's chain root (``above``) and ``distance`` to it. Pointer jumping doubles the hops per pass."""
    first_replies = parents.groupBy("conv_id", F.col("parent").alias("above")).agg(
        F.min("message").alias("message")
    )
    ancestors = materialize(
        first_replies.select(
            *_MESSAGE_KEYS, "above", F.lit(1).cast("long").alias("distance")
        )
    )
    max_hops = 1
    while not (pending := ancestors.filter(F.col("distance") == max_hops)).isEmpty():
        next_ancestors = lookup_join(
            pending,
            ancestors.toDF("conv_id", "above", "beyond", "more"),
            ["conv_id", "above"],
        ).select(
            *_MESSAGE_KEYS,
            F.coalesce("beyond", "above"),
            F.col("distance") + F.coalesce("more", F.lit(0)),
        )
        ancestors = materialize(
            ancestors.filter(F.col("distance") < max_hops).union(next_ancestors)
        )
        max_hops = 2 * max_hops
    return ancestors


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content. Fenced code is treated as unquoted, and attribution lines are dropped."""
    lines, in_code_block = [], False
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix = "" if in_code_block else _QUOTE_PREFIX_PATTERN.match(line)[0]
        level = prefix.count(">")
        in_code_block ^= line.startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
        attribution_index = len(lines) - (
            2 if len(lines) > 1 and not lines[-1][1].strip() else 1
        )
        if (
            lines
            and lines[attribution_index][0] < level
            and _ATTRIBUTION_PATTERN.search(lines[attribution_index][1])
        ):
            del lines[attribution_index:]
        lines.append((level, line[len(prefix) :]))
    return lines


def _extract_passages(
    lines: list[tuple[int, str]], finely: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield (level, hash, length) for each distinct paragraph, or each distinct line and sentence if ``finely`` is set."""
    passages = set()
    for (level, has_content), paragraph in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_content:
            text = unicodedata.normalize(
                "NFKC", "\n".join(map(itemgetter(1), paragraph))
            ).casefold()
            parts = (
                {*text.split("\n"), *_SENTENCE_END_PATTERN.split(text)}
                if finely
                else [text]
            )
            passages.update(
                (level, " ".join(_WORD_PATTERN.findall(part))) for part in parts
            )
    for level, passage in sorted(passages):
        if passage:
            yield level, xxhash.xxh64_intdigest(passage.encode()) - 2**63, len(passage)


def _parse_batch(texts: pa.Array, finely: bool) -> pa.Array:
    bodies, passages = [], []
    for text in texts:
        lines = _parse_quote_levels(text.as_py().decode(errors="replace"))
        unquoted_parts = (
            "\n".join(map(itemgetter(1), run))
            for level, run in groupby(lines, itemgetter(0))
            if level == 0
        )
        bodies.append(
            "\n\n".join(part.strip("\n") for part in unquoted_parts if part.strip())
        )
        passages.append(list(_extract_passages(lines, finely)))
    fields = [pa.array(bodies, pa.string()), pa.array(passages, _PASSAGES_TYPE)]
    return pa.StructArray.from_arrays(fields, ["body", "passages"])
