"""Convert a chat log into training text, dropping snapshots that are prefixes of later ones.

A service that logs the full history with every request stores a conversation once per turn. To
deduplicate these snapshots, each turn adds a hash of its position and content to a running sum,
which gives every conversation prefix a hash. An anti-join then drops conversations whose full hash
matches a proper prefix of another. Deduplication uses only digests, and the text is shuffled once,
for rendering.

The log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are used
only for ordering. Null turn numbers sort last, ties are broken by digest, and duplicate rows count
once. A null text is treated as empty and a null role as ``unknown``. Rows with a null ``conv_id``
belong to no conversation and are dropped. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.corpus import frugal_steps, whole_text
from plaudit.llm.running import with_exclusive_running_sum
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import drop_materialized, leaves_one_table, materialize

_TURN_KEY = ["conv_id", "is_unnumbered", "number", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening`` and the role on one line, then the text and ``closing``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that no other extends.

    Identical conversations are deduplicated to the smallest id. Branches that diverge after a
    common prefix are all kept. An empty log returns no rows.
    """
    with frugal_steps(turns.sparkSession):
        return _find_maximal_conversations(_compute_turn_hashes(turns))


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render ``maximal_conversations`` as ``text``, with ``trained_spans`` for loss masking.

    Each conversation is one row with ``part`` 0, unless it exceeds ``turns_per_part``. Longer
    conversations are split into parts that concatenate to the full text, which bounds task memory.
    A span covers the text and closing marker of a turn by the trained role, in code points relative
    to its part. Markers inside a turn are escaped with a space to prevent turn injection.
    """
    with frugal_steps(turns.sparkSession):
        turn_hashes = _compute_turn_hashes(turns)
        conversations = _find_maximal_conversations(turn_hashes)
        overflow_turns = materialize(
            turn_hashes.where(f"place >= {turns_per_part:d}").selectExpr(
                *_TURN_KEY, f"place div {turns_per_part:d} AS part"
            )
        )
        drop_materialized(turn_hashes)
    conversation_parts = conversations.selectExpr(
        "*", f"explode(sequence(0L, (n_turns - 1) div {turns_per_part:d})) AS part"
    )
    grouped_turns = (
        skew_join(_normalize_turns(turns), overflow_turns, _TURN_KEY, "left")
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct(*_TURN_KEY[1:], "role", "text"))).alias(
                "turns"
            )
        )
    )
    # Force a sort-merge join: the planner cannot size the exploded rows and might broadcast them.
    rendered = grouped_turns.join(
        conversation_parts.hint("merge"), ["conv_id", "part"]
    ).withColumn(
        "pieces", F.transform("turns", lambda turn: _render_turn(turn, template))
    )
    return rendered.select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        F.array_join("pieces.text", "").alias("text"),
        _compute_loss_spans("pieces").alias("trained_spans"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    content = F.concat_ws(":", F.length(role).cast("string"), role, whole_text())
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("number"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        role.alias("role"),
        whole_text().alias("text"),
    )


@leaves_one_table
def _compute_turn_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn's conversation position (``place``) and rolling hash ``term``."""
    digests = materialize(
        _normalize_turns(turns).select(*_TURN_KEY, F.lit(1).alias("one")).distinct()
    )
    indexed_turns = with_exclusive_running_sum(
        digests, "conv_id", _TURN_KEY[1:], "one", "place"
    )
    # Use 88-bit terms so that the sum over any conversation fits in a decimal.
    turn_hash = F.sha2(
        F.concat("digest", F.col("place").cast("string").cast("binary")), 256
    )
    high, low = (
        F.conv(F.substring(turn_hash, pos, 11), 16, 10).cast("decimal(14)")
        for pos in (1, 12)
    )
    term = (high * 16**11 + low).cast("decimal(27)")
    return indexed_turns.select(*_TURN_KEY, "place", term.alias("term"))


@leaves_one_table
def _find_maximal_conversations(placed: DataFrame) -> DataFrame:
    terms = placed.select("conv_id", "place", "term")
    proper_prefixes = (
        with_exclusive_running_sum(terms, "conv_id", ["place"], "term", "prefix_hash")
        .where("place > 0")
        .selectExpr("place AS n_turns", "prefix_hash")
        .distinct()
    )
    return (
        terms.groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.sum("term").cast("decimal(38)").alias("prefix_hash"),
        )
        .groupBy("n_turns", "prefix_hash")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes, ["n_turns", "prefix_hash"], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Return a turn's rendered text and the start offset of its loss span, or null if none."""

    def escape_markers(text: Column) -> Column:
        for marker in filter(None, (template.opening, template.closing)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    header = F.concat(
        F.lit(template.opening), escape_markers(turn["role"]), F.lit("\n")
    )
    return F.struct(
        F.concat(
            header, escape_markers(turn["text"]), F.lit(f"{template.closing}\n")
        ).alias("text"),
        F.when(turn["role"] == template.trained_role, F.length(header)).alias(
            "trained_from"
        ),
    )


def _compute_loss_spans(rendered_turns_col: str) -> Column:
    return F.expr(f"""aggregate(
            {rendered_turns_col},
            struct(0 AS at, cast(array() AS array<struct<start: int, end: int>>) AS spans),
            (done, piece) -> struct(
                done.at + length(piece.text) AS at,
                if(piece.trained_from IS NULL, done.spans, array_append(done.spans, struct(
                    done.at + piece.trained_from AS start,
                    done.at + length(piece.text) - 1 AS end))) AS spans),
            done -> done.spans)""")
