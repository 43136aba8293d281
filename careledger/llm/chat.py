"""Reply trees as training conversations, in built-in expressions only.

``best_branches`` picks root-to-leaf paths and ``format_conversations`` writes each turn as::

    <|im_start|>role
    text<|im_end|>

No text can forge a marker: ``<|`` is written ``<\\|``, and where backslashes already stand between the two characters,
one more is added. ``read_turns`` and ``loss_text`` undo that exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import (
    ColumnOrName,
    as_column,
    all_not_null,
    alias_columns,
)
from careledger.llm.texts import sanitize_text
from careledger.operators.joins import skew_join
from careledger.operators.unions import union_tables
from careledger.sources.scratch import staged

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Stands for a line feed inside a role, since the first real one ends the role.
ROLE_SEPARATOR = "<|lf|>"
TURNS_PER_ROW = 2000


def select_best_branches(
    messages: DataFrame, branches: int = 1, rank_by: str = "mean"
) -> DataFrame:
    """The turns of each tree's best root-to-leaf paths.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; further columns are
    ignored. Every path is scored by the ``mean`` or ``sum`` of its messages' scores, and the best ``branches`` of each
    tree are kept. The result has ``tree_id``, ``branch`` (1 is the best), ``branch_score``, ``turn`` (from 0),
    ``message_id``, ``role`` and ``text``.

    A message whose parent is null or absent is a root. A null or NaN score counts as 0, and ties go to the lesser leaf
    id. Of rows that repeat an id, the least by parent, score, role and text counts. A row without a tree id or a
    message id lies on no path, and neither does one whose ancestors form a cycle.

    Each self-join doubles the distance covered, so their number is logarithmic in the depth. They carry no text and no
    list of ancestors, and no step gathers a tree or the replies to a message.
    """
    if branches < 1 or rank_by not in ("mean", "sum"):
        raise ValueError("branches must be positive, and rank_by 'mean' or 'sum'")
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    link = alias_columns(above="parent_id", total=score)
    copies = messages.filter(all_not_null("tree_id", "message_id")).groupBy(
        "tree_id", "message_id"
    )

    def least(*columns: ColumnOrName) -> DataFrame:
        return copies.agg(F.min(F.struct(*columns)).alias("row")).select(
            "tree_id", "message_id", "row.*"
        )

    links = staged(least(*link).withColumn("turns", F.lit(1).cast("long")))
    rooted, jumps = _compute_path_totals(links)
    answered = (
        links.filter(all_not_null("above"))
        .selectExpr("tree_id", "above AS message_id")
        .distinct()
    )
    leaves = rooted.join(answered, ["tree_id", "message_id"], "left_anti")
    scored = leaves.withColumn(
        "branch_score", F.expr("total / turns" if rank_by == "mean" else "total")
    )
    best_first = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), "message_id"
    )
    chosen = scored.withColumn("branch", F.row_number().over(best_first)).filter(
        F.col("branch") <= branches
    )
    ends = chosen.selectExpr(
        "tree_id", "branch", "branch_score", "turns - 1 AS turn", "message_id"
    )
    turns = _expand_ancestors(ends, jumps).join(
        least(*link, "role", "text"), ["tree_id", "message_id"]
    )
    return turns.select(*ends.columns, "role", "text")


def _compute_path_totals(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message with the ``turns`` and score ``total`` of its path, and the tables of jumps that led there.

    In jump table k, ``above`` is the ancestor 2**k steps up. A path to a root contains one of every shorter length,
    so once a pass finishes none, only cycles are left.
    """
    rooted, jumps, state = [], [], links
    while True:
        rooted.append(state.filter("above IS NULL"))
        finished, unfinished = state.selectExpr(
            "count_if(above IS NULL)", "count(above)"
        ).first()
        if not unfinished or (jumps and not finished):
            return union_tables(rooted), jumps
        jumps.append(state.filter(all_not_null("above")))
        onward = union_tables([jumps[-1], *rooted]).selectExpr(
            "tree_id",
            "message_id AS above",
            "above AS next",
            "total AS more_total",
            "turns AS more_turns",
        )
        state = staged(
            skew_join(
                jumps[-1],
                onward,
                ["tree_id", "above"],
                "left",
                spread_by=["tree_id", "message_id"],
            ).selectExpr(
                "tree_id",
                "message_id",
                "next AS above",
                "total + coalesce(more_total, 0) AS total",
                "turns + coalesce(more_turns, 0) AS turns",
            )
        )


def _expand_ancestors(turns: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """From the last turn of each branch, all its turns. Every distance is one sum of distinct jumps."""
    for level, jump in reversed(list(enumerate(jumps))):
        joined = turns.join(
            jump.select("tree_id", "message_id", "above"),
            ["tree_id", "message_id"],
            "left",
        )
        both = f"array(struct(turn, message_id), struct(turn - {1 << level} AS turn, above AS message_id))"
        turns = joined.selectExpr(
            "tree_id", "branch", "branch_score", f"inline({both})"
        ).filter("turn >= 0")
    return turns


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """One conversation for each branch that ``best_branches`` chose.

    The result has ``tree_id``, ``branch``, ``branch_score``, ``part``, the formatted ``text`` and its ``loss_spans``:
    the ``start`` and ``end`` of each text of ``loss_role``, in code points from 0. A null role or text is empty.

    ``part`` is 0 unless a branch has over ``turns_per_row`` turns. It then goes on in further rows, which give the
    whole conversation when joined in order, so that no task has to hold an endless thread.
    """
    heading = F.concat(
        F.lit(TURN_START),
        F.replace(_escape_special_tokens("role"), F.lit("\n"), F.lit(ROLE_SEPARATOR)),
        F.lit("\n"),
    )
    keys = ["tree_id", "branch", "branch_score", "part"]
    pieces = turns.select(
        *keys[:-1],
        "turn",
        *alias_columns(
            part=F.expr(f"turn DIV {turns_per_row}"),
            heading=heading,
            body=_escape_special_tokens("text"),
        ),
        (F.col("role") == loss_role).alias("learnt"),
    )
    so_far = (
        Window.partitionBy("tree_id", "branch", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("heading") + F.length("body") + len(TURN_END)).over(
        so_far
    ) - len(TURN_END)
    written = F.struct(
        "turn", F.concat("heading", "body", F.lit(TURN_END)).alias("text")
    )
    span = F.when(
        F.col("learnt"),
        F.struct(*alias_columns(start=F.col("end") - F.length("body"), end="end")),
    )
    conversations = (
        pieces.withColumn("end", end)
        .groupBy("tree_id", "branch", "part")
        .agg(
            F.min("branch_score").alias("branch_score"),
            F.array_join(F.sort_array(F.collect_list(written))["text"], "").alias(
                "text"
            ),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )
    return conversations.select(*keys, "text", "loss_spans")


def parse_turns(text: ColumnOrName) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted conversation, as they were before formatting."""

    def parse(turn: Column) -> Column:
        role = F.replace(
            F.substring_index(turn, "\n", 1), F.lit(ROLE_SEPARATOR), F.lit("\n")
        )
        heading = F.instr(turn, "\n")
        body = F.substring(turn, heading + 1, F.length(turn) - heading - len(TURN_END))
        return F.struct(
            *alias_columns(
                role=_unescape_special_tokens(role), text=_unescape_special_tokens(body)
            )
        )

    return F.transform(F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse)


def extract_loss_text(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""

    def cut(span: Column) -> Column:
        return _unescape_special_tokens(
            F.substring(as_column(text), span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, cut), "")


def _escape_special_tokens(text: ColumnOrName) -> Column:
    return F.regexp_replace(sanitize_text(text), r"<(\\*+)\|", r"<\\$1|")


def _unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")
