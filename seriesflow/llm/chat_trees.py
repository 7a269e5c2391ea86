"""Conversations from reply trees, formatted for chat training with a reversible template.

Turns form trees: each names the turn it replies to. Self-joins of doubling
reach enumerate every path from a root to a leaf, branches are ranked by the
mean score of their turns, and each chosen path becomes one conversation.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.inputs import hex_sha256, stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(value: Column) -> Column:
    r"""Texts never hold `<|` after this: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return F.regexp_replace(value, r"<(\\*)\|", r"<\\$1|")


def unescaped(value: Column) -> Column:
    return F.regexp_replace(value, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    return F.regexp_replace(escaped(role), "\n", "<|n|>")


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(role, r"<\|n\|>", "\n"))


def reply_paths(turns: DataFrame) -> DataFrame:
    """All root-to-leaf paths of `turns` (tree, node, parent): tree, leaf, node, up.

    `up` is the distance from the leaf. A parent must have a smaller node
    number than its replies; a turn whose parent is missing or does not is a
    root. The joins move ids only and double their reach each time, so a
    path of n turns takes about log2(n) of them.
    """
    nodes = stored(turns.select("tree", "node", "parent"))
    links = nodes.where(F.col("parent") < F.col("node")).join(
        nodes.select("tree", F.col("node").alias("parent")), ["tree", "parent"], "left_semi")
    links = stored(links.select("tree", "node", F.col("parent").alias("to")))
    answered = links.select("tree", F.col("to").alias("node"))
    reached = stored(nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")))
    reach = 1
    while not links.isEmpty():
        further = reached.join(links, ["tree", "node"]).select(
            "tree", "leaf", F.col("to").alias("node"), (F.col("up") + reach).alias("up"))
        reached = stored(reached.unionByName(further))
        onward = links.select("tree", F.col("node").alias("to"), F.col("to").alias("beyond"))
        links = stored(links.join(onward, ["tree", "to"]).select("tree", "node", F.col("beyond").alias("to")))
        reach *= 2
    return reached


def format_trees(turns: DataFrame, branches: int = 1) -> DataFrame:
    """The best `branches` paths of each tree, one formatted conversation per row.

    `turns` has tree, node, parent, role, text and score; a null role or text
    counts as empty, a null score as 0, rows without a tree or node are left
    out. Equal scores are ranked by the smaller leaf. Returns tree, leaf,
    formatted, and loss_spans: the places (code points) of the texts that a
    model should learn to produce.
    """
    known = turns.where(F.col("tree").isNotNull() & F.col("node").isNotNull())
    paths = reply_paths(known)
    scores = known.select("tree", "node", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    ranked = paths.join(scores, ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = ranked.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    role = F.coalesce(F.col("role"), F.lit(""))
    parts = known.select(
        "tree", "node", (role == LEARNED_ROLE).alias("learned"),
        F.concat(F.lit(TURN_START), _escaped_role(role), F.lit("\n")).alias("head"),
        escaped(F.coalesce(F.col("text"), F.lit(""))).alias("body"))
    placed = paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"], "left_semi").join(parts, ["tree", "node"])
    length = F.length("head") + F.length("body") + len(TURN_END)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")
    pieces = placed.select(
        "tree", "leaf", F.struct(
            (-F.col("up")).alias("at"), F.concat("head", "body", F.lit(TURN_END)).alias("piece")).alias("turn"),
        F.when(F.col("learned"), F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))).alias("span"))
    return pieces.groupBy("tree", "leaf").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["piece"]), "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text, unescaped."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring(part, F.lit(len(TURN_START) + 1), F.length(part)), "\n", 1)
        text = F.substring(part, F.length(role) + len(TURN_START) + 2, F.length(part))
        return F.struct(_unescaped_role(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def link_turns(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Rows with the same turn number follow each other in order of role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), (node - 1).alias("parent"),
                        "role", "text", F.lit(1.0).alias("score"))


def formatted_digest(turns: DataFrame) -> DataFrame:
    """Format plain conversations and describe each by what can be read back from its formatted text."""
    formatted = format_trees(link_turns(turns))
    read = formatted.select(
        F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), hex_sha256(said).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), hex_sha256(F.col("learned")).alias("loss_sha256"),
        "formatted_chars")
