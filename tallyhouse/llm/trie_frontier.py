"""Find all word pairs at edit distance 1 by joining a frontier of search states with the edges of a trie.

A state is (`word`, `position`, `node`, `edits`): the word's first `position` characters match the node's
prefix with that many edits. Each iteration joins the states with that level's edge table, and a state that
reaches a leaf with exactly one edit has found a neighbour. Four optimisations keep the frontier small:

- There is one trie per word length. A word searches its own trie for substitutions, and the next shorter
  one for deletions. Insertions and half of the substitutions follow by symmetry.
- A single edit leaves either the first or the second half of a word intact. Words are therefore also
  indexed in reverse, and every search starts at the midpoint, below the levels with the highest fan-out.
- Edges are path-compressed, so a very long word needs no more levels than a short one.
- A deletion is tried only at the first mismatch, which finds each neighbour once.

Edges are built by partial aggregation and a node has at most one per character, so common prefixes cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import materialise_as_parquet

_NODE_KEY = ["backwards", "size", "node"]
_SUFFIX_SQL = "substr(word, position + 1) AS rest"


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each unordered pair (`word`, `near`) that differs by one inserted, deleted or substituted code point.

    `words` must have a `word` column of distinct, non-empty strings. It is read twice.
    """
    frontier_df = _build_midpoint_states(words)
    leaf_dfs = []
    while True:
        level_df = materialise_as_parquet(
            _advance(frontier_df, _build_next_edges(frontier_df)), "trie-frontier"
        )
        leaf_dfs.append(level_df.filter("at_leaf"))
        frontier_df = level_df.filter("NOT at_leaf")
        if frontier_df.isEmpty():
            break
    unreverse_exprs = (
        "if(backwards, reverse(word), word) AS word",
        "if(backwards, reverse(node), node) AS near",
    )
    return union_by_name(leaf_dfs).selectExpr(*unreverse_exprs).distinct()


def _build_midpoint_states(words: DataFrame) -> DataFrame:
    """Build the initial states: each word, forwards and reversed, in the tries for its own length and one character less."""
    return (
        words.selectExpr(
            "stack(2, false, word, true, reverse(word)) AS (backwards, word)"
        )
        .selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .selectExpr("*", "int((size + int(NOT backwards)) DIV 2) AS position")
        .selectExpr("*", "left(word, position) AS node", "0 AS edits")
    )


def _build_next_edges(frontier_df: DataFrame) -> DataFrame:
    """Build the next level of the edge table. A node's subtree holds the words that reach it unedited in their own trie."""
    suffixes_df = frontier_df.filter("edits = 0 AND size = length(word)").selectExpr(
        *_NODE_KEY, _SUFFIX_SQL
    )
    branches_df = suffixes_df.groupBy(*_NODE_KEY, expr("left(rest, 1)")).agg(
        *alias_columns(low=F.min("rest"), high=F.max("rest"))
    )
    return branches_df.selectExpr(
        *_NODE_KEY,
        f"if(low = high, low, left(low, {_common_prefix_length_sql('low', 'high')})) AS label",
    )


def _advance(frontier_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Advance each state along its matching edges. At a leaf, keep only states with exactly one edit."""
    states_df = frontier_df.selectExpr(*_NODE_KEY, "word", "position", "edits")
    # Force a sort-merge join: Spark estimates the first level's size from before the explode and could wrongly broadcast it.
    transitions_df = join_summary(
        states_df.hint("merge"), edges_df, _NODE_KEY
    ).selectExpr("*", _SUFFIX_SQL, "length(word) - size AS surplus")

    def matches_after_edit_sql(offset: str) -> str:
        return f"startswith(substr(rest, {offset} + 2), substr(label, {offset} + 2 - surplus))"

    can_follow = f"""CASE WHEN startswith(rest, label) THEN edits = 1 OR rest != label
                          WHEN edits = 1 OR (surplus = 0 AND rest > label) THEN false
                          WHEN left(rest, 1) != left(label, 1) THEN {matches_after_edit_sql("0")}
                          ELSE exists(array({_common_prefix_length_sql("label", "rest")}), at -> {matches_after_edit_sql("at")}) END"""
    next_states_df = transitions_df.filter(can_follow).selectExpr(
        *("backwards", "size", "node || label AS node", "word", "surplus"),
        "length(node) + length(label) = size AS at_leaf",
        "edits = 1 OR NOT startswith(rest, label) AS edited",
    )
    # Reaching a leaf of the shorter trie without an edit counts as deleting the word's last character.
    return next_states_df.withColumn(
        "edits", expr("int(edited OR at_leaf)")
    ).selectExpr(
        *_NODE_KEY,
        "word",
        "length(node) + edits * surplus AS position",
        "edits",
        "at_leaf",
    )


def _common_prefix_length_sql(lhs: str, rhs: str) -> str:
    """Return SQL that binary-searches for the common prefix length of two strings. They must differ within `lhs`."""
    probe_length = "shared + shiftleft(1, bit)"
    step_sql = f"if(left({lhs}, {probe_length}) = left({rhs}, {probe_length}), {probe_length}, shared)"
    return f"aggregate(sequence(int(log2(length({lhs}))), 0, -1), 0, (shared, bit) -> {step_sql})"
