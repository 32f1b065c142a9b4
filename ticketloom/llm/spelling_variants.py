"""Find spelling variants (words at edit distance 1) by traversing tries stored as an edge table.

A state (``word``, ``position``, ``node``, ``edits``) means that the first ``position`` letters of the word match the
prefix ``node`` with that many edits. Each level joins all states to the outgoing edges of their nodes. A state may
apply its single edit on an edge, and if it then reaches the end of a word, that word is a neighbour.

Three optimizations keep the frontier within a small multiple of the vocabulary size:

- Each word length has its own tries. A word searches its own length for substitutions and the next shorter length for
  deletions. An insertion is a deletion from the other word, so each pair is found from one side only.
- A single edit leaves one half of a word unchanged. With a forward and a reversed trie, traversal can therefore start
  halfway down, where the branching factor is low (Mihov and Schulz, 2004).
- Edges are path-compressed, so a word with thousands of letters needs no more levels than a short one.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from ticketloom.llm.frames import sanitize_text
from ticketloom.operators.relational import join_lookup
from ticketloom.sources.scratch import IterationCheckpointer, checkpoint_iteration
from ticketloom.sources.tables import open_table

LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class VariantRules:
    """Minimum word length and count, and the minimum frequency ratio of a preferred spelling to its variant."""

    min_length: int = 7
    min_count: int = 2
    min_ratio: int = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio < 2:
            raise ValueError("min_length must be at least 1, and min_ratio at least 2")


def extract_word_occurrences(
    docs: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` Latin-1 letters, lowercasing only A-Z.

    Null and empty texts yield no words. Texts are never truncated, and duplicate rows are counted again. Empty input
    gives empty output. Other columns are ignored.
    """
    matches = regexp_extract_all(
        sanitize_text(), lit(f"{LETTER}{{{rules.min_length},}}+"), 0
    )
    is_ascii = octet_length("word") == length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(
        translate("word", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and count thresholds, with its count ``n``.

    ``n_near`` counts the words at edit distance 1. The most frequent one, with ties broken by code point order, is the
    word's preferred ``form`` if its count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null.
    Following forms transitively gives the ``root`` shared by a variant group. A word without a form is its own root.

    Null words are skipped, there is no maximum word length, and empty input gives empty output. Other columns are
    ignored.
    """
    counts = (
        occurrences.filter(length("word") >= rules.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words, _ = checkpoint_iteration(
        counts.filter(col("n") >= rules.min_count), {"words": "count(*)"}
    )
    symmetric_pairs = (
        "inline(array(struct(word, near), struct(near AS word, word AS near)))"
    )
    neighbours = (
        find_one_edit_pairs(words)
        .selectExpr(symmetric_pairs)
        .join(words.toDF("near", "near_n"), "near")
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"),
        expr("min(struct(-near_n AS rank, near, near_n)) AS best"),
    )
    form_expr = f"IF(best.near_n DIV {rules.min_ratio} >= n, best, NULL)"
    forms = words.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        f"{form_expr}.near AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"{form_expr}.near_n AS form_n",
    )
    forms, _ = checkpoint_iteration(forms, {"forms": "count(form)"})
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Given distinct words, return each pair that differs by one inserted, deleted or substituted code point, once.

    ``words`` is read twice. The output columns are ``word`` and ``near``.
    """
    frontier = _initial_trie_states(words)
    terminal_states = []
    while True:
        states, metrics = checkpoint_iteration(
            _advance_frontier(frontier, _trie_edges(frontier)),
            {"walking": "count_if(NOT is_terminal)"},
        )
        terminal_states.append(states.filter("is_terminal"))
        frontier = states.filter("NOT is_terminal")
        if not metrics["walking"]:
            break
    pairs = reduce(DataFrame.union, terminal_states).selectExpr(
        "trie",
        "IF(trie > 0, word, reverse(word)) AS word",
        "IF(trie > 0, node, reverse(node)) AS near",
    )
    # Deduplicate pairs found in both directions: a doubled letter in the middle can be deleted from either half.
    return pairs.filter(
        "trie > 0 OR left(word, -trie DIV 2) != left(near, -trie DIV 2)"
    ).drop("trie")


def spelling_variants(
    spark: SparkSession, data_dir: str, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Group the words in all documents under their dominant spellings."""
    return group_variants(
        extract_word_occurrences(open_table(spark, data_dir, "documents"), rules), rules
    )


def _initial_trie_states(words: DataFrame) -> DataFrame:
    """Return each word's initial state in its four tries. ``trie`` is the trie's word length, negated if reversed."""
    trie_ids = "explode(array(length(word), length(word) - 1, -length(word), 1 - length(word))) AS trie"
    midpoint = "int(IF(trie > 0, trie, 1 - trie) DIV 2) AS position"
    return (
        words.selectExpr("word", trie_ids)
        .filter("trie != 0")
        .selectExpr("trie", "IF(trie > 0, word, reverse(word)) AS word", midpoint)
        .selectExpr("*", "left(word, position) AS node", "0 AS edits")
    )


def _trie_edges(frontier: DataFrame) -> DataFrame:
    """Derive this level's edges (``trie``, ``node``, ``label``) from the unedited states of each trie's own words."""
    exact_states = frontier.filter("edits = 0 AND length(word) = abs(trie)")
    suffixes = exact_states.selectExpr(
        "trie", "node", "substr(word, position + 1) AS rest"
    )
    branches = suffixes.groupBy("trie", "node", expr("left(rest, 1)"))
    # The common prefix of a branch's first and last words in sort order is shared by all of its words.
    first_mismatch = "array_position(zip_with(split(first, ''), split(last, ''), (a, b) -> a = b), false)"
    return branches.agg(
        F.min("rest").alias("first"), F.max("rest").alias("last")
    ).selectExpr(
        "trie",
        "node",
        f"IF(first = last, first, left(first, int({first_mismatch}) - 1)) AS label",
    )


def _advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state by one edge, dropping self-matches."""
    length_diff = "(length(word) - abs(trie))"
    lookahead = f"substr(word, position + 1, length(label) + {length_diff})"
    matches_label = "substr(word, position + 1, length(label)) = label"
    # For substitutions, only the lexicographically smaller word searches for the other.
    can_edit = f"edits = 0 AND ({length_diff} = 1 OR {lookahead} < label) AND levenshtein({lookahead}, label, 1) = 1"
    return (
        join_lookup(frontier, edges, ["trie", "node"])
        .filter(f"({matches_label} OR {can_edit}) AND node || label != word")
        .selectExpr(
            "trie",
            "word",
            f"position + length(label) + IF({matches_label}, 0, {length_diff}) AS position",
            "node || label AS node",
            f"IF({matches_label}, edits, 1) AS edits",
            "length(node) + length(label) = abs(trie) AS is_terminal",
        )
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word with a form by pointer jumping. Strictly increasing counts rule out cycles."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    checkpointer = IterationCheckpointer()
    while True:
        joined = join_lookup(roots, roots.toDF("root", "further"), ["root"], "left")
        joined, metrics = checkpointer.write(joined, {"moved": "count(further)"})
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["moved"]:
            return roots
