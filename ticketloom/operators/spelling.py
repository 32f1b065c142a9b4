"""Find texts at edit distance 1 without an all-pairs comparison.

Two texts differ by one insertion, deletion or substitution only if deleting at most one character from each makes
them equal. These deletion variants serve as grouping and join keys (the symmetric delete approach).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Long texts are processed in blocks, so the cost per deletion depends on the block size rather than the text length.
BLOCK = 256


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) between text ids, connecting exactly those reachable through single edits.

    ``texts`` has an ``id`` for each distinct ``text``. Texts that differ at the same position all link to one
    representative.
    """
    # At most one text per character and position shares a key, so window partitions stay small.
    keys = _deletion_keys(texts, "text").select("id", "dropped_at", "key")
    exact_match_id = expr("max(IF(dropped_at = 0, id, NULL))").over(
        Window.partitionBy("key")
    )
    min_sibling_id = F.min("id").over(Window.partitionBy("key", "dropped_at"))
    return (
        keys.withColumn("whole", exact_match_id)
        .withColumn("sibling", min_sibling_id)
        .selectExpr("id AS a", "coalesce(whole, sibling) AS b")
        .filter("a != b")
    )


def one_edit_matches(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the distinct (``text``, ``phrase``) pairs with a Levenshtein distance of exactly 1."""
    lengths = phrases.selectExpr(
        "explode(sequence(length(phrase) - 1, length(phrase) + 1)) AS size"
    )
    candidates = texts.join(lengths, expr("length(text) = size"), "left_semi")
    return (
        _deletion_keys(candidates, "text")
        .join(_deletion_keys(phrases, "phrase").drop("dropped_at"), "key")
        .filter("levenshtein(text, phrase, 1) = 1")
        .select("text", "phrase")
        .distinct()
    )


def _deletion_keys(rows: DataFrame, column: str) -> DataFrame:
    """Generate a ``key`` for each deletion variant. ``dropped_at`` is the position in the block, or 0 for no deletion.

    Each key hashes the text before the block, all but one character of the block, and the remaining suffix.
    """
    suffix_sql = f"IF(dropped_at = 0, left(_block, {BLOCK - 1}) || _longer_tail, overlay(_block, '', dropped_at, 1) || _tail)"
    return (
        rows.selectExpr(
            "*", f"explode(sequence(0, length({column}), {BLOCK})) AS _start"
        )
        .selectExpr(
            "*",
            f"md5(left({column}, _start)) AS _head",
            f"substr({column}, _start + 1, {BLOCK}) AS _block",
            f"md5(substr({column}, _start + {BLOCK} + 1)) AS _tail",
            f"md5(substr({column}, _start + {BLOCK})) AS _longer_tail",
        )
        .selectExpr("*", "explode(sequence(0, length(_block))) AS dropped_at")
        .selectExpr(
            *rows.columns, "dropped_at", f"unhex(md5(_head || {suffix_sql})) AS key"
        )
    )
