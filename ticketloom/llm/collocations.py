"""Collocation extraction: find the phrases in each language whose parts rarely occur separately.

Each split of a phrase is scored by the Dice coefficient of its left and right parts, scaled by 1,000,000. The phrase's
score is the minimum over all its splits.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    split,
)

from ticketloom.llm.frames import join_salted, sanitize_text
from ticketloom.llm.prefix_free import ParseSizes, count_phrases
from ticketloom.operators.ordering import scan_in_order
from ticketloom.sources.tables import open_table

UNKNOWN_LANG = "und"


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for selecting the ``top`` collocations per language.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped as a
    fragment if a longer candidate that contains it has at least ``fragment_percent`` percent of its count.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80
    top: int = 2000


def find_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    sizes: ParseSizes = ParseSizes(),
) -> DataFrame:
    """Return the top phrases per ``lang`` with their 1-based ``rank``, count ``a`` and ``score``.

    ``l`` and ``r`` are the counts of the left and right parts of the lowest-scoring split (the first one on ties), and
    ``n`` is the language's total word count. A-Z are lowercased, and phrases never span a line break or any of
    ``.,;:!?``. Ties in score are broken by count, then by byte order.

    A null ``lang`` becomes 'und'. Null and empty texts have no words, long texts are not truncated, and duplicate rows
    are each counted. A language without candidates produces no rows, as does empty input. Other columns are ignored.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANG))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    counts, totals = count_phrases(texts, rules.max_words, rules.min_count, sizes)
    ranked = _rank_top_phrases(score_phrases(counts, rules.fragment_percent), rules.top)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, fragment_percent: int) -> DataFrame:
    """Score multi-word phrases, excluding fragments. ``counts`` must also contain every subphrase of its phrases."""
    candidates = (
        counts.filter("size > 1")
        .withColumnRenamed("count", "a")
        .withColumn("words", split("phrase", " "))
    )
    spans_sql = "transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> slice(words, i, n)))"
    superphrase_counts = (
        candidates.filter("size > 2")
        .selectExpr("lang", "a", f"explode(flatten({spans_sql})) AS inside")
        .groupBy("lang", array_join("inside", " ").alias("phrase"))
        .agg(F.max("a").alias("held"))
    )
    not_fragment = f"held IS NULL OR {_cast_to_decimal('held')} * 100 < {_cast_to_decimal('a')} * {fragment_percent}"
    phrases = candidates.join(superphrase_counts, ["lang", "phrase"], "left").filter(
        not_fragment
    )
    split_parts = (
        phrases.selectExpr(
            "lang",
            "phrase",
            "a",
            "words",
            "size",
            "explode(sequence(1, size - 1)) AS cut",
        )
        .selectExpr(
            "*",
            "posexplode(array(slice(words, 1, cut), slice(words, cut + 1, size))) AS (side, part)",
        )
        .selectExpr(
            "lang",
            "phrase",
            "a",
            "cut",
            "side",
            "struct(lang, array_join(part, ' ') AS phrase) AS part",
        )
    )
    return (
        join_salted(
            split_parts,
            counts.selectExpr("struct(lang, phrase) AS part", "count"),
            "part",
            spread_by="phrase",
        )
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            expr("max(IF(side = 0, count, NULL)) AS l"),
            expr("max(IF(side = 1, count, NULL)) AS r"),
        )
        .groupBy("lang", "phrase", "a")
        .agg(
            expr(
                f"min(struct({_cast_to_decimal('a')} * 2000000 DIV ({_cast_to_decimal('l')} + r) AS score, cut, l, r)) AS weakest"
            )
        )
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring phrases of two to four words per language in the documents table."""
    return find_collocations(open_table(spark, data_dir, "documents"))


def _rank_top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language, ranking in balanced slices to avoid skew from large languages."""
    keyed = scored.selectExpr("*", "-score AS weakness", "-a AS rarity")
    return scan_in_order(
        keyed, ["lang"], ["weakness", "rarity", "phrase"], {"rank": "1"}
    ).filter(f"rank <= {top_n}")


def _cast_to_decimal(count: str) -> str:
    return f"CAST({count} AS decimal(20, 0))"
