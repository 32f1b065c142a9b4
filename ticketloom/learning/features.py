"""Feature extraction that represents tickets as sets of hashed terms for the text models."""

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    concat,
    lit,
    lower,
    pmod,
    replace,
    weekday,
)

from ticketloom.functions import ColumnOrName
from ticketloom.functions.dates import utc_day
from ticketloom.functions.text import or_empty, strip_markup, words
from ticketloom.operators.relational import (
    first_row_per_group,
    with_column_evaluated_once,
)

# Number of hash buckets. Bounds the size of a model and of each ticket's term set without dropping any terms.
TERM_BUCKETS = 1 << 20
# Sentinel term added to every row, so a model has at least one feature even if no row contains text.
COMMON_TERM = "*"


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens. Error codes are treated as regular words."""
    return words(lower(or_empty(text)))


def hashing_stages(
    input_col: str, buckets: int, output_col: str
) -> list[Transformer | Estimator]:
    """Build feature-hashing stages. The output vector has one dimension per bucket seen in training, however rare."""
    hash_expr = f"transform({input_col}, term -> string(pmod(hash(term), {buckets})))"
    return [
        SQLTransformer(
            statement=f"SELECT *, array_append({hash_expr}, '{COMMON_TERM}') AS buckets FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="buckets", outputCol=output_col, vocabSize=buckets + 1
        ),
    ]


def with_ticket_terms(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Add a ``terms`` column of hashed unigrams and bigrams from each ticket's subject and full comment bodies."""
    matched_comments = comments.join(
        tickets.selectExpr("id AS ticket_id"), "ticket_id", "left_semi"
    )
    # Insert a space before each tag so that stripping it does not merge adjacent words.
    comment_texts = matched_comments.select(
        "ticket_id", strip_markup(replace("body", lit("<"), lit(" <")))
    )
    texts = tickets.selectExpr("id", "subject AS text").union(comment_texts)
    hash_expr = "flatten(transform(words, (word, place) -> array(hash(word), hash(word, get(words, place + 1)))))"
    terms_df = (
        with_column_evaluated_once(texts, "words", tokenize_words("text"))
        .selectExpr("id", f"explode_outer(array_distinct({hash_expr})) AS term")
        .groupBy("id")
        .agg(collect_set(pmod("term", lit(TERM_BUCKETS))).alias("terms"))
    )
    return tickets.join(terms_df, "id")


def with_filing_terms(tickets: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``terms`` using only data available at ticket creation: the subject, first comment and metadata."""
    metadata_cols = {
        "priority": "priority",
        "channel": "channel",
        "requester": "requester_id",
        "weekday": weekday(utc_day("created_at")),
    }
    metadata_terms = array(
        *(F.hash(lit(name), column) for name, column in metadata_cols.items())
    )
    tickets_with_terms = with_ticket_terms(
        tickets, first_row_per_group(comments, ["ticket_id"], ["comment_id"])
    )
    return tickets_with_terms.withColumn("terms", concat("terms", metadata_terms))
