"""An offline substitute for the extraction model that matches taxonomy phrases in the conversation text."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, contains, from_json, lit, lower

from ticketloom.model.backends import OFFLINE_REQUESTS_PER_COMMIT
from ticketloom.model.calling import CALL_SCHEMA
from ticketloom.model.journal import Journal
from ticketloom.operators.relational import with_column_evaluated_once
from ticketloom.operators.taxonomy import validate_taxonomy_size, tag_phrases

_REPLY_SQL = """
    to_json(named_struct(
        'summary', IF(size(_tags) = 0, '', 'Mentions ' || array_join(_tags, ', ') || '.'),
        'raw_discovery_tags', array_distinct(_found.phrase),
        'technical_issues', transform(_tags, tag -> named_struct('category', 'Other', 'subcategory', tag))
    ))
"""


class PhraseBackend:
    """Answers from a request's ``cleaned_conversation``, whatever the prompt around it.

    The raw tags are the folded phrases that are substrings of the text in lower case, and each tag that lists one of
    them gives an issue. It cannot translate, or tell whether a fault was resolved.
    """

    identity = "phrases"
    requests_per_commit = OFFLINE_REQUESTS_PER_COMMIT
    is_paid = False

    def __init__(self, taxonomy: DataFrame):
        entries = [
            row.asDict()
            for row in sorted(tag_phrases(validate_taxonomy_size(taxonomy)).collect())
        ]
        self._phrases = from_json(
            lit(json.dumps(entries)), "array<struct<tag_name: string, phrase: string>>"
        )

    def ask(
        self,
        requests: DataFrame,
        prompt: Column,
        stage: str,
        journal: Journal | None = None,
    ) -> DataFrame:
        text_df = with_column_evaluated_once(
            requests, "_text", lower("cleaned_conversation")
        )
        matches = F.filter(
            self._phrases, lambda entry: contains("_text", entry["phrase"])
        )
        call_sql = f"CAST(struct('{self.identity}', current_timestamp(), 0, 200, {_REPLY_SQL}) AS {CALL_SCHEMA})"
        return (
            with_column_evaluated_once(text_df, "_found", matches)
            .withColumn("_tags", array_distinct("_found.tag_name"))
            .selectExpr(
                *requests.columns, f"array({call_sql}) AS calls", "0 AS recovered"
            )
        )
