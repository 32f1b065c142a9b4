WITH learnt AS MATERIALIZED (FROM {{closing_sentences}})
FROM {{ranked_remedies}}
