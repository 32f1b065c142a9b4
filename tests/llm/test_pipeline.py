import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    prose,
    canonical_rows,
    with_clashing_columns,
)
from tests.llm.test_chosen_path import apply_random_edits
from tests.llm.test_toxicity import labelled_sentences

PASSAGE = "\n".join(prose(20, seed) for seed in (2001, 2002, 2003))
QUESTION = prose(30, 2004)

# Synthetic documents that give each stage one or two cases to filter or modify.
PLANTED_DOCUMENTS = {
    1000: f"{prose(40, 2005)} idiot {prose(10, 2006)} moron",
    1001: f"{PASSAGE}\n{prose(60, 2007)}",
    1002: f"{prose(60, 2008)}\n{PASSAGE}",
    1003: PASSAGE,
    1004: prose(200, 2009),
    1005: apply_random_edits(prose(200, 2009), 2, 1),
    1006: f"{prose(100, 2010)} {QUESTION}",
}


def write_inputs(spark, folder, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df = with_clashing_columns(docs_df)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = docs_df.filter("doc_id BETWEEN 0 AND 299").selectExpr(
        "doc_id", "int(doc_id % 3 = 0) AS toxic"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    documents(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path, piece_model):
    rows = [
        *enumerate(sentence for sentence, _ in labelled_sentences(300)),
        *PLANTED_DOCUMENTS.items(),
        *edge_case_documents(),
    ]
    data_dir = write_inputs(spark, tmp_path, rows)
    removed_by_stage = {
        "toxicity": [*rows[:300:3], (1000, PLANTED_DOCUMENTS[1000])],
        "line_dedup": [(1002, PLANTED_DOCUMENTS[1002]), (1003, PASSAGE)],
        "near_duplicates": [
            (1005, PLANTED_DOCUMENTS[1005]),
            *edge_case_documents()[1:3],
            edge_case_documents()[-2],
        ],
        "decontamination": [(1006, PLANTED_DOCUMENTS[1006])],
    }
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(removed_by_stage)
    for name, stage in filters:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        assert (
            filtered_df := spark.read.parquet(f"{data_dir}/{name}")
        ).dtypes == docs_df.dtypes
        for row in removed_by_stage[name]:
            rows.remove(row)
        rows += [(1002, prose(60, 2008))] if name == "line_dedup" else []
        assert canonical_rows(
            docs_df := filtered_df, "doc_id", "text"
        ) == canonical_rows(rows), name

    tokenizer = piece_model.processor()
    expected = (
        (doc_id, tokenizer.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    )
    assert canonical_rows(
        encode(spark, docs_df, data_dir), "doc_id", "ids"
    ) == canonical_rows(expected)


def test_end_to_end_run_retains_most_documents(spark, data_root):
    encoded_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens"]
    assert (
        120 < encoded_df.select("doc_id").distinct().count() == encoded_df.count() < 200
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).count() == 0
