"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables.
Every stage except the last preserves its input columns.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from ticketloom.llm import chosen_path, decontamination, line_dedup, pieces, toxicity
from ticketloom.llm.piece_model import PieceModel
from ticketloom.session import build_session
from ticketloom.sources.scratch import IterationCheckpointer
from ticketloom.sources.tables import open_table

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows are kept or dropped together.
    Empty input yields empty output, and extra columns pass through regardless of name.
    """
    model = toxicity.fit_on_training_split(
        open_table(spark, sf_dir, "documents"), open_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that lose all their words as a result.

    Null and empty texts are unchanged, long texts are not truncated, and duplicate rows are treated identically.
    Empty input yields empty output, and extra columns pass through regardless of name.
    """
    return line_dedup.strip_repeated_lines_and_drop_emptied(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates, breaking ties by text hash.

    Null, empty and blank texts form one cluster, long texts are not truncated, and duplicate rows are kept once.
    Empty input yields empty output, and extra columns pass through regardless of name.
    """
    return chosen_path.deduplicate_by_class(docs, chosen_path.similarity_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows are kept or dropped together.
    Empty input yields empty output, and extra columns pass through regardless of name.
    """
    overlap = decontamination.find_overlap(docs, open_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, overlap)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``ids`` and ``n_tokens``.

    Null and empty texts yield only the BOS and EOS ids, long texts are not truncated, and each duplicate row produces
    its own output row. Empty input yields empty output, and extra columns are dropped regardless of name.
    """
    return pieces.encode_documents(docs, PieceModel.load()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result as Parquet in the shared directory.

    Every stage accepts texts of any length, null and duplicate ids, arbitrarily named extra columns and empty input.
    """
    docs = open_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for name, stage in STAGES:
        docs, metrics = checkpointer.write(
            stage(spark, docs, sf_dir), {"rows": "count(*)"}
        )
        log.info("%s left %d documents", name, metrics["rows"])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
