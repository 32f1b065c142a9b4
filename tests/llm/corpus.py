"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Possible caller column names that collide with output or intermediate columns, or that need quoting.
CLASHING_COLUMNS = (
    *"score n_tokens n_words n_lines kept text_hash node block hash a.b".split(),
    "x y",
)

_SYLLABLES = "ba ve ki lo mu ne pa re su ta wi zo é ün".split()


def prose(n_words: int, seed: int) -> str:
    """Generate a single line of sentences made of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        f"{word}." if i % 9 == 8 or i == n_words - 1 else word
        for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_documents() -> list[Document]:
    """Return rows with null, empty, blank and very long texts, unusual characters, and null, negative or duplicate ids."""
    multiline_text = "\n".join(prose(12, seed) for seed in range(900, 905))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\n "),
        (903, "x"),
        (
            904,
            "  Two  SPACES ▁marker▁▁ <s> </s> \x00    İÉß 日本語のテキスト 🦜\U0010ffff\r\n end  ",
        ),
        (905, "\n".join(prose(50, seed) for seed in range(1000, 1600))),
        (906, "a" * 5000 + " " * 300 + "=" * 700),
        (None, prose(30, 907)),
        (-(2**62), prose(30, 908)),
        (909, multiline_text),
        (909, multiline_text),
        (909, prose(40, 909)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Document],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), text_column: pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def canonical_rows(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows, or the given columns of a DataFrame, sorted by ``repr`` for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (
            tuple(row.values())
            for row in rows.toArrow().select(columns or rows.columns).to_pylist()
        )
    return sorted(rows, key=repr)
