import pytest

from tests.support import session_settings
from ticketloom.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
