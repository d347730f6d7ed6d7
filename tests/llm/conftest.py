import pytest

from casetrail.llm.piece_model import read_piece_model, resolve_tokenizer_path
from casetrail.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def piece_model():
    return read_piece_model(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture
def scattered(configure, tiny_segments):
    """Exercise large-input code paths with many tasks, small Arrow batches and no broadcasts."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
