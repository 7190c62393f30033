import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from hearthlake.llm import blocks
from tests.llm.corpus import DOCUMENT_SCHEMA

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "given added doc doc_key size shard node term position kept n_tokens n_words script ids turn a.b".split()


@pytest.fixture
def documents(frame):
    """Return a factory that builds a multi-partition documents DataFrame from (doc_id, text) pairs."""

    def build_documents(rows, partitions=3):
        records = [
            (doc_id, text, "en", "src", None if text is None else len(text))
            for doc_id, text in rows
        ]
        return frame(records, DOCUMENT_SCHEMA).repartition(partitions)

    return build_documents


@pytest.fixture
def with_clashes():
    return lambda df: df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def table(corpus_dir):
    """Return a function that reads selected columns of a corpus table as row tuples."""

    def read_rows(name, *columns):
        return list(
            zip(
                *pq.read_table(f"{corpus_dir}/{name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size limits so that small inputs span many blocks, partitions and levels, as a large corpus would."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(blocks, "KEYS_PER_PARTITION", 400)
    monkeypatch.setattr(blocks, "FAN_OUT", 6)
