import pytest

from citydesk.llm.queries import read_table


@pytest.fixture
def docs_of(spark):
    """Create a documents DataFrame from (id, text) or (id, text, lang, source) tuples."""

    def create_docs(rows):
        padded_rows = [(*row, "en", "src0")[:4] for row in rows]
        rows_with_length = [
            (*row, None if row[1] is None else len(row[1])) for row in padded_rows
        ]
        schema = (
            "doc_id bigint, text string, lang string, source string, n_chars bigint"
        )
        return spark.createDataFrame(rows_with_length, schema).coalesce(3)

    return create_docs


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test once with small tables broadcast and once as if they exceeded the size limit."""
    if request.param == "shuffled":
        monkeypatch.setattr("citydesk.operators.joins.MAX_BROADCAST_BYTES", -1)
