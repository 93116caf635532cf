import pytest

from faremart.llm.corpus import CORPUS_TABLES

# Names the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "part",
    "size",
    "score",
    "host",
    "group",
    "v",
    "p",
    "words",
    "length",
    "token",
)


@pytest.fixture(scope="session")
def corpus_table(spark):
    """Build corpus tables from tuples in up to three partitions, padding with nulls and appending conflicting columns."""

    def build_table(name, rows):
        schema = CORPUS_TABLES[name]
        padded_rows = [
            (*row, *[None] * (schema.count(",") + 1 - len(row)), *CONFLICTING_COLUMNS)
            for row in rows
        ]
        schema += "".join(f", `{column}` string" for column in CONFLICTING_COLUMNS)
        return spark.createDataFrame(padded_rows, schema).coalesce(3)

    return build_table


@pytest.fixture(scope="session")
def documents(corpus_table):
    return lambda rows: corpus_table("documents", list(rows))
