"""Helpers for generating and querying synthetic test corpora."""

import duckdb

from tests.comparing import to_sorted_tuples


def words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(rng, count, vocabulary=5000):
    return " ".join(words(rng, count, vocabulary))


def apply_random_edits(rng, text, num_edits):
    """Return the text after `num_edits` random word insertions, deletions or substitutions."""
    edited_words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(edited_words))
        edit_type = rng.randrange(3)
        edited_words[position : position + (edit_type > 0)] = [
            f"x{rng.randrange(10**6)}"
        ] * (edit_type < 2)
    return " ".join(edited_words)


def query_documents(docs_df, statement):
    """Run a DuckDB statement against the documents and return the rows as sorted tuples."""
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return to_sorted_tuples(connection.sql(statement).fetchall())
