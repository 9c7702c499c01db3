"""Synthetic text and helpers for the corpus operator tests."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "an ble ch de er gé ha in kö lo mi nt or qua re sh ti un ve ß".split()

# Rows every operator must handle: nulls, blanks, unusual whitespace and Unicode, and duplicates.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "It's  TWO\twords\n\nand we'll  go \r\n"),
    (
        6,
        "İstanbul ΣΟΦΟΣ e\u0301 \u0301 日本語 😀😀 no\xa0break\u2003wide \x00 \x1c \x85",
    ),
    (7, "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> </s> 12345"),
    (8, "the same row twice"),
    (8, "the same row twice"),
    (8, "the same id with another text"),
    (None, "a row without an id"),
    (None, None, None, None),
]

# Column names that operators use internally, plus case variants and names with special characters.
CONFLICTING_COLUMN_NAMES = (
    "_hash a.b carrier check content count Document draw epoch fences first group hash id identity "
    "key kept leaf line line_nos measured n N_TOKENS n_words plan position row shard size slot "
    "token_ids tokens"
).split()


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def to_multiset(df, *columns):
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return Counter(tuple(row) for row in selected_df.collect())


def find_python_operators(plans):
    """Return the names of the operators in physical `plans` that run Python on the executors."""
    return set(
        re.findall(r"^\(\d+\) (\w*(?:Python|Pandas|Arrow)\w*)", plans, re.MULTILINE)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def query_corpus(query, folder, *tables):
    """Run a DuckDB query over the given corpus `tables` in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(connection.sql(query))
