"""Synthetic text generators and helpers for testing the corpus operators."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df
from tillmark.llm.queries import load_reference_sql
from tillmark.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "size",
    "position",
    "root",
    "found",
    "counts",
    "cell",
    "_range",
    "doc",
    "junk",
    "odd.name",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioü"]


def generate_vocabulary(size: int = 3000, seed: int = 0) -> list[str]:
    """Generate a sorted list of up to ``size`` distinct synthetic words."""
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)}
    )


WORDS = generate_vocabulary()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a line of random words from the synthetic vocabulary."""
    return " ".join(rng.choices(WORDS, k=num_words))


def make_near_duplicate(rng: random.Random, text: str, max_edits: int) -> str:
    """Return ``text`` with up to ``max_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(max_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 1)
        )
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def reference_component_roots(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def write_corpus(data_dir: Path, **tables: Iterable) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), table_path(data_dir, name)
        )
    return str(data_dir)


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a corpus query's reference SQL in DuckDB and return the expected result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(load_reference_sql(query_name)).to_arrow_table()
