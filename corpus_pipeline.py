"""From raw documents to sharded training data: drop what is toxic, repeated or in a benchmark, mix, and shard.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
input schema, including any extra columns. Null and empty texts pass all three filters and have a word count of
zero during mixing. Rows that share a ``doc_id`` are deduplicated in the near-duplicate stage. Texts are always
evaluated in full, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm import queries
from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.mixing import mix, word_count
from tillmark.llm.ngram_jaccard import drop_near_duplicates
from tillmark.llm.sharding import write_shards
from tillmark.llm.toxicity import drop_toxic
from tillmark.session import build_session
from tillmark.sources.inputs import read_table
from tillmark.sources.scratch import materialize_with_shuffle_cleanup


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the data in ``sf_dir``."""
    return drop_toxic(
        docs,
        queries.train_toxicity_model(spark, sf_dir),
        reject_from=queries.TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, including each document at most twice."""
    return mix(docs, size=word_count("text"), **queries.MIX_CONFIG)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row."""
    return queries.shard_documents(docs, queries.record_size())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("out_folder", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data_dir), options.out_folder)
