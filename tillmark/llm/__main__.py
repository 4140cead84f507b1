"""Run a corpus query from the command line: ``python -m tillmark.llm QUERY DATA_DIR OUT_FOLDER``."""

import argparse

from tillmark.llm import queries
from tillmark.session import build_session

QUERIES = (
    queries.near_duplicate_documents,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.document_shards,
    queries.documents_without_repeated_lines,
    queries.near_duplicate_embeddings,
    queries.document_toxicity,
    queries.document_quality,
    queries.document_token_counts,
    queries.source_mix,
)


def main() -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillmark.llm", description="Run one corpus query and save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument("out_folder", help="a new folder for the result")
        if query is queries.document_token_counts:
            subparser.add_argument(
                "--cache-dir", help="where counts are kept from run to run"
            )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args())
    query = options.pop("query")
    out_folder = options.pop("out_folder")
    query(build_session(), **options).write.parquet(out_folder)


if __name__ == "__main__":
    main()
