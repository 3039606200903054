"""Run a corpus query on a directory of input tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blocktime.llm import queries
from blocktime.session import build_session

COMMANDS = {
    "search": queries.nearest_embeddings,
    "fingerprints": queries.document_fingerprints,
    "duplicates": queries.near_duplicate_groups,
    "tokens": queries.stored_token_ids,
    "licenses": queries.document_licenses,
    "quality": queries.quality_scores,
    "pack": queries.packed_pieces,
    "mix": queries.source_mix,
    "likelihood": queries.language_model_scores,
    "languages": queries.document_languages,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m blocktime.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "data_dir", help="folder with the input tables as <table>.parquet"
        )
        command.add_argument("output", help="new folder for the result")
        command.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        SparkSession.getActiveSession() or build_session(), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
