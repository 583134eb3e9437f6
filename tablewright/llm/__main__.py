"""CLI entry point: ``python -m tablewright.llm <query> <input_dir> <result_dir>``."""

import argparse
from collections.abc import Sequence

from tablewright.llm import queries
from tablewright.plans.lineage import temporary_snapshots
from tablewright.session import build_session

COMMANDS = (
    queries.packed_pieces,
    queries.document_fingerprints,
    queries.texts_without_repeats,
    queries.nearest_embeddings,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_findings,
    queries.near_duplicate_components,
    queries.url_verdicts,
    queries.token_round_trips,
    queries.rule_verdicts,
    queries.embedding_codes,
    queries.best_documents_by_item,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tablewright.llm", description="Run one corpus query and save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "input_dir", help="the folder that holds the <table>.parquet inputs"
        )
        subparser.add_argument("result_dir", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with temporary_snapshots():
        args.query(build_session(), args.input_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
