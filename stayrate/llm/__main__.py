"""Run a named corpus query: ``python -m stayrate.llm NAME --tables FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from stayrate.llm import queries
from stayrate.session import build_session
from stayrate.sources.tables import write_parquet

QUERIES = (
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.licence_findings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="stayrate.llm", description="Corpus preparation."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"stayrate {args.name}")
    write_parquet(queries_by_name[args.name](spark, args.tables), args.output)


if __name__ == "__main__":
    main()
