"""Run a ready-made corpus query over a folder of Parquet tables, and write its whole result."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.registry import get_module_queries
from tillroll.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](build_session(args.master), args.data_dir)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
