"""Run a built-in corpus query on a dataset directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from channelbook.llm import queries
from channelbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: member
        for name, member in vars(queries).items()
        if inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    }
    epilog = "\n".join(
        f"{name:28}{query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "channelbook.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet or embeddings.parquet",
    )
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    arguments = parser.parse_args(argv)

    result = queries_by_name[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
