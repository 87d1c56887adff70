"""Run a corpus job: `python -m wardhouse.llm <job> <folder of tables> <new output folder>`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from wardhouse.llm.jobs import JOBS
from wardhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(
        prog="wardhouse.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("tables", help="a folder of <table>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
