"""Run a predefined corpus job on a directory of tables and write the result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from kerbside.llm import queries

JOBS = {
    "licenses": queries.license_report,
    "quality": queries.quality_verdicts,
    "personal-data": queries.personal_data_report,
    "near-duplicates": queries.near_duplicate_groups,
    "repeats": queries.repeated_passages,
    "neighbours": queries.nearest_neighbours,
    "mix": queries.source_mix,
    "tokens": queries.stored_tokens,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (f"{name}: {getdoc(job).splitlines()[0]}" for name, job in JOBS.items())
    parser = ArgumentParser(
        "kerbside.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--tables", required=True, help="folder with documents.parquet and others"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
