"""Run one of the corpus reports, and save it as Parquet or show its first rows."""

import argparse
from collections.abc import Sequence

from erario.llm import queries
from erario.session import build_session

REPORTS = (
    queries.quality_rules,
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.secret_scan,
    queries.pii_scan,
    queries.source_mixing,
    queries.sentencepiece_nbest,
    queries.warc_revisits,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report. Cluster configuration comes from `spark-submit`."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m erario.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:<22}{report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=reports, metavar="REPORT")
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument("--output", help="a new folder for the report")
    options = parser.parse_args(argv)
    result_df = reports[options.report](build_session(), options.input)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
