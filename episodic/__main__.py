"""Command line: run the catalogue build or one job.

    python -m episodic build --dumps FOLDER --work DIR --out DIR [--text] [--ids ID ...] [--year YEAR]
    python -m episodic job NAME --dumps FOLDER --out PATH

``build`` exits with status 1 when a data-quality gate fails (nothing is
exported then); ``job`` writes the named result as Parquet at PATH.
"""

from __future__ import annotations

import argparse
import logging
import sys

from episodic.operators.quality import ValidationError
from episodic.plans import catalogue, jobs
from episodic.session import build_session
from episodic.sources.schemas import DUMP_SCHEMAS
from episodic.sources.stages import write_complete
from episodic.sources.tables import load_dumps


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m episodic", description=__doc__.split("\n\n")[0])
    parser.add_argument("--verbose", action="store_true", help="debug logging")
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="extract, transform, gate, analyse and export")
    build.add_argument("--dumps", required=True, help="folder holding the five dumps")
    build.add_argument("--text", action="store_true", help="dumps are <name>.tsv.gz text, not <name>.parquet")
    build.add_argument("--work", required=True, help="shared folder for stage tables")
    build.add_argument("--out", required=True, help="folder for exports, findings and row counts")
    build.add_argument("--ids", nargs="*", help="series ids to select (default: every series)")
    build.add_argument("--year", type=int, help="keep only series that started in this year")
    job = commands.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", help="job name, e.g. season_averages")
    job.add_argument("--dumps", required=True, help="folder holding the five dumps as Parquet")
    job.add_argument("--out", required=True, help="Parquet location for the result")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.getLogger("episodic").setLevel("DEBUG" if args.verbose else "INFO")
    logging.basicConfig()
    spark = build_session()
    if args.command == "job":
        runner = getattr(jobs, args.name, None)
        if runner is None or args.name.startswith("_"):
            logging.error("unknown job %s", args.name)
            return 2
        write_complete(runner(spark, args.dumps), args.out)
        return 0
    if args.text:
        from episodic.sources.dumps import load_dumps_text

        dumps = load_dumps_text(spark, {n: f"{args.dumps.rstrip('/')}/{n}.tsv.gz" for n in DUMP_SCHEMAS})
    else:
        dumps = load_dumps(spark, args.dumps)
    try:
        run = catalogue.build_catalogue(dumps, args.work, args.out, ids=args.ids, year=args.year)
    except ValidationError as err:
        logging.error("nothing exported, as the catalogue breaks these rules: %s", err)
        return 1
    logging.info("outputs: %s", run.outputs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
