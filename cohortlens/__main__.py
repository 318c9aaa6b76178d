"""Run one job from the command line.

    python -m cohortlens related_charges_report /data/tables --selection "893.13(6)(B)" --show 20
    python -m cohortlens dashboard_default_refresh /data/tables --out /warehouse/dashboard
    python -m cohortlens --list

Jobs take the folder holding the tables. ``--out`` stores the result as a
new version of a Parquet table; otherwise ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import inspect

from cohortlens.plans import amendments, batch, incremental, quality, refresh, reports, studies
from cohortlens.streaming import corrected
from cohortlens.streaming import jobs as streaming

MODULES = (reports, quality, batch, studies, amendments, incremental, refresh, streaming, corrected)
HELPERS = {"charge_stream", "load_raw", "load_prepared", "insight_inputs", "raw_charges", "load_amendments", "amendment_state", "loaded_table"}


def available_jobs() -> dict:
    """Public functions of the job modules taking (spark, source_dir) and only optional others."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS or name.endswith("_of"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "source_dir"] and rest_default:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding charge_records.parquet and the other tables, or a charge extract ending in .csv")
    parser.add_argument("--prepared", action="store_true", help="'tables' is a stored table of prepare_charge_records; for reports on prepared charges")
    parser.add_argument("--selection", help="statute code, or the family label")
    parser.add_argument("--agency", help="agency scope (default: all agencies)")
    parser.add_argument("--sort", dest="sort_column", help="column that a paged report is sorted by")
    parser.add_argument("--ascending", dest="descending", action="store_const", const=False, help="sort a paged report upwards")
    parser.add_argument("--page", type=int, help="page of a paged report, from 0")
    parser.add_argument("--size", type=int, help="rows on a page")
    parser.add_argument("--out", help="store the result as a new version of the Parquet table here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job or missing tables folder; known jobs: {', '.join(sorted(jobs))}")
    from cohortlens.plans.tables import read_table, write_table
    from cohortlens.session import build_session

    spark = build_session()
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    options = ("selection", "agency", "sort_column", "descending", "page", "size")
    kwargs = {name: getattr(args, name) for name in options if name in params and getattr(args, name) is not None}
    result = fn(spark, read_table(spark, args.tables) if args.prepared else args.tables, **kwargs)
    if args.out:
        stored = write_table(result, args.out)
        print(f"stored {stored.count()} rows under {args.out}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
