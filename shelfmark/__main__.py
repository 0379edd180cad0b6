"""Command-line runner: ``python -m shelfmark JOB DATA_DIR OUT_DIR [--format parquet|json]``.

Runs one job over the tables in ``DATA_DIR`` and replaces the table in ``OUT_DIR`` by its result.  Each run
writes a version of its own, and readers take the newest complete one (``shelfmark.sources.versions``), so they
never see a half-written table.  ``enrich_book_feed`` also accepts ``--format kafka-shape``, writing ``key`` and
``value`` columns as the output topic expects.
"""

import argparse
import inspect

from shelfmark.plans import catalogue, corrections, enrichment, feeds, history, partitions, reports, store
from shelfmark.session import builder
from shelfmark.sources.versions import write_version
from shelfmark.streaming import jobs as streams
from shelfmark.streaming import publish

def _is_job(fn) -> bool:
    """A job takes ``(spark, data_dir)``; any further parameters have defaults."""
    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    return ([p.name for p in params[:2]] == ["spark", "data_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


JOBS = {}
for module in (enrichment, store, history, feeds, partitions, corrections, catalogue, reports, streams, publish):
    for name in dir(module):
        fn = getattr(module, name)
        if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                and _is_job(fn)):
            JOBS[name] = fn


def write_table(df, out_dir: str, fmt: str = "parquet") -> str:
    """Replace the table in ``out_dir`` by ``df`` as a whole, and return the folder of the new version."""
    if fmt == "kafka-shape":
        df, fmt = df.select("key", "value"), "parquet"
    return f"{out_dir}/version={write_version(df, out_dir, fmt=fmt)}"


def main(argv=None):
    p = argparse.ArgumentParser(prog="shelfmark")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p.add_argument("--format", default="parquet", choices=["parquet", "json", "kafka-shape"])
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = builder(f"shelfmark-{args.job}", master=args.master).getOrCreate()
    print(write_table(JOBS[args.job](spark, args.data_dir), args.out_dir, args.format))


if __name__ == "__main__":
    main()
