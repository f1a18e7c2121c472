"""Command line: run one job over a data folder.

    python -m swiftreply JOB DATA_DIR [--show N] [--save PATH] [--master URL]
    python -m swiftreply rank-dumps POSTS_XML USERS_XML OUTPUT [--master URL]

``JOB`` is any ``(spark, data_dir)`` job of ``swiftreply.plans.forum``,
``swiftreply.plans.dump_job`` or ``swiftreply.streaming.feed`` (``--list``
prints them).  The result is shown (``--show``) or saved as Parquet (``--save``).
``rank-dumps`` runs the whole dump job on raw XML dump files and writes the
ranking as one sorted TSV file under ``OUTPUT/ranking``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import dump_job, forum
from .session import build_session
from .streaming import feed


def jobs() -> dict:
    """Every ``(spark, data_dir)`` job by name."""
    found = {}
    for module in (forum, dump_job, feed):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def rank_dumps(argv) -> None:
    parser = argparse.ArgumentParser(prog="python -m swiftreply rank-dumps")
    parser.add_argument("posts")
    parser.add_argument("users")
    parser.add_argument("output")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    board = dump_job.rank_from_dump_files(spark, args.posts, args.users, args.output)
    print(f"ranked {board.count()} users; ranking written under {args.output}/ranking")


def main(argv=None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "rank-dumps":
        rank_dumps(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="python -m swiftreply", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--save", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; use --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
