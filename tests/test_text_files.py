"""Raw XML dump text files: exact line numbers across input splits, and the dump job over files."""

from pathlib import Path

import pytest

from conftest import data_root
from helpers import assert_same_rows, spark_rows
from swiftreply.plans import dump_job
from swiftreply.sources import dump
from swiftreply.sources.tables import read_table


def _write_dump_files(spark, folder: str, source: str, out: Path) -> list[tuple]:
    """Write a dump table back out as its text files, one per dump file, lines in order."""
    rows = sorted((r["file"], r["line_no"], r["line"]) for r in read_table(spark, folder, source).collect())
    out.mkdir(parents=True, exist_ok=True)
    by_file: dict[str, list[str]] = {}
    for f, _, line in rows:
        by_file.setdefault(f, []).append(line)
    for f, lines in by_file.items():
        (out / f).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return rows


def test_dump_job_over_text_files(spark, scratch_dir):
    folder = str(data_root() / "odd")
    posts = Path(scratch_dir) / "xml" / "posts"
    users = Path(scratch_dir) / "xml" / "users"
    _write_dump_files(spark, folder, dump.POSTS, posts)
    _write_dump_files(spark, folder, dump.USERS, users)
    from_files = dump_job.rank_from_dump_files(spark, str(posts), str(users), f"{scratch_dir}/xml_out")
    from_tables = dump_job.leaderboard_from_dump(spark, folder)
    assert_same_rows(spark_rows(from_files)[1], spark_rows(from_tables)[1], order_by=[0, 1])


def test_command_line(spark, scratch_dir, capsys):
    from swiftreply.__main__ import jobs, main

    assert {"leaderboard_sql", "dump_to_tables", "leaderboard_feed"} <= set(jobs())
    main(["--list"])
    assert "tag_delay_stats" in capsys.readouterr().out
    folder = str(data_root() / "sf0.001")
    main(["leaderboard_top20", folder, "--show", "3"])
    assert "owneruserid" in capsys.readouterr().out
    posts, users = Path(scratch_dir) / "cli" / "posts", Path(scratch_dir) / "cli" / "users"
    _write_dump_files(spark, folder, dump.POSTS, posts)
    _write_dump_files(spark, folder, dump.USERS, users)
    main(["rank-dumps", str(posts), str(users), f"{scratch_dir}/cli_out"])
    assert "ranked" in capsys.readouterr().out
    assert list((Path(scratch_dir) / "cli_out" / "ranking").glob("part-*"))
