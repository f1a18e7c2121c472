"""Reader for line-oriented XML dumps of posts and users.

Each post or user is one ``<row Name="value" ... />`` line; all data sits in
attributes, entity-escaped.  The reader is a plain Spark job over text lines:

1. keep row lines (``<row`` after an optional byte-order mark and spaces);
2. scan ``Name="value"`` pairs left to right with one anchored regular
   expression (``\\G``), so a value that merely contains ``Id=`` is never read
   as an attribute and a value with no closing quote ends the scan;
3. keep the later value of a repeated name and build a ``map<string,string>``;
4. give each line a reject reason, or none; readers keep going past rejects.

Values are kept exactly as written: entities stay escaped, spaces are kept.
Spark's XML source is not used because it decodes entities, trims values and
turns a whole row into a corrupt record on a bare ``&`` or a repeated name.

The input is a DataFrame of ``file, line_no, line``; :func:`read_dump_files`
builds one from raw text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import is_valid_date, once, strict_int, strict_long
from .text import numbered_lines

POSTS = "post_dump"
USERS = "user_dump"

# Reject reasons, in the order they are tested.
UNTERMINATED = "unterminated"
BAD_ID = "bad_id"
BAD_DATE = "bad_date"

# One attribute pair, anchored where the previous one ended: name, then value.
_PAIR = r'\G\s*([\w:.-]+)="([^"]*)"'


def _attributes(rest: Column) -> Column:
    """``map<string,string>`` of the attribute pairs in the text after ``<row``; later repeats win.

    Names and values come from two native regex scans.  A line without a
    repeated name (nearly all) goes straight to ``map_from_arrays``; only a line
    with a repeat takes the slower path that keeps each name's last value.
    """
    pairs = F.struct(F.regexp_extract_all(rest, F.lit(_PAIR), F.lit(1)).alias("names"),
                     F.regexp_extract_all(rest, F.lit(_PAIR), F.lit(2)).alias("values"))

    def as_map(found: Column) -> Column:
        names, values = found["names"], found["values"]
        return F.when(F.size(F.array_distinct(names)) == F.size(names), F.map_from_arrays(names, values)).otherwise(
            _last_of_each(names, values)
        )

    return once(pairs, as_map)


def _last_of_each(names: Column, values: Column) -> Column:
    """Map keeping the last value of every repeated name."""
    rn, rv = F.reverse(names), F.reverse(values)
    # In reversed order, a name's first position is its last one in the line.
    first = F.filter(F.sequence(F.lit(1), F.size(rn)), lambda i: F.array_position(rn, F.element_at(rn, i)) == i)
    return F.map_from_arrays(F.transform(first, lambda i: F.element_at(rn, i)),
                             F.transform(first, lambda i: F.element_at(rv, i)))


# Input bytes worth one parse task when a dump arrives in too few partitions.
SPREAD_BYTES = 128 * 1024


def _estimated_bytes(df: DataFrame) -> int | None:
    """Spark's size estimate of a plan (the file sizes for a plain scan), if it has one."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    return size if size < 1 << 60 else None  # Spark gives rows without statistics the largest size there is


def spread(lines: DataFrame) -> DataFrame:
    """Lines in enough partitions to parse in parallel.

    Parsing is CPU-bound, and an input of any size may sit in a few unsplittable
    units: one Parquet row group, one compressed file.  If it comes in fewer
    partitions than one per task slot (one per ``SPREAD_BYTES`` of a small input)
    or one per full-size split, it is redistributed round-robin into that many.
    """
    spark = lines.sparkSession
    size = _estimated_bytes(lines)
    if size is None:
        return lines
    split = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    target = max(min(spark.sparkContext.defaultParallelism, size // SPREAD_BYTES), size // split)
    return lines.repartition(target) if lines.rdd.getNumPartitions() < target else lines


def parse_lines(lines: DataFrame, source: str) -> DataFrame:
    """Row lines of one dump with their attributes and reject reason.

    Output: ``source, file, line_no, line, attrs, reason``; ``reason`` is NULL
    for a line that reads as a post (``source='post_dump'``) or a user.
    Non-row lines (declaration, root tags, blank lines) give no output.
    """
    lines = spread(lines)
    text = F.regexp_replace(F.col("line"), r"^[\x{FEFF}\s]+", "")
    rows = lines.select("file", "line_no", "line", text.alias("_text")).where(
        F.col("_text").rlike("^<row[ /]")
    )
    # The map leaves through a generator (one element per line): the optimizer
    # substitutes projected expressions into later filters, which would rerun
    # the scan for every attribute a filter reads, but it cannot move a filter
    # below a generator whose output it reads.
    rows = rows.select(
        F.lit(source).alias("source"),
        "file",
        "line_no",
        "line",
        F.explode(F.array(_attributes(F.col("_text").substr(F.lit(5), F.length("_text"))))).alias("attrs"),
    )
    checks = [
        (~F.col("line").rlike(r"/>\s*$"), UNTERMINATED),
        (strict_long(F.col("attrs")["Id"]).isNull(), BAD_ID),
    ]
    if source == POSTS:
        checks.append((~is_valid_date(F.col("attrs")["CreationDate"]), BAD_DATE))
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for condition, name in checks[1:]:
        reason = reason.when(condition, F.lit(name))
    return rows.withColumn("reason", reason)


def attributes_of(post_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Every row line of both dumps as ``source, file, line_no, attrs``."""
    posts = parse_lines(post_lines, POSTS)
    users = parse_lines(user_lines, USERS)
    return posts.unionByName(users).select("source", "file", "line_no", "attrs")


def accepted(parsed: DataFrame) -> DataFrame:
    """Parsed lines that were not rejected."""
    return parsed.where(F.col("reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines: ``source, file, line_no, reason, line`` (verbatim)."""
    return parsed.where(F.col("reason").isNotNull()).select("source", "file", "line_no", "reason", "line")


def _typed(attrs: Column, schema, columns) -> list[Column]:
    out = []
    for name in columns:
        value = attrs[schemas.dump_attribute(name)]
        kind = schema[name].dataType.typeName()
        if kind == "long":
            value = strict_long(value)
        elif kind == "integer":
            value = strict_int(value)
        out.append(value.alias(name))
    return out


POST_FIELDS = ["id", "posttypeid", "acceptedanswerid", "creationdate", "owneruserid"]
USER_FIELDS = ["id", "displayname", "reputation"]


def posts_from_dump(parsed_posts: DataFrame) -> DataFrame:
    """The five ranking fields of accepted post lines; ids as integers, date text unchanged."""
    return accepted(parsed_posts).select(*_typed(F.col("attrs"), schemas.POSTS_SCHEMA, POST_FIELDS))


def users_from_dump(parsed_users: DataFrame) -> DataFrame:
    """id, display name (entities still escaped) and reputation of accepted user lines."""
    return accepted(parsed_users).select(*_typed(F.col("attrs"), schemas.USERS_SCHEMA, USER_FIELDS))


def compact(parsed: DataFrame, source: str, fields=None) -> DataFrame:
    """One narrow row per row line: ``source, file, line_no, reason, line`` and typed fields.

    ``fields`` defaults to the ranking fields (``POST_FIELDS``/``USER_FIELDS``);
    pass all catalog columns for a full load.  ``line`` is kept for rejected
    lines only.  Staging this instead of the parsed lines lets one pass over a
    dump feed both the reject report and what is built from the readable lines.
    """
    schema, default = (schemas.POSTS_SCHEMA, POST_FIELDS) if source == POSTS else (schemas.USERS_SCHEMA, USER_FIELDS)
    return parsed.select(
        "source",
        "file",
        "line_no",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        *_typed(F.col("attrs"), schema, fields or default),
    )


def read_dump_files(spark: SparkSession, paths) -> DataFrame:
    """Raw dump text files as ``file, line_no, line``, ready for :func:`parse_lines`."""
    return numbered_lines(spark, paths)
