"""Catalog and Parquet table sources.

A data folder holds one Parquet table per name (``posts.parquet``,
``users.parquet``, ...).  Tables are read with their declared schema, so a scan
reads only the columns a plan needs and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

_SCHEMAS = {
    "posts": schemas.POSTS_SCHEMA,
    "users": schemas.USERS_SCHEMA,
    "post_feed": schemas.FEED_SCHEMA,
    "post_dump": schemas.DUMP_LINES_SCHEMA,
    "user_dump": schemas.DUMP_LINES_SCHEMA,
    "post_types": schemas.POST_TYPES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users")


def read_post_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_types")


def register_catalog(spark: SparkSession, folder: str, names=("posts", "users")) -> None:
    """Expose tables of a data folder in the session catalog under their own names.

    Jobs that read "from the catalog" then resolve ``spark.table("posts")``
    exactly as they would against a metastore table.
    """
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def users_projection(users: DataFrame) -> DataFrame:
    """The ranking's user fields: id, display name and reputation, values unchanged."""
    return users.select("id", "displayname", "reputation")
