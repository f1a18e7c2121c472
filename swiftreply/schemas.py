"""Table schemas, column lists and the forum's date format.

Schemas are declared, never inferred, so that a dirty file cannot change a
column's type between runs.
"""

from pyspark.sql import types as T

# Creation and edit times are stored as zoneless UTC text in this exact shape.
DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Post type codes used by the ranking.
QUESTION = 1
ANSWER = 2

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("posttypeid", T.IntegerType()),
        T.StructField("parentid", T.LongType()),
        T.StructField("acceptedanswerid", T.LongType()),
        T.StructField("creationdate", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("viewcount", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("owneruserid", T.LongType()),
        T.StructField("lasteditoruserid", T.LongType()),
        T.StructField("lasteditdate", T.StringType()),
        T.StructField("lastactivitydate", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("answercount", T.IntegerType()),
        T.StructField("commentcount", T.IntegerType()),
        T.StructField("favoritecount", T.IntegerType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("reputation", T.IntegerType()),
        T.StructField("creationdate", T.StringType()),
        T.StructField("displayname", T.StringType()),
        T.StructField("lastaccessdate", T.StringType()),
        T.StructField("websiteurl", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("aboutme", T.StringType()),
        T.StructField("views", T.IntegerType()),
        T.StructField("upvotes", T.IntegerType()),
        T.StructField("downvotes", T.IntegerType()),
        T.StructField("accountid", T.LongType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("posttypeid", T.IntegerType()),
        T.StructField("parentid", T.LongType()),
        T.StructField("acceptedanswerid", T.LongType()),
        T.StructField("creationdate", T.StringType()),
        T.StructField("owneruserid", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

POST_TYPES_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
)

# The ranking's output, in the order of the original statement's select list.
RANKING_COLUMNS = ["owneruserid", "mean_time_delta", "answers_count", "displayname", "reputation"]

# The tab-separated export keeps the field order of the dump job: mean, id, name, count.
TSV_COLUMNS = ["mean_time_delta", "owneruserid", "displayname", "answers_count"]


def dump_attribute(column: str) -> str:
    """CamelCase dump attribute name for a lower-case catalog column (``acceptedanswerid`` -> ``AcceptedAnswerId``)."""
    return _ATTRIBUTE_NAMES[column]


# Catalog column -> dump attribute.  The dump spells each catalog column in CamelCase.
_ATTRIBUTE_NAMES = {
    "id": "Id",
    "posttypeid": "PostTypeId",
    "parentid": "ParentId",
    "acceptedanswerid": "AcceptedAnswerId",
    "creationdate": "CreationDate",
    "score": "Score",
    "viewcount": "ViewCount",
    "body": "Body",
    "owneruserid": "OwnerUserId",
    "lasteditoruserid": "LastEditorUserId",
    "lasteditdate": "LastEditDate",
    "lastactivitydate": "LastActivityDate",
    "title": "Title",
    "tags": "Tags",
    "answercount": "AnswerCount",
    "commentcount": "CommentCount",
    "favoritecount": "FavoriteCount",
    "reputation": "Reputation",
    "displayname": "DisplayName",
    "lastaccessdate": "LastAccessDate",
    "websiteurl": "WebsiteUrl",
    "location": "Location",
    "aboutme": "AboutMe",
    "views": "Views",
    "upvotes": "UpVotes",
    "downvotes": "DownVotes",
    "accountid": "AccountId",
}
