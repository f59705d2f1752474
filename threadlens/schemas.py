"""Record schemas shared by the logs, the datasets and the jobs.

All fields are nullable: the message logs are dirty, and a field that does not
decode is kept as null rather than dropping the record.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

POST_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("author", StringType()),
        StructField("created_utc", LongType()),
        StructField("title", StringType()),
        StructField("selftext", StringType()),
        StructField("score", IntegerType()),
        StructField("num_comments", IntegerType()),
        StructField("permalink", StringType()),
        StructField("subreddit", StringType()),
    ]
)

COMMENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("parent_id", StringType()),
        StructField("post_id", StringType()),
        StructField("author", StringType()),
        StructField("created_utc", LongType()),
        StructField("body", StringType()),
        StructField("score", IntegerType()),
        StructField("subreddit", StringType()),
    ]
)

INTERACTION_SCHEMA = StructType(
    [
        StructField("src", StringType()),
        StructField("dst", StringType()),
        StructField("weight", IntegerType()),
        StructField("ts", LongType()),
        StructField("post_id", StringType()),
    ]
)

# One comment object inside a fetched thread. Child replies are kept as raw
# JSON text so that each nesting level is parsed by its own step.
THREAD_COMMENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("parent_id", StringType()),
        StructField("link_id", StringType()),
        StructField("author", StringType()),
        StructField("created_utc", DoubleType()),
        StructField("body", StringType()),
        StructField("score", IntegerType()),
        StructField("subreddit", StructType([StructField("display_name", StringType())])),
        StructField("replies", StringType()),
    ]
)

POST_FIELDS = POST_SCHEMA.fieldNames()
COMMENT_FIELDS = COMMENT_SCHEMA.fieldNames()
INTERACTION_FIELDS = INTERACTION_SCHEMA.fieldNames()

# The marker the forum feed writes for a deleted account.
MISSING_AUTHOR = "None"

# Parent ids carry a type prefix; this one marks a comment parent.
COMMENT_PREFIX = "t1_"
