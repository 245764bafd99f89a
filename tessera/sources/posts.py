"""Activity-stream posts in nested JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared nested schema of one post; declaring it skips the inference
# pass over the whole feed and fixes the types of the nested leaves.
POST_SCHEMA = (
    "id string, verb string, postedTime string, "
    "actor struct<id: string, displayName: string, preferredUsername: string, "
    "languages: array<string>, followersCount: bigint>, "
    "generator struct<displayName: string, link: string>, "
    "body string, entities struct<hashtags: array<string>, mentions: array<string>>, "
    "retweetCount int"
)

# ISO-8601 UTC time with milliseconds and a 'Z' suffix.
POSTED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines posts with the declared nested schema."""
    return spark.read.schema(POST_SCHEMA).json(path)


def posted_at(col_name: str = "postedTime"):
    """Parse the posting time as an instant (UTC); NULL when malformed."""
    return F.try_to_timestamp(F.col(col_name), F.lit(POSTED_TIME_FORMAT))


def posted_day(col_name: str = "postedTime"):
    """UTC calendar date of the posting time, taken from the text itself."""
    return F.try_to_date(F.substring(F.col(col_name), 1, 10), "yyyy-MM-dd")


def flatten_posts(posts: DataFrame, *keep: str) -> DataFrame:
    """Flatten the fields the analytics use; NULL parents give NULL leaves.

    Columns named in ``keep`` are passed through unchanged after them.
    """
    return posts.select(
        F.col("id").alias("post_id"),
        "verb",
        posted_at().alias("posted_at"),
        F.col("actor.id").alias("actor_id"),
        F.col("actor.displayName").alias("display_name"),
        F.col("actor.languages").alias("languages"),
        F.col("generator.displayName").alias("client"),
        "body",
        F.col("entities.hashtags").alias("hashtags"),
        F.col("retweetCount").alias("retweet_count"),
        *keep,
    )
