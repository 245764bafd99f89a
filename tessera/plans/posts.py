"""Analytics over the activity-stream posts feed.

Posts carry nested ``actor``, ``generator`` and ``entities`` structs.  A
post may be delivered more than once as an identical row; queries that
count posts count distinct ``id`` values, queries that count rows count
every delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import split_on_space
from tessera.operators.counting import top_k
from tessera.operators.influence import influence
from tessera.operators.sketches import approx_distinct
from tessera.operators.sql import sql_on_view
from tessera.plans.sqlparts import java_split
from tessera.session import checkpoint_root
from tessera.sources.lines import read_table
from tessera.sources.posts import flatten_posts, posted_day

POSTS_TABLE = "posts"
TOP_CLIENTS = 25
TRENDING_TAGS = 10
# Author whose posts ``posts_by_author`` counts unless another id is given.
DEFAULT_AUTHOR = "id:chirp.example:2000000000"


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTS_TABLE)


POST_LANGUAGE_COUNTS_SQL = f"""
SELECT actor.languages AS languages, count(*)::BIGINT AS cnt FROM {POSTS_TABLE} GROUP BY 1
"""


def post_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per whole author language list; NULL, empty and reordered lists are separate groups."""
    return _posts(spark, tables_dir).groupBy(F.col("actor.languages").alias("languages")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


POST_TOP_CLIENTS_SQL = f"""
SELECT displayName, cnt, row_number() OVER (ORDER BY cnt DESC, displayName ASC)::INTEGER AS client_rank
FROM (SELECT generator.displayName AS displayName, count(*)::BIGINT AS cnt FROM {POSTS_TABLE}
      WHERE generator.displayName IS NOT NULL GROUP BY 1)
ORDER BY cnt DESC, displayName ASC LIMIT {TOP_CLIENTS}
"""


def client_counts(posts: DataFrame) -> DataFrame:
    """Rows per non-NULL client display name."""
    name = F.col("generator.displayName")
    return posts.where(name.isNotNull()).groupBy(name.alias("displayName")).agg(F.count(F.lit(1)).alias("cnt"))


def post_top_clients(spark: SparkSession, tables_dir: str, k: int = TOP_CLIENTS) -> DataFrame:
    """The ``k`` clients with the most posts, ties by name in code-point order."""
    counts = client_counts(_posts(spark, tables_dir))
    return top_k(counts, k, [F.col("cnt").desc(), F.col("displayName").asc()], "client_rank")


POSTS_BY_AUTHOR_SQL = f"""
SELECT count(*)::BIGINT AS cnt FROM {POSTS_TABLE} WHERE actor.id = '{DEFAULT_AUTHOR}'
"""


def posts_by_author(spark: SparkSession, tables_dir: str, author_id: str = DEFAULT_AUTHOR) -> DataFrame:
    """Exactly one row: the number of rows whose ``actor.id`` equals ``author_id``."""
    statement = "SELECT count(*) AS cnt FROM posts_by_author WHERE actor.id = :author"
    return sql_on_view(_posts(spark, tables_dir), "posts_by_author", statement, author=author_id)


POST_NESTED_FIELDS_SQL = f"""
SELECT id, actor.id AS actor_id, actor.languages AS languages, actor.followersCount AS followers,
       generator.displayName AS client FROM {POSTS_TABLE}
"""


def post_nested_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat author and client fields of every row; a NULL parent gives NULL fields."""
    return _posts(spark, tables_dir).select(
        "id",
        F.col("actor.id").alias("actor_id"),
        F.col("actor.languages").alias("languages"),
        F.col("actor.followersCount").alias("followers"),
        F.col("generator.displayName").alias("client"),
    )


AUTHOR_POST_COUNTS_SQL = f"""
SELECT actor.id AS actor_id, count(*)::BIGINT AS n_rows, count(DISTINCT id)::BIGINT AS n_posts,
       arg_max(actor.displayName, (postedTime, coalesce(actor.displayName, ''))) AS display_name
FROM {POSTS_TABLE} WHERE actor.id IS NOT NULL GROUP BY 1
"""


def author_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct posts and latest display name per author.

    Rows are first reduced per post with a hash aggregate keyed on the
    post's own fields (redeliveries are identical), so a prolific author's
    rows are pre-aggregated before the shuffle and the latest-name step only
    sees one row per post.
    """
    posts = _posts(spark, tables_dir).where(F.col("actor.id").isNotNull())
    per_post = posts.groupBy(
        F.col("actor.id").alias("actor_id"), "id", "postedTime", F.col("actor.displayName").alias("name")
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_post.groupBy("actor_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_posts"),
        F.max(F.struct("postedTime", "name")).getField("name").alias("display_name"),
    )


LANGUAGE_MEMBER_COUNTS_SQL = f"""
SELECT language, count(*)::BIGINT AS n_posts, count(*) FILTER (WHERE is_first)::BIGINT AS n_first
FROM (SELECT unnest(list_distinct(list_filter(actor.languages, lambda x: x IS NOT NULL))) AS language,
             actor.languages[1] AS first_language
      FROM {POSTS_TABLE})
CROSS JOIN LATERAL (SELECT language = first_language AS is_first)
GROUP BY language
"""


def language_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows listing each single language code, and rows where it comes first."""
    posts = _posts(spark, tables_dir)
    langs = F.col("actor.languages")
    members = posts.select(
        F.explode(F.array_distinct(F.filter(langs, lambda x: x.isNotNull()))).alias("language"),
        F.get(langs, 0).alias("first_language"),
    )
    return members.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("language") == F.col("first_language")).alias("n_first"),
    )


HASHTAG_COUNTS_SQL = f"""
SELECT tag, count(DISTINCT id)::BIGINT AS n_posts, count(DISTINCT actor_id)::BIGINT AS n_authors
FROM (SELECT id, actor.id AS actor_id, unnest(list_transform(entities.hashtags, lambda t: lower(t))) AS tag
      FROM {POSTS_TABLE})
WHERE tag IS NOT NULL GROUP BY tag
"""


def folded_tags() -> Column:
    """A post's distinct hashtags in lower case, character by character."""
    return F.array_distinct(F.transform(F.col("entities.hashtags"), lambda t: F.lower(F.translate(t, "İΣ", "iσ"))))


def post_tags(posts: DataFrame) -> DataFrame:
    """Distinct ``(tag, id, actor_id)`` rows with folded tags."""
    return (
        posts.select("id", F.col("actor.id").alias("actor_id"), F.explode(folded_tags()).alias("tag"))
        .where(F.col("tag").isNotNull())
        .distinct()
    )


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and distinct authors per case-folded hashtag."""
    return post_tags(_posts(spark, tables_dir)).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("actor_id").alias("n_authors"),
    )


WEEKLY_TRENDING_HASHTAGS_SQL = f"""
WITH p AS (SELECT id, date_trunc('week', CAST(substr(postedTime, 1, 10) AS DATE))::DATE AS week, entities.hashtags AS tags FROM {POSTS_TABLE}),
u AS (SELECT DISTINCT id, week, unnest(list_transform(tags, lambda t: lower(t))) AS tag FROM p WHERE week IS NOT NULL),
c AS (SELECT week, tag, count(DISTINCT id)::BIGINT AS n FROM u WHERE tag IS NOT NULL GROUP BY ALL)
SELECT c.week, c.tag, c.n AS n_posts, coalesce(b.n, 0)::BIGINT AS n_previous, (c.n - coalesce(b.n, 0))::BIGINT AS gain,
       row_number() OVER (PARTITION BY c.week ORDER BY c.n - coalesce(b.n, 0) DESC, c.tag)::INTEGER AS trend_rank
FROM c LEFT JOIN c b ON b.tag = c.tag AND b.week = c.week - 7
WHERE c.n > coalesce(b.n, 0) AND c.week > (SELECT min(week) FROM p)
QUALIFY trend_rank <= {TRENDING_TAGS}
"""


def weekly_trending_hashtags(spark: SparkSession, tables_dir: str, k: int = TRENDING_TAGS) -> DataFrame:
    """For every week from Monday, the hashtags that gained the most posts against the week before.

    The first week of the feed has no week to compare with and gives no rows.
    """
    week = F.to_date(F.date_trunc("week", posted_day()))
    posts = _posts(spark, tables_dir).select("id", week.alias("week"), folded_tags().alias("tags")).where("week IS NOT NULL")
    first = posts.agg(F.min("week")).first()[0]
    uses = posts.select("id", "week", F.explode("tags").alias("tag")).where("tag IS NOT NULL").distinct()
    counts = uses.groupBy("tag", "week").agg(F.count(F.lit(1)).alias("n_posts"))
    # A tag's weeks are few, however many posts it has.
    earlier = Window.partitionBy("tag").orderBy("week")
    previous = F.when(F.lag("week").over(earlier) == F.date_sub("week", 7), F.lag("n_posts").over(earlier))
    gains = counts.withColumn("n_previous", F.coalesce(previous, F.lit(0).cast("bigint"))).withColumn(
        "gain", F.col("n_posts") - F.col("n_previous"))
    order = Window.partitionBy("week").orderBy(F.desc("gain"), "tag")
    return (
        gains.where((F.col("gain") > 0) & (F.col("week") > F.lit(first)))
        .withColumn("trend_rank", F.row_number().over(order)).where(F.col("trend_rank") <= k)
        .select("week", "tag", "n_posts", "n_previous", "gain", "trend_rank")
    )


POST_WORD_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt, count(DISTINCT id)::BIGINT AS n_posts
FROM (SELECT id, unnest({java_split('body', ' ')}) AS word
      FROM (SELECT id, any_value(body) AS body FROM {POSTS_TABLE} GROUP BY id))
GROUP BY word
"""


def distinct_posts(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per post id (redeliveries are identical copies).

    ``distinct`` over the id and the wanted columns is a hash aggregate on
    keys only, which avoids the sort that keeping arbitrary string values
    per id would need.
    """
    return posts.select("id", *cols).distinct()


def post_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and distinct posts per token over distinct post bodies."""
    bodies = distinct_posts(_posts(spark, tables_dir), "body")
    words = bodies.select("id", F.explode(split_on_space(F.col("body"))).alias("word"))
    per_post = words.groupBy("word", "id").agg(F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("word").agg(
        F.sum("c").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("n_posts")
    )


DAILY_POST_COUNTS_SQL = f"""
SELECT CAST(substr(postedTime, 1, 10) AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(DISTINCT id)::BIGINT AS n_posts,
       count(DISTINCT id) FILTER (WHERE verb = 'share')::BIGINT AS n_shares,
       count(DISTINCT actor.id)::BIGINT AS n_authors
FROM {POSTS_TABLE} GROUP BY 1
"""


def daily_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, posts, shares and authors per UTC day of posting.

    The day comes from the ISO text itself, so late rows count in their
    own day whatever their position in the feed.
    """
    posts = _posts(spark, tables_dir)
    per_post = posts.groupBy(
        posted_day().alias("day"), "id", "verb", F.col("actor.id").alias("actor_id")
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_post.groupBy("day").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("verb") == "share").alias("n_shares"),
        F.count_distinct("actor_id").alias("n_authors"),
    )


POST_REDELIVERY_STATS_SQL = f"""
SELECT sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct, (sum(c) - count(*))::BIGINT AS n_redelivered,
       count(*) FILTER (WHERE c > 1)::BIGINT AS n_ids_repeated, max(c)::BIGINT AS max_copies
FROM (SELECT id, count(*) AS c FROM {POSTS_TABLE} GROUP BY id)
"""


def post_redelivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, redelivered rows, repeated ids and the most copies of one id."""
    copies = _posts(spark, tables_dir).groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    return copies.agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("n_redelivered"),
        F.count_if(F.col("c") > 1).alias("n_ids_repeated"),
        F.max("c").cast("bigint").alias("max_copies"),
    )


CLIENT_LANGUAGE_COUNTS_SQL = f"""
SELECT generator.displayName AS client, actor.languages AS languages, count(*)::BIGINT AS cnt
FROM {POSTS_TABLE} GROUP BY 1, 2
"""


def client_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (client, whole language list); NULLs form their own groups."""
    return _posts(spark, tables_dir).groupBy(
        F.col("generator.displayName").alias("client"), F.col("actor.languages").alias("languages")
    ).agg(F.count(F.lit(1)).alias("cnt"))


# Tasks that share the posts of one date when they are written by date.
TASKS_PER_DATE = 16


def ingest_posts(posts: DataFrame) -> DataFrame:
    """One flattened row per distinct post id, with ``posted_date`` (UTC) for partitioning.

    Redelivered copies are identical, so they share a posting date and
    de-duplicating on ``(posted_date, id)`` equals de-duplicating on ``id``.
    Posts are dealt by date and a part of the id.  That satisfies the
    de-duplication's clustering, so it adds no second shuffle; a date is
    written by ``TASKS_PER_DATE`` tasks at most, however busy it is.
    """
    dated = posts.withColumn("posted_date", posted_day()).withColumn(
        "_part", F.pmod(F.xxhash64("id"), F.lit(TASKS_PER_DATE)))
    unique = dated.repartition("posted_date", "_part").dropDuplicates(["posted_date", "_part", "id"])
    return flatten_posts(unique, "posted_date")


INGEST_POSTS_COLUMNS = [
    "post_id", "verb", "posted_at", "actor_id", "display_name", "languages",
    "client", "body", "hashtags", "retweet_count",
]


# Share of distinct posts a hashtag needs to count as heavy.
HEAVY_SHARE = 0.01


def approx_heavy_hashtags(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Hashtags on at least ``share`` of the distinct posts, with their post counts.

    Each post adds one row per tag and one without a tag, so a single pass
    counts both the posts of each tag and all posts.  The counts are exact,
    which is within any error allowance; one row per tag is stored.
    """
    checkpoint_root(spark)
    tags = F.filter(F.coalesce(folded_tags(), F.array().cast("array<string>")), lambda t: t.isNotNull())
    uses = _posts(spark, tables_dir).select(
        "id", F.explode(F.concat(F.array(F.lit(None).cast("string")), tags)).alias("tag")).distinct()
    per_tag = uses.groupBy("tag").agg(F.count(F.lit(1)).alias("n_posts_est")).checkpoint()
    every = per_tag.where(F.col("tag").isNull()).first()
    least = share * every["n_posts_est"] if every else 0.0
    return per_tag.where(F.col("tag").isNotNull() & (F.col("n_posts_est") >= F.lit(least)))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct single-space tokens in the text file and in post bodies.

    Redelivered posts repeat the same tokens, so no de-duplication pass is needed.
    """
    text = read_table(spark, tables_dir, "text_lines").select(
        F.lit("text_lines").alias("source"), F.explode(split_on_space(F.col("line"))).alias("token")
    )
    bodies = _posts(spark, tables_dir).select(
        F.lit("posts").alias("source"), F.explode(split_on_space(F.col("body"))).alias("token")
    )
    return text.unionByName(bodies).groupBy("source").agg(approx_distinct(F.col("token")).alias("tokens_est"))


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every account that posts or is mentioned, and how often others mention it.

    Each post counts once, and so does a name repeated in it; mentions of
    oneself do not count.
    """
    checkpoint_root(spark)
    posts = _posts(spark, tables_dir).select(
        "id", F.col("actor.preferredUsername").alias("source"), F.col("entities.mentions").alias("mentions")
    ).dropDuplicates(["id"])
    named = posts.select("source", F.explode(F.array_distinct("mentions")).alias("target"))
    edges = named.where(F.col("source") != F.col("target")).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("weight")).checkpoint()
    accounts = posts.select(F.col("source").alias("node")).union(named.select("target")).where("node IS NOT NULL").distinct()
    mentioned = edges.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("n_mentions"))
    return influence(accounts, edges).join(mentioned, "node", "left").select(
        F.col("node").alias("account"), "influence", F.coalesce("n_mentions", F.lit(0)).cast("bigint").alias("n_mentions"))
