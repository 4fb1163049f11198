"""Post tables: the fixed archive schema, readers, the deletion filter and adapters.

A post table has one row per delivered archive record. Deletion notices are rows
whose ``delete`` struct is set; they name a post and author to forget and are not
posts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEO_TYPE = T.StructType(
    [
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("type", T.StringType()),
    ]
)

DELETE_TYPE = T.StructType(
    [
        T.StructField(
            "status",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("id_str", T.StringType()),
                    T.StructField("user_id", T.LongType()),
                    T.StructField("user_id_str", T.StringType()),
                ]
            ),
        )
    ]
)

USER_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

# The fixed schema of an archive record. Every field is nullable.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("geo", GEO_TYPE),
        T.StructField("delete", DELETE_TYPE),
        T.StructField("user", USER_TYPE),
        T.StructField("timestamp_ms", T.StringType()),
    ]
)

# Flat projection used by post-level results.
POST_COLUMNS = [
    "id",
    "text",
    "lang",
    "retweet_count",
    "favorite_count",
    "created_at",
    "user_id",
    "timestamp_ms",
]


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored post table (Parquet)."""
    return spark.read.parquet(path)


def read_posts_json(spark: SparkSession, path: str, schema: T.StructType | None = POST_SCHEMA) -> DataFrame:
    """Read every JSON-lines file directly under ``path``.

    With the fixed schema (default) no inference pass is made; a malformed line
    becomes an all-null row and a blank line gives no row. With ``schema=None``
    the schema is inferred from the data, and a ``delete`` column is added as
    null when no deletion notice was seen, so :func:`live_posts` still applies.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if "delete" not in df.columns:
        df = df.withColumn("delete", F.lit(None).cast(DELETE_TYPE))
    return df


def live_posts(posts: DataFrame) -> DataFrame:
    """Drop deletion notices: keep rows whose ``delete`` is null."""
    return posts.where(F.col("delete").isNull())


def deletion_notices(posts: DataFrame) -> DataFrame:
    """Rows that are deletion notices."""
    return posts.where(F.col("delete").isNotNull())


def user_id() -> Column:
    """Author id of a post row."""
    return F.col("user.id")


def flat_posts(posts: DataFrame) -> DataFrame:
    """Post rows in the flat result layout (``user.id`` becomes ``user_id``)."""
    return posts.select(
        "id",
        "text",
        "lang",
        "retweet_count",
        "favorite_count",
        "created_at",
        user_id().alias("user_id"),
        "timestamp_ms",
    )


def posts_containing(posts: DataFrame, target: str) -> DataFrame:
    """Rows whose text contains ``target`` as a literal substring.

    ``contains`` is a plain substring test (``%``, ``_`` and ``\\`` are ordinary
    characters) and is pushed into the Parquet scan as ``StringContains``.
    Null text never matches.
    """
    return posts.where(F.col("text").contains(F.lit(target)))


def as_posts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    lang_col: str | None = None,
    user_col: str | None = None,
) -> DataFrame:
    """Present any table with an id and a text column as a post table of live posts.

    ``lang_col`` (or any grouping column, such as a speaker role or a source)
    takes the place of the language; ``user_col`` that of the author id.
    """
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    author = F.col(user_col).cast("bigint") if user_col else F.lit(None).cast("bigint")
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        lang.alias("lang"),
        F.lit(None).cast("bigint").alias("retweet_count"),
        F.lit(None).cast("bigint").alias("favorite_count"),
        F.lit(None).cast("string").alias("created_at"),
        F.lit(None).cast(GEO_TYPE).alias("geo"),
        F.lit(None).cast(DELETE_TYPE).alias("delete"),
        F.struct(
            author.alias("id"),
            F.lit(None).cast("string").alias("screen_name"),
            F.lit(None).cast("string").alias("location"),
        ).alias("user"),
        F.lit(None).cast("string").alias("timestamp_ms"),
    )
