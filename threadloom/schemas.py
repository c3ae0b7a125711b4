"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

METADATA = T.StructType([
    T.StructField("views", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("bookmark_count", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweeted_status_id", T.StringType()),
])

POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("author_handle", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("publish_timestamp", T.LongType()),
    T.StructField("received_timestamp", T.DoubleType()),
    T.StructField("media", T.ArrayType(T.StringType())),
    T.StructField("reply_to_id", T.StringType()),
    T.StructField("quote_tweet_id", T.StringType()),
    T.StructField("retweet_tweet_id", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("tweet_source", T.StringType()),
    T.StructField("metadata", METADATA),
])

POST_FIELDS = [f.name for f in POST.fields]
METADATA_FIELDS = [f.name for f in METADATA.fields]

MACHINE = T.StructType([
    T.StructField("source_instance", T.StringType()),
    T.StructField("ingested_at", T.DoubleType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("source_instance", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("focal_id", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("body", T.StringType()),
])

CATALOGUE = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("tweet_data", POST),
    T.StructField("machine_data", MACHINE),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])

PENDING = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
])

INSTANCES = T.StructType([
    T.StructField("source_instance", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

REJECTS = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("instr_pos", T.IntegerType()),
    T.StructField("entry_pos", T.IntegerType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TABLES = {
    "responses": RESPONSES,
    "catalogue": CATALOGUE,
    "pending": PENDING,
    "instances": INSTANCES,
}
