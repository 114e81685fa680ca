"""Schemas of the landed responses, the movie store and the hand-over tables.

Every field is nullable: the feed promises nothing about individual values.
"""

from pyspark.sql import types as T

# Trimmed credit members as the store keeps them.
CAST_MEMBER = T.StructType(
    [
        T.StructField("known_for_department", T.StringType()),
        T.StructField("original_name", T.StringType()),
    ]
)
CREW_MEMBER = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("original_name", T.StringType()),
    ]
)
CAST = T.ArrayType(CAST_MEMBER)
CREW = T.ArrayType(CREW_MEMBER)

# One movie as the trending feed lists it.
API_MOVIE = T.StructType(
    [
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.LongType())),
        T.StructField("id", T.LongType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)

# One landed trending page; feed, run_date and request_page come from the landing path.
PAGE = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("request_page", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.IntegerType()),
        T.StructField("results", T.ArrayType(API_MOVIE)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

_PERSON_FIELDS = [
    T.StructField("adult", T.BooleanType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("known_for_department", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("original_name", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
]
RAW_CAST_MEMBER = T.StructType(
    _PERSON_FIELDS
    + [
        T.StructField("cast_id", T.IntegerType()),
        T.StructField("character", T.StringType()),
        T.StructField("credit_id", T.StringType()),
        T.StructField("order", T.IntegerType()),
    ]
)
RAW_CREW_MEMBER = T.StructType(
    _PERSON_FIELDS
    + [
        T.StructField("credit_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("job", T.StringType()),
    ]
)

# One landed cast-and-crew response.
CREDITS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("cast", T.ArrayType(RAW_CAST_MEMBER)),
        T.StructField("crew", T.ArrayType(RAW_CREW_MEMBER)),
        T.StructField("success", T.BooleanType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("status_message", T.StringType()),
    ]
)

# One response body as text, with the request that it answers.
RAW_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("request_page", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The movie store and the warehouse table, without the partition column.
MOVIE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("cast", CAST),
        T.StructField("crew", CREW),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("genre_ids", T.ArrayType(T.LongType())),
        T.StructField("media_type", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("release_date", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)
MOVIE_COLUMNS = [f.name for f in MOVIE.fields]

# The store on disk: the movie plus its ingest-day partition column.
STORE = T.StructType(MOVIE.fields + [T.StructField("ingest_date", T.DateType())])
STORE_COLUMNS = [f.name for f in STORE.fields]

# The declared column types of the legacy warehouse table: ids and counts as doubles.
LEGACY_MOVIE = T.StructType(
    [
        T.StructField(f.name, T.DoubleType())
        if f.name in ("id", "vote_count")
        else T.StructField("genre_ids", T.ArrayType(T.DoubleType()))
        if f.name == "genre_ids"
        else f
        for f in STORE.fields
    ]
)

# The actor-movie pair list handed to the graph load.
PAIRS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("actor", T.StringType()),
    ]
)

# Loaded graph tables.
GRAPH_NODES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
GRAPH_EDGES = T.StructType(
    [
        T.StructField("edge_id", T.LongType()),
        T.StructField("src_node", T.LongType()),
        T.StructField("dst_node", T.LongType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
