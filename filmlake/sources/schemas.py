"""Explicit schemas for the source and user tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

RAW_CATALOG_SCHEMAS = {
    "title_basics": (
        "tconst string, titletype string, primarytitle string, startyear int, runtimeminutes int, "
        "genres string"
    ),
    "title_akas": "titleid string, ordering int, title string, region string",
    "title_ratings": "tconst string, averagerating decimal(5,1), numvotes int",
    "title_crew": "tconst string, directors string, writers string",
    "name_basics": (
        "nconst string, primaryname string, birthyear int, primaryprofession string, knownfortitles string"
    ),
    "title_episode": "tconst string, parenttconst string, seasonnumber int, episodenumber int",
    "title_principals": "tconst string, ordering int, nconst string, category string, characters string",
    "wi": "tconst string, word string, field string",
    "omdb_data": "tconst string, awards string, poster string, plot string",
}

LOG_SCHEMAS = {
    "user_calls": (
        "call_id bigint, call_time timestamp_ntz, received_time timestamp_ntz, func string, "
        "user_id bigint, tconst string, nconst string, rating int, bookmark_id bigint, "
        "search_text string, keywords array<string>, "
        "filters struct<title: string, plot: string, characters: string, name: string>, "
        "account struct<username: string, email: string, password_hash: string>"
    ),
    "requests": (
        "request_id bigint, request_time timestamp_ntz, "
        "request struct<method: string, path: string, date: string, body: string>"
    ),
}
LOG_SCHEMAS["newcomer_calls"] = LOG_SCHEMAS["user_calls"]

SHOP_SCHEMAS = {
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double, "
        "l_discount double, l_shipdate timestamp_ntz"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
}

# Both history tables store the id of the call that wrote each row, so that late-arriving calls can
# be ordered relative to it.
USER_SCHEMAS = {
    "users": (
        "user_id bigint, username string, email string, password_hash string, creation_time timestamp_ntz"
    ),
    "user_search_history": "user_id bigint, search_time timestamp_ntz, search_term string, call_id bigint",
    "user_rating_history": (
        "rating_id bigint, user_id bigint, tconst string, rating int, rating_time timestamp_ntz, "
        "call_id bigint"
    ),
    "user_bookmarks": (
        "bookmark_id bigint, user_id bigint, tconst string, nconst string, bookmark_time timestamp_ntz"
    ),
}

SOURCE_SCHEMAS = {
    **RAW_CATALOG_SCHEMAS,
    **LOG_SCHEMAS,
    **SHOP_SCHEMAS,
    "user_accounts": USER_SCHEMAS["users"],
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the optimized plan has no rows, as with ``empty_table``. Does not trigger a Spark job."""
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0
