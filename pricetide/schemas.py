"""Column names, schemas and business limits shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "product_name_sha256"
NAME = "product_name"
PRICE = "sale_price"
SHOP = "ecommerce_name"
INGEST_DATE = "ingest_date"
FILE_NAME = "file_name"

# The same column holds the crawler's timestamp string in raw rows and the parsed UTC timestamp in clean rows.
RAW_TIMESTAMP = "ingest_timestamp_utc"
EVENT_TIME = "ingest_timestamp_utc"

# A listing is one product in one shop. An observation is one raw title seen by one crawl of one shop.
LISTING_KEY = (KEY, SHOP)
OBSERVATION_KEY = (NAME, RAW_TIMESTAMP, SHOP)

# The crawled shops and the valid price range, in baht.
SHOPS = ("ecommerce_01", "ecommerce_02")
MIN_PRICE = 0
MAX_PRICE = 10000

RAW_SCHEMA = StructType(
    [
        StructField(NAME, StringType()),
        StructField(PRICE, DoubleType()),
        StructField(RAW_TIMESTAMP, StringType()),
        StructField(SHOP, StringType()),
    ]
)
FEED_SCHEMA = StructType([*RAW_SCHEMA, StructField(INGEST_DATE, DateType())])
HASHED_SCHEMA = StructType([StructField(KEY, StringType()), *RAW_SCHEMA])
CLEAN_SCHEMA = StructType(
    [
        StructField(KEY, BinaryType()),
        StructField(NAME, StringType()),
        StructField(PRICE, DoubleType()),
        StructField(SHOP, StringType()),
        StructField(EVENT_TIME, TimestampType()),
    ]
)
