"""Schema inference and file audits for uploads before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from pricetide.functions.csv_records import (
    field_value,
    parse_header,
    is_decimal,
    is_integer,
)
from pricetide.functions.stamps import BATCH_LABEL_PATTERN, batch_label
from pricetide.operators.skew import join_lookup, number_rows
from pricetide.plans.landing import records
from pricetide.plans.landing.records import DEFECT, FIELDS
from pricetide.schemas import RAW_SCHEMA, RAW_TIMESTAMP
from pricetide.sources.landing import FILE, LINE, LINE_NO
from pricetide.storage.workspace import materialize

LINES_PER_CHUNK = 100_000


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return each CSV upload's column names and inferred types, and whether they match the declared schema.

    The result has one row per file and column. The inferred type is the narrowest of 'long', 'double'
    and 'string' that fits every value. Only lines with as many fields as the header are considered.
    """
    columns_df = records.parse_headers(lines_df).select(
        FILE,
        size("column_names").alias("width"),
        posexplode("column_names").alias("index", "column_name"),
    )
    fields_df = records.parse_csv_records(lines_df).select(
        FILE, size(FIELDS).alias("width"), posexplode(FIELDS).alias("index", "field")
    )
    value = field_value(col("field"))
    profiles_df = fields_df.groupBy(FILE, "width", "index").agg(
        count(value).alias("value_count"),
        bool_and(is_integer(value)).alias("all_whole"),
        bool_and(is_decimal(value)).alias("all_decimal"),
    )
    inferred_type = (
        when(col("all_whole"), "long")
        .when(col("all_decimal"), "double")
        .otherwise("string")
    )
    declared_name = get(lit(RAW_SCHEMA.names), "index")
    declared_type = get(
        lit([column.dataType.typeName() for column in RAW_SCHEMA]), "index"
    )
    matches_schema = (col("column_name") == declared_name) & (
        inferred_type == declared_type
    )
    return columns_df.join(profiles_df, [FILE, "width", "index"], "left").select(
        FILE,
        (col("index") + 1).alias("column_position"),
        "column_name",
        coalesce("value_count", lit(0)).alias("value_count"),
        inferred_type.alias("inferred_type"),
        coalesce(matches_schema, lit(False)).alias("as_declared"),
    )


def audit_files(
    lines_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Return one audit row per uploaded file.

    Checks for an invalid header, malformed lines, timestamps that do not match the batch label in
    the file name, and duplicate files.

    Duplicates are detected with a 128-bit fingerprint that combines the hashes of each line and its
    rank. The fingerprint is sensitive to line order but can be aggregated in parallel, in any order.
    """
    chunked_df = lines_df.withColumn("_chunk", floor(col(LINE_NO) / lines_per_chunk))
    parsed_df = records.bind_raw_columns(
        records.with_fields(number_rows(chunked_df, [FILE], "_chunk", LINE_NO, "rank"))
    )
    is_data = records.is_data_line()
    is_valid_header = (col(LINE_NO) == 1) & parse_header(col(LINE)).eqNullSafe(
        lit(RAW_SCHEMA.names)
    )
    file_batch_label = nullif(
        regexp_extract(FILE, f"(?s).*({BATCH_LABEL_PATTERN})", 1), lit("")
    )
    fingerprint = struct(
        count("*").alias("lines"),
        bit_xor(xxhash64("rank", LINE)).alias("high"),
        bit_xor(xxhash64(length(LINE), LINE, "rank")).alias("low"),
    )
    file_stats_df = materialize(
        parsed_df.groupBy(FILE).agg(
            records.is_csv().alias("is_csv"),
            bool_or(is_valid_header).alias("header_ok"),
            count_if(is_data).alias("data_lines"),
            count_if(is_data & isnotnull(DEFECT)).alias("malformed_lines"),
            count_if(
                is_data
                & isnull(DEFECT)
                & (batch_label(RAW_TIMESTAMP) != file_batch_label)
            ).alias("off_batch_lines"),
            fingerprint.alias("fingerprint"),
        )
    )
    originals_df = file_stats_df.groupBy("fingerprint").agg(
        F.min(FILE).alias("copy_of")
    )
    audit_df = join_lookup(file_stats_df, originals_df, ["fingerprint"]).drop(
        "fingerprint"
    )
    return audit_df.withColumn("copy_of", nullif("copy_of", FILE))
