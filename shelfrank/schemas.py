"""Table schemas, and helpers that validate and cast incoming data by column name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfrank.functions.dates import parse_date

TEXT = StringType()
COUNT = LongType()
RATIO = DoubleType()
DAY = DateType()
TIME = TimestampNTZType()

# Composite keys for an advertiser's product and for a ranking history row.
PRODUCT_KEY = ["advertiser_id", "product_id"]
RANKING_KEY = [*PRODUCT_KEY, "date"]


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "advertiser_ids": make_schema(advertiser_id=TEXT),
    "ads_views": make_schema(
        advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=DAY, received_at=TIME
    ),
    "product_views": make_schema(
        advertiser_id=TEXT, product_id=TEXT, date=DAY, received_at=TIME
    ),
    "top_products": make_schema(
        advertiser_id=TEXT, product_id=TEXT, views=COUNT, date=DAY
    ),
    "top_ctr_products": make_schema(
        advertiser_id=TEXT,
        product_id=TEXT,
        clicks=COUNT,
        impressions=COUNT,
        ctr=RATIO,
        date=DAY,
    ),
    "log_files": make_schema(file_id=COUNT, dataset=TEXT, file_name=TEXT, content=TEXT),
    "api_requests": make_schema(
        request_id=COUNT,
        requested_at=TIME,
        endpoint=TEXT,
        advertiser_id=TEXT,
        model=TEXT,
    ),
    "scheduled_runs": make_schema(
        attempt_id=COUNT,
        execution_date=TIME,
        try_number=IntegerType(),
        started_at=TIME,
        state=TEXT,
    ),
}


def require_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with ``ValueError`` if a required column is missing.

    Names must match exactly. Extra columns are allowed.
    """
    missing_columns = [name for name in column_names if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"Missing required columns {missing_columns}; found {df.columns}"
        )
    return df


def cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in ``schema``, leaving other columns unchanged."""
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str, target_type: DataType) -> Column:
        return (
            parse_date(F.col(name))
            if (source_types[name], target_type) == (TEXT, DAY)
            else F.col(name).cast(target_type)
        )

    casts = {
        field.name: cast_column(field.name, field.dataType)
        for field in schema
        if field.name in source_types and source_types[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, in schema order and cast to the declared types."""
    return cast_by_name(require_columns(df, *schema.names), schema).select(
        *schema.names
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).filter(F.lit(False))
