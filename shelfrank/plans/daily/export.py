"""Export of the full view counts as sorted CSV, for use outside Spark."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.operators.events import product_totals, view_events
from shelfrank.operators.numbering import ranking_order, with_global_row_number
from shelfrank.schemas import COUNT, TEXT, make_schema
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.csv_files import read_written_csv, write_csv
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder

EXPORT_SCHEMA = make_schema(
    line_no=COUNT, advertiser_id=TEXT, product_id=TEXT, views=COUNT
)


def export_sorted(view_counts: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that, in file name order, are sorted by advertiser and descending views.

    The sort range-partitions on the full key, so a large advertiser spans several files.
    Rows with empty IDs are dropped because other CSV readers would parse those IDs as null.
    """
    valid_df = view_counts.filter(
        (F.col("advertiser_id") != "") & (F.col("product_id") != "")
    )
    write_csv(
        with_global_row_number(
            valid_df, ["advertiser_id", *ranking_order("views")], "line_no"
        ).select(*EXPORT_SCHEMA.names),
        path,
    )


@query
def export_sorted_view_counts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the view counts of all products, ordered by advertiser and score, and read them back."""
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/view_counts"
    export_sorted(
        product_totals(view_events(tables.views), tables.advertisers, run_date), path
    )
    return read_written_csv(spark, path, EXPORT_SCHEMA)
