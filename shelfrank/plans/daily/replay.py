"""Point-in-time replay of past runs, ranking only the rows that had arrived by a given time."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfrank.catalog import query
from shelfrank.functions.dates import local_timestamp_literal
from shelfrank.functions.search import (
    lower_bound_index,
    date_lower_bound_index,
    number_at,
)
from shelfrank.models import TOP_PRODUCTS, RankingModel
from shelfrank.operators.cumulative import totals_at_every_step
from shelfrank.operators.events import product_totals
from shelfrank.operators.filters import filter_received_by, filter_up_to_date
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ranking import top_k_products
from shelfrank.plans.daily.backfill import successful_attempts
from shelfrank.plans.daily.run import DailyRun
from shelfrank.schemas import (
    COUNT,
    DAY,
    PRODUCT_KEY,
    TIME,
    make_schema,
    create_empty_df,
)
from shelfrank.settings import DEFAULT_RUN_DATE, RUN_DELAY_HOURS
from shelfrank.sources.history_table import HistoryTable
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder

# Identifies a cutoff by its series index and its step within that series.
POSITION_KEY = ["series", "step"]
POSITION_SCHEMA = make_schema(
    series=IntegerType(), step=IntegerType(), date=DAY, started_at=TIME
)


class Cutoff(NamedTuple):
    """Bounds on the events visible to an attempt: dated up to its run date and received by its start time."""

    date: date
    started_at: datetime


def group_into_monotonic_series(cutoffs: Iterable[Cutoff]) -> list[list[Cutoff]]:
    """Group cutoffs into the fewest series in which both run date and start time are non-decreasing.

    An in-order schedule forms a single series. A late rerun of an earlier date starts another.
    """
    all_series: list[list[Cutoff]] = []
    for cutoff in sorted(cutoffs):
        series = next(
            (
                series
                for series in all_series
                if series[-1].started_at <= cutoff.started_at
            ),
            None,
        )
        if series is None:
            all_series.append([cutoff])
        else:
            series.append(cutoff)
    return all_series


def replay_attempts(
    model: RankingModel, log: DataFrame, advertisers: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Recompute the ranking of each successful attempt from the rows that had arrived when it started.

    The log is scanned once. Within a series, each event is counted at the first cutoff that
    includes it and carried forward by running totals, so rows are not duplicated per attempt.
    Only the schedule is collected to the driver, and its size is independent of log volume.
    """
    successful_df = (
        successful_attempts(attempts)
        .dropna(subset=["started_at"])
        .select("attempt_id", *Cutoff._fields)
    )
    cutoffs = [
        Cutoff(*row)
        for row in successful_df.select(*Cutoff._fields).distinct().collect()
    ]
    if not cutoffs:
        return create_empty_df(
            log.sparkSession,
            StructType([StructField("attempt_id", COUNT), *model.schema]),
        )
    all_series = group_into_monotonic_series(cutoffs)
    num_steps = number_at(F.col("series"), map(len, all_series))

    events = filter_up_to_date(
        model.events(log), max(cutoff.date for cutoff in cutoffs)
    )
    events = filter_received_by(events, max(cutoff.started_at for cutoff in cutoffs))
    first_visible_steps = F.posexplode(
        F.array(*map(_first_visible_step, all_series))
    ).alias("series", "step")
    visible_events = events.select("*", first_visible_steps).filter(
        F.col("step") < num_steps
    )
    totals = totals_at_every_step(
        product_totals(visible_events, advertisers, by=POSITION_KEY),
        ["series", *PRODUCT_KEY],
        num_steps,
    )
    rankings = top_k_products(model.scored(totals), model.score, per=POSITION_KEY)

    positions = [
        {
            "series": series_index,
            "step": step,
            "date": cutoff.date,
            "started_at": cutoff.started_at,
        }
        for series_index, series in enumerate(all_series)
        for step, cutoff in enumerate(series)
    ]
    schedule = log.sparkSession.createDataFrame(
        pa.Table.from_pylist(positions), POSITION_SCHEMA
    )
    schedule = schedule.join(successful_df, ["date", "started_at"])
    return skew_join(rankings, schedule, POSITION_KEY).select(
        "attempt_id", *model.schema.names
    )


def _first_visible_step(series: list[Cutoff]) -> Column:
    """Return the index of the first cutoff in ``series`` that includes an event, or ``len(series)`` if none does."""
    date_step = date_lower_bound_index(
        F.col("date"), [cutoff.date for cutoff in series]
    )
    arrival_step = lower_bound_index(
        F.col("received_at"),
        [local_timestamp_literal(cutoff.started_at) for cutoff in series],
    )
    return F.greatest(date_step, arrival_step)


@query
def replay_runs_as_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the view ranking of each successful past attempt as of its start time."""
    tables = Tables(spark, data_dir)
    return replay_attempts(
        TOP_PRODUCTS, tables.views, tables.advertisers, tables["scheduled_runs"]
    )


@query
def rerun_after_late_rows(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Show how a date's published rows and snapshot diverge when it is rerun after late-arriving events.

    Run 1 reads the log as of the scheduled start, and run 2 reads the full log. The rerun
    overwrites the snapshot, but published rows keep the values from the run that inserted them.
    """
    tables = Tables(spark, data_dir)
    store = RankingStore(spark, resolve_output_folder(spark, output_dir))
    schema = StructType(
        [*TOP_PRODUCTS.schema, StructField("written_by", IntegerType())]
    )
    table = HistoryTable(spark, f"{store.path}/top_products_by_run", schema)
    scheduled_start = datetime.combine(run_date, time()) + timedelta(
        hours=RUN_DELAY_HOURS
    )

    for run_number, log in enumerate(
        [filter_received_by(tables.views, scheduled_start), tables.views], start=1
    ):
        run = DailyRun(
            {"product_views": log, "advertiser_ids": tables.advertisers},
            store,
            run_date,
        )
        run.rank(TOP_PRODUCTS)
        snapshot = run.snapshot(TOP_PRODUCTS)
        table.insert_absent(
            snapshot.withColumn("written_by", F.lit(run_number)), [run_date]
        )

    published_df = table.read([run_date]).select(
        *PRODUCT_KEY, "written_by", F.col("views").alias("published_views")
    )
    return published_df.join(
        snapshot.select(*PRODUCT_KEY, F.col("views").alias("snapshot_views")),
        PRODUCT_KEY,
        "left",
    )
