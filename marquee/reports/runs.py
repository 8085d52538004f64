"""Reports on the task run log of scheduled workflows, which has one row per step attempt."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from marquee.functions.timekeys import (
    DAILY_CUTOFF_SECONDS,
    DAY_SECONDS,
    SEOUL,
    date_keys,
    day_key,
    day_number,
    hour_key,
    hour_parts,
    interval_seconds,
    interval_start,
    iso_timestamp,
    utc_date,
)
from marquee.operators.carry import with_previous
from marquee.operators.skew import broadcast_period_summary
from marquee.store.scratch import keep

RUN_KEY = ["workflow", "cadence", "logical_ts"]
STEP_KEY = ["workflow", "cadence", "step_name"]


def _run_interval_start(offset: int = 0) -> Column:
    return interval_start("logical_ts", col("cadence"), offset)


def is_success_or_skipped() -> Column:
    """Return whether an attempt succeeded or was skipped; either outcome lets the workflow continue."""
    return coalesce(col("outcome").isin("success", "skipped"), lit(False))


def run_contexts(task_runs: DataFrame, zone: str = SEOUL) -> DataFrame:
    """Return each run with its data interval, and the interval start formatted as date keys, a local hour and a folder."""
    bounds = {
        "interval_start": _run_interval_start(),
        "interval_end": _run_interval_start(1),
    }
    local_time_columns = {
        "local_ts": iso_timestamp("interval_start", zone),
        "hour_key": hour_key("interval_start", zone),
    }
    contexts = (
        task_runs.select(RUN_KEY)
        .distinct()
        .withColumns(bounds)
        .withColumns({**date_keys("interval_start"), **local_time_columns})
    )
    return contexts.withColumn(
        "folder", concat_ws("/", *hour_parts("hour_key").values())
    )


def adjacent_run_dates(task_runs: DataFrame) -> DataFrame:
    """Return each run's previous and next execution dates and adjacent calendar days; these differ for hourly runs."""
    run_date = utc_date(_run_interval_start())
    adjacent_dates = {
        "prev_ds": utc_date("prev_execution_date"),
        "next_ds": utc_date("next_execution_date"),
        "yesterday_ds": date_sub(run_date, 1),
        "tomorrow_ds": date_add(run_date, 1),
    }
    return (
        task_runs.select(RUN_KEY)
        .distinct()
        .withColumns(
            {
                "prev_execution_date": _run_interval_start(-1),
                "next_execution_date": _run_interval_start(1),
            }
        )
        .withColumns({name: day.cast("string") for name, day in adjacent_dates.items()})
        .withColumns(
            {f"{name}_nodash": day_key(day) for name, day in adjacent_dates.items()}
        )
    )


def interval_activity(task_runs: DataFrame) -> DataFrame:
    """Count attempts, failures, retries and active workflows by the hourly and daily interval in which they started."""
    started = task_runs.filter(col("started_at").isNotNull())
    attempts = started.select(
        "attempt_id", "workflow", "try_number", "outcome", "started_at"
    ).distinct()
    grain = col("grain")
    return (
        attempts.withColumn("grain", explode(lit(["hourly", "daily"])))
        .groupBy(
            grain,
            interval_start("started_at", grain).alias("interval_start"),
            interval_start("started_at", grain, 1).alias("interval_end"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if(col("outcome") == "failed").alias("failures"),
            count_if(col("try_number") > 1).alias("retries"),
            count_distinct("workflow").alias("workflows"),
        )
    )


def find_catch_up_intervals(task_runs: DataFrame) -> DataFrame:
    """Return intervals between each step's first and last attempt that ``never_ran``, ``failed`` or are ``unfinished``.

    Missing intervals are generated from the gap after each attempted interval, which avoids joining a full calendar.
    """
    attempted_intervals = task_runs.groupBy(
        *STEP_KEY, unix_seconds(_run_interval_start()).alias("start")
    ).agg(
        count_distinct("attempt_id").alias("attempts"),
        bool_or(is_success_or_skipped()).alias("ended_well"),
        bool_or(col("outcome") == "failed").alias("failed"),
    )
    interval_length = interval_seconds(col("cadence")).cast("long")
    gap_end = coalesce(
        lead("start").over(Window.partitionBy(STEP_KEY).orderBy("start"))
        - interval_length,
        "start",
    )
    never_ran = col("second") > col("start")
    return (
        attempted_intervals.withColumn("gap_end", gap_end)
        .withColumn("second", explode(sequence("start", "gap_end", interval_length)))
        .filter(never_ran | ~col("ended_well"))
        .select(
            *STEP_KEY,
            timestamp_seconds("second").alias("interval_start"),
            when(never_ran, 0).otherwise(col("attempts")).alias("attempts"),
            when(never_ran, "never_ran")
            .when(col("failed"), "failed")
            .otherwise("unfinished")
            .alias("reason"),
        )
    )


def _run_outcomes(
    task_runs: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Materialize one row per run, marked ``succeeded`` if every step's last attempt succeeded or was skipped."""
    measures = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    steps = task_runs.groupBy(*keys, "step_name").agg(
        max_by(is_success_or_skipped(), "attempt_id").alias("succeeded"), *measures
    )
    return keep(
        steps.groupBy(keys).agg(bool_and("succeeded").alias("succeeded"), *measures)
    )


def resume_points(task_runs: DataFrame) -> DataFrame:
    """Return each run with the timestamps of its workflow's previous successful run."""
    runs = _run_outcomes(
        task_runs,
        ["workflow", "logical_ts"],
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
    )
    timestamps = struct(
        *(
            col(name).alias(f"prev_{name}")
            for name in ("logical_ts", "started_at", "ended_at")
        )
    )
    runs_with_previous = with_previous(
        runs, ["workflow"], "logical_ts", when(col("succeeded"), timestamps), "previous"
    )
    return runs_with_previous.select(
        "workflow", "logical_ts", "succeeded", "previous.*"
    )


def scheduled_input(raw_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``cadence`` and ``instant`` of each input row: daily for chart rows and hourly for CSV records."""
    daily_cutoff = timestamp_seconds(
        day_number().cast("long") * DAY_SECONDS + DAILY_CUTOFF_SECONDS
    )
    daily_inputs = raw_df.select(
        lit("daily").alias("cadence"), daily_cutoff.alias("instant")
    )
    return daily_inputs.union(records.select(lit("hourly"), "interval_start"))


def load_windows(task_runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return each run's data interval, the previous successful run's interval, and the ``rows_due`` between their ends.

    With no previous success, all input before the run's interval end is due. ``rows_due`` is the difference between
    two points on a running total of input rows, which is computed once and avoids a range join.
    """
    bounds = {
        "interval_start": _run_interval_start(),
        "interval_end": _run_interval_start(1),
    }
    runs = _run_outcomes(task_runs, RUN_KEY).withColumns(bounds)
    interval_key = ["cadence", "interval_end"]
    input_counts = inputs.groupBy(
        "cadence", interval_start("instant", col("cadence"), 1).alias("interval_end")
    ).count()
    intervals = (
        input_counts.union(runs.select(*interval_key, lit(0)))
        .groupBy(interval_key)
        .agg(F.sum("count").alias("count"))
    )
    running_total = (
        F.sum("count")
        .over(Window.partitionBy("cadence").orderBy("interval_end"))
        .alias("total")
    )
    runs = runs.join(
        broadcast_period_summary(keep(intervals.select(*interval_key, running_total))),
        interval_key,
    )
    successful_run = when(col("succeeded"), struct(*bounds, "total"))
    return with_previous(
        runs, ["workflow", "cadence"], "logical_ts", successful_run, "previous"
    ).select(
        *RUN_KEY,
        *bounds,
        *(col("previous")[name].alias(f"prev_{name}") for name in bounds),
        (col("total") - coalesce("previous.total", lit(0))).alias("rows_due"),
    )
