"""Point-in-time backfill of daily hit lists, using the data available at each nightly run."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrate.functions.labels import DECISION_THRESHOLD, is_active, is_flagged
from stayrate.functions.measures import mrr
from stayrate.operators import changes
from stayrate.operators.evaluation import join_scores
from stayrate.schema import MONEY_TOTAL


def build_daily_hit_lists(
    accounts: DataFrame,
    updates: DataFrame,
    scores: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return one row per run date and account that was then active and scored above the threshold.

    ``entered`` marks an account's first day of a consecutive period on the list, and ``leaves``
    its last. The change feed is read once for all dates: each account state gets a validity
    interval, which is then exploded into run dates.
    """
    first_run, last_run = (
        F.lit(day.isoformat()).cast("date") for day in (start_date, end_date)
    )
    run_time = F.make_dt_interval(
        hours=F.lit(changes.NIGHTLY_RUN_TIME.hour),
        mins=F.lit(changes.NIGHTLY_RUN_TIME.minute),
    )
    next_run = F.date_add((F.col("arrived_at") - run_time).cast("date"), 1)
    before_cutoff = changes.arrived_before(
        dt.datetime.combine(end_date, changes.NIGHTLY_RUN_TIME)
    )
    versions = accounts.unionByName(
        updates.filter(changes.is_valid_change() & before_cutoff),
        allowMissingColumns=True,
    ).select(
        "customer_id",
        F.greatest(next_run, first_run).alias("known_from"),
        *changes.CHANGE_ORDER_COLUMNS,
        F.coalesce(is_active(), F.lit(False)).alias("active"),
        "monthly_charges",
    )
    # Deduplicate to one version per account and run, which bounds each account's join and windows.
    latest_per_run = changes.latest_per_key(
        versions, ["customer_id", "known_from"], changes.CHANGE_ORDER_COLUMNS
    )

    customer_window = Window.partitionBy("customer_id").orderBy("known_from")
    state = F.max(
        F.struct(*changes.CHANGE_ORDER_COLUMNS, "active", "monthly_charges")
    ).over(customer_window)
    run_date, known_from, known_until = map(
        F.col, ("run_date", "known_from", "known_until")
    )
    return (
        join_scores(latest_per_run, scores.filter(is_flagged(cut=threshold)))
        .select("customer_id", "score", known_from, state.alias("state"))
        .withColumns(
            {
                "known_until": F.coalesce(
                    F.lead(known_from).over(customer_window) - 1, last_run
                ),
                "was_active": F.lag("state.active", 1, False).over(customer_window),
                "stays_active": F.lead("state.active", 1, True).over(customer_window),
            }
        )
        .filter("state.active")
        .withColumn("run_date", F.explode(F.sequence(known_from, known_until)))
        .select(
            "customer_id",
            "score",
            "state.monthly_charges",
            ((run_date == known_from) & ~F.col("was_active")).alias("entered"),
            ((run_date == known_until) & ~F.col("stays_active")).alias("leaves"),
            run_date,
        )
    )


def compute_daily_turnover(
    hit_lists: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return listed, entered and dropped counts and listed MRR per run date, even an empty one."""
    first_run = F.lit(start_date.isoformat()).cast("date")
    calendar = hit_lists.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(F.date_add(first_run, F.col("id").cast("int")).alias("run_date"))
    run_date = F.col("run_date")
    totals_by_date = hit_lists.groupBy(run_date).agg(
        F.count("*").alias("listed"),
        F.count_if("entered").alias("entered"),
        F.count_if("leaves").alias("leaving"),
        mrr().alias("mrr"),
    )
    # Emit each date's totals for that day and the next, when its leaving accounts count as dropped.
    is_same_day = F.col("days_later") == 0
    exploded_totals = totals_by_date.withColumn(
        "days_later", F.explode(F.lit([0, 1]))
    ).withColumn("run_date", F.date_add(run_date, "days_later"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    return (
        calendar.join(exploded_totals, "run_date", "left")
        .groupBy(run_date)
        .agg(
            sum_if("listed", is_same_day).alias("listed"),
            sum_if("entered", is_same_day).alias("entered"),
            sum_if("leaving", ~is_same_day).alias("dropped"),
            sum_if("mrr", is_same_day).cast(MONEY_TOTAL).alias("mrr"),
        )
    )
