"""Streaming queries over the pharmacy status log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rxloom.functions.columns import expressions
from rxloom.plans.patients.statuses import (
    EVENT_KEY,
    IS_APPEAL,
    REFERRAL_KEY,
    THERAPY_KEY,
    clean_events,
    clean_statuses,
    filter_dated_rows,
)
from rxloom.plans.patients.stints import STINT_KEY, split_into_stints, therapy_days
from rxloom.sources.scratch import materialize
from rxloom.sources.streams import for_each_batch, build_file_writer, build_table_writer
from rxloom.sources.warehouse import Warehouse

# Maximum gap between the load times of a denial and an appeal for them to be joined.
PAIRING_DAYS = 180
# Default number of salt buckets used to spread a referral's denials across tasks.
PAIRING_SALTS = 4


def referral_milestones(
    status_log: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each referral's earliest milestones and latest status into ``referral_milestones``.

    There is no watermark, so a status updates its referral no matter how late it arrives.
    """
    milestones_df = (
        filter_dated_rows(clean_statuses(status_log), REFERRAL_KEY)
        .groupBy(*REFERRAL_KEY)
        .agg(
            *expressions(
                "min(if(status = 'APPROVED', status_date, NULL)) AS first_approval_date",
                "min(if(status = 'DENIED', status_date, NULL)) AS first_denied_date",
                "min(if(status = 'SHIPPED', status_date, NULL)) AS first_ship_date",
                "min(if(status = 'DISCONTINUED', status_date, NULL)) AS first_discontinued_date",
                "max_by(status, struct(status_date, status_id)) AS latest_status",
                "max(status_date) AS latest_status_date",
                "count(*) AS status_rows",
            )
        )
    )
    return build_table_writer(
        milestones_df, warehouse, "referral_milestones", REFERRAL_KEY
    )


def running_stints(status_log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the ``running_stints`` table. Open stints have a null ``end_date``.

    A late row can shift or split any stint of its therapy, so daily counts are persisted and used
    to recompute all stints of the affected therapies, which are replaced together. Each batch
    reads only the key ranges that contain its patients.
    """
    days_table = warehouse.table("therapy_days")
    stints_table = warehouse.table("running_stints")
    day_key = (*THERAPY_KEY, "day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = counts_df = materialize(
            therapy_days(batch_df).drop("transfers")
        )
        if not days_table.has_applied(batch_id):
            if days_table.exists():
                counts_df = batch_counts_df.unionByName(
                    days_table.read_matching(batch_counts_df.select(*day_key))
                )
            sum_exprs = expressions(
                "sum(shipments) AS shipments", "sum(stops) AS stops"
            )
            days_table.upsert(
                counts_df.groupBy(*day_key).agg(*sum_exprs), day_key, batch_id
            )
        stints_df = split_into_stints(
            days_table.read_matching(batch_counts_df.select(*THERAPY_KEY))
        ).selectExpr(*STINT_KEY, "start_date", "stop_date AS end_date", "shipments")
        stints_table.upsert(stints_df, THERAPY_KEY, batch_id)

    statuses_df = filter_dated_rows(clean_statuses(status_log), THERAPY_KEY)
    statuses_df = statuses_df.filter("status IN ('SHIPPED', 'DISCONTINUED')")
    projected_df = statuses_df.select(
        *THERAPY_KEY, "status_date", "status", "is_true_transfer"
    )
    return for_each_batch(projected_df, warehouse, "running_stints", process_batch)


def denial_appeals(
    status_log: DataFrame,
    warehouse: Warehouse,
    salts: int = PAIRING_SALTS,
    delivery_days: int | None = None,
) -> DataStreamWriter:
    """Join each denial to the appeals on or after its date and append to ``denial_appeals``.

    Either side may arrive first, and by default there is no watermark. ``delivery_days`` sets the
    watermark delay: how far a row's ``loaded_at`` may lag behind earlier batches. State is then
    evicted once no match can arrive, and ``catch_up.check_no_late_rows`` detects dropped rows.

    The join is salted: a referral's denials are spread over ``salts`` buckets, and each appeal is
    replicated to all of them. ``salts`` is fixed for the stream's lifetime; changing it is an error.
    """
    salts_path = warehouse.root / "_state/denial_appeals/salts.json"
    if not salts_path.exists():
        salts_path.create_json(salts)
    if salts_path.read_json() != salts:
        raise ValueError(
            f"this stream was started with {salts_path.read_json()} salts, not {salts}"
        )
    statuses_df = filter_dated_rows(clean_statuses(status_log), REFERRAL_KEY)

    def build_join_side(condition: str, salt_expr: str, alias: str) -> DataFrame:
        events_df = statuses_df.filter(condition).selectExpr(
            *REFERRAL_KEY,
            f"{salt_expr} AS salt",
            "status_id",
            "status_date",
            "loaded_at",
            # The watermark starts at the Unix epoch and would drop earlier rows as late.
            "greatest(CAST(loaded_at AS timestamp_ltz), timestamp_seconds(1)) AS event_time",
        )
        if delivery_days is not None:
            events_df = events_df.withWatermark("event_time", f"{delivery_days} days")
        return events_df.alias(alias)

    denials_df = build_join_side(
        "status = 'DENIED'", f"pmod(hash(status_id), {salts})", "denial"
    )
    appeals_df = build_join_side(
        IS_APPEAL, f"explode(sequence(0, {salts - 1}))", "appeal"
    )
    join_conditions = expressions(
        *(f"denial.{key} = appeal.{key}" for key in (*REFERRAL_KEY, "salt")),
        # Event-time bounds let Spark evict old state. The extra day covers clock changes like DST.
        f"appeal.event_time >= denial.event_time - INTERVAL {PAIRING_DAYS + 1} DAYS",
        f"appeal.event_time <= denial.event_time + INTERVAL {PAIRING_DAYS + 1} DAYS",
        # Wrap the exact condition in one expression so Spark doesn't try to derive bounds from it.
        f"""(appeal.status_date >= denial.status_date
            AND abs(appeal.loaded_at - denial.loaded_at) <= INTERVAL {PAIRING_DAYS} DAYS
        ) IS TRUE""",
    )
    pairs_df = denials_df.join(appeals_df, join_conditions).selectExpr(
        "denial.status_id AS denial_id",
        "appeal.status_id AS appeal_id",
        *(f"denial.{key}" for key in REFERRAL_KEY),
        "datediff(appeal.status_date, denial.status_date) AS days_to_appeal",
    )
    return build_file_writer(pairs_df, warehouse, "denial_appeals")


def distinct_events(status_log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate events, appending only the first occurrence of each to ``status_events``.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key
    doesn't overload one task. ``current_timestamp`` is constant within a batch, so an event is new
    exactly when its first-seen and last-seen timestamps are equal.
    """
    events_df = (
        clean_events(status_log)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*EVENT_KEY)
        .agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
    )
    return build_table_writer(
        events_df.filter("is_new").drop("is_new"), warehouse, "status_events"
    )
