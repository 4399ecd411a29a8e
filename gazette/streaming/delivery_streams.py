"""Streaming jobs for delivery requests and their CSV records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.text import join_with_pipes
from gazette.operators import reconcile, record_tallies, sheets
from gazette.operators.contracts import resolve_contracts
from gazette.operators.requests import (
    key_by_topic,
    describe_requests,
    filter_matching_targets,
    find_request_violations,
    aggregate_targets,
)
from gazette.operators.skew import DeliveryLookup
from gazette.schemas import RESOURCE_KEY
from gazette.sources.tables import Source, open_tables
from gazette.streaming.runner import (
    StreamOptions,
    UpsertTable,
    filter_by_key_range,
    build_key_filter,
    run_stream,
)
from gazette.workspace import resolve_output_folder, stage


def stream_delivery_activity(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count requests per day and content type. Late requests count toward the day they were submitted.

    Streaming does not support distinct counts, so state is also keyed by topic and rolled up on read.
    """
    output_dir = resolve_output_folder(spark, output_dir, "activity")
    requests = describe_requests(
        open_tables(spark, data_dir).stream("deliveries", pace.files_per_batch)
    )
    has_data = F.col("has_data")
    has_metadata = F.col("replaces_metadata")
    content = (
        F.when(has_data & has_metadata, "both")
        .when(has_data, "data")
        .when(has_metadata, "metadata")
        .otherwise("none")
    )
    per_topic = requests.groupBy("day", content.alias("content"), "topic").agg(
        F.count("*").alias("deliveries"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )
    activity_table = UpsertTable(
        spark, f"{output_dir}/activity", ["day", "content", "topic"]
    )
    run_stream(per_topic, activity_table.upsert, output_dir, pace)

    per_day = activity_table.read().groupBy("day", "content")
    return per_day.agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("topics"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def stream_catalog_updates(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update the ``catalog`` table and its dates as data delivery requests arrive.

    State holds each resource's first and last day, so a late request never moves ``modified`` back.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "live-catalog")
    entries = tables.catalog_entries
    accepted_sheets = tables.datasheets
    stats = {
        "deliveries": F.coalesce("deliveries", F.lit(0)),
        "last_delivery_id": F.col("last_delivery_id"),
    }
    fields = reconcile.descriptive_fields() | stats
    catalog_table = UpsertTable(spark, f"{output_dir}/catalog", RESOURCE_KEY)
    catalog_table.initialize(
        reconcile.select_fields(reconcile.line_up(entries, accepted_sheets), fields)
    )

    def process_batch(targets: DataFrame, batch_id: int) -> None:
        targets = stage(targets, "targets")
        filter_by_topic = build_key_filter(targets, "topic")
        topic_sheets = filter_by_topic(accepted_sheets, "identifier")
        joined = reconcile.line_up(
            filter_by_topic(entries, "topic"),
            topic_sheets,
            filter_matching_targets(targets, topic_sheets),
        )
        catalog_table.upsert(
            reconcile.select_fields(joined.filter(reconcile.is_delivered()), fields),
            batch_id,
        )

    requests = describe_requests(tables.stream("deliveries", pace.files_per_batch))
    run_stream(aggregate_targets(requests), process_batch, output_dir, pace)
    return catalog_table.read().select(
        *RESOURCE_KEY, "identifier", "publication_status", "issued", "modified", *stats
    )


def stream_datasheet_upserts(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert incoming sheets into the ``datasheets`` table as requests arrive; invalid ones go to ``quarantine``.

    Each batch stores a partial aggregate of its candidate sheets per topic. The current sheet of each affected
    topic is recomputed from all its aggregates, so the result depends on submission order, not arrival order.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "live-sheets")
    accepted_sheets = tables.datasheets
    incoming_sheets = tables.incoming_sheets
    quarantine_table = UpsertTable(
        spark, f"{output_dir}/quarantine", ["delivery_id", "rule"]
    )
    candidates_table = UpsertTable(spark, f"{output_dir}/offers", ["topic", "batch"])
    datasheets_table = UpsertTable(spark, f"{output_dir}/datasheets", ["topic"])
    default_columns = {
        "delivery_id": F.lit(None).cast("bigint"),
        "offers": F.lit(0).cast("bigint"),
    }
    datasheets_table.initialize(
        key_by_topic(accepted_sheets).withColumns(default_columns)
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        existing_sheets = build_key_filter(requests, "topic")(
            accepted_sheets, "identifier"
        )
        batch_sheets = filter_by_key_range(
            incoming_sheets, requests, "delivery_id"
        ).join(requests, "delivery_id", "left_semi")
        request_violations = find_request_violations(
            requests, batch_sheets, key_by_topic(existing_sheets)
        ).drop("topic")
        sheet_violations = sheets.count_sheet_violations(
            batch_sheets, tables.offices
        ).drop("sheets")
        quarantined = quarantine_table.upsert(
            request_violations.union(sheet_violations), batch_id
        )

        batch_candidates = sheets.aggregate_candidates(
            requests.join(quarantined, "delivery_id", "left_anti")
        )
        topic_candidates = candidates_table.upsert_and_read(
            batch_candidates.withColumn("batch", F.lit(batch_id)), batch_id
        )
        resolved = sheets.resolve_candidates(
            sheets.merge_candidate_aggregates(topic_candidates), existing_sheets
        )
        selections = stage(resolved.select("topic", "delivery_id", "offers"), "choices")
        selected_sheets = build_key_filter(selections, "delivery_id")(
            incoming_sheets, "delivery_id"
        )
        datasheets_table.upsert(
            sheets.fetch_sheets(selections, selected_sheets, existing_sheets), batch_id
        )

    run_stream(
        describe_requests(tables.stream("deliveries", pace.files_per_batch)),
        process_batch,
        output_dir,
        pace,
    )
    labels = join_with_pipes("issues.issue_label").alias("issue_labels")
    return datasheets_table.read().select(
        "topic", "delivery_id", "title", "publication_status", labels, "offers"
    )


def stream_csv_validation(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain running error counts per delivery in the ``status`` table as CSV records arrive.

    Records are processed without waiting for their header; see ``gazette.operators.record_tallies``.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir, "live-records")
    contracts = resolve_contracts(
        tables.requests, tables.incoming_sheets, key_by_topic(tables.datasheets)
    )
    declared = stage(
        contracts.select("delivery_id", "declared").sortWithinPartitions("delivery_id"),
        "declared",
    )
    counts_table = UpsertTable(
        spark, f"{output_dir}/tallies", [*record_tallies.RECORD_COUNT_KEY, "batch"]
    )
    status_table = UpsertTable(spark, f"{output_dir}/status", ["delivery_id"])

    def process_batch(records: DataFrame, batch_id: int) -> None:
        lookup = DeliveryLookup(filter_by_key_range(declared, records, "delivery_id"))
        counts = record_tallies.aggregate_record_counts(records, lookup).withColumn(
            "batch", F.lit(batch_id)
        )
        status_table.upsert(
            record_tallies.summarize_delivery_status(
                counts_table.upsert_and_read(counts, batch_id)
            ),
            batch_id,
        )

    run_stream(
        tables.stream("csv_records", pace.files_per_batch),
        process_batch,
        output_dir,
        pace,
    )
    return status_table.read()
