"""Skew-resistant joins and per-group ordering for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gazette.workspace import write_with_metrics, stage

# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = 64 << 20

# Maximum rows per key that a join or window sends to a single task.
TASK_ROWS = 100_000

# Estimated memory overhead per value: a slot, plus padding or a header.
_VALUE_BYTES = 16

# Maximum 64-bit words in the ``with_bloom_filter_match`` bitmap, which stays selective up to about ten million keys.
_BITMAP_WORDS = 1 << 20

# Maximum chunks per lookup. Each requires a scan of the records, so the count must not grow with the data.
_MOST_PORTIONS = 8

# Deliveries of similar size are hashed into this many buckets, which are then packed into chunks.
_LOTS = 256


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions; otherwise avoid the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression estimating the uncompressed in-memory size of the columns in ``schema``."""
    return F.coalesce(
        F.sum(sum(_value_bytes(F.col(field.name), field.dataType) for field in schema)),
        F.lit(0),
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    overhead = F.lit(_VALUE_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case ArrayType(elementType=item_type):
            content_bytes = F.aggregate(
                value, overhead, lambda acc, item: acc + _value_bytes(item, item_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            content_bytes = _value_bytes(F.map_entries(value), ArrayType(entry_type))
        case StructType():
            content_bytes = sum(
                _value_bytes(value[field.name], field.dataType) for field in data_type
            )
        case _:
            return overhead
    return F.coalesce(overhead + content_bytes, overhead)


class DeliveryLookup:
    """A lookup table with one row per delivery, whose size determines how it is joined to delivered records.

    A table of up to ``broadcast_bytes`` (uncompressed) is broadcast, so the records are not shuffled.
    For larger tables, the join key is salted by blocks of consecutive record numbers. This distributes
    a delivery of any size across tasks and replicates lookup rows only for large deliveries.
    The table is read more than once and should be staged. Its size is estimated unless ``size`` is given.
    """

    def __init__(
        self,
        table: DataFrame,
        size: int | None = None,
        *,
        broadcast_bytes: int | None = None,
        block_rows: int | None = None,
    ):
        self.table = table
        self.size = (
            table.agg(total_bytes(table.schema)).first()[0] if size is None else size
        )
        self._broadcast_bytes = broadcast_bytes or BROADCAST_BYTES
        self._is_small = self.size <= self._broadcast_bytes
        self._block_rows = block_rows or TASK_ROWS

    @classmethod
    def staged(cls, table: DataFrame, stage_name: str) -> "DeliveryLookup":
        """Stage the table and estimate its size during the write."""
        return cls(
            *write_with_metrics(stage, table, stage_name, total_bytes(table.schema))
        )

    def _part(self, deliveries: DataFrame, size: int | None) -> "DeliveryLookup":
        table = self.table.join(deliveries, "delivery_id", "left_semi")
        return DeliveryLookup(
            table,
            size,
            broadcast_bytes=self._broadcast_bytes,
            block_rows=self._block_rows,
        )

    def among(self, df: DataFrame) -> "DeliveryLookup":
        """Filter to the deliveries in ``df``, re-estimating the size if the full table is too large to broadcast."""
        return self._part(
            df.select("delivery_id").distinct(), self.size if self._is_small else None
        )

    def portions(self, records: DataFrame) -> list["DeliveryLookup"]:
        """Split the lookup for the deliveries in ``records`` into chunks that can be broadcast sequentially.

        Deliveries with the most records per lookup byte come first. If the chunk limit is reached, the last chunk
        holds the remainder and uses the salted join, so only the records of the smallest files are shuffled.
        Only bucket sizes are collected to the driver.
        """
        if self._is_small:
            return [self]
        sizes = self.table.groupBy("delivery_id").agg(
            total_bytes(self.table.schema).alias("bytes")
        )
        size_class = F.floor(F.log2(F.col("bytes") / F.col("count")))
        bucket = (
            size_class * _LOTS + F.pmod(F.xxhash64("delivery_id"), F.lit(_LOTS))
        ).alias("lot")
        delivery_stats = sizes.join(
            records.groupBy("delivery_id").count(), "delivery_id"
        )
        buckets = stage(delivery_stats.select("delivery_id", "bytes", bucket), "lots")

        bucket_ranges: list[tuple[int, int, int]] = []
        for bucket_id, size in sorted(buckets.groupBy("lot").sum("bytes").collect()):
            first_bucket, _, chunk_bytes = (
                bucket_ranges[-1] if bucket_ranges else (bucket_id, bucket_id, 0)
            )
            if (
                chunk_bytes <= self._broadcast_bytes < chunk_bytes + size
                and len(bucket_ranges) < _MOST_PORTIONS
            ):
                bucket_ranges.append((bucket_id, bucket_id, size))
            else:
                bucket_ranges[-1:] = [(first_bucket, bucket_id, chunk_bytes + size)]

        def build_chunk(
            first_bucket: int, last_bucket: int, size: int
        ) -> "DeliveryLookup":
            deliveries = buckets.filter(
                F.col("lot").between(first_bucket, last_bucket)
            ).select("delivery_id")
            return self._part(
                (
                    F.broadcast(deliveries)
                    if size <= self._broadcast_bytes
                    else deliveries
                ),
                size,
            )

        return (
            [build_chunk(*bucket_range) for bucket_range in bucket_ranges]
            if len(bucket_ranges) > 1
            else [self]
        )

    def candidates(
        self, records: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Pre-filter records for an inner ``join``, dropping nearly all non-matching ones before the shuffle."""
        if self._is_small:
            return records
        table = self.table if predicate is None else self.table.filter(predicate)
        return (
            with_bloom_filter_match(records, table, ["delivery_id"], "_possible")
            .filter("_possible")
            .drop("_possible")
        )

    def join(
        self, records: DataFrame, predicate: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``records`` to the table on ``delivery_id``, optionally filtering the table by ``predicate`` first."""
        table = self.table if predicate is None else self.table.filter(predicate)
        if self._is_small:
            return records.join(F.broadcast(table), "delivery_id", how)
        records = records.withColumn(
            "_block", F.floor(F.col("record_no") / self._block_rows)
        )
        salted_table = (
            records.select("delivery_id", "_block")
            .distinct()
            .join(table.hint("merge"), "delivery_id")
        )
        return records.join(
            salted_table.hint("shuffle_hash"), ["delivery_id", "_block"], how
        ).drop("_block")


def with_bloom_filter_match(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], name: str
) -> DataFrame:
    """Flag rows whose integer key may be in ``keys_df``, with a few false positives but no false negatives.

    ``df`` is not shuffled. Each key in ``keys_df`` sets one bit in a bitmap of bounded size, which is broadcast.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("long") for key in join_keys))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    return probed.select(
        *df.columns, F.bit_get("_bits", bit_index).eqNullSafe(1).alias(name)
    )


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per join key, where any key may be hot.

    A direct join would reuse the aggregate's partitioning and send all rows of a key to one task.
    Once staged, the aggregate is broadcast if its actual size allows; otherwise AQE splits the skewed partition.
    By default AQE skips the split if the next step groups by the same key, so stage the result before such a step.
    """
    return df.join(stage(aggregate_df, "summary"), list(join_keys), how)


def join_nullable_key(
    df: DataFrame, table: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left join on a key that may be mostly null, salting null keys by ``salt_cols`` to spread them across tasks."""
    salted = df.withColumn(
        "_salt", F.when(F.isnull(key), F.hash(*salt_cols)).otherwise(0)
    )
    return salted.join(
        table.withColumn("_salt", F.isnull(key).cast("int")), [key, "_salt"], "left"
    ).drop("_salt")


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row of each group. Partial aggregation keeps one row per group and task before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in group_cols))
    return (
        df.groupBy(*group_cols)
        .agg(F.max_by(payload, F.struct(*order_cols)).alias("_last"))
        .select(*group_cols, "_last.*")
    )


def max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    group_bound: int | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add each amount's running sum within its group, without sending a large group to a single task.

    If no group exceeds ``TASK_ROWS``, a plain window is used. Otherwise rows are range-partitioned and
    summed within each partition, and each group is offset by its total from earlier partitions.
    Only a partition's first group can have an offset, which bounds the offset table by the number
    of partitions. ``group_cols`` must not be null, and ``order_cols`` must be unique within a group.
    Group sizes are computed first, unless ``group_bound`` provides an upper bound.
    """
    running_window = Window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if (
        max_group_size(df, group_cols) if group_bound is None else group_bound
    ) <= TASK_ROWS:
        return df.withColumns(
            {
                name: F.sum(amount).over(running_window.partitionBy(*group_cols))
                for name, amount in amounts.items()
            }
        )

    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    staged = stage(partitioned.withColumns(amounts), "slices")
    partition_cols = [*group_cols, "_slice"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        staged.groupBy(*partition_cols)
        .agg(
            *(
                F.sum(F.sum(name)).over(preceding_window).alias(f"_carried_{name}")
                for name in amounts
            )
        )
        .dropna()
    )
    running_sums = (
        (
            F.sum(name).over(running_window.partitionBy(*partition_cols))
            + F.coalesce(f"_carried_{name}", F.lit(0))
        ).alias(name)
        for name in amounts
    )
    return staged.join(F.broadcast(offsets), partition_cols, "left").select(
        *df.columns, *running_sums
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    group_bound: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but for groups of any size."""
    return with_running_sums(
        df, group_cols, order_cols, group_bound, **{name: F.lit(1)}
    )


def pair_with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    key: str,
    previous_col: str,
) -> DataFrame:
    """Pair each row's ``key`` with the previous one in its group, like ``lag``, omitting each group's first row."""
    numbered = with_row_number(
        df.select(*dict.fromkeys([*group_cols, *order_cols, key])),
        group_cols,
        order_cols,
        "_step",
    )
    lagged = numbered.select(
        *group_cols, (F.col("_step") + 1).alias("_step"), F.col(key).alias(previous_col)
    )
    return numbered.join(lagged, [*group_cols, "_step"]).select(key, previous_col)


def assign_global_positions(
    df: DataFrame, order_cols: Sequence[str] | None = None
) -> tuple[DataFrame, int]:
    """Add a 1-based global ``position`` ordered by ``order_cols`` (default: all), and also return the row count.

    The sort key must be unique. Rows are sorted and numbered within each partition; only per-partition
    statistics are collected to compute the offsets. The result reads the staged data without another shuffle.
    """
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    staged = stage(
        df.sort(*(order_cols or df.columns)).withColumns(helper_cols), "sorted"
    )
    partition_stats = sorted(
        staged.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id], total_rows = total_rows + 1 - first_id, total_rows + size
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_slice")]
    return (
        staged.withColumn("position", F.col("_id") + offset).drop(*helper_cols),
        total_rows,
    )
