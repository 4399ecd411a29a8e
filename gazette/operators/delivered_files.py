"""Validate the records of delivered files against their contracts.

All deliveries are processed in one query plan, regardless of schema: each record is joined to its file's
layout, where each cell's type and rules are looked up by position. If the layouts are too large for a single
broadcast, a staged check runs that plan on one batch of layouts at a time to avoid shuffling the records.

Unique keys are checked in two passes. The first counts 64-bit fingerprints of all key values, so no text is shuffled.
The second reads only files with duplicate fingerprints and compares the actual values, so hash collisions are harmless.
"""

from collections.abc import Callable, Sequence
from copy import copy
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.csv_fields import split_escaped, unescape
from gazette.functions.text import or_empty, null_if_empty
from gazette.functions.values import convert
from gazette.operators import cells, skew
from gazette.operators.headers import check_headers, is_header, with_column_layout
from gazette.operators.skew import DeliveryLookup, repartition_if_needed, total_bytes
from gazette.workspace import write_with_metrics, stage

RECORD_KEY = ["delivery_id", "record_no"]
KEY_VALUE = ["delivery_id", "key_no", "key_value"]
FINGERPRINT = ["delivery_id", "fingerprint"]

# Estimated size of one duplicate fingerprint in a broadcast table.
_FINGERPRINT_BYTES = 64

# Rejection reasons in priority order, and the subset that can be detected from a single record.
REJECTION_REASONS = [
    "header",
    "malformed",
    "type",
    "mandatory",
    "domain",
    "repeated_key",
]
RECORD_LEVEL_REASONS = ("malformed", "type", "mandatory", "domain")


def count_data_records(records: DataFrame) -> DataFrame:
    """Return ``(delivery_id, object_count)`` for each delivery that has records, without reading the record text."""
    return records.groupBy("delivery_id").agg(
        F.count_if(~is_header()).alias("object_count")
    )


def _key_value(key: Column) -> Column:
    """Serialize a record's key cells as quoted fields with normalized integers; null if any cell is empty."""

    def append_cell(acc: Column, cell: Column) -> Column:
        text = F.get("fields", cell["index"])
        # Signs, leading spaces and zeros all sort before "1".
        needs_normalizing = cell["is_integer"] & ((text < "1") | text.endswith(" "))
        normalized = F.when(needs_normalizing, convert(text, "bigint").cast("string"))
        return F.concat(
            acc, F.lit(';"'), F.coalesce(normalized, null_if_empty(text)), F.lit('"')
        )

    return F.substr(F.aggregate(key["cells"], F.lit(""), append_cell), F.lit(2))


def _fingerprint(key_index: Column, key_value: Column) -> Column:
    return F.xxhash64(key_index, key_value)


def _key_text(key: Column) -> Column:
    return unescape(
        F.array_join(
            F.transform(key["cells"], lambda cell: F.get("fields", cell["index"])), "|"
        )
    )


def _findings(
    records: DataFrame, reasons: Sequence[str], further: Column | None = None
) -> DataFrame:
    """Return one row per cell and ``finding``, which is either a violated rule or a value from ``further``.

    For violated rules, ``check`` is the index into ``reasons``.
    """
    checks = {
        "malformed": lambda: F.when(F.isnull("position"), "malformed"),
        "type": lambda: F.when(cells.fails_to_convert(), "wrong_type"),
        "mandatory": cells.missing_value,
        "domain": cells.domain_fault,
    }
    findings = F.array(*(checks[reason]() for reason in reasons))
    if further is not None:
        findings = F.concat(findings, or_empty(further))
    return (
        cells.explode_cells(records, keep_malformed=True)
        .transform(cells.with_values, for_rules="domain" in reasons)
        .select(
            *RECORD_KEY,
            "column_name",
            "text",
            F.posexplode(findings).alias("check", "finding"),
        )
        .filter(F.isnotnull("finding"))
    )


def _find_duplicate_keys(key_values: DataFrame) -> DataFrame:
    aggs = {
        "first_record_no": F.min("record_no"),
        "last_record_no": F.max("record_no"),
        "occurrences": F.count("*"),
    }
    if "key_text" in key_values.columns:
        aggs["key_text"] = F.min_by("key_text", "record_no")
    key_stats = key_values.groupBy(*KEY_VALUE).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return key_stats.filter(F.col("occurrences") > 1)


def _find_duplicate_key_records(candidates: DataFrame) -> DataFrame:
    values = stage(candidates.drop("fingerprint"), "suspected-keys")
    return skew.join_skewed_aggregate(
        values,
        _find_duplicate_keys(values).select(*KEY_VALUE, "first_record_no"),
        KEY_VALUE,
    )


class DeliveredFiles:
    """Raw CSV records together with the layout of each data delivery."""

    def __init__(self, records: DataFrame, layouts: DataFrame):
        self.records = records
        lookup_cols = [
            name
            for name in ("delivery_id", "topic", "columns", "keys")
            if name in layouts.columns
        ]
        self.layouts, size = write_with_metrics(
            stage, layouts, "layouts", total_bytes(layouts.select(lookup_cols).schema)
        )
        self._lookup = DeliveryLookup(self.layouts.select(lookup_cols), size)

    @classmethod
    def under(cls, contracts: DataFrame, records: DataFrame) -> "DeliveredFiles":
        """Build from the output of ``resolve_contracts``. Domain and key checks also require ``with_value_models``."""
        return cls(records, with_column_layout(check_headers(contracts, records)))

    def restricted_to(self, layouts: DataFrame) -> "DeliveredFiles":
        """Return the same records with a subset of the layouts, so other files are never parsed."""
        return DeliveredFiles(self.records, layouts)

    @cached_property
    def _data_records(self) -> DataFrame:
        return repartition_if_needed(self.records).filter(~is_header())

    def _split_records(
        self, condition: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Split the data records of files with a valid header into ``fields``, after any shuffle."""
        is_valid = F.isnotnull("columns")
        lookup = self._lookup if among is None else self._lookup.among(among)
        predicate = is_valid if condition is None else is_valid & condition
        joined = lookup.join(
            lookup.candidates(self._data_records, predicate), predicate
        )
        return joined.withColumn("fields", split_escaped("record_text"))

    def _staged_in_portions(
        self, check: Callable[["DeliveredFiles"], DataFrame], stage_name: str
    ) -> tuple[DataFrame, int]:
        """Run a per-file check in batches and return the staged result and its fingerprint count."""
        results, n_fingerprints = [], 0
        for lookup in self._lookup.portions(self.records):
            batch = copy(self)
            batch._lookup, batch._data_records = lookup, self._data_records
            result, count = write_with_metrics(
                stage, check(batch), stage_name, F.count("fingerprint")
            )
            results.append(result)
            n_fingerprints += count
        return reduce(DataFrame.union, results), n_fingerprints

    def cells(self) -> DataFrame:
        """Return one row per field of each well-formed record."""
        return cells.explode_cells(self._split_records())

    def _key_values(
        self, with_text: bool = False, among: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per well-formed record and fully populated unique key, with its ``fingerprint``."""

        def build_key_struct(key: Column) -> Column:
            text_cols = [_key_text(key).alias("key_text")] if with_text else []
            return F.struct(
                key["key_no"].alias("key_no"),
                _key_value(key).alias("key_value"),
                *text_cols,
            )

        return (
            self._split_records(F.size("keys") > 0, among)
            .select(
                *RECORD_KEY,
                "fields",
                F.when(cells.is_well_formed(), F.col("keys")).alias("keys"),
            )
            .select(
                *RECORD_KEY,
                F.posexplode(F.transform("keys", build_key_struct)).alias(
                    "index", "key"
                ),
            )
            .select(
                *RECORD_KEY,
                "key.*",
                _fingerprint(F.col("index"), F.col("key.key_value")).alias(
                    "fingerprint"
                ),
            )
            .filter(F.isnotnull("key_value"))
        )

    def repeated_fingerprints(self) -> DataFrame:
        """First pass: return ``(delivery_id, fingerprint)`` for each potentially duplicated key value."""
        return (
            self._key_values()
            .groupBy(*FINGERPRINT)
            .count()
            .filter("count > 1")
            .drop("count")
        )

    def _staged_fingerprints(self) -> tuple[DataFrame, int]:
        return self._staged_in_portions(
            DeliveredFiles.repeated_fingerprints, "fingerprints"
        )

    def _suspected_values(
        self, fingerprints: DataFrame, n_fingerprints: int, with_text: bool = False
    ) -> DataFrame:
        """Second pass: return key values matching the duplicate fingerprints, which are broadcast if small enough."""
        values = self._key_values(with_text, among=fingerprints)
        if not n_fingerprints:
            return values.limit(0)
        can_broadcast = n_fingerprints * _FINGERPRINT_BYTES <= skew.BROADCAST_BYTES
        return values.join(
            F.broadcast(fingerprints) if can_broadcast else fingerprints,
            FINGERPRINT,
            "left_semi",
        )

    def repeated_keys(self, with_text: bool = False) -> DataFrame:
        """Return one row per key value that is duplicated within a delivery.

        ``with_text`` adds the original text of the key cells from the first occurrence.
        """
        return _find_duplicate_keys(
            self._suspected_values(*self._staged_fingerprints(), with_text)
        )

    def record_faults(self, reasons: Sequence[str] = RECORD_LEVEL_REASONS) -> DataFrame:
        """Find the record-level violations for the given reasons in a single pass."""
        return _findings(self._split_records(), reasons).select(
            *RECORD_KEY,
            F.get(F.lit(list(reasons)), F.col("check")).alias("reason"),
            F.col("finding").alias("rule"),
            "column_name",
            F.col("text").alias("value"),
        )

    def screen(self) -> DataFrame:
        """Return each record-level ``fault`` and duplicate ``fingerprint``, parsing every record only once.

        Each violation passes through the fingerprint count aggregation as its own group.
        """
        key_values = F.when(cells.is_well_formed(), F.transform("keys", _key_value))
        records = (
            self._split_records().withColumn("key_values", key_values).drop("keys")
        )
        findings = _findings(
            records,
            RECORD_LEVEL_REASONS,
            further=F.when(F.col("position") == 1, F.col("key_values")),
        )
        key_index = F.col("check") - len(RECORD_LEVEL_REASONS)
        rule = F.col("finding").alias("rule")
        value = F.col("text").alias("value")
        violation = F.struct("record_no", "check", rule, "column_name", value)
        fingerprint = F.when(
            key_index >= 0, _fingerprint(key_index, F.col("finding"))
        ).alias("fingerprint")
        groups = findings.groupBy(
            "delivery_id", fingerprint, F.when(key_index < 0, violation).alias("fault")
        ).count()
        return groups.filter(F.isnotnull("fault") | (F.col("count") > 1)).drop("count")

    def _staged_screen(self) -> tuple[DataFrame, DataFrame]:
        """Stage the output of ``screen`` and return the violations and candidate duplicate key values."""
        screened, n_fingerprints = self._staged_in_portions(
            DeliveredFiles.screen, "screened"
        )
        violations = screened.filter(F.isnotnull("fault")).select(
            "delivery_id", "fault.*"
        )
        return violations, self._suspected_values(
            screened.select(*FINGERPRINT).dropna(), n_fingerprints
        )

    def all_faults(self) -> DataFrame:
        """Return the ``record_faults`` plus a violation for the last record of each duplicate key value."""
        violations, candidates = self._staged_screen()
        violation_cols = (
            "delivery_id",
            "last_record_no",
            F.lit("repeated_key"),
            F.lit(None),
            "key_value",
        )
        return violations.drop("check").union(
            _find_duplicate_keys(candidates).select(*violation_cols)
        )

    def records_sharing_a_key(self) -> DataFrame:
        """Return one row per record and duplicate key value, with that value's ``first_record_no``."""
        return _find_duplicate_key_records(
            self._suspected_values(*self._staged_fingerprints())
        )

    def _bad_records(self) -> DataFrame:
        """Return the highest-priority ``reason`` for each invalid record in files with a valid header."""
        violations, candidates = self._staged_screen()
        duplicates = _find_duplicate_key_records(candidates).filter(
            F.col("record_no") > F.col("first_record_no")
        )
        reasons = F.lit(REJECTION_REASONS)
        first_reason = F.element_at(
            reasons, F.min(F.array_position(reasons, F.col("reason")).cast("int"))
        )
        return (
            violations.select(
                *RECORD_KEY,
                F.get(F.lit(list(RECORD_LEVEL_REASONS)), F.col("check")).alias(
                    "reason"
                ),
            )
            .union(duplicates.select(*RECORD_KEY, F.lit("repeated_key")))
            .groupBy(*RECORD_KEY)
            .agg(first_reason.alias("reason"))
        )

    def _irregular_files(self) -> DataFrame:
        """Return the ``delivery_id`` of files that lack a valid header or do not have exactly one layout."""
        is_regular = (F.count("*") == 1) & F.every(F.isnotnull("columns"))
        regular = (
            self.layouts.groupBy("delivery_id")
            .agg(is_regular.alias("is_regular"))
            .filter("is_regular")
        )
        # Avoid an anti join: Spark would push it below the distinct and shuffle one row per record.
        files = (
            self.records.select("delivery_id")
            .distinct()
            .join(regular, "delivery_id", "left")
        )
        return files.filter(F.isnull("is_regular")).select("delivery_id")

    def sort_out_records(self) -> DataFrame:
        """Label every data record of a data delivery with its highest-priority rejection ``reason``, or null if valid.

        Only potentially invalid records are joined and staged. The rest come directly from the scan, so the
        result can be read repeatedly without shuffling any records.
        """
        bad_records = stage(self._bad_records(), "bad-records")
        irregular = stage(self._irregular_files(), "irregular")
        records = skew.with_bloom_filter_match(
            self._data_records, bad_records, RECORD_KEY, "may_be_bad"
        )
        records = skew.with_bloom_filter_match(
            records, irregular, ["delivery_id"], "may_be_irregular"
        )
        may_be_invalid = F.col("may_be_bad") | F.col("may_be_irregular")
        header_reason = F.when(F.isnull("columns"), "header").alias("header_reason")
        classified = (
            DeliveryLookup(self.layouts.select("delivery_id", header_reason))
            .join(records.filter(may_be_invalid))
            .join(bad_records, RECORD_KEY, "left")
            .select(
                *RECORD_KEY,
                F.coalesce("header_reason", "reason").alias("reason"),
                "record_text",
            )
        )
        valid_records = records.filter(~may_be_invalid).select(
            *RECORD_KEY, "record_text"
        )
        return stage(classified, "doubtful-records").unionByName(
            valid_records, allowMissingColumns=True
        )
