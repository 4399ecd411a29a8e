"""The portal's input tables: one Parquet file or folder per table, read with a fixed schema."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gazette import schemas
from gazette.operators.conformance import PinnedModel
from gazette.operators.requests import describe_requests
from gazette.operators.skew import repartition_if_needed
from gazette.operators.vote_parts import split_vote_files
from gazette.session import enable_skew_join
from gazette.settings import Settings
from gazette.sources.vote_files import NAMESPACES
from gazette.transfer import Models


def _table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


def _document_table_property(name: str) -> cached_property:
    """Define a raw document table, repartitioned if needed: parsing costs far more than its compressed size implies."""
    return cached_property(lambda tables: repartition_if_needed(tables.read(name)))


class Tables:
    """The tables in ``data_dir``, each loaded lazily on first access.

    Keyword arguments override individual tables, for example with the state of a release or with rows
    read from a folder of raw files. ``csv_folder`` is the path to the source files of ``csv_records``, if any,
    and ``findings`` holds the validation findings for raw files; ``gazette.sources.raw`` provides both.
    """

    offices = _table_property("offices")
    portal_settings = _table_property("portal_settings")
    datasheets = _table_property("datasheets")
    value_models = _table_property("value_models")
    catalog_entries = _table_property("catalog_entries")
    deliveries = _table_property("deliveries")
    incoming_sheets = _table_property("incoming_sheets")
    release_files = _table_property("release_files")
    csv_records = _table_property("csv_records")
    sheet_files = _document_table_property("sheet_files")
    model_files = _document_table_property("model_files")
    catalog_files = _document_table_property("catalog_files")
    vote_files = _document_table_property("vote_files")
    vote_archive = _table_property("vote_archive")

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        vote_namespaces: dict[str, str] = NAMESPACES,
        csv_folder: str | None = None,
        findings: Sequence[DataFrame] = (),
        **replacements: DataFrame,
    ):
        if unknown := replacements.keys() - schemas.TABLE_SCHEMAS.keys():
            raise ValueError(f"Unknown tables: {sorted(unknown)}")
        enable_skew_join(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.vote_namespaces = vote_namespaces
        self.csv_folder = csv_folder
        self.replacements = replacements
        self._findings = findings
        vars(self).update(replacements)

    def replacing(
        self,
        *findings: DataFrame,
        csv_folder: str | None = None,
        **replacements: DataFrame,
    ) -> "Tables":
        """Return a copy with the given tables replaced and the findings for their source files appended."""
        findings = [*self._findings, *findings]
        replacements = self.replacements | replacements
        csv_folder = csv_folder or self.csv_folder
        return Tables(
            self.spark,
            self.data_dir,
            self.vote_namespaces,
            csv_folder,
            findings,
            **replacements,
        )

    @cached_property
    def input_findings(self) -> DataFrame | None:
        """All distinct findings in the ``gazette.operators.findings`` schema, or None if no raw file was validated."""
        return (
            reduce(DataFrame.union, self._findings).distinct()
            if self._findings
            else None
        )

    @cached_property
    def settings(self) -> Settings:
        return Settings.from_table(self.portal_settings)

    @cached_property
    def models(self) -> Models:
        """The transfer models. Jobs that need no other setting can run without the settings table."""
        return Models.from_settings(
            Settings.from_table(self.optional("portal_settings"))
        )

    @cached_property
    def sheet_model(self) -> PinnedModel:
        """The pinned sheet model. Without ``metadata_models``, transfers are only checked for well-formedness."""
        return PinnedModel.named(
            self.models.sheet_model, self.optional("metadata_models")
        )

    @cached_property
    def catalog_model(self) -> PinnedModel:
        return PinnedModel.named(
            self.models.catalog_model, self.optional("metadata_models")
        )

    @cached_property
    def requests(self) -> DataFrame:
        """The deliveries with their target and intent resolved."""
        return describe_requests(self.deliveries)

    def vote_documents(self, with_results: bool = True) -> DataFrame:
        """Parse the vote files into nested rows, one per file part."""
        return split_vote_files(
            self.vote_files, with_results=with_results, namespaces=self.vote_namespaces
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def optional(self, name: str) -> DataFrame:
        """Return a table, or an empty DataFrame with its schema if it does not exist."""
        try:
            return (
                self.replacements[name]
                if name in self.replacements
                else self.read(name)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up new Parquet files as they arrive."""
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a folder.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")


# A job's input: the path to the tables, or a Tables instance in which some may be overridden.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
