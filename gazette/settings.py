"""Portal settings: base URLs, publisher and vocabularies."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_CONFIGURATION_ROWS = 10_000


def collect_configuration_rows(df: DataFrame) -> list[Row]:
    """Collect a manually maintained config table to the driver, raising ``ValueError`` if it exceeds the row limit."""
    rows = df.take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"A configuration table may have at most {MAX_CONFIGURATION_ROWS} rows."
        )
    return rows


@dataclass(frozen=True)
class Settings:
    """Key-value settings. Values are embedded in query plans as literals, so lookups need no join."""

    values: dict[str, str]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Settings":
        return cls(
            {
                row.setting_key: row.setting_value
                for row in collect_configuration_rows(df)
            }
        )

    def get(self, key: str) -> str | None:
        return self.values.get(key)

    def require(self, key: str) -> str:
        if key not in self.values:
            raise ValueError(f"The setting {key!r} is missing from portal_settings.")
        return self.values[key]

    def column(self, key: str) -> Column:
        """Return the setting as a literal string column, which is null if the setting is missing."""
        return F.lit(self.get(key)).cast("string")

    def uri_of(self, vocabulary: str, code: Column) -> Column:
        """Look up the URI in the ``<vocabulary>.<code>`` setting, returning null for unmapped codes."""
        prefix = f"{vocabulary}."
        uri_by_code = {
            key.removeprefix(prefix): uri
            for key, uri in self.values.items()
            if key.startswith(prefix)
        }
        mapping = F.map_from_arrays(
            F.lit(list(uri_by_code)), F.lit(list(uri_by_code.values()))
        )
        return F.try_element_at(mapping.cast("map<string,string>"), code)
