"""Directory layout and catalog names of the data lake."""

from dataclasses import dataclass

# Catalog names that downstream consumers depend on.
DATABASE = "laptops_db"
RAW_TABLE = "laptops_json"
BRAND_TABLE = "laptops_by_brand"
OPSYS_TABLE = "laptops_by_opsys"

# Directories relative to the lake root.
RAW_ZONE = f"raw/{RAW_TABLE}"
ERROR_ZONE = "errors"
PROCESSED_ZONE = "processed"
RECEIPTS = "receipts"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Lake:
    """A data lake under `root`, on any Hadoop file system, whose tables are registered in `database`."""

    root: str
    database: str = DATABASE

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def stream(self) -> str:
        """Path to published messages awaiting delivery."""
        return self.path("stream")

    @property
    def raw_zone(self) -> str:
        """Path to timestamped listings in JSON Lines format, partitioned by processing date."""
        return self.path(RAW_ZONE)

    @property
    def error_zone(self) -> str:
        """Path to rejected records and their original payloads, partitioned by error type."""
        return self.path(ERROR_ZONE)

    @property
    def quarantine(self) -> str:
        """Path to malformed lines removed from the raw zone, with one directory per repair run."""
        return self.path(QUARANTINE)

    @property
    def rejected_uploads(self) -> str:
        """Path to files and elements that could not be published, with their rejection reasons."""
        return self.path("rejected_uploads")

    def processed(self, table: str) -> str:
        """Return the path to a table derived from the raw zone or the stream."""
        return self.path(PROCESSED_ZONE, table)

    def state(self, job: str) -> str:
        """Return the path where `job` persists its state between runs."""
        return self.path("state", job)
