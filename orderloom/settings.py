"""Batch job settings: layer paths, ingestion options and reporting options."""

from dataclasses import dataclass, fields

import yaml

from orderloom.functions.dates import ISO_DATE_FORMAT

# Informational keys allowed in a settings file for users or other tools; the jobs ignore them.
_METADATA_KEYS = {"name", "version", "timestamp_format"}


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Attributes:
        table_format: Any Spark data source, such as ``parquet``, ``orc`` or, if the session supports it, ``delta``.
        partition_by_day: Also partition sales by day, so that a correction rewrites a day instead of a month.
        date_format: Format of order dates in input files. The typed feed always uses ``yyyy-MM-dd``.
        money_scale: Decimal scale for exact revenue sums. If unset, sums use floating-point arithmetic.
        max_rejected_share: Reject the entire delivery if a larger fraction of its rows lacks required values.
        top_products: Maximum rank included in the product report.
        top_customers: Maximum number of rows in the customer report.
        shuffle_partitions: Number of shuffle partitions. Defaults to the cluster setting.
    """

    bronze_path: str
    silver_path: str
    gold_path: str
    table_format: str = "parquet"
    partition_by_day: bool = False
    date_format: str = ISO_DATE_FORMAT
    money_scale: int | None = None
    max_rejected_share: float | None = None
    top_products: int = 10
    top_customers: int = 20
    app_name: str = "orderloom"
    shuffle_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.bronze_path.rstrip("/") == self.silver_path.rstrip("/"):
            raise ValueError(
                "bronze_path and silver_path must differ: both hold a table named sales"
            )
        if (
            self.max_rejected_share is not None
            and not 0 <= self.max_rejected_share <= 1
        ):
            raise ValueError("max_rejected_share must be a fraction from 0 to 1")

    @classmethod
    def under(cls, root: str, **overrides: object) -> "Settings":
        """Return settings with the bronze, silver and gold layers as subdirectories of ``root``."""
        layer_paths = {
            f"{layer}_path": f"{root}/{layer}" for layer in ("bronze", "silver", "gold")
        }
        return cls(**layer_paths | overrides)

    @classmethod
    def from_yaml(cls, path: str, root: str | None = None) -> "Settings":
        """Load settings from a YAML file. Keys may be top-level or grouped in sections of any name.

        Layer paths missing from the file default to subdirectories of ``root``. Unknown keys raise an error
        instead of silently falling back to a default, since a typo could overwrite the wrong location.
        """
        with open(path, encoding="utf-8") as file:
            document = yaml.safe_load(file) or {}
        values = {}
        for key, entry in document.items():
            values |= entry if isinstance(entry, dict) else {key: entry}
        values = {
            key: value for key, value in values.items() if key not in _METADATA_KEYS
        }
        if unknown_keys := sorted(
            values.keys() - {field.name for field in fields(cls)}
        ):
            raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls.under(root, **values) if root else cls(**values)
