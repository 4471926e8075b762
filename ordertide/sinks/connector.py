"""A sink that writes to an external service through a caller-provided Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Connector:
    """A Spark data source format and its options, which may contain credentials and are never printed.

    A failed write fails its batch and is retried, so the target service should upsert by key.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
