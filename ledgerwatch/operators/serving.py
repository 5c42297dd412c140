"""Publishing the serving feature table from the computed features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schemas import LABEL_COLUMNS, SERVING_COLUMNS

# Recency of an account's first active day in the serving table.
FIRST_DAY_RECENCY = -1


class LabelLeakError(ValueError):
    """Raised when a label column is requested for the serving table."""


def publish_features(computed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The fixed serving projection: 23 features, keys and row metadata.

    NULL recency becomes -1. A request to publish a label column is refused, so the
    label can never reach the consumers of the serving table.
    """
    wanted = list(columns) if columns is not None else SERVING_COLUMNS
    leaked = [c for c in wanted if c.lower() in LABEL_COLUMNS]
    if leaked:
        raise LabelLeakError(f"label columns cannot be published: {leaked}")
    return computed.select(
        *[
            F.coalesce(F.col(c), F.lit(FIRST_DAY_RECENCY).cast("long")).alias(c)
            if c == "days_since_last_tx"
            else F.col(c)
            for c in wanted
        ]
    )
