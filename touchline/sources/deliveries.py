"""Identify deliveries by content hash, so that each is applied exactly once and none is silently dropped."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import named
from touchline.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Tag for the initial load of a job's tables from the dataset's first snapshot.
INITIAL_LOAD_TAG = "first-snapshot"


class DeliveryConflict(ValueError):
    """Raised when a delivery reuses an earlier delivery's name with different content."""


def _fingerprint(rows: DataFrame) -> tuple:
    """Return an order-independent fingerprint: sorted column names, row count and sum of row hashes."""
    columns = sorted(rows.columns)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *map(named, columns), *(named(column).isNull() for column in columns)
    )
    return (
        columns,
        *rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first(),
    )


def delivery_tag(table: StoredTable, delivery: str | None, *dfs: DataFrame) -> str:
    """Build the idempotency tag for a delivery from its optional name and a digest of its rows.

    A replay produces a tag the table has already recorded; it is logged here and its writes are no-ops. To reapply
    the same rows intentionally, use a new name. Reusing a name with different rows raises ``DeliveryConflict``.
    """
    digest = hashlib.sha256(repr(list(map(_fingerprint, dfs))).encode()).hexdigest()[
        :24
    ]
    tag = f"{delivery}.{digest}" if delivery else digest
    if table.versions.has(tag):
        log.warning(
            "Delivery %s was already applied to %s and is not applied again",
            tag,
            table.path,
        )
    elif delivery and any(
        len(existing_tag) == len(tag)
        for existing_tag in table.versions.tags(f"{delivery}.")
    ):
        raise DeliveryConflict(
            f"Delivery {delivery} was already applied to {table.path} with other rows"
        )
    return tag
