"""SCD Type 2 dimensions, which keep every version of a row with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.loading.customers import get_valid_changes
from waybill.operators.history import build_scd2_history
from waybill.operators.numbering import assign_keys, highest_key
from waybill.operators.picking import get_latest_records
from waybill.operators.sizing import materialize_if_large
from waybill.sources.tables import (
    CUSTOMERS,
    LANDED_CUSTOMERS,
    SERVICES,
    SLA_CHANGES,
    Table,
)
from waybill.sources.warehouse import Warehouse

CUSTOMER_HISTORY = Table("dim_customer_history", sort_by=("customer_code", "version"))
SERVICE_HISTORY = Table(
    "dim_service_level_history", sort_by=("service_code", "version")
)

_MAX_KEY_MARKER = "highest_key"


def build_customer_history(warehouse: Warehouse) -> DataFrame:
    """Build each customer's SCD2 history from its dimension row and valid changes to name, segment or country."""
    attributes = ["customer_name", "segment", "country_code"]
    changes = get_valid_changes(warehouse.read(LANDED_CUSTOMERS)).select(
        "customer_code",
        F.col("changed_at").alias("valid_from"),
        "change_id",
        *attributes,
    )
    deduped_changes = get_latest_records(
        changes, ["customer_code", "valid_from"], ["change_id"]
    ).drop("change_id")
    initial_states = warehouse.read(CUSTOMERS).select("customer_code", *attributes)
    history = build_scd2_history(
        deduped_changes.unionByName(initial_states, allowMissingColumns=True),
        "customer_code",
        attributes,
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return history.select(
        "customer_code", "version", *attributes, "valid_from", "valid_to", is_current
    )


def build_service_history(warehouse: Warehouse) -> DataFrame:
    """Build each service's SLA history from the change log.

    A service with no valid changes gets a single unbounded version with its current SLA.
    """
    services = warehouse.read(SERVICES).select(
        "service_code", "service_key", "sla_hours"
    )
    changes = warehouse.read(SLA_CHANGES).withColumnsRenamed(
        {"effective_at": "valid_from", "sla_hours": "logged"}
    )
    valid_changes = changes.filter(
        F.col("valid_from").isNotNull() & (F.col("logged") > 0)
    )
    deduped_changes = get_latest_records(
        valid_changes, ["service_code", "valid_from"], ["change_id"]
    )
    states = services.join(deduped_changes, "service_code", "left").select(
        "service_code",
        "service_key",
        "valid_from",
        F.coalesce("logged", "sla_hours").alias("sla_hours"),
    )
    history = build_scd2_history(states, "service_code", ["sla_hours"])
    return history.select(
        "service_code", "version", "service_key", "sla_hours", "valid_from", "valid_to"
    )


def write_history(
    warehouse: Warehouse, table: Table, history: DataFrame, business_key: str
) -> DataFrame:
    """Write an SCD2 history with a surrogate ``version_key`` and return the stored table.

    A version is identified by its business key and ``valid_from``. Its surrogate key stays stable when a late-arriving
    change renumbers the versions, and the keys of deleted versions are never reused.
    """
    stored_table = warehouse.stored(table)
    key_columns = [business_key, "valid_from"]
    if not stored_table.exists:
        return stored_table.replace(
            assign_keys(materialize_if_large(history), "version_key", key_columns, 0)
        ).read()

    existing_keys = stored_table.read().select(
        F.struct(*key_columns).alias("identity"), "version_key"
    )
    max_key = max(
        stored_table.note(_MAX_KEY_MARKER, 0), highest_key("version_key", existing_keys)
    )
    joined = materialize_if_large(
        history.join(
            existing_keys, F.struct(*key_columns) == F.col("identity"), "left"
        ).drop("identity")
    )
    is_new = F.col("version_key").isNull()
    keyed_history = joined.filter(~is_new).unionByName(
        assign_keys(joined.filter(is_new), "version_key", key_columns, max_key)
    )
    return stored_table.replace(keyed_history, **{_MAX_KEY_MARKER: max_key}).read()


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build and write the SCD2 customer dimension. Changes may arrive out of order."""
    warehouse = Warehouse.for_job(spark, source, target)
    history = write_history(
        warehouse, CUSTOMER_HISTORY, build_customer_history(warehouse), "customer_code"
    )
    return history.drop("version_key")


def service_level_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build and write the SCD2 history of each service's transit time SLA."""
    warehouse = Warehouse.for_job(spark, source, target)
    history = write_history(
        warehouse, SERVICE_HISTORY, build_service_history(warehouse), "service_code"
    )
    return history.drop("version_key")
