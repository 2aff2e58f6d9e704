"""Build all lakehouse layers from archived tables in a single run."""

from datetime import datetime

from orderlake.plans import bronze, gold, silver
from orderlake.session import run_concurrently
from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables

# Effective timestamp that archive jobs use to open and close location versions.
RUN_TIME = datetime(2025, 4, 1)


def build_scratch_store(tables: InputTables) -> Store:
    """Build a scratch store with the archive's bulk, staging, wide and star schema tables.

    Each downstream layer is derived from the previous stored layer, so the archived orders are
    read only twice, however many checks and reports follow. The location history is copied as is.
    """
    store = Store.scratch(tables.spark)
    bulk_orders = tables.spread(bronze.BULK_ORDERS)

    def build_downstream_layers() -> None:
        staged = store.replace(
            silver.STAGED_ORDERS, silver.stage_orders(tables.messages(), bulk_orders)
        )
        wide = silver.build_wide_table(staged, tables.lookups(), store)
        gold.write_star_schema(wide, tables.read("stored_locations"), store)

    run_concurrently(
        store.spark,
        [
            build_downstream_layers,
            lambda: store.replace(bronze.BULK_ORDERS, bulk_orders),
        ],
    )
    return store
