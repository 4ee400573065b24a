"""Merge order versions into a store and update a table derived from its orders.

The store tracks each order's current version. Only newer versions count as changes, so the merge is idempotent:
replaying the same updates has no effect, regardless of their order or batching.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillstone.operators.versions import get_new_versions, detect_order_changes
from tillstone.sources.scratch import materialize, scratch_scope
from tillstone.sources.store import Change, TableStore, Upsert

Derive = Callable[[DataFrame], Mapping[str, Change]]


@scratch_scope()
def merge_updates(
    store: TableStore,
    orders_table: str,
    updates: DataFrame,
    derive: Derive | None = None,
    marks: Mapping[str, object] | None = None,
) -> None:
    """Upsert newer order versions in a single commit with any writes that ``derive`` builds from the order changes."""
    changes = materialize(detect_order_changes(store.read(orders_table), updates))
    if not changes.isEmpty():
        derived_changes = derive(changes) if derive else {}
        store.commit(
            {
                orders_table: Upsert(get_new_versions(changes), ["id"]),
                **derived_changes,
            },
            marks,
        )
    elif marks:
        store.commit({}, marks)
