"""Log summaries of the tables that a job has published."""

import logging

from tillstone.sources.store import TableStore

logger = logging.getLogger("tillstone")

_MAX_EXAMPLES = 10


def log_matching_rows(
    store: TableStore,
    table_name: str,
    level: int = logging.INFO,
    condition: str = "true",
) -> None:
    """Log the count, location and a sample of the rows in a stored table that match a condition, if any."""
    if not logger.isEnabledFor(level):
        return
    matching_rows = store.read(table_name).filter(condition)
    if row_count := matching_rows.count():
        sample_rows = (row.asDict() for row in matching_rows.take(_MAX_EXAMPLES))
        examples = "".join(
            "\n  " + ", ".join(f"{name}={value!r}" for name, value in row.items())
            for row in sample_rows
        )
        logger.log(
            level,
            "%d rows of the table %s in the store %s:%s",
            row_count,
            table_name,
            store.root.path,
            examples,
        )
