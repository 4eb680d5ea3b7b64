"""Incrementally refresh a derived table from its source tables.

A derived table records its source versions with every write. The pending refresh depends only on
those versions and the sources themselves, so an interrupted run misses no changes.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.functions.clock import Month, within_months
from kerbside.storage.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshScope:
    """The stale part of a table: all of it, some ``months``, or nothing. An empty scope is falsy."""

    full: bool = False
    months: frozenset[Month] = frozenset()

    def __bool__(self) -> bool:
        return self.full or bool(self.months)

    def __str__(self) -> str:
        return (
            "all months"
            if self.full
            else ", ".join(map(str, sorted(self.months))) or "nothing"
        )

    @property
    def scope(self) -> frozenset[Month] | None:
        """The source months to pass to ``Table.read``, or None for a full refresh."""
        return None if self.full else self.months

    def covers(self, time_expr: str) -> str:
        """Return a SQL predicate that is true when ``time_expr`` falls in a refreshed month."""
        return "true" if self.full else within_months(time_expr, self.months)


def get_pending_refresh(target: Table, sources: Mapping[str, Table]) -> RefreshScope:
    """Return the scope of the source changes since the target was last built.

    A target that is not partitioned by month only supports a full refresh.
    """
    if not target.exists:
        return RefreshScope(full=True)
    changes = [
        table.changed_since(target.notes.get(name, 0))
        for name, table in sources.items()
    ]
    if None in changes or (any(changes) and not target.monthly):
        return RefreshScope(full=True)
    return RefreshScope(months=frozenset().union(*changes))


def refresh_table(
    target: Table,
    sources: Mapping[str, Table],
    compute: Callable[[RefreshScope], DataFrame],
    **notes: object,
) -> RefreshScope:
    """Overwrite the stale part of a table with the rows that ``compute`` returns for it.

    Returns the refreshed scope. No Spark job runs if the table is already up to date.
    """
    refresh = get_pending_refresh(target, sources)
    notes |= {name: table.version for name, table in sources.items()}
    if refresh.full:
        target.overwrite(compute(refresh), notes=notes)
    elif refresh:
        target.replace_months(compute(refresh), refresh.months, notes=notes)
    logger.info("refreshed %s of %s", refresh, target.path)
    return refresh
