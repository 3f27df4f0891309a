"""Idempotent appends tracked by delivery, so that reloading a delivery replaces only the rows it added.

The target table's schema is unchanged; a separate *ledger* table maps rows to deliveries. Since two tables cannot be
written atomically, the new state of both is staged first and marked as pending. The next writer commits any pending
change, so an interruption at any point neither loses nor duplicates rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.sources.files import Location
from mallscope.sources.manifest import digest
from mallscope.sources.tables import Table
from mallscope.sources.warehouse import Warehouse


def get_metadata_dir(warehouse: Warehouse, kind: str, table: Table) -> Location:
    """Return a table's directory for one kind of metadata. Same-schema tables in other locations get their own."""
    table_address = warehouse.address(table).removeprefix(warehouse.root.uri)
    return warehouse.root / f"{kind}/{table.name}-{digest(table_address)}"


class DeliveryLog:
    """Track deliveries appended to an unpartitioned table. Rows are compared on all columns, preserving duplicates."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse, self._table = warehouse, table
        metadata_dir = get_metadata_dir(warehouse, "_appends", table)
        self._records = Warehouse(warehouse.spark, metadata_dir.path)
        self._note = metadata_dir / "pending.json"
        self._ledger = Table("ledger", f"{table.ddl}, delivery string", ("delivery",))
        # Each distinct row with its current count in the table, its target count, and its count in the delivery.
        self._plan = Table("plan", f"{table.ddl}, _found int, _wanted int, _own int")
        self._records.create(self._ledger)

    def ledger(self, delivery_id: str | None = None) -> DataFrame:
        """Return the rows added by the given delivery, or by all deliveries if none is given."""
        return self._records.read(
            self._ledger, {} if delivery_id is None else {"delivery": [delivery_id]}
        )

    def replace(self, delivery_id: str, df: DataFrame) -> None:
        """Replace the delivery's rows with ``df``. An empty DataFrame removes the delivery.

        The table's files are rewritten only if rows must be deleted, and are left untouched if nothing changes.
        """
        self._warehouse.create(self._table)
        self._complete()
        columns = self._table.columns
        sources = {
            "found": self._warehouse.read(self._table),
            "before": self.ledger(delivery_id),
            "own": df,
        }
        current_df, previous_df, incoming_df = (
            self._table.conform(sources[name]).withColumn("_side", F.lit(name))
            for name in sources
        )
        counts = {name: F.count_if(F.col("_side") == name) for name in sources}
        retained_count = F.greatest(counts["found"] - counts["before"], F.lit(0))
        plan = current_df.union(previous_df).union(incoming_df).groupBy(*columns)
        plan = plan.agg(
            counts["found"], retained_count + counts["own"], counts["own"]
        ).toDF(*self._plan.columns)
        self._records.replace(self._plan, plan)
        self._note.write_text(json.dumps(delivery_id))
        self._complete()

    def _complete(self) -> None:
        if not (pending := self._note.exists() and self._note.read_text()):
            return
        plan = self._records.read(self._plan)
        if not plan.filter("_wanted < _found").isEmpty():
            self._warehouse.replace(self._table, self._copies(plan, "_wanted"))
        else:
            expected_df = self._copies(plan.filter("_wanted > _found"), "_wanted")
            missing_df = expected_df.exceptAll(self._warehouse.read(self._table))
            if not missing_df.isEmpty():
                self._warehouse.append(self._table, missing_df)
        delivery_id = json.loads(pending)
        delivery_df = self._copies(plan, "_own").withColumn(
            "delivery", F.lit(delivery_id)
        )
        self._records.replace(self._ledger, delivery_df, {"delivery": [delivery_id]})
        self._note.write_text("")

    def _copies(self, plan: DataFrame, count_column: str) -> DataFrame:
        return plan.withColumn(
            count_column, F.explode(F.array_repeat(F.lit(0), count_column))
        ).select(*self._table.columns)
