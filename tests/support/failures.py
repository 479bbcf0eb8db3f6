"""Fault injection helpers for testing job crash recovery."""

from collections.abc import Callable, Iterable

from cartcast.sources.catalog import TableSpec
from cartcast.sources.warehouse import Table, Warehouse

WRITE_METHODS = ("overwrite", "upsert", "upsert_batch")


class SimulatedCrash(Exception):
    pass


class FaultInjectingWarehouse(Warehouse):
    """Fail once per table in ``failing_tables``, after a write commits but before it returns."""

    def __init__(
        self,
        warehouse: Warehouse,
        failing_tables: Iterable[TableSpec] = (),
        spared_writes: int = 0,
    ) -> None:
        super().__init__(warehouse.spark, warehouse.folder.path)
        self.fragile = {spec.name for spec in failing_tables}
        self.written: list[str] = []
        self._spared_writes = spared_writes

    def table(self, spec: TableSpec) -> Table:
        # Reopen the table on every call so the job sees only on-disk state, as after a restart.
        table = (
            Warehouse(self.spark, self.folder.path).written_by(self.writer).table(spec)
        )
        for method in WRITE_METHODS:
            setattr(table, method, self._then_fail(getattr(table, method), spec.name))
        return table

    def _then_fail(self, write_fn: Callable, table_name: str) -> Callable:
        def wrapper(*args: object) -> object:
            result = write_fn(*args)
            self.written.append(table_name)
            if (
                table_name in self.fragile
                and self.written.count(table_name) > self._spared_writes
            ):
                self.fragile.remove(table_name)
                raise SimulatedCrash(f"power cut after writing {table_name}")
            return result

        return wrapper


def run_until_done(job: Callable[[], object]) -> int:
    """Retry a job after each simulated crash and return the number of crashes."""
    for crash_count in range(20):
        try:
            job()
        except Exception as error:
            if "power cut after writing" not in str(error):
                raise
        else:
            return crash_count
    raise AssertionError("The job never finished")
