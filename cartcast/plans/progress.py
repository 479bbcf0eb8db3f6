"""Checkpointing of completed job steps, so that a restart can skip them."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import batched
from typing import Self

from cartcast.sources.files import VersionedDocument
from cartcast.sources.warehouse import Warehouse


class RunProgress:
    """Context manager that checkpoints the completed steps of a run.

    A run resumes only if it was the last to use the warehouse's work tables and did not complete
    its ``with`` block. After it succeeds, or after any other run, it starts from scratch.
    """

    def __init__(self, warehouse: Warehouse, run: str) -> None:
        self._note = VersionedDocument(warehouse.folder / "progress", run=None)
        self._run = run

    def __enter__(self) -> Self:
        if self._note.refresh()["run"] != self._run:
            self._note.publish(run=self._run, token=uuid.uuid4().hex[:12], done=[])
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self._note.publish(run=None)

    @property
    def token(self) -> str:
        """A random identifier that is unique to this run and preserved when it resumes."""
        return self._note["token"]

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless already completed. It must be safe to retry after an interruption."""
        if step not in self._note["done"]:
            action()
            self._mark([step])

    def pending_days(
        self, days: Iterable[date], batch_size: int
    ) -> Iterator[tuple[date, ...]]:
        """Yield batches of pending days, marking each complete when the next is requested."""
        pending = [day for day in days if str(day) not in self._note["done"]]
        for batch_days in batched(pending, batch_size):
            yield batch_days
            self._mark(map(str, batch_days))

    def _mark(self, steps: Iterable[str]) -> None:
        self._note.publish(done=[*self._note["done"], *steps])
