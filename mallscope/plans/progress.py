"""Progress markers, stored alongside a run's tables so that a restart can skip completed steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence

from mallscope.plans.workspace import Workspace
from mallscope.sources.manifest import digest

log = logging.getLogger(__name__)

OPEN, FINISHED = "open", "finished"
# Reasons why a period is pending.
NEW = "new"
UNFINISHED = "unfinished"
CHANGED = "changed"
FOLLOWS = "follows"


class ProgressTracker:
    """Track a step with one marker file per day, week or month. A named rerun only skips periods it finished itself.

    A marker stores a digest of the period's ``inputs`` at the start of processing and is valid only while they are
    unchanged. If ``previous`` names an upstream period, that period's digest is included in the inputs.
    """

    def __init__(
        self,
        work: Workspace,
        step: str,
        rerun: str | None = None,
        inputs: Callable[[str], object] | None = None,
        previous: Callable[[str], str] | None = None,
    ):
        self._step = step
        self._folder = work.output.root / f"_progress/{step}"
        self._finished = f"{FINISHED} in rerun {rerun!r}" if rerun else FINISHED
        self._inputs, self._previous = inputs, previous
        self._began_with: dict[str, object] = {}

    def begin(self, labels: Sequence[str]) -> list[str]:
        """Reopen and return the pending periods. Use this when the periods are independent of each other."""
        pending = self._pending(labels)
        self.reopen(pending)
        return pending

    def begin_in_order(self, labels: Sequence[str], per_step: int) -> list[list[str]]:
        """Reopen and batch all periods from the first pending one onward, since each depends on those before it."""
        if per_step < 1:
            raise ValueError("a step must cover at least one period")
        pending = self.begin(labels)
        remaining = list(labels[labels.index(pending[0]) :]) if pending else []
        self.reopen(remaining)
        return [
            remaining[start : start + per_step]
            for start in range(0, len(remaining), per_step)
        ]

    def reasons(
        self, labels: Sequence[str], basis_redone: bool = False
    ) -> dict[str, str]:
        """Return the reason each pending period needs processing, without modifying any markers.

        An up-to-date period is reported as ``FOLLOWS`` if it depends on a pending one or a shared input is recomputed.
        """
        pending = set(self._pending(labels))
        tracked = set(self._folder.names())
        reasons = {}
        for label in labels:
            if label not in tracked:
                reasons[label] = NEW
            elif label in pending:
                reasons[label] = (
                    CHANGED
                    if self._note(label)[0].startswith(self._finished)
                    else UNFINISHED
                )
            elif basis_redone or (self._previous and reasons):
                reasons[label] = FOLLOWS
        return reasons

    def reopen(self, labels: Iterable[str]) -> None:
        """Reset existing markers to open because the stored rows are stale or about to be overwritten."""
        for label in set(labels) & set(self._folder.names()):
            (self._folder / label).write_text(OPEN)

    def finish(self, labels: Iterable[str]) -> None:
        """Mark the periods as fully written. Periods that depend on each other must be passed in order."""
        for label in labels:
            (self._folder / label).write_text(
                f"{self._finished}\n{self._digest(label)}"
            )
            log.info("%s finished for %s", self._step, label)

    def _pending(self, labels: Sequence[str]) -> list[str]:
        if self._inputs:
            self._began_with |= {label: self._inputs(label) for label in labels}
        return [label for label in labels if not self._is_current(label)]

    def _is_current(self, label: str) -> bool:
        state, stored_digest = self._note(label)
        return state.startswith(self._finished) and (
            not self._inputs or stored_digest == self._digest(label)
        )

    def _note(self, label: str) -> tuple[str, str]:
        marker = self._folder / label
        state, _, stored_digest = (
            marker.read_text() if marker.exists() else OPEN
        ).partition("\n")
        return state, stored_digest

    def _digest(self, label: str) -> str:
        return digest(
            self._began_with.get(label),
            self._previous and self._note(self._previous(label))[1],
        )
