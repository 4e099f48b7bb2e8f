"""Simulate an ingest failure at the worst point: after Silver is published but before Gold is."""

from collections.abc import Sequence
from contextlib import suppress

from tripmart.plans.batch_ingest import ingest_batch
from tripmart.plans.trip_store import StagedChange, TripStore
from tripmart.sources.batches import SOURCE_ORDER


class SimulatedOutageError(RuntimeError):
    """Raised to interrupt a run during a recovery drill. The attempt log records it like any other failure."""


class _InterruptedStore(TripStore):
    def _publish_layers(self, change: StagedChange) -> None:
        self._publish_silver(change)
        raise SimulatedOutageError("stopped between Silver and Gold")


def simulate_outage(
    store: TripStore, path: str, order_by: Sequence[str] = (SOURCE_ORDER,)
) -> None:
    """Ingest the batch at ``path``, failing after Silver is published so the next run has to recover ``store``."""
    with suppress(SimulatedOutageError):
        ingest_batch(
            _InterruptedStore(store.spark, store.root, store.silver.schema),
            path,
            order_by,
        )
