"""File-based leases that allow one writer per table at a time, across processes and machines."""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from vidmetrics.files import Location

log = logging.getLogger(__name__)

LEASE_SECONDS = 180
# Streaming and fetch jobs are expensive to abort, so they wait this long for a batch job to release the lease.
MAX_JOB_SECONDS = 6 * 3600


class TableBusyError(RuntimeError):
    """Another job is writing to the table."""


class LeaseLostError(TableBusyError):
    """Another job acquired the lease while this one was stalled, so data this job has read may be stale."""


@contextmanager
def hold_lease(
    folder: Location, seconds: float = LEASE_SECONDS, wait_seconds: float = 0
) -> Iterator[None]:
    """Hold an exclusive lease on `folder` during the block, or raise `TableBusyError` after `wait_seconds`.

    Each contender writes its own lease file and then checks for others, so no atomic file system operation is
    needed; two that start at the same time may both back off. The holder renews its file periodically, so a killed
    process's lease simply expires and no process has to delete another's lease.
    """
    deadline = time.monotonic() + wait_seconds
    interval = seconds / 12
    while True:
        with folder.temporary_child() as lease:
            lease.write_empty()
            renewal_times = folder.modification_times()
            now = renewal_times.pop(lease.name)
            if all(
                now - renewed_at >= seconds for renewed_at in renewal_times.values()
            ):
                with _auto_renew(lease, interval):
                    yield
                return
        if time.monotonic() >= deadline:
            raise TableBusyError(f"Another job holds a lease in {folder.uri}.")
        time.sleep(random.uniform(0, interval))


@contextmanager
def _auto_renew(lease: Location, interval: float) -> Iterator[None]:
    stop_event = threading.Event()

    def renew() -> None:
        while not stop_event.wait(interval):
            try:
                lease.write_empty()
            except Py4JJavaError:
                log.warning(
                    "Could not renew the lease %s; trying again.",
                    lease.uri,
                    exc_info=True,
                )

    renewal_thread = threading.Thread(target=renew, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
