"""An exclusive lock that prevents concurrent runs on a lake."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime

from tillhouse.storage.files import Journal
from tillhouse.storage.lake import Lake


class LakeLockedError(RuntimeError):
    """Raised when another run holds the lake's lock."""


@contextmanager
def exclusive_run(
    lake: Lake, holder: str, *, take_over: bool = False
) -> Iterator[None]:
    """Hold an exclusive lock on the lake for the duration of a ``with`` block.

    A killed process leaves a stale lock. Pass ``take_over`` only after confirming it is dead.
    """
    journal = Journal(lake.spark, lake.path("_lock"))
    last_number = journal.last_number()
    state = journal.read(last_number) if last_number else {}
    if "holder" in state and not take_over:
        raise LakeLockedError(
            f"run {state['holder']} has held {lake.root} since {state['since']}"
        )
    try:
        journal.write(last_number + 1, {"holder": holder, "since": datetime.now(UTC)})
    except FileExistsError as error:
        raise LakeLockedError(f"another run has just taken {lake.root}") from error
    try:
        yield
    finally:
        # If this entry already exists, another run has taken over the lock and must release it.
        with suppress(FileExistsError):
            journal.write(last_number + 2, {"released_by": holder})
