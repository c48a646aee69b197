"""Exceptions that abort a load before it becomes visible to readers."""

from collections.abc import Sequence

# Failure reported when gold is requested from silver data that has not passed the quality gate.
NOT_ADMITTED = "silver_not_admitted"


class QualityGateError(RuntimeError):
    """Raised when a load fails blocking checks. `failed` lists the names of all failed checks."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"quality gate failed: {', '.join(failed)}")
        self.failed = list(failed)


class ReconciliationError(RuntimeError):
    """Raised before publishing when a table's rows do not match its source."""


def reconcile(table: str, expected: object, found: object) -> None:
    """Raise `ReconciliationError` if the data written to the table does not match its source."""
    if expected != found:
        raise ReconciliationError(
            f"{table}: expected {expected} from the source, but wrote {found}"
        )
