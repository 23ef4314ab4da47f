"""Exceptions raised when a job aborts. None of them leaves a partial write."""


class TierflowError(Exception):
    """Base class for all errors raised by this package."""


class MissingArgumentError(TierflowError, ValueError):
    """A required job argument is missing."""


class UnknownTaskError(TierflowError, ValueError):
    """The requested job or task does not exist."""


class SchemaError(TierflowError, ValueError):
    """The input columns or types are incompatible with the target schema."""


class DuplicateKeyError(TierflowError, ValueError):
    """The merge source contains duplicate keys."""


class ValueParseError(TierflowError, ValueError):
    """A timestamp or number failed to parse during strict curation."""


class FeedPullError(TierflowError):
    """A feed page did not return a JSON array, and the pull is configured to fail on bad pages."""


class RowCountMismatchError(TierflowError):
    """Row count reconciliation failed in a job that must preserve every row."""


class RunStateError(TierflowError):
    """A run is not in the state required by the requested step."""


class ConvergenceError(TierflowError):
    """A model did not converge to the required tolerance."""


class LimitExceededError(TierflowError):
    """A normally small collection, such as runs, partitions or columns, exceeded its size limit."""


def require(**arguments: object) -> None:
    """Raise `MissingArgumentError` if any keyword argument is None or an empty string."""
    missing = [
        name for name, value in arguments.items() if value is None or value == ""
    ]
    if missing:
        raise MissingArgumentError(f"Missing required argument: {', '.join(missing)}")
