"""Exceptions that callers can handle."""


class FixcastError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingTableError(FixcastError):
    """A table does not exist, or its build has not finished."""


class ConstraintError(FixcastError):
    """Stored rows violate a primary key, not-null or foreign key constraint."""


class CommitConflictError(FixcastError):
    """A concurrent writer committed to the warehouse first."""


class QueryError(FixcastError):
    """A user-supplied SQL query is invalid or failed."""


class ConvergenceError(FixcastError):
    """An iterative computation did not converge to the specified tolerance."""
