"""Exceptions that jobs raise for expected failures."""


class TablemendError(Exception):
    """Base class for tablemend exceptions."""


class SnapshotError(TablemendError):
    """A snapshot directory is missing a table or column, is being replaced, or overlaps the input path."""


class DataError(TablemendError):
    """The data violates a constraint enforced by the job."""


class PlanError(TablemendError):
    """A step range, rule list or report definition is invalid."""
