"""Exception types raised by tillroll."""


class TillrollError(Exception):
    """Base class of every error raised by this library."""


class MissingColumnError(TillrollError):
    """A required column with no default is missing from the input."""


class AmbiguousColumnError(TillrollError):
    """Two input columns have the same name when case is ignored."""


class NoReadableSourceError(TillrollError):
    """None of the configured sources could be read."""


class ItemKeyError(TillrollError):
    """Items to be written to a keyed store have blank or duplicate keys."""


class StoreWriteError(TillrollError):
    """Writing items to a store failed after repeated attempts."""


class ConcurrentWriteError(TillrollError):
    """Another run changed a table after this run read it."""


class PivotCardinalityError(TillrollError):
    """A key has too many distinct values to pivot into columns."""


class ChartError(TillrollError):
    """One or more charts could not be written."""


class RecordCountMismatchError(TillrollError):
    """The accepted and quarantined record counts do not add up to the input count."""
