"""Exceptions raised by loanloom jobs."""


class LoanloomError(Exception):
    """Base class for errors that jobs raise explicitly."""


class GateError(LoanloomError):
    """Data failed a quality check that must pass before commit."""


class RunInProgressError(LoanloomError):
    """A load was started while its previous run is still marked as in progress."""


class MissingTableError(LoanloomError, KeyError):
    """A required table has not been written yet."""


class ConcurrentWriteError(LoanloomError):
    """Another writer changed the same table first."""


class ConvergenceError(LoanloomError):
    """Model training reached the iteration limit without converging."""
