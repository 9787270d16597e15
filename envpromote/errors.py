"""Exceptions raised when a job cannot proceed."""


class PromotionError(Exception):
    """Base class for all errors explicitly raised by the library."""


class RefusedError(PromotionError):
    """The request or its input is invalid. No changes were made."""


class ArchiveError(PromotionError):
    """A backup or export is missing, empty, incomplete or corrupt."""


class ConflictError(PromotionError):
    """A concurrent writer committed first."""
