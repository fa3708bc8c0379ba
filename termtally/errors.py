"""Exceptions that callers can handle."""


class TermTallyError(Exception):
    """Base class for errors raised by this library."""


class InputError(TermTallyError):
    """The input is missing or violates a constraint that the job depends on."""


class ModelError(TermTallyError):
    """A model is unreadable, incomplete, malformed or has no candidate classes."""


class OutputError(TermTallyError):
    """An output is in the way, was never finished or failed its check."""
