"""Errors raised by the guarded readers and strict jobs.

A missing input and a corrupt input are different problems for an operator
(fix the settings, or fix the upstream export), so they get different types.
"""


class InputError(Exception):
    """Base class of input problems."""


class MissingInputError(InputError):
    """An input path does not exist."""


class CorruptInputError(InputError):
    """An input file exists but cannot be decoded (for example a bad gzip file)."""


class MalformedDataError(InputError):
    """A record breaks the declared layout in a strict read."""
