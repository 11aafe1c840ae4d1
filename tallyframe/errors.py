"""Errors for inputs that cannot be compared and reports that cannot be written."""

import re
from collections.abc import Iterator
from contextlib import contextmanager


class InputError(ValueError):
    """A ledger or an invoice cannot be compared."""


class UnreadableFileError(InputError):
    """A file is not the CSV or XLSX document it claims to be."""


class UnknownLayoutError(InputError):
    """An invoice has the columns of no known layout."""


class MissingColumnsError(InputError):
    """A table lacks columns that the comparison needs."""


class SheetTooLongError(ValueError):
    """More rows belong on one sheet than a spreadsheet can hold."""


class FolderInUseError(ValueError):
    """A streaming job was given a folder that holds the checkpoint of another."""


@contextmanager
def raised_by_tasks(*kinds: type[Exception]) -> Iterator[None]:
    """Where a job in the block fails because a task raised one of these `kinds`, raise that error itself."""
    try:
        yield
    except Exception as failure:
        for kind in kinds:
            if found := re.search(rf"\b{kind.__name__}: (.+)", str(failure)):
                raise kind(found[1]) from failure
        raise
