"""Errors that stop a job."""

from __future__ import annotations


class ChargemartError(Exception):
    """Base class of every error raised by this package."""


class NoRunError(ChargemartError):
    """The run that was asked for does not exist, or there are no runs at all."""


class NoPagesError(ChargemartError):
    """A landed run has files, but none of them is a page."""


class IncompleteScanError(ChargemartError):
    """A scan failed, or the scans did not bring as many records as the publisher says there are."""


class InvalidNumberError(ChargemartError):
    """Strict staging met a text that is not a number of the required type."""


class RowCountMismatchError(ChargemartError):
    """The rows found after a write are not as many as the rows that were written."""

    @classmethod
    def of(
        cls, table: str, run_date: str, written: int, stored: int
    ) -> RowCountMismatchError:
        return cls(
            f"{written} rows of run {run_date} were written to {table}, but it holds {stored}"
        )


class TableLayoutError(ChargemartError):
    """A table cannot take its rows: it is not partitioned by run, or a field's name cannot be a column's."""


class NoPublishedVersionError(ChargemartError):
    """No version of the tables that were asked for has been published."""


class MissingSettingError(ChargemartError):
    """The session lacks a setting that the job needs."""


class ConvergenceError(ChargemartError):
    """A fit did not reach its precision in the steps that it was allowed."""
