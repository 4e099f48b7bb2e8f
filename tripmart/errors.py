"""Exceptions for invalid input and data quality failures. The attempt log records the exception class name."""

from collections.abc import Iterable, Mapping


class InvalidInputError(ValueError):
    """The input is invalid. Jobs raise this before modifying any layer."""


class UnsupportedFormatError(InvalidInputError):
    """The file extension does not match a supported input format."""


class MalformedCsvError(InvalidInputError):
    """A CSV input has an unclosed quote, a row with more fields than its header, or part files whose columns differ."""


class MissingColumnsError(InvalidInputError):
    """An input lacks required columns, which ``missing`` lists in sorted order."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"input lacks required columns: {', '.join(self.missing)}")


class EmptyBatchError(InvalidInputError):
    """An input has no rows."""


class NoValidTripsError(InvalidInputError):
    """An input has ``raw_rows`` rows, and none of them is a valid trip."""

    def __init__(self, raw_rows: int):
        self.raw_rows = raw_rows
        super().__init__(f"none of the batch's {raw_rows} rows is a valid trip")


class UnknownBatchError(InvalidInputError):
    """No accepted batch has the given digest."""


class UnarchivedTripsError(InvalidInputError):
    """A batch can't be rolled back because it may have overwritten trips that are missing from the archive."""


class QualityGateError(ValueError):
    """Data quality checks failed; ``failures`` maps each failed check to its observed value."""

    def __init__(self, failures: Mapping[str, float]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{name} (observed {observed})" for name, observed in self.failures.items()
        )
        super().__init__(f"{len(self.failures)} quality check(s) failed: {details}")
