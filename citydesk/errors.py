"""Exceptions that fail a job before it publishes incorrect output."""


class InputError(ValueError):
    """Required input columns, files or rows are missing or invalid."""


class ChangedInputError(InputError):
    """An already processed file was modified or deleted, which streaming does not support."""


class IncompleteScanError(RuntimeError):
    """A paginated API returned a response that would result in missing records."""


class StateError(RuntimeError):
    """An incremental job cannot resume because its persisted state is corrupt or out of sync."""
