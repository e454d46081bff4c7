"""The failures that jobs raise on purpose."""


class LedgerError(Exception):
    """Base class of every failure that this library raises."""


class ConfigurationError(LedgerError):
    """The session or a configuration table can't support the job."""


class MissingInputError(LedgerError):
    """A table, column or file that the job needs is absent or empty."""


class LoadRefusedError(LedgerError):
    """A warehouse load was turned down, and the target was left as it was."""


class ConcurrentUpdateError(LedgerError):
    """Another run changed a stored table while this one was preparing its own change."""
