"""Exceptions that jobs raise for invalid input or configuration."""


class ShelfrankError(ValueError):
    """Base class for all errors that jobs raise explicitly."""


class SettingError(ShelfrankError):
    """A parameter or session setting has an unsupported value."""


class FeedError(ShelfrankError):
    """A feed is missing, lacks a required column, or has a file that was modified after being counted."""


class TrainingError(ShelfrankError):
    """The data is insufficient to train a model, or the model has no usable feature importances."""


class BatchKeyError(ShelfrankError):
    """A batch for a keyed table contains a null or duplicate key."""


class ValueSizeError(ShelfrankError):
    """A value exceeds the serving database's size limit."""


class SavedModelError(ShelfrankError):
    """The model to load is missing or was only partially saved."""
