"""Expected job failures that a scheduler should distinguish from crashes."""


class SampleKitError(Exception):
    """Base class for errors that intentionally abort a job."""


class SourceError(SampleKitError):
    """A source table does not have the expected structure."""


class QualityGateError(SampleKitError):
    """A sample failed quality control and must not be delivered."""


class DeliveryError(SampleKitError):
    """Files written for the provider failed read-back verification."""


class AgreementError(SampleKitError):
    """A data-sharing agreement does not cover the requested delivery."""


class ConflictError(SampleKitError):
    """An output directory contains another run's output, which must not be reused or replaced."""
