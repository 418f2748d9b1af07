"""Error handling for input that cannot be moderated."""

from typing import Literal, get_args

# "quarantine" isolates bad records and lets the job continue; "fail" aborts the job.
OnError = Literal["quarantine", "fail"]

BAD_RECORD_TEMPLATE = "bad record in partition %d at offset %d: %s"


class BadRecordError(ValueError):
    """Raised when a record or message cannot be moderated and `on_error` is "fail"."""


def validate_on_error(on_error: str) -> None:
    if on_error not in get_args(OnError):
        raise ValueError(f"on_error is one of {get_args(OnError)}, not {on_error!r}")
