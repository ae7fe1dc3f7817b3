"""Constants for message routes, failure reasons and delivery log event types."""


class Route:
    """The destination of a message after the sink has processed it."""

    SUCCESS = "success"
    FAILURE = "failure"
    RETRY = "retry"
    # Delivery was never attempted because the message's stream could not start.
    HELD = "held"


class Reason:
    """Why a message was not delivered successfully."""

    # Screening errors, detected before parsing.
    OVERSIZE = "oversize"
    NOT_JSON = "not_json"

    # Errors from validating the record against the target table's schema.
    MALFORMED_JSON = "malformed_json"
    NOT_OBJECT = "not_object"
    UNKNOWN_FIELD = "unknown_field"
    TYPE_MISMATCH = "type_mismatch"
    MISSING_REQUIRED = "missing_required"

    # Errors from converting another format to JSON.
    BAD_CSV = "bad_csv"
    BAD_XML = "bad_xml"

    # Delivery errors, not caused by the message itself.
    BATCH_REJECTED = "batch_rejected"
    NON_RETRIABLE = "non_retriable"
    SINK_UNAVAILABLE = "sink_unavailable"
    TRANSIENT = "transient"
    ACK_TIMEOUT = "ack_timeout"
    RETRIES_EXHAUSTED = "retries_exhausted"


class LogKind:
    """The event types in a delivery log."""

    OPEN = "open"
    DOWN = "down"
    TRIGGER = "trigger"
    SEND = "send"
    ACK = "ack"
    ERROR = "error"
    ASYNC_ERROR = "async_error"


RECORD_ERROR_REASONS = (
    Reason.MALFORMED_JSON,
    Reason.NOT_OBJECT,
    Reason.UNKNOWN_FIELD,
    Reason.TYPE_MISMATCH,
    Reason.MISSING_REQUIRED,
)
RETRY_REASONS = (Reason.SINK_UNAVAILABLE, Reason.TRANSIENT, Reason.ACK_TIMEOUT)
