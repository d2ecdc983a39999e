"""PII detection and redaction using high-recall regexes to find candidate spans and boosted trees to classify them."""

from airgauge.llm.pii.detector import (
    Detector,
    find_personal_data,
    fit_detector,
    redact,
    span_digest,
)
from airgauge.llm.pii.examples import labelled_examples

__all__ = [
    "Detector",
    "find_personal_data",
    "fit_detector",
    "labelled_examples",
    "redact",
    "span_digest",
]
