"""Detect and redact PII by generating candidate spans and classifying them with boosted trees."""

from tabloom.llm.pii.detector import Detector, find_personal_data, fit_detector, redact
from tabloom.llm.pii.examples import planted_examples
from tabloom.llm.pii.generators import CERTAIN_KINDS, KINDS

__all__ = [
    "CERTAIN_KINDS",
    "KINDS",
    "Detector",
    "find_personal_data",
    "fit_detector",
    "planted_examples",
    "redact",
]
