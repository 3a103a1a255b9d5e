"""License detection: winnowed fingerprints select candidates and banded alignment verifies them."""

from tabloom.llm.licenses.scan import scan_licenses
from tabloom.llm.licenses.templates import TEMPLATES

__all__ = ["TEMPLATES", "scan_licenses"]
