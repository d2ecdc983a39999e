"""Detect license statements in text, using known license templates as compression dictionaries."""

from airgauge.llm.licenses.scan import scan_licenses
from airgauge.llm.licenses.wordings import TEMPLATES, Template

__all__ = ["TEMPLATES", "Template", "scan_licenses"]
