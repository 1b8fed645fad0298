"""Tests for the rare-word index used in license detection."""

import re

import pyarrow as pa
import pytest

from riskloom.llm.jobs import license_report
from riskloom.llm.license_scan import LicenseIndex
from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.brute_force import lower

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
INDEX = LicenseIndex(TEMPLATES, min_score=0.6, slack=8)


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex([LicenseTemplate("own", "no braces here")], 0.6, 8)
