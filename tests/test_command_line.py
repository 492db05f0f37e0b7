import pytest

from wardcast import plans, streaming
from wardcast.__main__ import build_parser


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in (*plans.__all__, *streaming.__all__))
