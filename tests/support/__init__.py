"""Test data and pure-Python reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.datasets")
