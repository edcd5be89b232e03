"""Test data builders and naive reference implementations for verifying results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.plans")
