"""Tests for the training-data operators."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
