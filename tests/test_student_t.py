"""Compare the Student's t-distribution functions with closed-form results and textbook values."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillhouse.functions.student_t import (
    critical_value,
    critical_value_95,
    tail_probability,
    two_sided_pvalue,
)


def scalar_tail_probability(t: float, dof: float) -> float:
    return tail_probability(np.array([t]), np.array([dof]))[0]


@given(st.floats(1e-6, 1e8))
def test_tail_probability_matches_closed_form_for_one_and_two_dof(t):
    root = math.sqrt(2 + t * t)
    assert scalar_tail_probability(t, 1.0) == pytest.approx(
        2 / math.pi * math.atan(1 / t), rel=1e-11, abs=0
    )
    assert scalar_tail_probability(-t, 2.0) == pytest.approx(
        2 / (root * (root + t)), rel=1e-11, abs=0
    )


@given(st.floats(0, 30))
def test_tail_probability_converges_to_normal_for_large_dof(t):
    assert scalar_tail_probability(t, 1e15) == pytest.approx(
        math.erfc(t / math.sqrt(2)), rel=1e-9, abs=0
    )


def test_critical_values_match_t_table():
    actual = critical_value(np.array([10.0, 1.0, 1e12, 10.0]), 0.05)
    assert actual == pytest.approx(
        [2.228138852, 12.706204736, 1.959963985, 2.228138852], rel=1e-9
    )


def test_nulls_propagate_and_tiny_pvalues_underflow_to_zero(spark):
    cases = spark.createDataFrame(
        [(None, 5.0), (2.0, None), (38.0, 1e9), (0.0, 3.5)], "t double, dof double"
    )
    actual = cases.select(
        two_sided_pvalue("t", "dof"), critical_value_95("dof").isNull()
    ).collect()
    assert actual == [(None, False), (None, True), (0.0, False), (1.0, False)]
