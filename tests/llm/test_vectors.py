"""Tests for vector validation against an element-wise reference check."""

import math
from itertools import product

import pytest

from tests.llm.corpora import create_embeddings_df
from turnout.llm.vectors import all_abs_below

FLOAT_VALUES = [None, math.nan, math.inf, -math.inf, -0.0, 7.5, 8.0, -8.0]
VALUES_BY_TYPE = {
    "float": FLOAT_VALUES,
    "double": FLOAT_VALUES,
    "long": [None, 0, 7, -8, -(2**63)],
}


@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
@pytest.mark.parametrize("limit", [8.0, math.inf])
def test_all_abs_below_requires_finite_elements_below_limit(spark, kind, limit):
    vectors = [
        None,
        *(
            list(values)
            for n in range(4)
            for values in product(VALUES_BY_TYPE[kind], repeat=n)
        ),
    ]
    expected = [
        vector is not None
        and all(element is not None and abs(element) < limit for element in vector)
        for vector in vectors
    ]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors)), kind)
    result_df = embeddings_df.select("vec_id", all_abs_below("embedding", limit))
    assert dict(result_df.collect()) == dict(enumerate(expected))
