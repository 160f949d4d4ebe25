"""Property tests on generated documents (all values are made up by the generator)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_bag

from geonest.operators.flatten import flatten, nest
from geonest.schema import DOCUMENT_STRUCT, FLAT_NAMES

texts = st.one_of(st.none(), st.text(alphabet="abcÁãç ", max_size=6))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
regions = st.one_of(st.none(), st.tuples(ints, texts, texts))
states = st.one_of(st.none(), st.tuples(ints, texts, texts, regions))
members = st.one_of(st.none(), st.tuples(ints, texts, states))
documents = st.lists(
    st.tuples(texts, texts, st.one_of(st.none(), st.lists(members, max_size=4))), max_size=6
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=documents)
def test_flatten_counts_and_nest_round_trip(spark, docs):
    df = spark.createDataFrame(docs, DOCUMENT_STRUCT)
    flat = flatten(df)
    assert flat.count() == sum(len(d[2]) for d in docs if d[2] is not None)
    assert flatten(df, outer=True).count() == sum(len(d[2]) if d[2] else 1 for d in docs)
    again = flatten(nest(flat).select("id", "nome", "municipios"))
    assert spark_bag(again.select(*FLAT_NAMES)) == spark_bag(flat.select(*FLAT_NAMES))
