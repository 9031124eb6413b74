"""Only rows that share their customer event are compared by a load."""

from __future__ import annotations

from periodmart.operators import bronze, cleanse
from periodmart.operators.dedup import repeated_keys, split_by_key
from periodmart.plans.layers import Layers
from tests.feeds import golden


def test_rows_apart_and_shared_make_the_same_layers(spark):
    layers = Layers(*golden(spark))
    rows, event = layers.snapshot.cache(), cleanse.event_key()
    repeated = repeated_keys(rows, event)
    alone, shared = split_by_key(rows, event, repeated)
    # Made-up records: five events have one record, three have seven together.
    assert (alone.count(), shared.count()) == (5, 7)

    current = alone.unionByName(bronze.current(shared))
    assert sorted(map(str, current.collect())) == sorted(map(str, bronze.current(rows).collect()))
    alone, shared = split_by_key(current, event, repeated)
    curated = cleanse.typed(alone.unionByName(cleanse.latest_events(shared)))
    assert sorted(map(str, curated.collect())) == sorted(map(str, cleanse.curate(bronze.current(rows)).collect()))
    rows.unpersist()
