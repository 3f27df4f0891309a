import random

from mallscope.operators.components import connected_components
from tests.support import make_df, values


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(3).sample(range(-100, 100), 200)
    edges_df = make_df(
        spark, "one long, other long", [*zip(nodes, nodes[1:]), (500, 501), (700, 700)]
    )
    expected = [*((node, -100) for node in range(-99, 100)), (501, 500)]
    assert values(connected_components(edges_df), "node", "root") == expected
